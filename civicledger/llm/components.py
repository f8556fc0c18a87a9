"""Connected components of links, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.runtime import remove_stored, stored


class Forest:
    """Components of the nodes 0 to ``size - 1``, as links arrive in arrays."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        roots = self.roots
        while True:
            ra, rb = roots[a], roots[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                higher = roots[roots]
                if np.array_equal(higher, roots):
                    break
                roots[:] = higher


def connected_components(links: DataFrame) -> DataFrame:
    """Each node that reaches a smaller one, with the smallest it can reach: ``node``, ``component``.

    A component's smallest node has no row of its own.
    ``links`` has two columns of ids, in any order and with any repetition. In
    every round each node's larger neighbours move to its smallest neighbour,
    then its smaller ones do; the links end up as stars around each
    component's smallest node. Only minima are taken per node, so a node with
    very many links is aggregated before it is shuffled. Rounds start from
    stored links. Links with a null end are ignored.
    """
    a, b = links.columns
    spark = links.sparkSession
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, path = stored(links, "links")
    state = None
    while True:
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        up = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = up.groupBy("node").agg(F.min("component").alias("least"))
        down = up.join(least, "node").where("component > least").select(
            F.col("component").alias("node"), F.col("least").alias("component"))
        moved, new_path = stored(down.union(least).distinct(), "links")
        remove_stored(spark, path)
        links, path = moved, new_path
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before:
            return links
