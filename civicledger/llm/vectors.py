"""Groups of near-equal vectors by an epsilon grid order join.

Vectors of one label are scaled to unit length and turned to their principal
dimensions. A grid as wide as the largest distance that still links orders
them by their cells on the leading dimensions; the sequence is cut into
blocks. Two blocks are joined only if their bounding boxes come close enough,
and the join halves its intervals again and again, leaving out pairs of
intervals that are provably too far apart. Links themselves are decided by
the cosine in double precision.

Equal vectors are joined once and counted with their number of copies, and a
task reports each vector's number of links and one link to its group, so a
large group of copies costs no list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.components import Forest, connected_components
from civicledger.llm.runtime import ship_code, stored

GRID_DIMENSIONS = 4
BOX_DIMENSIONS = 16
BLOCK_VECTORS = 1024
LEAF_VECTORS = 128

_BLOCKS = ("label string, block long, low array<double>, high array<double>, "
           "nodes array<long>, copies array<long>, vectors binary")


def _matrix(column: pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), np.float64).reshape(len(column), -1)
    # Directions are all that counts: scaled by a power of two, very small and very large vectors keep theirs.
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, initial=0))[1][:, None])


def principal_axes(groups: DataFrame, dimensions: int) -> np.ndarray:
    """Axes of all unit vectors, the widest first. Only ``dimensions`` squared sums leave the cluster."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            x = _matrix(batch.column(0))
            if len(x):
                x = np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.ones((len(x), 1))])
                total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = groups.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros((dimensions + 1) ** 2)
    for cell, value in sums.collect():
        total[cell] = value
    total = total.reshape(dimensions + 1, -1)
    count = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / count
    return np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))[1][:, ::-1]


def _apart(low_a, high_a, low_b, high_b) -> float:
    """Distance between two boxes."""
    return float(np.linalg.norm(np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))))


def join_intervals(a: np.ndarray, b: np.ndarray, same: bool, axes: np.ndarray, least_cosine: float,
                   copies_a: np.ndarray, copies_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks of vectors, or within one (``same``).

    Returns the links of each vector of ``a`` and of ``b`` to the other side,
    counted with copies, and each vector's component among ``a`` then ``b``.
    """
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    pa_, pb = a @ axes, b @ axes
    reach = np.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9
    links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    forest = Forest(len(a) + len(b))
    if same:
        forest.link(np.arange(len(a)), len(a) + np.arange(len(a)))
    waiting = [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if same and a0 > b0:  # the mirrored pair of intervals covers it
            continue
        x, y = pa_[a0:a1], pb[b0:b1]
        if _apart(x.min(axis=0), x.max(axis=0), y.min(axis=0), y.max(axis=0)) > reach:
            continue
        if max(a1 - a0, b1 - b0) > LEAF_VECTORS:
            halves_a = [(a0, a1)] if a1 - a0 <= LEAF_VECTORS else [(a0, (a0 + a1) // 2), ((a0 + a1) // 2, a1)]
            halves_b = [(b0, b1)] if b1 - b0 <= LEAF_VECTORS else [(b0, (b0 + b1) // 2), ((b0 + b1) // 2, b1)]
            waiting += [(*p, *q) for p in halves_a for q in halves_b]
            continue
        near = a[a0:a1] @ b[b0:b1].T >= least_cosine
        if same and a0 == b0:
            np.fill_diagonal(near, False)
        i, j = np.nonzero(near)
        links_a[a0:a1] += near @ copies_b[b0:b1]
        if not same or a0 != b0:
            links_b[b0:b1] += copies_a[a0:a1] @ near
        forest.link(i + a0, j + b0 + len(a))
    return links_a, links_b, forest.roots


def near_vectors(table: DataFrame, least_cosine: float = 0.98, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Each row's ``vec_id``, ``n_links`` and ``component_id``.

    Two rows link if they have the same label, not null, and the cosine of
    their vectors is at least ``least_cosine``. ``component_id`` is the
    smallest id reachable by links. A row whose label is null, or whose vector
    is null, empty, all zero or holds a null or non-finite number, links with
    nothing and is its own component. Repeated rows link with each other; a row
    without an id takes part, and is left out when the smallest id is sought.
    Vectors of one length link only with their like. Other columns are ignored.
    """
    spark = table.sparkSession
    ship_code(spark)
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col(label_column).isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    # The label also holds the vector's length, so that only vectors of one length meet.
    label = F.concat_ws(":", F.size(vector).cast("string"), F.col(label_column).cast("string"))
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"),
                        F.when(usable, label).alias("label"), F.when(usable, vector).alias("vector"))
    groups, _ = stored(rows.where("label is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn(
            "node", F.monotonically_increasing_id()), "vectors")

    lengths = [r[0] for r in groups.select(F.size("vector")).distinct().collect()]
    parts = [_linked(groups.where(F.size("vector") == n), n, least_cosine) for n in lengths]
    if parts:
        found, _ = stored(reduce(DataFrame.union, parts), "vector-links")
        components = connected_components(found.select("node", "root"))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        groups = groups.join(components, "node", "left").join(links, "node", "left")
    else:
        groups = groups.withColumns({"component": F.lit(None).cast("long"), "links": F.lit(0).cast("long")})
    groups = groups.select("label", "vector", "first_id", F.coalesce("component", "node").alias("component"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    first = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(first, "component").select("label", "vector", "n_links", "component_id")
    usable_rows = rows.where("label is not null").join(groups, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id")
    return usable_rows.union(rows.where("label is null").select(
        "vec_id", F.lit(0).cast("long"), F.col("vec_id")))


def _linked(groups: DataFrame, dimensions: int, least_cosine: float) -> DataFrame:
    """Linked vectors of one length: ``node``, ``links`` (copies counted) and ``root``, a node of the same component."""
    axes = principal_axes(groups, dimensions)[:, :BOX_DIMENSIONS]
    grid = min(GRID_DIMENSIONS, dimensions)
    reach = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                at = np.floor((x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes[:, :grid] / reach).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), *(pa.array(c) for c in at.T), *batch.columns[2:],
                    pa.array([v.tobytes() for v in x], pa.binary())],
                    ["label", *(f"cell{i}" for i in range(grid)), "node", "copies", "vector"])

    order = ["label", *(f"cell{i}" for i in range(grid)), "node"]
    gridded, _ = stored(groups.select("label", "vector", "node", "copies").mapInArrow(
        cells, "label string, " + "".join(f"cell{i} int, " for i in range(grid)) +
        "node long, copies long, vector binary"), "vector-grid")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        label, nodes, copies, vectors = None, [], [], []

        def block() -> pa.RecordBatch:
            x = np.frombuffer(b"".join(vectors)).reshape(len(nodes), -1)
            p = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes
            return pa.RecordBatch.from_arrays([
                pa.array([label]), pa.array([number], pa.int64()), pa.array([p.min(axis=0).tolist()]),
                pa.array([p.max(axis=0).tolist()]), pa.array([nodes], pa.list_(pa.int64())),
                pa.array([copies], pa.list_(pa.int64())), pa.array([x.tobytes()], pa.binary())],
                ["label", "block", "low", "high", "nodes", "copies", "vectors"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if nodes and (row[0] != label or len(nodes) == BLOCK_VECTORS):
                    yield block()
                    number += 1
                    nodes, copies, vectors = [], [], []
                label = row[0]
                nodes.append(row[1])
                copies.append(row[2])
                vectors.append(row[3])
        if nodes:
            yield block()

    ordered = gridded.repartitionByRange(*order).sortWithinPartitions(*order)
    blocked, _ = stored(ordered.select("label", "node", "copies", "vector").mapInArrow(blocks, _BLOCKS), "vector-blocks")

    # Blocks that come close on the first dimension share one of its cells, reaching one cell further up.
    boxes = blocked.select("label", "block", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low")[0] / reach), F.floor(F.col("high")[0] / reach) + 1)).alias("cell"))
    a, b = boxes.alias("a"), boxes.alias("b")
    # On each dimension at most one of the two gaps is above zero.
    apart = F.expr("""aggregate(zip_with(
        zip_with(a.low, b.high, (x, y) -> greatest(0D, x - y)),
        zip_with(b.low, a.high, (x, y) -> greatest(0D, x - y)), (x, y) -> x * x + y * y), 0D, (total, g) -> total + g)""")
    pairs = a.join(b, ["label", "cell"]).where((F.col("a.block") <= F.col("b.block")) & (apart <= reach * reach)).select(
        F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b")).distinct()
    content = ("nodes", "copies", "vectors")
    sides = [blocked.select(F.col("block").alias(f"block_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in content))
             for s in "ab"]
    joined = pairs.join(sides[0], "block_a").join(sides[1], "block_b").select(
        "block_a", "block_b", *(f"{c}_{s}" for s in "ab" for c in content))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block_a, block_b, nodes_a, copies_a, a, nodes_b, copies_b, b = (c[row].as_py() for c in batch.columns)
                same = block_a == block_b
                a, b = (np.frombuffer(x).reshape(-1, dimensions) for x in (a, b))
                links_a, links_b, roots = join_intervals(
                    a, b, same, axes, least_cosine, np.array(copies_a), np.array(copies_b))
                nodes = np.array(nodes_a + nodes_b, np.int64)
                links = np.concatenate([links_a + links_b, np.zeros_like(links_b)] if same else [links_a, links_b])
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([
                    pa.array(nodes[linked]), pa.array(links[linked]), pa.array(nodes[roots[linked]])],
                    ["node", "links", "root"])

    return joined.mapInArrow(compare, "node long, links long, root long")
