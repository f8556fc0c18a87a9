"""Near-duplicate texts by SimHash: equal blocks of bits find the candidates, Hamming distance decides.

Each bit of a fingerprint is the majority vote of the hashes of a text's word
shingles. Fingerprints that differ in at most ``d`` bits agree fully on at
least ``blocks - d`` of their blocks, so joining on every choice of that many
blocks misses no pair. Equal fingerprints are compared once. Where very many
fingerprints share the same blocks they are split in chunks, and each pair of
chunks is compared in a task of its own; a task reports only which
fingerprints hang together, never every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicledger.llm.components import Forest, connected_components
from civicledger.llm.runtime import ship_code, stored

BLOCKS = 5
CHUNK = 1000
LINKS_AT_ONCE = 1 << 20


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """A text's 64-bit fingerprint.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for first in range(0, n, 65536):
        part = hashes[first:first + 65536].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def text_fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed long) of every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def block_masks(max_distance: int, blocks: int = BLOCKS) -> list[int]:
    """For every choice of blocks that must agree, the bits they cover."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(bits, blocks - max_distance)]


def _close_in_groups(groups: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints linked within their groups (rows sorted by group), each with its component's first one."""
    nodes, at = np.unique(prints, return_inverse=True)
    forest = Forest(len(nodes))
    rows = np.arange(len(prints))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    lag = 0
    while len(rows):
        lag += 1
        rows = rows[rows + lag < len(prints)]
        rows = rows[groups[rows] == groups[rows + lag]]
        near = rows[np.bitwise_count((prints[rows] ^ prints[rows + lag]).view(np.uint64)) <= max_distance]
        found.append((at[near], at[near + lag]))
        size += len(near)
        if size > LINKS_AT_ONCE or not len(rows):
            forest.link(*(np.concatenate(side) for side in zip(*found)))
            found, size = [], 0
    linked = np.flatnonzero(forest.roots != np.arange(len(nodes)))
    return nodes[linked], nodes[forest.roots[linked]]


def near_fingerprints(prints: DataFrame, max_distance: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits, directly or in steps."""
    column = F.col(prints.columns[0])
    keys = F.array(*(F.xxhash64(F.lit(i), column.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
                     for i, m in enumerate(block_masks(max_distance, blocks))))
    rows = prints.select(column.alias("fingerprint"), F.explode(keys).alias("key"))
    shared = rows.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    # Each fingerprint meets every chunk of its key once; a key with one chunk has one group.
    chunk = F.pmod(F.hash("fingerprint"), "chunks")
    rows = rows.join(shared, "key").select(
        "key", "fingerprint", chunk.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    rows = rows.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
                       "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, kept = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(end: int) -> pa.RecordBatch:
            a, b = _close_in_groups(pairs[:end], kept[:end], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            pairs = np.concatenate([pairs, batch.column(0).to_numpy()])
            kept = np.concatenate([kept, batch.column(1).to_numpy()])
            if len(pairs):
                end = int(np.searchsorted(pairs, pairs[-1]))  # the last group may go on in the next batch
                yield links(end)
                pairs, kept = pairs[end:], kept[end:]
        yield links(len(pairs))

    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long")


def near_duplicate_texts(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest document id reachable over fingerprints at
    most ``max_distance`` bits apart. Null and empty texts have fingerprint 0
    and link like any other. A document without an id links others but names
    no component (null where no document of a component has an id). Repeated
    rows stay; other columns are ignored.
    """
    prints, _ = stored(text_fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_fingerprints(distinct.select("fingerprint"), max_distance))
    classes = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(classes.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
