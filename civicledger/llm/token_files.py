"""Token files: frequency-ranked ids in one to four bytes each, with the byte counts kept apart.

Ids are replaced by their rank in the corpus, the most frequent first, so most
take a single byte. A block holds four ids per control byte (two bits each:
bytes used, less one) in one binary value and the ids' own bytes in another;
decoding looks each control byte up in two tables and never branches per id.

A folder of token files has

* ``blocks``: ascending by document id, within a file and from ``shard`` to ``shard``;
* ``ranks``: the id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger.llm.runtime import BRIEF_SHUFFLES, parts_of, remove_stored, settings, ship_code, stored
from civicledger.llm.tokens import encoder_for

BLOCK_TOKENS = 1 << 18

# Per control byte: bytes used by each of its four ids, where each starts, and the bits to keep of four loaded bytes.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STARTS = np.cumsum(_SIZES, axis=1) - _SIZES
_TOTALS = _SIZES.sum(axis=1)
_MASKS = (np.uint64(1) << (8 * _SIZES).astype(np.uint64)).astype(np.uint64) - np.uint64(1)
_MASKS = _MASKS.astype(np.uint32)

BLOCK_SCHEMA = ("shard int, start long, doc_ids array<long>, doc_tokens array<long>, "
                "control binary, data binary")


def encode_block(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    codes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_block(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_block`` stored."""
    codes = np.frombuffer(control, np.uint8)
    ends = np.cumsum(_TOTALS[codes])
    at = (ends - _TOTALS[codes])[:, None] + _STARTS[codes]
    padded = data + b"\0\0\0"
    words = np.ndarray(len(data), "<u4", padded, strides=(1,))
    return (words[at] & _MASKS[codes]).ravel()[:count]


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a partition."""
    counts = np.zeros(0, np.int64)
    for part in parts_of(batches):
        ids = np.frombuffer(b"".join(part.column(0).to_pylist()), "<u4")
        found = np.bincount(ids, minlength=len(counts))
        found[:len(counts)] += counts
        counts = found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())], ["id", "n"])


def _id_array(spark: SparkSession, path: str) -> np.ndarray:
    """Ids in order of rank. Its length is bounded by the vocabulary, not by the corpus."""
    rows = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").toPandas()
    return rows["id"].to_numpy("<u4")


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write token files to the new folder ``path``.

    A null or empty text is just the end id. Documents lie in ascending order
    of id, nulls first; rows that share an id follow each other in no
    particular order. Other columns are ignored. An empty table gives files
    without blocks.
    """
    spark = docs.sparkSession
    ship_code(spark)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for part in parts_of(batches):
            ids = [e + end for e in encoder.encode(part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    encoded, scratch = stored(texts.mapInArrow(encode, "doc_id long, ids binary"), "encoded-texts")

    counts = encoded.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry, so one window holds them all.
    ranks = counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id", "n")
    ranks.coalesce(1).write.parquet(f"{path}/ranks")
    by_rank = _id_array(spark, path)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        ids: list = []
        parts: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            control, data = encode_block(rank_of[np.frombuffer(b"".join(parts), "<u4")])
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) // 4 for p in parts]], pa.list_(pa.int64())),
                pa.array([control], pa.binary()), pa.array([data], pa.binary()),
            ], ["shard", "start", "doc_ids", "doc_tokens", "control", "data"])

        for batch in batches:
            for doc_id, part in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                parts.append(part.as_py())
                size += len(parts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    start += size
                    ids, parts, size = [], [], 0
        if ids:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with settings(spark, BRIEF_SHUFFLES):
        ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(f"{path}/blocks")
    remove_stored(spark, scratch)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_code(spark)
    by_rank = _id_array(spark, path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.sum(tokens).alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, start, ids, lengths, control, data = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(lengths)
                tokens = by_rank[decode_block(control, data, int(ends[-1]))].tobytes()
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard] * len(ids), pa.int32()), pa.array(ids, pa.int64()),
                    pa.array(start + starts, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([tokens[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], ["shard", "doc_id", "in_shard", "n_tokens", "token_ids"])

    decoded = blocks.mapInArrow(decode, "shard int, doc_id long, in_shard long, n_tokens long, token_ids binary")
    # One row per file written, each of a partition's size: small at any scale.
    return decoded.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", "token_ids")
