"""How many tokens a corpus holds, at any context limit, from one exact histogram of encoded lengths.

Texts are counted by length where they are encoded, so only lengths and counts
are shuffled. Running sums over the histogram then answer every question about
totals, shares and truncation without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicledger.llm.runtime import parts_of, ship_code, stored
from civicledger.llm.tokens import encoder_for

STEP = 4096


def length_histogram(docs: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """``length`` in tokens and ``documents`` of that length. Null and empty texts have length 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        found: Counter[int] = Counter()
        for part in parts_of(batches):
            texts = part.column(0).to_pylist()
            found.update(len(ids) // 4 for ids in encoder.encode(texts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["length", "documents"])

    ship_code(docs.sparkSession)
    texts = docs.select(F.col(text_column).cast("string"))
    return texts.mapInArrow(count, "length long, documents long").groupBy("length").agg(
        F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit; one row per length that occurs.

    * ``documents``: of exactly this length
    * ``documents_within``, ``tokens_within``: documents no longer than this, and their tokens
    * ``documents_longer``, ``tokens_longer``: the rest
    * ``truncated_tokens``: what is left if every document is cut to this length

    Between two rows ``truncated_tokens`` grows by ``documents_longer`` per
    token, so any limit is answered exactly. Lengths are summed in steps of
    4096 first, and no task orders more than one step's lengths or all steps.
    An empty histogram gives no rows.
    """
    lengths, _ = stored(histogram.withColumn("step", F.floor(F.col("length") / STEP)), "lengths")
    tokens = F.col("length") * F.col("documents")
    steps = lengths.groupBy("step").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("step", *(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{side}")
                                   for c in "dt" for side, w in (("above", above), ("below", below))))
    longer = Window.partitionBy("step").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("step").orderBy("length")
    return lengths.join(steps, "step").select(
        "length", "documents",
        (F.col("d_below") + F.sum("documents").over(within)).alias("documents_within"),
        (F.col("t_below") + F.sum(tokens).over(within)).alias("tokens_within"),
        (F.col("d_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_longer"),
        (F.col("t_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_longer"),
    ).withColumn("truncated_tokens", F.col("tokens_within") + F.col("length") * F.col("documents_longer"))


def length_quantile(totals: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of all documents stay within."""
    reached = F.col("documents_within") >= share * (F.col("documents_within") + F.col("documents_longer"))
    return totals.where(reached).agg(F.min("length")).first()[0]
