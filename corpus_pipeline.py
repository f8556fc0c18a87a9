"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, from files. Start it with
``run(spark, folder)``, where the folder holds ``documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.fingerprints import near_duplicate_texts
from civicledger.llm.packing import pack_documents
from civicledger.llm.passages import remove_passages, repeated_passages
from civicledger.llm.quality import good_documents
from civicledger.llm.runtime import BRIEF_SHUFFLES, SMALL_BATCHES, settings, stored
from civicledger.llm.tokens import read_definition
from civicledger.session import scratch_path

# Workers keep their words between stages; the other stages need the memory.
CACHED_WORDS = 200_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose weighed rules speak for them.

    A null or empty text goes; ids don't matter, and repeated rows stay or go together.
    """
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints lie within three bits, the one with the smallest id.

    Rows are told apart by a key of their own, since ids may be missing or repeated.
    """
    rows, _ = stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")), "keyed-documents")
    texts = rows.select("row_key", "doc.doc_id", "doc.text")
    groups = near_duplicate_texts(texts, shingle_words=3, max_distance=3, id_column="row_key").select(
        F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = texts.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(
        F.min(order).getField("row_key").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has, and their new lengths.

    Every row stays, a null text as it is and rows with a null or repeated id each on their own.
    """
    left = remove_passages(docs, repeated_passages(docs))
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, placed in sequences of 1024.

    A null or empty text is packed as its end token; rows with a null or repeated id are documents of their own.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, read_definition(path), cached_words=CACHED_WORDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with settings(spark, BRIEF_SHUFFLES | SMALL_BATCHES):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
