"""The operators applied to a folder of tables; each job takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.llm.archives import read_archives, write_archives
from civicledger.llm.fingerprints import near_duplicate_texts
from civicledger.llm.language_model import score_texts
from civicledger.llm.lengths import context_totals, length_histogram
from civicledger.llm.main_text import main_texts
from civicledger.llm.packing import pack_documents
from civicledger.llm.passages import repeated_passages
from civicledger.llm.pieces import encode_pieces
from civicledger.llm.quality import score_features, text_features
from civicledger.llm.ranked_search import rank_texts
from civicledger.llm.runtime import stored
from civicledger.llm.token_files import read_token_files, write_token_files
from civicledger.llm.tokens import read_definition
from civicledger.llm.vectors import near_vectors
from civicledger.session import scratch_path


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and read them back: each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path,
                      read_definition(_tokenizer("word_bpe_49k.json")), end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens: each piece's place and checksum."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            read_definition(_tokenizer("byte_bpe_50k.json")))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group the embeddings of each label whose cosine is 0.98 or more; the smallest id of a group is kept."""
    found = near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), least_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint all documents and group those at most three bits apart."""
    found = near_duplicate_texts(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by weighed rules: its counts, whether it fails outright, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    featured, _ = stored(text_features(docs.select("doc_id", "text")).select("doc_id", "features"), "text-features")
    return score_features(featured).select(
        "doc_id", *(f"features.{name}" for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept", "quality")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents in SentencePiece pieces and decode them again."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as f:
        return encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), f.read())


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count the corpus' tokens at every context limit."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return context_totals(length_histogram(docs, read_definition(_tokenizer("byte_bpe_50k.json"))))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Train on four fifths of the documents, chosen by a checksum of their ids, and score them all."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), held_out)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files, repeated content as references, and read the files back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    # Every byte written here belongs to a record, so a gap is an error.
    whole = F.assert_true(F.col("problem").isNull(), F.concat(F.lit("unreadable archive: "), "archive", F.lit(", "), "problem")).isNull()
    return read_archives(spark, path, payloads=False).where(whole).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def passages_seen_before(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds, too, word for word or with changes."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet")).drop("text_hash")


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that best match each benchmark item's words."""
    return rank_texts(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), k=50)


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, without what frames it."""
    return main_texts(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
