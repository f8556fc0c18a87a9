"""Small made-up tables with odd rows."""

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [
    (5, "The quick brown fox, the lazy dog."),
    (3, None),
    (4, ""),
    (None, "a document without an id"),
    (9, "  two  spaces,\n\n a\ttab   and wide spaces \x1c end \n"),
    (1, "Ünïcode ß 漢字かな é 🙂"),
    (7, "same text"),
    (8, "same text"),
    (2, "word " * 5000 + "x" * 3000),
    (6, "   "),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Texts that are null, empty, very long or repeated, with a column named as an output is."""
    rows = [(i, t, "clash", 1) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, length int").repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string")
