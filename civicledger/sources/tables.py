"""Stored tables: one Parquet dataset per collection under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicledger.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Parquet scans push filters and prune columns, nested fields included, so
    a job that needs three fields of a transaction reads only those.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the stored collections of one snapshot folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def stored_bytes(self, name: str) -> int:
        """Size of a stored table's files, without reading them."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{name}.parquet")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    def filings(self) -> DataFrame:
        return self.read("v2_filings")

    def transactions(self) -> DataFrame:
        return self.read("v2_transactions")

    def filers(self) -> DataFrame:
        return self.read("v2_filers")

    def roster(self) -> DataFrame:
        return self.read("roster")

    def expn_codes(self) -> DataFrame:
        return self.read("expn_codes")

    def deadlines(self) -> DataFrame:
        return self.read("deadlines")

    def v1_filings(self) -> DataFrame:
        return self.read("v1_filings")

    def v1_transactions(self) -> DataFrame:
        return self.read("v1_transactions")
