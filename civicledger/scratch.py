"""Intermediate tables on shared storage, which outlive any executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civicledger.session import scratch_path

# The shuffle files of a table are deleted as soon as it is written, not when the driver next collects garbage.
BRIEF_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


# Ledger rows repeat committee and address text and shrink up to twentyfold when shuffled, so a partition of
# Spark's usual compressed size would take gigabytes of a task's memory.
SHARE = 2 << 20


def more_partitions(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Settings under which shuffles get more partitions, not larger ones, as the stored input grows."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes // SHARE))
    return {"spark.sql.shuffle.partitions": str(partitions)}


def steady_tasks(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """As :func:`more_partitions`, and small partitions are merged only up to a size that suits wide rows."""
    return more_partitions(spark, input_bytes) | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHARE)}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the writes made inside, and then go back to what they were."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, purpose: str, more: dict[str, str] | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder on shared storage and read it back: the frame and its path.

    Later steps start from these files, and Spark knows their size when it
    picks a join. ``more`` settings hold during the write.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    with settings(spark, BRIEF_SHUFFLES | (more or {})):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` made, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
