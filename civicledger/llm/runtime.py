"""What the operators share: code on executors, and intermediate tables on shared storage."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicledger.session import scratch_path

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()
_shipping = Lock()  # jobs may be started from several threads


def ship_code(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Python workers then import it whether or not it is installed there, and
    what a worker caches in a module (encoded words, say) lasts from task to task.
    """
    context = spark.sparkContext
    with _shipping:
        if context.applicationId in _shipped:
            return
        archive = os.path.join(tempfile.mkdtemp(prefix="civicledger-code-"), "civicledger_code.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for folder in ("", "llm"):
                for name in sorted(os.listdir(os.path.join(_PACKAGE, folder))):
                    if name.endswith(".py"):
                        out.write(os.path.join(_PACKAGE, folder, name), os.path.join("civicledger", folder, name))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def parts_of(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that long texts are worked on a few at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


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


# The shuffle files of a table are deleted as soon as it is written, not when the driver next collects garbage.
BRIEF_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Long texts go to Python a few megabytes at a time, however many rows that is.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder on shared storage and read it back: the frame and its path.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    with settings(spark, BRIEF_SHUFFLES | SMALL_BATCHES):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` made, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
