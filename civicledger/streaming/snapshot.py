"""Merge batches of filing records into a stored table holding the latest record per filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicledger import functions as X
from civicledger import schemas
from civicledger.session import checkpoint_root
from civicledger.streaming.incremental import BUCKET, MARKER, bucket_of

FILING_COLUMNS = tuple(f.name for f in schemas.FILINGS.fields)


def _newest_first() -> list:
    instant = X.instant(F.col("filingMeta.legalFilingDateTime"))
    return [instant.desc_nulls_last(), F.col("_order").desc()]


class FilingSnapshot:
    """A stored filings table keyed by ``filingNid``, bucketed by its hash.

    A record replaces the stored one when its legal filing instant is later,
    or the stored one has none; otherwise the stored record stays. Merging a
    batch rewrites only the buckets its filings fall in, and merging the same
    batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        checkpoint_root(spark)

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def table(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], schemas.FILINGS)
        return self.spark.read.parquet(self.path).where(~F.col(MARKER)).select(*FILING_COLUMNS)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        records = batch.where(F.col("filingNid").isNotNull()).select(*FILING_COLUMNS)
        records = records.withColumn(BUCKET, bucket_of(F.col("filingNid"), self.buckets))
        affected = sorted(r[0] for r in records.select(BUCKET).distinct().collect())
        if not affected:
            return
        stored = self.table().withColumn(BUCKET, bucket_of(F.col("filingNid"), self.buckets)).where(
            F.col(BUCKET).isin(affected))
        # Stored records win ties: a new record must be strictly later to replace one.
        candidates = stored.withColumn("_order", F.lit(1)).unionByName(records.withColumn("_order", F.lit(0)))
        best = candidates.withColumn("_rank", F.row_number().over(
            Window.partitionBy("filingNid").orderBy(*_newest_first()))).where(F.col("_rank") == 1).drop(
            "_rank", "_order")
        markers = self.spark.createDataFrame([(b,) for b in affected], f"{BUCKET} int").select(
            *[F.lit(None).cast(schemas.FILINGS[c].dataType).alias(c) for c in FILING_COLUMNS], F.col(BUCKET))
        out = best.withColumn(MARKER, F.lit(False)).unionByName(markers.withColumn(MARKER, F.lit(True)))
        out = out.checkpoint()
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
         .parquet(self.path))


def start_snapshot_stream(spark: SparkSession, filings_dir: str, path: str, checkpoint: str, buckets: int = 64,
                          files_per_trigger: int = 1):
    """Stream filing records from a folder of Parquet files into the stored snapshot."""
    snapshot = FilingSnapshot(spark, path, buckets)
    source = spark.readStream.schema(schemas.FILINGS).option("maxFilesPerTrigger", files_per_trigger).parquet(
        filings_dir)
    query = source.writeStream.foreachBatch(snapshot.merge).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    return query, snapshot
