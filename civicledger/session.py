"""Session helpers: recommended settings and a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import Executor, Future

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins from runtime sizes
# (a small side becomes a broadcast only once its real size is known) and
# splits skewed shuffle partitions, which matters because one committee can
# hold a large share of all transaction lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The ledger joins lines on their filing twice. Splitting a hot filing in the
    # first join costs another shuffle before the second, which is worth it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.python.filterPushdown.enabled": "true",
    # Checkpointed batches of the streaming update and the iterative jobs are
    # removed once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def sized_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for an input of ``input_bytes``.

    Scans are split into ``target_partition_bytes`` pieces and the initial
    shuffle has about one partition per piece of input; adaptive execution then
    coalesces small partitions and splits skewed ones towards the same size.
    For 100 TB of transaction lines this gives about 400,000 shuffle
    partitions of 256 MiB, each well inside an executor's memory.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "civicledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach and is
    only read here. When it is unset (a local session, as in tests) a private
    folder is created and set as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to storage every executor can reach")
        root = tempfile.mkdtemp(prefix="civicledger-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/civicledger/{purpose}-{uuid.uuid4().hex}"


def start_job(spark: SparkSession, threads: Executor, job: Callable, *args) -> Future:
    """Run ``job`` beside the caller's own Spark jobs; what cancels those cancels it, too."""
    return threads.submit(inheritable_thread_target(spark)(job), *args)
