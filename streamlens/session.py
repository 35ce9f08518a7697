"""Session helpers: a tuned local session for tools and tests, and the
shared checkpoint folder every job writes its scratch data under."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Scratch folders made by this process, for remove_scratch.
_scratch: list[str] = []

# Bytes that a task could read in the time it takes to open a file.
SMALL_FILE_COST = 64 * 1024

# Settings every job here benefits from: adaptive execution (runtime
# broadcast decisions, partition coalescing, skew splitting), UTC session time,
# Arrow for the few Pandas-backed steps, and stream state on disk in place of
# the executors' heaps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "streamlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``extra``.

    The number of shuffle partitions stays Spark's own unless ``extra`` sets it:
    it depends on the data and the cluster, not on this library.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def expect_small_files(spark: SparkSession) -> None:
    """Let a task look up, and read, many small files.

    Spark starts a task for each file or folder that it looks up, up to 10,000. When it deals out files to read,
    it counts each as 4 MB more than it has, so a task gets a few of them only. Both settings of the session
    change, and only if they are higher."""
    name, most = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(name)) > most:
        spark.conf.set(name, str(most))
    name, size = "spark.sql.files.openCostInBytes", spark._jvm.org.apache.spark.network.util.JavaUtils
    if size.byteStringAsBytes(spark.conf.get(name)) > SMALL_FILE_COST:
        spark.conf.set(name, str(SMALL_FILE_COST))


def fit_shuffles(micro_batch: DataFrame) -> None:
    """Give the steps on a micro-batch no more shuffle partitions than the session has cores.

    A stream's session plans without adaptive execution, so each shuffle of a few rows would run as many
    tasks as one of a large table. Only for streams that keep no state in Spark."""
    session = micro_batch.sparkSession
    name, cores = "spark.sql.shuffle.partitions", session.sparkContext.defaultParallelism
    if int(session.conf.get(name)) > cores:
        session.conf.set(name, str(cores))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs put state, landing copies and intermediate tables under it, so that
    every executor sees them. On a cluster it must be set by whoever owns the
    cluster; only a single-machine (``local``) session without it gets a
    private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
        # A single-machine session (tests, a laptop): its local disk is shared
        # by all of its executors, so a private temporary folder will do.
        root = tempfile.mkdtemp(prefix="streamlens-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    path = os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex[:12]}")
    _scratch.append(path)
    return path


def written_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The plan above it runs once, a lost executor does not send the job back to
    the source, and the planner knows the table's real size, so it broadcasts
    it in later joins exactly when it is small enough.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession) -> None:
    """Delete every scratch folder this process has made. Call it once the
    results built on them have been consumed; results read
    afterwards would miss their files."""
    while _scratch:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_scratch.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
