"""Session settings the plans rely on, and the shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings every plan needs: day boundaries are UTC, and JSON objects
# with a repeated key keep the last value instead of failing to parse.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Recommended settings for running the jobs; AQE re-plans joins from runtime
# sizes (broadcast only when a side proves small) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The change log is semi-joined to a comparatively small set of request
    # ids; a runtime bloom filter on those ids prunes it before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the plans depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "ordecho",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return prepare_session(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep lineage cuts, stream progress and scratch tables there, so they
    survive the loss of any executor.  On a cluster the folder must be set by
    the cluster or the caller.  Only a ``local`` session, whose executors all
    share one machine, gets a fresh folder of its own when none is set.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="ordecho-checkpoints-")
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return sc.getCheckpointDir().rstrip("/")


def _folder(spark: SparkSession, name: str):
    """A folder's Hadoop path and the file system that holds it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, deleted when the application ends."""
    folder = f"{checkpoint_root(spark)}/ordecho-{purpose}-{uuid.uuid4().hex[:12]}"
    path, system = _folder(spark, folder)
    system.mkdirs(path)
    system.deleteOnExit(path)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` now; its files are deleted when the application ends.

    Spark itself leaves checkpoint files behind, and these hold patient data.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    kept = df.checkpoint(eager=True)
    path, system = _folder(spark, kept._jdf.queryExecution().logical().rdd().getCheckpointFile().get())
    system.deleteOnExit(path)
    return kept


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    The plan starts anew from files that all executors see, and Spark knows
    the table's true size when it chooses between broadcast and shuffle.
    """
    folder = f"{scratch_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def stored_briefly(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for jobs that never end: the table is deleted when the block is left."""
    spark = df.sparkSession
    folder = scratch_dir(spark, purpose)
    df.write.parquet(f"{folder}/table")
    try:
        yield spark.read.schema(df.schema).parquet(f"{folder}/table")
    finally:
        path, system = _folder(spark, folder)
        system.delete(path, True)
        system.cancelDeleteOnExit(path)
