"""Spark session settings suited to the jobs, and access to the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, UTC clock, adaptive execution with skew handling
# (shuffle partitions are coalesced towards the advisory size, so a generous
# spark.sql.shuffle.partitions is safe on large inputs), and streaming state kept in RocksDB so
# large de-duplication state stays off the JVM heap. Spark would record the Python call site of every
# column expression, which takes longer than planning the wide change jobs.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "invoflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the job settings.

    On a cluster leave ``master`` unset and let the submitter choose it; ``shuffle_partitions``
    should then be sized so one shuffle partition holds roughly 100-200 MB of the largest input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    A cluster must name a shared folder (HDFS, object store). Only a local session without the
    setting, as in tests, gets a fresh folder of its own.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A client session has no local SparkContext: only the cluster's own setting can apply.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster") from None
        return configured
    # Spark adds a folder of its own on every set, so the folder is set once and then returned.
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="invoflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
