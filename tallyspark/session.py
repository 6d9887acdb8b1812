"""Spark session settings and the shared work folder used for written intermediate tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts from runtime
# statistics (including the size check that turns a join into a broadcast), splits skewed join
# partitions, and timestamps are read without a zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_local_work_dirs: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables a job writes: below ``spark.checkpoint.dir`` when the cluster names one.

    Only a local-mode session without that setting gets a private temporary folder, which is also
    registered as the checkpoint folder so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = _local_work_dirs.get(sc.applicationId)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tallyspark-")
        _local_work_dirs[sc.applicationId] = base
        sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return os.path.join(base, "tallyspark", *parts) if parts else os.path.join(base, "tallyspark")
