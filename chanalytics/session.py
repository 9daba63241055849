"""Spark session settings the warehouse relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Warehouse days are UTC days; every job pins the session zone.
WAREHOUSE_TIME_ZONE = "UTC"


def build_session(master: str = "local[*]", app_name: str = "chanalytics",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs.

    AQE is on so that joins against small runtime results (the channel
    dimension, per-channel aggregates) are turned into broadcast joins only
    after Spark has measured them, and skewed shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", WAREHOUSE_TIME_ZONE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (day boundaries, ISO parsing without offset)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != WAREHOUSE_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", WAREHOUSE_TIME_ZONE)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured for the
    application (a shared file system). Only when it is unset - a local run or
    a test - a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="chanalytics-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}")


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
