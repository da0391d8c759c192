"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tickstats",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the web UI off.

    On a cluster pass ``master=None`` and let spark-submit decide. Without
    ``shuffle_partitions`` the cluster's own setting stays.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables between runs (snapshots, stored bars, stream
    checkpoints) live under it. Raises when the setting is absent, because a
    machine-local fallback would not survive the loss of an executor.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that persist tables need it")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one run of ``name``."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def store_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of ``name`` for the tables of ``data_dir``: each run finds what earlier ones stored."""
    return os.path.join(shared_dir(spark), f"{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}")
