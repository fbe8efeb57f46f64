"""Session settings and shared storage locations.

The library standardises on UTC: every landed time is UTC and the marts
compare against a UTC ``as_of``.  Jobs call :func:`use_utc` so results do
not depend on the JVM's default zone.

Jobs that persist state (stored silver tables, incremental cursors,
reports) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "silverline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume.

    Adaptive execution re-plans joins from measured sizes (broadcasting a
    side only when its shuffled size is under the threshold) and splits
    skewed partitions, which matters for hot requesters and NULL keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all landed times are UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: persisted tables must live on storage that
    every executor (and a restarted driver) can reach.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/silverline/{name}/run-{uuid.uuid4().hex}"
