"""Spark session settings and the shared storage folder of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for every date derived from a timestamp,
# adaptive execution to size shuffles and split skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Case-insensitive name matching upper-cases every delivered name; the JDK
    # case mapping gives the same result for these names at a sixth of the cost.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "panelkit", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and stream checkpoints the jobs write.

    It is the cluster's ``spark.checkpoint.dir`` when set, else the SQL
    warehouse folder; both name storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared storage folder.

    Uses the session's ``spark.checkpoint.dir`` when present and otherwise a
    folder under the warehouse; returns the folder in use.
    """
    folder = f"{storage_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared storage folder."""
    return f"{storage_root(spark)}/panelkit/{job}/run-{uuid.uuid4().hex}"
