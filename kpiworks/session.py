"""Session settings the jobs rely on.

All event times are instants; dates and hours are reported in UTC, so every job pins the
session time zone before it builds a plan (Spark resolves the zone when a plan is analysed).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that make the plans scale: adaptive execution re-plans joins from runtime sizes
# (turning a sort-merge join into a broadcast only when the measured side is small), splits
# skewed join partitions and coalesces small shuffle partitions.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Arriving files are read however old they are; Spark would skip those older than a week.
ANY_AGE = "36500d"

# Suggested settings for large clusters (not applied by the jobs; a deployment sets them):
# many shuffle partitions that adaptive execution coalesces to about 256 MB each, larger scan
# splits, skewed partitions split when five times the median, and the RocksDB state store for
# the state-store trip fold, whose state grows with the number of trips.
SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_utc(spark: SparkSession) -> None:
    """Report dates and hours in UTC, and read JSON objects that repeat a key."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "kpiworks", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session for command-line runs, with the UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs cut long lineages by writing there. The folder must be set on a cluster; it is
    read from ``spark.checkpoint.dir`` and never invented by library code.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's intermediate output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
