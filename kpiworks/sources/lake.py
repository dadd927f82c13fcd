"""Lake outputs: Parquet, header CSV and run-stamped JSON datasets, and named tables over them."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kpiworks.session import scratch_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet dataset (optionally Hive-partitioned)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a header CSV dataset; quotes are escaped by doubling, so text round-trips."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quoteAll", False).option("emptyValue", '""').csv(path))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly remote) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stage(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder under the cluster's checkpoint folder and read it
    back, so several outputs built from it do not recompute it (and its lineage is cut).
    Returns the staged frame and its folder, which the caller removes with ``unstage``."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def unstage(spark: SparkSession, path: str) -> None:
    """Remove a folder written by ``stage`` in this run."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def write_json_snapshot(df: DataFrame, root: str, run_ts: str) -> str:
    """Write a result as a new JSON snapshot named by its run time (one line per row)."""
    path = os.path.join(root, f"run_ts={run_ts}")
    df.write.mode("overwrite").json(path)
    return path
