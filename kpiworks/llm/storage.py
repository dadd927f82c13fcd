"""Where operators keep intermediate tables: the shared folder a cluster names."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, below ``spark.checkpoint.dir``. A session without that
    setting (a single machine) gets a temporary folder for it first."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all machines share")
    if not root:
        root = tempfile.mkdtemp(prefix="kpiworks-")
        spark.conf.set("spark.checkpoint.dir", root)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet and read back: later readers do not compute them again,
    and lost executors cost no more than their own tasks."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
