"""Reading the named Parquet tables a job works on.

A data folder holds one ``<name>.parquet`` dataset per table. Only the columns a plan uses
are read: Catalyst prunes the scan to them and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kpiworks.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``data_dir``; pins the session to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
