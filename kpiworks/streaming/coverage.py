"""The three phone-coverage window tables as streams over arriving records.

Whether a record is late depends on the records before it in ``seq`` order, not on how they are cut
into micro-batches, so a stream emits the windows that the batch tables have. Each micro-batch
keeps what the next one needs: the greatest event time so far, and sums of the windows that its
watermark has not reached. A record that is not late always falls into a window still open, so
emitted windows are final. All outputs of a batch lie in a folder of its own, which a retried batch
replaces:

* ``windows``: final windows, partitioned by hour and key;
* ``late``: the records that came too late;
* ``open`` and ``progress``: sums of open windows, and the greatest event time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiworks.functions.time import two_digit_hour
from kpiworks.plans import telemetry
from kpiworks.sources.lake import path_exists, stage, unstage
from kpiworks.streaming.jobs import read_records, triggered

# Per window table: grouping keys, mean columns with their source, the column that counts rows, and the
# key the files are partitioned by beside the hour.
COVERAGE_TABLES = {
    "signal_strength_by_operator": (["postal_code", "operator"], {"average_signal": "signal"}, None, "postal_code"),
    "gps_precision_by_provider": (["provider"], {"average_precision": "precission", "average_satellites": "satellites"},
                                  None, "provider"),
    "status_count": (["postal_code", "status"], {}, "status_count", "postal_code"),
}


def _folder(root: str, output: str, batch_id: int) -> str:
    return os.path.join(root, output, f"batch_id={batch_id}")


def fold_coverage_batch(batch: DataFrame, batch_id: int, name: str, root: str) -> None:
    """Add one micro-batch to the open windows of a table and write those that are final now.

    Stored windows of the batch before must exist: without them the job fails instead of starting
    anew with windows that lack their first records."""
    spark = batch.sparkSession
    keys, means, count, partition = COVERAGE_TABLES[name]
    earlier, sums = None, None
    if batch_id > 0:
        if not path_exists(spark, os.path.join(_folder(root, "progress", batch_id - 1), "_SUCCESS")):
            raise RuntimeError(f"the state after batch {batch_id - 1} is missing below {root}")
        earlier = spark.read.parquet(_folder(root, "progress", batch_id - 1)).first()[0]
        sums = spark.read.parquet(_folder(root, "open", batch_id - 1))
    typed, path = stage(spark, telemetry.coverage_typed_records(batch, earlier), "coverage")
    telemetry.late_coverage_records(typed).write.mode("overwrite").parquet(_folder(root, "late", batch_id))

    greatest = F.greatest(F.max("event_time"), F.lit(earlier).cast("timestamp"))
    progress = typed.agg(greatest.alias("greatest"))
    progress.write.mode("overwrite").parquet(_folder(root, "progress", batch_id))
    watermark = F.lit(spark.read.parquet(_folder(root, "progress", batch_id)).first()[0]).cast("timestamp") - F.expr(
        f"INTERVAL {telemetry.DELAY}")

    parts = {"rows": F.count(F.lit(1))}
    for mean, source in means.items():
        parts |= {f"{mean}_sum": F.sum(source), f"{mean}_n": F.count(source)}
    new = (telemetry.accepted_records(typed).groupBy(F.window("event_time", telemetry.WINDOW).alias("w"), *keys)
           .agg(*[p.alias(c) for c, p in parts.items()])
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, *parts))
    if sums is not None:
        new = new.unionByName(sums).groupBy("window_start", "window_end", *keys).agg(*[F.sum(c).alias(c) for c in parts])
    windows, windows_path = stage(spark, new, "windows")
    final = F.coalesce(F.col("window_end") <= watermark, F.lit(False))
    windows.where(~final).write.mode("overwrite").parquet(_folder(root, "open", batch_id))
    # A folder name cannot tell blank text from NULL, so the partition's key is also kept in the files.
    (windows.where(final).select(
        "window_start", "window_end", *keys, two_digit_hour(F.col("window_start")).alias("partition_hour"),
        *[(F.col(f"{m}_sum") / F.col(f"{m}_n")).alias(m) for m in means], *([F.col("rows").alias(count)] if count else []),
        F.col(partition).alias(f"{partition}_text"))
     .write.mode("overwrite").partitionBy("partition_hour", partition).parquet(_folder(root, "windows", batch_id)))
    unstage(spark, path)
    unstage(spark, windows_path)


def start_coverage_windows(spark: SparkSession, source_path: str, output_root: str, checkpoint_root: str,
                           trigger: str = "20 seconds", available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> dict[str, StreamingQuery]:
    """Start the three window queries, each with its own reading of the source and its own checkpoint,
    so one that stops holds up none of the others."""
    queries = {}
    for name in COVERAGE_TABLES:
        fold = lambda batch, i, name=name: fold_coverage_batch(batch, i, name, os.path.join(output_root, name))
        writer = (read_records(spark, source_path, max_files_per_trigger).writeStream.queryName(name)
                  .option("checkpointLocation", os.path.join(checkpoint_root, name)).foreachBatch(fold))
        queries[name] = triggered(writer, trigger, available_now).start()
    return queries


def read_coverage_table(spark: SparkSession, output_root: str, name: str) -> DataFrame:
    """All windows a query has emitted, with declared types, so that text in folder names stays text
    (``'00'`` stays ``'00'``, a postal code like ``'250236.0'`` is not turned into a number)."""
    keys, means, count, partition = COVERAGE_TABLES[name]
    values = [*[f"{m} double" for m in means], *([f"{count} bigint"] if count else [])]
    schema = ", ".join(["window_start timestamp", "window_end timestamp", *[f"{k} string" for k in keys],
                        "partition_hour string", *values, f"{partition}_text string"])
    rows = spark.read.schema(schema).parquet(os.path.join(output_root, name, "windows"))
    return rows.withColumn(partition, F.col(f"{partition}_text")).drop(f"{partition}_text", "batch_id")


def register_coverage_tables(spark: SparkSession, output_root: str) -> None:
    """Make the three tables readable by name in this session."""
    for name in COVERAGE_TABLES:
        read_coverage_table(spark, output_root, name).createOrReplaceTempView(name)
