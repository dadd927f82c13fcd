"""Structured Streaming jobs over the raw record stream.

The source is any stream of ``(seq, stream, partition_key, arrived_at, data)`` records; here a
Parquet file stream (``read_records``), in production a message-bus source with the same
columns. Each job reuses the batch transform of its domain plan, so batch and stream give the
same rows; only source and sink differ.

* ``start_click_delivery`` – enriches click records per micro-batch and writes good rows and
  dead letters into that batch's own folder, overwriting it, so a retried batch replaces its
  rows instead of duplicating them.

The phone-coverage windows are in ``kpiworks.streaming.coverage``, the taxi trips in
``kpiworks.streaming.trip_state``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiworks.plans import clickstream
from kpiworks.session import ANY_AGE, use_utc

RECORD_SCHEMA = ("seq bigint, stream string, partition_key string, arrived_at timestamp, "
                 "data binary")


def read_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """The record stream from Parquet files arriving under ``path`` (earliest first)."""
    use_utc(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def triggered(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or "20 seconds")


# ----------------------------------------------------------------------- clickstream

def deliver_click_batch(batch: DataFrame, batch_id: int, table_path: str,
                        dead_letter_path: str) -> None:
    """Write one micro-batch: good rows to the typed table, failed records as received.

    Each batch overwrites only its own ``batch_id`` folder, so a retried batch is idempotent.
    """
    enriched = clickstream.enrich_clickstream(batch)
    failed = clickstream.failed_click_records(batch)
    enriched.write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}"))
    failed.write.mode("overwrite").parquet(os.path.join(dead_letter_path, f"batch_id={batch_id}"))


def start_click_delivery(spark: SparkSession, source_path: str, table_path: str,
                         dead_letter_path: str, checkpoint: str, trigger: str = "60 seconds",
                         available_now: bool = False) -> StreamingQuery:
    records = read_records(spark, source_path).where(F.col("stream") == "clicks")
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, i: deliver_click_batch(df, i, table_path,
                                                              dead_letter_path)))
    return triggered(writer, trigger, available_now).start()
