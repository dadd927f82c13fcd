"""Visits of the site's users, from the click records as they arrive.

Time is cut into slots as long as the longest pause within a visit. Two records of a user in one slot are closer than
that, so they belong to one visit, and only the first and last moment of each slot decide where visits begin: a user
with very many records has no more slots than any other active user. Each micro-batch adds what it saw to the
stored records of its slots; visits are read from all of them, so records may arrive in any order and in any
batches, and a visit that was open when the job stopped goes on with the next batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiworks.plans.clickstream import CSV_ORDER, typed_click_records
from kpiworks.streaming.jobs import read_records, triggered

PAUSE_SECONDS = 30 * 60


def slot_records(records: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """The different click events of each user and slot, with the ``(arrived_at, seq)`` of their first and last
    delivery. Records that cannot be decoded or have no user are left out."""
    at = F.struct("arrived_at", "seq")
    slot = F.floor(F.unix_micros("arrived_at") / F.lit(pause_seconds * 1_000_000))
    return (typed_click_records(records, "arrived_at", "seq").where(F.col("user_id").isNotNull())
            .groupBy(slot.alias("slot"), *CSV_ORDER).agg(F.min(at).alias("first"), F.max(at).alias("last")))


def visits(slots: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: when it began and ended, its first and last page, the traffic source that led to it,
    its events and purchases. Events equal in all columns count once in a visit.

    A record later than the user's previous one by more than ``pause_seconds`` starts a visit. ``slots`` are any
    number of ``slot_records`` results with the same pause, one below the other.
    """
    in_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(in_time))
    starts = F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True)).cast("bigint")
    numbered = (slots.groupBy("user_id", "slot")
                .agg(F.min("first.arrived_at").alias("begin"), F.max("last.arrived_at").alias("end"))
                .withColumn("starts", starts)
                .select("user_id", "slot", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("visit")))
    events = (slots.join(numbered, ["user_id", "slot"]).groupBy("visit", *CSV_ORDER)
              .agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return (events.groupBy("user_id", "visit")
            .agg(F.min("first.arrived_at").alias("visit_start"), F.max("last.arrived_at").alias("visit_end"),
                 F.min_by("uri", "first").alias("landing_uri"), F.max_by("uri", "last").alias("exit_uri"),
                 F.min_by("traffic_source_category", "first").alias("traffic_source_category"),
                 F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
            .drop("visit"))


def start_visits(spark: SparkSession, source_path: str, slots_path: str, checkpoint: str, trigger: str = "60 seconds",
                 available_now: bool = False, pause_seconds: int = PAUSE_SECONDS) -> StreamingQuery:
    """Keep the slots of arriving click records up to date. A batch writes only its own folder, so one that is
    delivered again replaces its rows. Stop and start with the same ``checkpoint`` and pause to go on."""
    def add(batch: DataFrame, batch_id: int) -> None:
        slot_records(batch, pause_seconds).write.mode("overwrite").parquet(os.path.join(slots_path, f"batch_id={batch_id}"))

    writer = read_records(spark, source_path).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return triggered(writer, trigger, available_now).start()


def current_visits(spark: SparkSession, slots_path: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """All visits so far, those still open included."""
    return visits(spark.read.parquet(slots_path).drop("batch_id"), pause_seconds)
