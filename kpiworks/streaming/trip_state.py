"""Taxi trips folded from the event stream, each trip's state kept in a table of changes.

Two queries read the events:

* ``fold`` joins a batch with the state of its trips and writes their new state (``changes``). The
  current table is the latest change per trip, over the newest compacted base. It also refreshes the
  daily fare report: every date that a touched trip had or has is computed again, and
  ``fare_changes`` logs those whose figures differ, a date that lost its last trip included.
* ``events`` writes which valid events arrived (``events``) and the payloads of invalid ones
  (``quarantined_trip_events``). Whether an end was applied can change with a later start, so the
  unapplied ends and the outcome counts are read from these tables and the current state.

All outputs of a batch lie in folders named by its id, which a retried batch replaces; it starts from the
state that the batches before it left. Reading the state costs less once ``compact_trip_changes`` has run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpiworks.plans import trips
from kpiworks.sources.lake import path_exists
from kpiworks.sources.versions import current_version, publish
from kpiworks.streaming.jobs import read_records, triggered

FIELDS = trips.STATE_FIELDS
COUNTS = ("applied_ends", "unapplied_ends")
STATE = ["start_seq", *FIELDS, "is_completed", *COUNTS]
STATE_SCHEMA = ", ".join(["start_seq bigint", *[f"{f} string" for f in FIELDS], "is_completed boolean",
                          *[f"{c} bigint" for c in COUNTS]])
CHANGE_SCHEMA = f"trip_id string, {STATE_SCHEMA}, earlier_pickup string"
FARE_SCHEMA = ("pickup_date string, total_fare decimal(28,2), count_trips bigint, max_fare decimal(18,2), "
               "min_fare decimal(18,2), average_fare double, batch_id int")


def trip_changes(events: DataFrame, earlier: DataFrame) -> DataFrame:
    """The state of every trip that a batch of events touches, after them. ``earlier`` is the state of all trips
    before. A trip without a start only counts its ends."""
    decoded = trips.decode_trip_events(trips.trip_events(events)).where(F.col("reason").isNull())
    is_start, is_end = F.col("stream") == trips.START, F.col("stream") == trips.END
    last_start = F.max(F.when(is_start, F.col("seq"))).over(Window.partitionBy("trip_id"))
    valid = (decoded.join(earlier.select("trip_id", F.struct(*STATE).alias("was")), "trip_id", "left")
             .withColumn("since", F.coalesce(last_start, "was.start_seq")))
    applied = is_end & F.coalesce(F.col("seq") >= F.col("since"), F.lit(False))
    supplied = [F.max(F.when(applied & F.col(f"{f}__has"), F.struct("seq", F.col(f).alias("v")))).alias(f) for f in FIELDS]
    found = valid.groupBy("trip_id").agg(
        F.first("was").alias("was"), F.max(F.when(is_start, F.struct("seq", *FIELDS))).alias("start"), *supplied,
        F.count_if(applied).alias("applied"), F.count_if(is_end & ~applied).alias("unapplied"))
    started, start_seq = F.col("start").isNotNull(), F.coalesce("start.seq", "was.start_seq")
    before = {c: F.coalesce(f"was.{c}", F.lit(0)) for c in COUNTS}
    return found.select(
        "trip_id", start_seq.alias("start_seq"),
        *[F.when(F.col(f).isNotNull(), F.col(f"{f}.v")).when(started, F.col(f"start.{f}")).otherwise(F.col(f"was.{f}"))
          .alias(f) for f in FIELDS],
        F.when(start_seq.isNotNull(), (F.col("applied") > 0) | (~started & F.col("was.is_completed"))).alias("is_completed"),
        (F.col("applied") + F.when(started, 0).otherwise(before["applied_ends"])).alias("applied_ends"),
        (F.col("unapplied") + before["unapplied_ends"] + F.when(started, before["applied_ends"]).otherwise(0))
        .alias("unapplied_ends"),
        F.col("was.pickup_datetime").alias("earlier_pickup"))


def _folder(root: str, output: str, batch_id: int) -> str:
    return os.path.join(root, output, f"batch_id={batch_id}")


def write_trip_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the trips a batch touched, then refresh the fares of their dates. The changes of the batch before
    must exist: without them the tables would silently lack trips."""
    spark = batch.sparkSession
    if batch_id > 0 and not path_exists(spark, _folder(root, "changes", batch_id - 1)):
        raise RuntimeError(f"the trips of batch {batch_id - 1} are missing below {root}")
    earlier = (_latest(_changes_after_base(spark, root, batch_id)) if batch_id > 0
               else spark.createDataFrame([], f"trip_id string, {STATE_SCHEMA}"))
    trip_changes(batch, earlier).write.mode("overwrite").parquet(_folder(root, "changes", batch_id))
    changed = spark.read.schema(CHANGE_SCHEMA).parquet(_folder(root, "changes", batch_id))
    day = lambda c: F.substring(c, 1, 10)
    dates = (changed.select(F.explode(F.array(day("pickup_datetime"), day("earlier_pickup"))).alias("pickup_date"))
             .where("pickup_date is not null").distinct())
    touched = current_trips(spark, root).withColumn("pickup_date", day("pickup_datetime")).join(dates, "pickup_date", "left_semi")
    report = trips.with_lost_dates(dates, ["pickup_date"], trips.daily_trip_fares(touched))
    before = _latest_fares(spark, root, batch_id).select("pickup_date", F.struct(*trips.FARE_FIGURES).alias("_before"))
    (report.join(before, "pickup_date", "left").where(~F.struct(*trips.FARE_FIGURES).eqNullSafe(F.col("_before")))
     .drop("_before").write.mode("overwrite").parquet(_folder(root, "fare_changes", batch_id)))


def write_event_log(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store which valid events a batch brought, and the payloads of invalid ones."""
    decoded = trips.decode_trip_events(trips.trip_events(batch))
    (decoded.where(F.col("reason").isNull()).select("seq", "stream", "trip_id")
     .write.mode("overwrite").parquet(_folder(root, "events", batch_id)))
    (decoded.where(F.col("reason").isNotNull()).select("seq", "stream", "data", "reason")
     .write.mode("overwrite").parquet(_folder(root, "quarantined_trip_events", batch_id)))


def start_trip_state(spark: SparkSession, source_path: str, root: str, checkpoint_root: str,
                     trigger: str = "20 seconds", available_now: bool = False,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two queries, each with its own checkpoint."""
    records = lambda: read_records(spark, source_path, max_files_per_trigger)
    fold = (records().writeStream.option("checkpointLocation", os.path.join(checkpoint_root, "fold"))
            .foreachBatch(lambda df, i: write_trip_changes(df, i, root)))
    events = (records().writeStream.option("checkpointLocation", os.path.join(checkpoint_root, "events"))
              .foreachBatch(lambda df, i: write_event_log(df, i, root)))
    return [triggered(q, trigger, available_now).start() for q in (fold, events)]


def _latest(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("trip_id").agg(F.max_by(F.struct(*STATE, "batch_id"), "batch_id").alias("s"))
            .select("trip_id", "s.*"))


def _changes_after_base(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The compacted base (if any) plus the changes of later batches; the batch filter prunes
    the older change partitions from the scan. ``before`` leaves out that batch and later ones."""
    changes = (spark.read.schema(f"{CHANGE_SCHEMA}, batch_id int").parquet(os.path.join(root, "changes"))
               .drop("earlier_pickup"))
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    base_path = current_version(spark, root, "base", before)
    if base_path is None:
        return changes
    base = spark.read.parquet(base_path)
    # The base's last batch, read as one small value, makes the filter a literal that prunes
    # the change partitions before the scan.
    upto = base.agg(F.max("batch_id")).first()[0]
    return base.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))


def compact_trip_changes(spark: SparkSession, root: str) -> str:
    """Write the latest change per trip as a new base version, so reads of the current table
    skip the change partitions it covers."""
    latest = _latest(_changes_after_base(spark, root))
    upto = latest.agg(F.max("batch_id")).first()[0]
    return publish(latest, root, "base", int(upto))


def current_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip table: each started trip's latest change, with the numbers of its applied and unapplied ends."""
    return trips.typed_trips(_latest(_changes_after_base(spark, root)).where("start_seq is not null"), COUNTS)


def unapplied_trip_ends(spark: SparkSession, root: str) -> DataFrame:
    """Valid ends that no trip contains, as the current state has it."""
    starts = _latest(_changes_after_base(spark, root)).select("trip_id", "start_seq")
    ends = spark.read.parquet(os.path.join(root, "events")).where(F.col("stream") == trips.END)
    reason = (F.when(F.col("start_seq").isNull(), F.lit("no_start"))
              .when(F.col("seq") < F.col("start_seq"), F.lit("before_last_start")))
    return ends.join(starts, "trip_id", "left").select("seq", "trip_id", reason.alias("reason")).where("reason is not null")


def trip_event_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Processed, invalid and skipped events of each stream so far."""
    read = lambda name: spark.read.parquet(os.path.join(root, name))
    counts = (read("events").select("stream", F.lit("valid").alias("kind"))
              .unionAll(read("quarantined_trip_events").select("stream", F.lit("errors")))
              .unionAll(unapplied_trip_ends(spark, root).select(F.lit(trips.END), F.lit("skipped")))
              .groupBy("stream").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("valid", "errors", "skipped")]))
    streams = spark.createDataFrame([(trips.START,), (trips.END,)], "stream string")
    return streams.join(counts, "stream", "left").na.fill(0).select(
        "stream", (F.col("valid") - F.col("skipped")).alias("processed"), "errors", "skipped")


def _latest_fares(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    path = os.path.join(root, "fare_changes")
    if not path_exists(spark, path):
        return spark.createDataFrame([], FARE_SCHEMA)
    changes = spark.read.schema(FARE_SCHEMA).parquet(path)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    return (changes.groupBy("pickup_date").agg(F.max_by(F.struct(*trips.FARE_FIGURES), "batch_id").alias("s"))
            .select("pickup_date", "s.*"))


def current_fares(spark: SparkSession, root: str) -> DataFrame:
    """The daily fare report as the last batch left it."""
    return _latest_fares(spark, root).where("count_trips > 0")
