"""Taxi trips: fold start and end events into one state row per trip, and the fare reports.

Start and end events arrive as two streams merged in arrival order (``seq``). Per trip:

* the valid start with the greatest ``seq`` replaces the trip's row (a restarted trip sends
  its start again, which resets it);
* each valid end with a greater ``seq`` than that start then overlays, in ``seq`` order, every
  field it supplies; ends before that start, or of trips without one, are not applied and are
  returned as a side output with a reason;
* an event is invalid (dead-lettered with its original payload) when the payload is not a
  UTF-8 JSON object, the trip id is missing or blank, or a money field is present but not a
  decimal number.

The fold is two keyed aggregations, the last start per trip and per field the latest supplying
end, joined once on ``trip_id`` (both sides already hash-partitioned by it). The same fold,
seeded with the stored state, serves the streaming job's micro-batches
(``kpiworks.streaming.jobs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiworks.functions.records import (field, is_decimal_text, named, to_decimal, to_double,
                                        to_int, with_payload)
from kpiworks.operators.relational import lookup_keyed
from kpiworks.sources.lake import write_json_snapshot
from kpiworks.sources.tables import read_table

START, END = "trip_start", "trip_end"

START_FIELDS = ["pickup_location_id", "dropoff_location_id", "vendor_id", "pickup_datetime",
                "estimated_dropoff_datetime", "estimated_fare_amount"]
END_FIELDS = ["dropoff_datetime", "rate_code", "passenger_count", "trip_distance",
              "fare_amount", "tip_amount", "payment_type", "trip_type"]
STATE_FIELDS = START_FIELDS + END_FIELDS
# Money fields that must be decimal numbers when present, per stream.
MONEY_FIELDS = {START: ["estimated_fare_amount"],
                END: ["fare_amount", "tip_amount", "total_amount"]}
PAYLOAD_FIELDS = ["trip_id", *STATE_FIELDS, "total_amount"]

INT_FIELDS = ["pickup_location_id", "dropoff_location_id", "vendor_id"]
DOUBLE_FIELDS = ["passenger_count", "trip_distance"]
MONEY_OUT = ["estimated_fare_amount", "fare_amount", "tip_amount"]

TRIP_COLUMNS = ["trip_id", *STATE_FIELDS, "is_completed"]


def trip_events(records: DataFrame) -> DataFrame:
    return records.where(F.col("stream").isin(START, END))


def decode_trip_events(events: DataFrame) -> DataFrame:
    """Per event: ``seq, stream, data, trip_id, reason`` (NULL when valid) and, for every state
    field, its text and whether the payload supplies it (``<field>__has``)."""
    decoded = with_payload(events, PAYLOAD_FIELDS)
    obj, keys = F.col("_obj"), F.col("_keys")
    trip_id = field(obj, "trip_id")

    def bad_money(stream: str) -> Column:
        bad = F.lit(False)
        for f in MONEY_FIELDS[stream]:
            good = F.coalesce(is_decimal_text(field(obj, f)), F.lit(False))
            bad = bad | (named(keys, f) & ~good)
        return bad

    reason = (F.when(obj.isNull(), F.lit("not_json"))
              .when(trip_id.isNull() | (F.trim(trip_id) == ""), F.lit("no_trip_id"))
              .when(F.when(F.col("stream") == START, bad_money(START))
                    .otherwise(bad_money(END)), F.lit("bad_number")))
    cols = [F.col("seq"), F.col("stream"), F.col("data"), trip_id.alias("trip_id"),
            reason.alias("reason")]
    for f in STATE_FIELDS:
        cols.append(field(obj, f).alias(f))
        cols.append(F.coalesce(named(keys, f), F.lit(False)).alias(f"{f}__has"))
    return decoded.select(*cols)


def _state_as_starts(state: DataFrame) -> DataFrame:
    """Stored trip state seen as start events (at the stored start's seq) that supply every
    field, so a later batch folds on top of it exactly as on the original events."""
    cols = [F.col("start_seq").alias("seq"), "trip_id"]
    for f in STATE_FIELDS:
        cols += [F.col(f), F.lit(True).alias(f"{f}__has")]
    return state.select(*cols, F.col("is_completed").alias("_completed"))


def fold_trips(decoded: DataFrame, state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fold valid events (on top of optional stored ``state``) into trip state rows.

    Returns ``(trips, ends)``: trips hold ``trip_id, start_seq``, the state fields as text and
    ``is_completed``; ends are the valid end events with ``applied`` and ``unapplied_reason``.

    Starts and ends are aggregated per trip separately (both combine map-side, so a hot trip
    costs one row per task) and then joined once. For every field the ends side keeps the
    latest supplying end; it applies exactly when that end came after the trip's last start,
    because every later-supplying end is then after it too, so no end needs the start's
    ``seq`` before aggregating.
    """
    valid = decoded.where(F.col("reason").isNull())
    starts = (valid.where(F.col("stream") == START)
              .select("seq", "trip_id", *STATE_FIELDS, *[f"{f}__has" for f in STATE_FIELDS],
                      F.lit(False).alias("_completed")))
    if state is not None:
        starts = starts.unionByName(_state_as_starts(state))
    last_start = (starts.groupBy("trip_id")
                  .agg(F.max("seq").alias("start_seq"),
                       F.max_by(F.struct(*STATE_FIELDS, "_completed"), "seq").alias("s")))

    valid_ends = valid.where(F.col("stream") == END)
    end_aggs = [F.max("seq").alias("_last_end")]
    for f in STATE_FIELDS:
        supplied_seq = F.when(F.col(f"{f}__has"), F.col("seq"))
        end_aggs += [F.max_by(F.col(f), supplied_seq).alias(f"_o_{f}"),
                     F.max(supplied_seq).alias(f"_s_{f}")]
    latest_ends = valid_ends.groupBy("trip_id").agg(*end_aggs)

    trips = last_start.join(latest_ends, "trip_id", "left").select(
        "trip_id", "start_seq",
        *[F.when(F.col(f"_s_{f}") > F.col("start_seq"), F.col(f"_o_{f}"))
          .otherwise(F.col(f"s.{f}")).alias(f) for f in STATE_FIELDS],
        (F.coalesce(F.col("_last_end") > F.col("start_seq"), F.lit(False))
         | F.col("s._completed")).alias("is_completed"))

    ends = (valid_ends.select("seq", "stream", "trip_id")
            .join(last_start.select("trip_id", "start_seq"), "trip_id", "left")
            .withColumn("applied", F.coalesce(F.col("seq") > F.col("start_seq"), F.lit(False)))
            .withColumn("unapplied_reason",
                        F.when(F.col("start_seq").isNull(), F.lit("no_start"))
                        .when(~F.col("applied"), F.lit("before_last_start"))))
    return trips, ends


def typed_trips(trips: DataFrame, counts: tuple[str, ...] = ()) -> DataFrame:
    """Trip state with typed fields: ids as int, counts and distances as double, money as
    decimal(18,2); times and codes stay text. ``counts`` are columns to keep after them."""
    cols = [F.col("trip_id")]
    for f in STATE_FIELDS:
        if f in INT_FIELDS:
            cols.append(to_int(F.col(f)).alias(f))
        elif f in DOUBLE_FIELDS:
            cols.append(to_double(F.col(f)).alias(f))
        elif f in MONEY_OUT:
            cols.append(to_decimal(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    return trips.select(*cols, "is_completed", *counts)


def trip_details(records: DataFrame) -> DataFrame:
    trips, _ = fold_trips(decode_trip_events(trip_events(records)))
    return typed_trips(trips)


def unapplied_trip_ends(records: DataFrame) -> DataFrame:
    _, ends = fold_trips(decode_trip_events(trip_events(records)))
    return ends.where(~F.col("applied")).select(
        "seq", "trip_id", F.col("unapplied_reason").alias("reason"))


def quarantined_trip_events(records: DataFrame) -> DataFrame:
    return (decode_trip_events(trip_events(records)).where(F.col("reason").isNotNull())
            .select("seq", "stream", "data", "reason"))


def trip_event_outcomes(records: DataFrame) -> DataFrame:
    """Processed, error and skipped counts per event stream.

    Valid and invalid events are counted per stream in one aggregation; skipped ends are
    counted from the fold's unapplied ends; processed is valid minus skipped. Only the
    per-stream counts (two rows each) are joined.
    """
    decoded = decode_trip_events(trip_events(records))
    _, ends = fold_trips(decoded)
    counts = decoded.groupBy("stream").agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("errors"))
    skipped = ends.where(~F.col("applied")).groupBy("stream").agg(
        F.count(F.lit(1)).alias("skipped"))
    streams = records.sparkSession.createDataFrame([(START,), (END,)], "stream string")
    joined = streams.join(counts, "stream", "left").join(skipped, "stream", "left")
    valid, errors, skip = (F.coalesce(F.col(c), F.lit(0)) for c in ("valid", "errors", "skipped"))
    return joined.select("stream", (valid - skip).cast("bigint").alias("processed"),
                         errors.cast("bigint").alias("errors"), skip.cast("bigint").alias("skipped"))


def trip_details_by_id(trips: DataFrame, ids: DataFrame) -> DataFrame:
    """Current state of the trips whose id is in ``ids`` (a frame with a ``trip_id`` column,
    any size, repeats allowed): a semi join, so each trip appears once."""
    return lookup_keyed(trips, ids, ["trip_id"])


# ---------------------------------------------------------------------------- reports

def daily_trip_fares(trips: DataFrame, completed_only: bool = False) -> DataFrame:
    """Fare statistics per pickup date (first 10 characters of pickup_datetime).

    By default every started trip counts, an unfinished one with fare 0 (the established
    report); ``completed_only`` restricts it to trips with an applied end.
    """
    t = trips.where(F.col("pickup_datetime").isNotNull())
    if completed_only:
        t = t.where("is_completed")
    fare = F.coalesce(F.col("fare_amount"), F.lit(0).cast("decimal(18,2)"))
    return (t.groupBy(F.substring("pickup_datetime", 1, 10).alias("pickup_date"))
            .agg(F.sum(fare).cast("decimal(28,2)").alias("total_fare"),
                 F.count(F.lit(1)).alias("count_trips"),
                 F.max(fare).alias("max_fare"), F.min(fare).alias("min_fare"))
            .withColumn("average_fare",
                        F.col("total_fare").cast("double") / F.col("count_trips")))


FARE_FIGURES = ["total_fare", "count_trips", "max_fare", "min_fare", "average_fare"]


def with_lost_dates(dates: DataFrame, keys: list[str], fares: DataFrame) -> DataFrame:
    """The fare figures of each of ``dates``; one that has no trips (any more) has zero trips and a zero total."""
    found = dates.join(fares, keys, "left")
    return found.select(*keys, F.coalesce("total_fare", F.lit(0)).cast("decimal(28,2)").alias("total_fare"),
                        F.coalesce("count_trips", F.lit(0)).alias("count_trips"), *FARE_FIGURES[2:])


def fare_refresh_log(records: DataFrame, batch: Column) -> DataFrame:
    """How the daily fare report changed from batch to batch: a row per ``batch_end`` and pickup date whose
    figures after that batch differ from those before it.

    ``batch`` gives the batch of each record; batches come in its order, and the report after one covers
    all records up to it. A trip counts for the date and with the fare that it has then. Trips that
    appear, move or leave together are summed first, so a date costs a few rows per batch."""
    events = trip_events(records).withColumn("batch_end", batch)
    ends = events.select(F.col("seq"), "batch_end")
    valid = decode_trip_events(events).where(F.col("reason").isNull()).join(ends, "seq")
    supplied = lambda f: F.when((F.col("stream") == END) & F.col(f"{f}__has"), F.struct("seq", F.col(f).alias("v")))
    per_batch = valid.groupBy("trip_id", "batch_end").agg(
        F.max(F.when(F.col("stream") == START, F.struct("seq", "pickup_datetime", "fare_amount"))).alias("s"),
        F.max(supplied("pickup_datetime")).alias("pickup_datetime"), F.max(supplied("fare_amount")).alias("fare_amount"))
    so_far = Window.partitionBy("trip_id").orderBy("batch_end")
    state = per_batch.select("trip_id", "batch_end", *[F.max(c).over(so_far).alias(c) for c in ("s", "pickup_datetime", "fare_amount")])
    now = lambda f: F.when(F.col(f"{f}.seq") > F.col("s.seq"), F.col(f"{f}.v")).otherwise(F.col(f"s.{f}"))
    versions = state.where(F.col("s").isNotNull()).select(
        F.substring(now("pickup_datetime"), 1, 10).alias("pickup_date"), F.col("batch_end").alias("since"),
        F.lead("batch_end").over(so_far).alias("until"),
        F.coalesce(to_decimal(now("fare_amount")), F.lit(0).cast("decimal(18,2)")).alias("fare")).where("pickup_date is not null")
    spans = versions.groupBy("pickup_date", "since", "until").agg(
        F.sum("fare").alias("total"), F.count(F.lit(1)).alias("n"), F.max("fare").alias("high"), F.min("fare").alias("low"))
    touched = (spans.select("pickup_date", F.explode(F.array("since", "until")).alias("batch_end"))
               .where("batch_end is not null").distinct())
    fares = (touched.join(spans, "pickup_date").where("since <= batch_end and (until is null or batch_end < until)")
             .groupBy("batch_end", "pickup_date")
             .agg(F.sum("total").cast("decimal(28,2)").alias("total_fare"), F.sum("n").alias("count_trips"),
                  F.max("high").alias("max_fare"), F.min("low").alias("min_fare"))
             .withColumn("average_fare", F.col("total_fare").cast("double") / F.col("count_trips")))
    report = with_lost_dates(touched, ["batch_end", "pickup_date"], fares)
    figures = F.struct(*FARE_FIGURES)
    before = F.lag(figures).over(Window.partitionBy("pickup_date").orderBy("batch_end"))
    return report.withColumn("_before", before).where(~figures.eqNullSafe(F.col("_before"))).drop("_before")


def daily_fare_refresh_log_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of a report that is refreshed every day at noon, UTC."""
    half_day = F.expr("INTERVAL 12 HOURS")
    noon = F.date_trunc("day", F.col("arrived_at") + half_day) + half_day
    return fare_refresh_log(read_table(spark, data_dir, "stream_records"), noon)


def run_daily_trip_fares(trips: DataFrame, output_root: str, run_ts: str,
                         completed_only: bool = False) -> str:
    """Write the fare report of the current trip state as a new JSON snapshot stamped with
    the run time (one line per date); returns its folder."""
    return write_json_snapshot(daily_trip_fares(trips, completed_only), output_root, run_ts)


def completed_trip_summary(trips: DataFrame) -> DataFrame:
    t = trips.where(F.col("is_completed") & F.col("pickup_datetime").isNotNull())
    return (t.groupBy(F.substring("pickup_datetime", 1, 10).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("total_completed_trips"),
                 F.sum("fare_amount").cast("decimal(28,2)").alias("total_revenue"),
                 F.sum("tip_amount").cast("decimal(28,2)").alias("total_tips"),
                 F.avg(F.col("fare_amount").cast("double")).alias("average_fare"),
                 F.avg("trip_distance").alias("average_distance"),
                 F.sum("trip_distance").alias("total_distance"),
                 F.sum("passenger_count").alias("total_passengers")))


def _event_time(name: str) -> Column:
    """A text time of an event in whole seconds; NULL unless it reads ``yyyy-MM-dd HH:mm:ss``."""
    return F.when(F.col(name).rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
                  F.unix_timestamp(F.try_to_timestamp(F.col(name), F.lit("yyyy-MM-dd HH:mm:ss"))))


def trip_peak_hours(trips: DataFrame) -> DataFrame:
    """Per pickup location and hour of day: trips, mean fare, how far fares and arrivals miss their
    estimates, and whether it is the location's busiest hour (the earliest one on a tie).

    Means take only the trips that have every value they need."""
    picked, left, expected = map(_event_time, ("pickup_datetime", "dropoff_datetime",
                                               "estimated_dropoff_datetime"))
    fare = F.col("fare_amount").cast("double")
    per_hour = (trips.where(F.col("pickup_location_id").isNotNull() & picked.isNotNull())
                .groupBy("pickup_location_id",
                         F.floor(F.pmod(picked, F.lit(86400)) / 3600).cast("int").alias("pickup_hour"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.count_if("is_completed").alias("completed_trips"),
                     F.avg(fare).alias("average_fare"),
                     F.avg((F.col("fare_amount") - F.col("estimated_fare_amount")).cast("double"))
                     .alias("fare_error"),
                     F.avg((left - expected) / 60).alias("delay_minutes")))
    busiest = Window.partitionBy("pickup_location_id").orderBy(F.col("trips").desc(), "pickup_hour")
    return per_hour.withColumn("is_peak", F.row_number().over(busiest) == 1)


# ------------------------------------------------------------------------ table access

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def trip_details_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_details(_records(spark, data_dir))


def trip_peak_hours_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_peak_hours(trip_details(_records(spark, data_dir)))


def unapplied_trip_ends_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return unapplied_trip_ends(_records(spark, data_dir))


def quarantined_trip_events_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_trip_events(_records(spark, data_dir))


def trip_event_outcomes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_event_outcomes(_records(spark, data_dir))


def daily_trip_fares_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_fares(trip_details(_records(spark, data_dir)))


def daily_trip_fares_completed_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_fares(trip_details(_records(spark, data_dir)), completed_only=True)


def completed_trip_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_trip_summary(trip_details(_records(spark, data_dir)))


def trip_details_by_id_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Looks up every trip id named by any trip event (repeats included, orphans unmatched)."""
    records = _records(spark, data_dir)
    ids = decode_trip_events(trip_events(records)).where(F.col("trip_id").isNotNull())
    return trip_details_by_id(trip_details(records), ids)


# ------------------------------------------------------------------------- DuckDB SQL

_DEC = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_BAD = ("(list_contains(keys, '{f}') AND NOT coalesce(regexp_matches("
        "json_extract_string(t, '$.{f}'), " + _DEC + "), false))")


def _typed_sql(f: str) -> str:
    v = f"v_{f}"
    if f in INT_FIELDS:
        return (f"CASE WHEN regexp_matches(trim({v}), '^[+-]?[0-9]+$') "
                f"THEN TRY_CAST(trim({v}) AS INTEGER) END AS {f}")
    if f in DOUBLE_FIELDS:
        return (f"CASE WHEN regexp_matches(trim({v}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
                f"THEN TRY_CAST(trim({v}) AS DOUBLE) END AS {f}")
    if f in MONEY_OUT:
        return (f"CASE WHEN regexp_matches({v}, {_DEC}) "
                f"THEN TRY_CAST(trim({v}) AS DECIMAL(18,2)) END AS {f}")
    return f"{v} AS {f}"


_TRIP_EVENTS_SQL = """
WITH r AS (
  SELECT seq, stream, data, try(decode(data)) AS t0 FROM stream_records
  WHERE stream IN ('trip_start', 'trip_end')
), o AS (
  SELECT seq, stream, data,
         CASE WHEN t0 IS NOT NULL AND json_valid(t0) AND json_type(t0::JSON) = 'OBJECT'
              THEN t0 END AS t
  FROM r
), e AS (
  SELECT seq, stream, data, t, json_extract_string(t, '$.trip_id') AS trip_id,
         json_keys(t) AS keys
  FROM o
), v AS (
  SELECT *, CASE WHEN t IS NULL THEN 'not_json'
                 WHEN trip_id IS NULL OR trim(trip_id) = '' THEN 'no_trip_id'
                 WHEN stream = 'trip_start' AND """ + _BAD.format(f="estimated_fare_amount") + """
                   THEN 'bad_number'
                 WHEN stream = 'trip_end' AND (""" + " OR ".join(
    _BAD.format(f=f) for f in MONEY_FIELDS[END]) + """) THEN 'bad_number' END AS reason
  FROM e
), ls AS (
  SELECT trip_id, MAX(seq) AS start_seq FROM v
  WHERE reason IS NULL AND stream = 'trip_start' GROUP BY trip_id
), st AS (
  SELECT v.* FROM v JOIN ls ON v.trip_id = ls.trip_id AND v.seq = ls.start_seq
), en AS (
  SELECT v.* FROM v JOIN ls USING (trip_id)
  WHERE v.reason IS NULL AND v.stream = 'trip_end' AND v.seq > ls.start_seq
), ov AS (
  SELECT trip_id, COUNT(*) AS applied, """ + ",\n         ".join(
    f"arg_max_null(json_extract_string(t, '$.{f}'), seq) FILTER (WHERE list_contains(keys, '{f}')) AS o_{f}, "
    f"COUNT(*) FILTER (WHERE list_contains(keys, '{f}')) AS n_{f}" for f in STATE_FIELDS) + """
  FROM en GROUP BY trip_id
), td_text AS (
  SELECT st.trip_id, """ + ",\n         ".join(
    f"CASE WHEN ov.n_{f} > 0 THEN ov.o_{f} ELSE json_extract_string(st.t, '$.{f}') END AS v_{f}"
    for f in STATE_FIELDS) + """,
         COALESCE(ov.applied, 0) > 0 AS is_completed
  FROM st LEFT JOIN ov USING (trip_id)
), td AS (
  SELECT trip_id, """ + ",\n         ".join(_typed_sql(f) for f in STATE_FIELDS) + """,
         is_completed
  FROM td_text
)"""

TRIP_DETAILS_SQL = _TRIP_EVENTS_SQL + "\nSELECT * FROM td\n"

TRIP_DETAILS_BY_ID_SQL = TRIP_DETAILS_SQL

QUARANTINED_TRIP_EVENTS_SQL = _TRIP_EVENTS_SQL + """
SELECT seq, stream, data, reason FROM v WHERE reason IS NOT NULL
"""

UNAPPLIED_TRIP_ENDS_SQL = _TRIP_EVENTS_SQL + """
SELECT v.seq, v.trip_id,
       CASE WHEN ls.start_seq IS NULL THEN 'no_start' ELSE 'before_last_start' END AS reason
FROM v LEFT JOIN ls USING (trip_id)
WHERE v.reason IS NULL AND v.stream = 'trip_end' AND (ls.start_seq IS NULL OR v.seq < ls.start_seq)
"""

TRIP_EVENT_OUTCOMES_SQL = _TRIP_EVENTS_SQL + """, sk AS (
  SELECT v.seq FROM v LEFT JOIN ls USING (trip_id)
  WHERE v.reason IS NULL AND v.stream = 'trip_end' AND (ls.start_seq IS NULL OR v.seq < ls.start_seq)
)
SELECT s.stream,
       COUNT(v.seq) FILTER (WHERE v.reason IS NULL AND sk.seq IS NULL)::BIGINT AS processed,
       COUNT(v.seq) FILTER (WHERE v.reason IS NOT NULL)::BIGINT AS errors,
       COUNT(sk.seq)::BIGINT AS skipped
FROM (VALUES ('trip_start'), ('trip_end')) s(stream)
LEFT JOIN v ON v.stream = s.stream LEFT JOIN sk ON sk.seq = v.seq
GROUP BY s.stream
"""

_FARES = """
SELECT substr(pickup_datetime, 1, 10) AS pickup_date,
       SUM(COALESCE(fare_amount, 0))::DECIMAL(28,2) AS total_fare, COUNT(*)::BIGINT AS count_trips,
       MAX(COALESCE(fare_amount, 0))::DECIMAL(18,2) AS max_fare,
       MIN(COALESCE(fare_amount, 0))::DECIMAL(18,2) AS min_fare,
       SUM(COALESCE(fare_amount, 0))::DOUBLE / COUNT(*) AS average_fare
FROM td WHERE pickup_datetime IS NOT NULL {extra}
GROUP BY 1
"""

DAILY_TRIP_FARES_SQL = _TRIP_EVENTS_SQL + _FARES.format(extra="")
DAILY_TRIP_FARES_COMPLETED_SQL = _TRIP_EVENTS_SQL + _FARES.format(extra="AND is_completed")

COMPLETED_TRIP_SUMMARY_SQL = _TRIP_EVENTS_SQL + """
SELECT substr(pickup_datetime, 1, 10) AS pickup_date, COUNT(*)::BIGINT AS total_completed_trips,
       SUM(fare_amount)::DECIMAL(28,2) AS total_revenue, SUM(tip_amount)::DECIMAL(28,2) AS total_tips,
       AVG(fare_amount::DOUBLE) AS average_fare, AVG(trip_distance) AS average_distance,
       SUM(trip_distance) AS total_distance, SUM(passenger_count) AS total_passengers
FROM td WHERE is_completed AND pickup_datetime IS NOT NULL
GROUP BY 1
"""

TRIP_PEAK_HOURS_SQL = _TRIP_EVENTS_SQL + """, timed AS (
  SELECT *, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS picked,
         epoch(try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'))
         - epoch(try_strptime(estimated_dropoff_datetime, '%Y-%m-%d %H:%M:%S')) AS delay
  FROM td
), hours AS (
  SELECT pickup_location_id, CAST(hour(picked) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
         COUNT(*) FILTER (is_completed) AS completed_trips, AVG(CAST(fare_amount AS DOUBLE)) AS average_fare,
         AVG(CAST(fare_amount - estimated_fare_amount AS DOUBLE)) AS fare_error, AVG(delay / 60) AS delay_minutes
  FROM timed WHERE pickup_location_id IS NOT NULL AND picked IS NOT NULL GROUP BY 1, 2
)
SELECT *, pickup_hour = FIRST_VALUE(pickup_hour) OVER (PARTITION BY pickup_location_id
                                                       ORDER BY trips DESC, pickup_hour) AS is_peak
FROM hours
"""
