"""Phone-coverage telemetry: typed records, two-minute window aggregates and dashboard reports.

Records carry only a time of day (``hour``); the event time places it on the UTC date the
record arrived (the previous date when that would lie in the future). The windowed jobs follow
event-time watermark rules with a two-minute delay:

* a record is *late*, and ignored, when its event time is at or before the watermark, which is
  the greatest event time among records that arrived earlier (lower ``seq``) minus the delay;
* a two-minute window is emitted once the final watermark (greatest accepted event time minus
  the delay) has reached its end; later windows are withheld until more data arrives.

The batch functions here compute exactly that over a table of records; ``kpiworks.streaming.
coverage`` applies the same rules to a stream, however it is cut into micro-batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiworks.functions.records import field, to_double, with_payload
from kpiworks.functions.time import anchor_time_of_day, two_digit_hour
from kpiworks.operators.ordered import max_before
from kpiworks.operators.relational import top_k
from kpiworks.sources.tables import read_table

WINDOW = "2 minutes"
DELAY = "2 minutes"

# Fields a coverage record sends (all as text; "precission" is the producers' spelling).
COVERAGE_FIELDS = ["hour", "lat", "long", "signal", "network", "operator", "status",
                   "description", "speed", "satellites", "precission", "provider", "activity",
                   "postal_code"]
NUMERIC_FIELDS = ["signal", "satellites", "precission", "speed", "lat", "long"]
TEXT_FIELDS = ["postal_code", "operator", "provider", "status", "network", "activity",
               "description"]


def _delay() -> Column:
    return F.expr(f"INTERVAL {DELAY}")


def parse_coverage(records: DataFrame) -> DataFrame:
    """Typed coverage rows with their event time (no lateness yet)."""
    decoded = with_payload(records.where(F.col("stream") == "coverage"), COVERAGE_FIELDS)
    obj = F.col("_obj")
    return decoded.select(
        "seq",
        anchor_time_of_day(field(obj, "hour"), F.col("arrived_at")).alias("event_time"),
        *[field(obj, f).alias(f) for f in TEXT_FIELDS],
        *[to_double(field(obj, f)).alias(f) for f in NUMERIC_FIELDS],
    )


def coverage_typed_records(records: DataFrame, earlier: datetime | None = None) -> DataFrame:
    """Typed coverage rows with the watermark each was compared with and its late flag.

    ``earlier`` is the greatest event time of records that came before all of these."""
    typed = max_before(parse_coverage(records), "seq", "event_time", "_max_before",
                       keys=records.where(F.col("stream") == "coverage"))
    watermark = F.greatest("_max_before", F.lit(earlier).cast("timestamp")) - _delay()
    return (typed.withColumn("watermark", watermark)
            .withColumn("late", F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False)))
            .drop("_max_before"))


def accepted_records(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("event_time").isNotNull() & ~F.col("late"))


def late_coverage_records(typed: DataFrame) -> DataFrame:
    """The records the watermark drops, with the watermark they were compared with."""
    return typed.where("late").select("seq", "event_time", "postal_code", "watermark")


def event_times(records: DataFrame) -> DataFrame:
    """The event times of coverage records, decoding nothing else."""
    decoded = with_payload(records.where(F.col("stream") == "coverage"), ["hour"])
    return decoded.select(anchor_time_of_day(field("_obj", "hour"), F.col("arrived_at")).alias("event_time"))


def final_watermark(parsed: DataFrame) -> Column:
    """The watermark after all records: greatest accepted event time minus the delay.

    The record holding the greatest event time is never late (every earlier one is at most
    equal to it), so this is the greatest event time of all parsed records, computed without
    the lateness scan.
    """
    return parsed.agg(F.max("event_time") - _delay()).scalar()


def _windowed(accepted: DataFrame, keys: list[str], aggs: list[Column],
              watermark: Column | None = None) -> DataFrame:
    """Aggregate accepted records per two-minute window and keys; keep final windows only."""
    if watermark is None:
        watermark = final_watermark(accepted)
    grouped = (accepted.groupBy(F.window("event_time", WINDOW).alias("w"), *keys).agg(*aggs)
               .where(F.col("w.end") <= watermark))
    return grouped.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *keys,
                          two_digit_hour(F.col("w.start")).alias("partition_hour"),
                          *[a for a in grouped.columns if a not in ("w", *keys)])


def signal_strength_by_operator(accepted: DataFrame, watermark: Column | None = None
                                ) -> DataFrame:
    return _windowed(accepted, ["postal_code", "operator"],
                     [F.avg("signal").alias("average_signal")], watermark)


def gps_precision_by_provider(accepted: DataFrame, watermark: Column | None = None
                              ) -> DataFrame:
    return _windowed(accepted, ["provider"],
                     [F.avg("precission").alias("average_precision"),
                      F.avg("satellites").alias("average_satellites")], watermark)


def status_count(accepted: DataFrame, watermark: Column | None = None) -> DataFrame:
    return _windowed(accepted, ["postal_code", "status"],
                     [F.count(F.lit(1)).alias("status_count")], watermark)


# ---------------------------------------------------------------------------- reports

def _latest(df: DataFrame, keys: list[str], n: int = 10) -> DataFrame:
    return top_k(df, [F.col("window_start").desc(), *[F.col(k).asc_nulls_first() for k in keys]],
                 n)


def latest_gps_precision(gps: DataFrame, n: int = 10) -> DataFrame:
    return _latest(gps, ["provider"], n).select(
        "window_start", "window_end", "provider", "partition_hour",
        F.round("average_precision", 2).alias("average_precision"),
        F.round("average_satellites", 2).alias("average_satellites"))


def latest_signal_strength(signal: DataFrame, n: int = 10) -> DataFrame:
    return _latest(signal, ["postal_code", "operator"], n).select(
        "window_start", "window_end", "postal_code", "operator", "partition_hour",
        F.round("average_signal", 0).alias("average_signal"))


def latest_status_counts(counts: DataFrame, n: int = 10) -> DataFrame:
    return _latest(counts, ["postal_code", "status"], n)


# ------------------------------------------------------------------------ table access

def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_typed_records(read_table(spark, data_dir, "stream_records"))


def _accepted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    records = read_table(spark, data_dir, "stream_records")
    return (accepted_records(coverage_typed_records(records)),
            final_watermark(event_times(records)))


def coverage_typed_records_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, data_dir).drop("watermark")


def late_coverage_records_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_coverage_records(_typed(spark, data_dir))


def signal_strength_by_operator_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_strength_by_operator(*_accepted(spark, data_dir))


def gps_precision_by_provider_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return gps_precision_by_provider(*_accepted(spark, data_dir))


def status_count_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_count(*_accepted(spark, data_dir))


def latest_gps_precision_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_gps_precision(gps_precision_by_provider(*_accepted(spark, data_dir)))


def latest_signal_strength_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_signal_strength(signal_strength_by_operator(*_accepted(spark, data_dir)))


def latest_status_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_status_counts(status_count(*_accepted(spark, data_dir)))


# ------------------------------------------------------------------------- DuckDB SQL

_NUM = "CASE WHEN regexp_matches(trim(json_extract_string(t, '$.{f}')), " \
       "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') " \
       "THEN TRY_CAST(trim(json_extract_string(t, '$.{f}')) AS DOUBLE) END AS {f}"

_TYPED_COVERAGE = """
WITH r AS (
  SELECT seq, arrived_at, try(decode(data)) AS t0 FROM stream_records WHERE stream = 'coverage'
), o AS (
  SELECT seq, arrived_at,
         CASE WHEN t0 IS NOT NULL AND json_valid(t0) AND json_type(t0::JSON) = 'OBJECT' THEN t0 END AS t
  FROM r
), p AS (
  SELECT seq, arrived_at, json_extract_string(t, '$.hour') AS hr,
         json_extract_string(t, '$.postal_code') AS postal_code,
         json_extract_string(t, '$.operator') AS operator,
         json_extract_string(t, '$.provider') AS provider,
         json_extract_string(t, '$.status') AS status,
         json_extract_string(t, '$.network') AS network,
         json_extract_string(t, '$.activity') AS activity,
         json_extract_string(t, '$.description') AS description,
         """ + ",\n         ".join(_NUM.format(f=f) for f in NUMERIC_FIELDS) + """
  FROM o
), e AS (
  SELECT *, CASE WHEN regexp_matches(hr, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN
              try_strptime(strftime(arrived_at, '%Y-%m-%d') || ' ' || hr, '%Y-%m-%d %H:%M:%S') END AS same_day
  FROM p
), typed AS (
  SELECT seq,
         CASE WHEN same_day > arrived_at THEN same_day - INTERVAL 1 DAY ELSE same_day END AS event_time,
         postal_code, operator, provider, status, network, activity, description,
         signal, satellites, precission, speed, lat, long
  FROM e
), marked AS (
  SELECT *, MAX(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 2 MINUTE AS watermark
  FROM typed
), cov AS (
  SELECT *, COALESCE(event_time <= watermark, false) AS late FROM marked
), acc AS (
  SELECT *, time_bucket(INTERVAL 2 MINUTE, event_time) AS window_start
  FROM cov WHERE event_time IS NOT NULL AND NOT late
), fin AS (SELECT MAX(event_time) - INTERVAL 2 MINUTE AS wm FROM acc)"""

COVERAGE_TYPED_RECORDS_SQL = _TYPED_COVERAGE + """
SELECT seq, event_time, postal_code, operator, provider, status, network, activity, description,
       signal, satellites, precission, speed, lat, long, late FROM cov
"""

LATE_COVERAGE_RECORDS_SQL = _TYPED_COVERAGE + """
SELECT seq, event_time, postal_code, watermark FROM cov WHERE late
"""

_SIGNAL = """, sig AS (
  SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, postal_code, operator,
         strftime(window_start, '%H') AS partition_hour, AVG(signal) AS average_signal
  FROM acc GROUP BY window_start, postal_code, operator
  HAVING window_start + INTERVAL 2 MINUTE <= (SELECT wm FROM fin)
)"""

_GPS = """, gps AS (
  SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, provider,
         strftime(window_start, '%H') AS partition_hour, AVG(precission) AS average_precision,
         AVG(satellites) AS average_satellites
  FROM acc GROUP BY window_start, provider
  HAVING window_start + INTERVAL 2 MINUTE <= (SELECT wm FROM fin)
)"""

_STATUS = """, st AS (
  SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, postal_code, status,
         strftime(window_start, '%H') AS partition_hour, COUNT(*)::BIGINT AS status_count
  FROM acc GROUP BY window_start, postal_code, status
  HAVING window_start + INTERVAL 2 MINUTE <= (SELECT wm FROM fin)
)"""

SIGNAL_STRENGTH_BY_OPERATOR_SQL = _TYPED_COVERAGE + _SIGNAL + "\nSELECT * FROM sig\n"
GPS_PRECISION_BY_PROVIDER_SQL = _TYPED_COVERAGE + _GPS + "\nSELECT * FROM gps\n"
STATUS_COUNT_SQL = _TYPED_COVERAGE + _STATUS + "\nSELECT * FROM st\n"

# Rounding halves away from zero on the decimal text of the value, as Spark's round does.
LATEST_GPS_PRECISION_SQL = _TYPED_COVERAGE + _GPS + """
SELECT window_start, window_end, provider, partition_hour,
       ROUND(average_precision::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS average_precision,
       ROUND(average_satellites::VARCHAR::DECIMAL(38,18), 2)::DOUBLE AS average_satellites
FROM gps ORDER BY window_start DESC, provider ASC NULLS FIRST LIMIT 10
"""

LATEST_SIGNAL_STRENGTH_SQL = _TYPED_COVERAGE + _SIGNAL + """
SELECT window_start, window_end, postal_code, operator, partition_hour,
       ROUND(average_signal::VARCHAR::DECIMAL(38,18), 0)::DOUBLE AS average_signal
FROM sig ORDER BY window_start DESC, postal_code ASC NULLS FIRST, operator ASC NULLS FIRST LIMIT 10
"""

LATEST_STATUS_COUNTS_SQL = _TYPED_COVERAGE + _STATUS + """
SELECT * FROM st
ORDER BY window_start DESC, postal_code ASC NULLS FIRST, status ASC NULLS FIRST LIMIT 10
"""
