"""Vehicle rental metrics: daily, per-user, per-location and per-vehicle-type tables and the
reports read from them.

Rental rows may be delivered twice (whole-row copies of one transaction), so every table first
keeps one row per ``transaction_id``. The location and vehicle-type tables share one three-way
inner join, so a rental at an unknown site or with an unknown vehicle leaves both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiworks.functions.time import duration_hours
from kpiworks.operators.relational import top_k
from kpiworks.sources.lake import stage, unstage
from kpiworks.sources.tables import read_table
from kpiworks.sources.versions import replace_table

DAY_MICROS = 86_400_000_000


def distinct_transactions(rentals: DataFrame) -> DataFrame:
    """One row per transaction_id (repeated rows of a transaction are identical copies)."""
    return rentals.dropDuplicates(["transaction_id"])


def _with_hours(rentals: DataFrame) -> DataFrame:
    return rentals.withColumn("rental_hours",
                              duration_hours("rental_start_time", "rental_end_time"))


def _distinct(rentals: DataFrame, deduplicated: bool) -> DataFrame:
    return rentals if deduplicated else distinct_transactions(rentals)


def transaction_metrics(rentals: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per one-day UTC window of rental_start_time: count, revenue and duration statistics.
    ``deduplicated`` says the rentals already hold one row per transaction."""
    r = _with_hours(_distinct(rentals, deduplicated)
                    .where(F.col("user_id").isNotNull() & F.col("rental_start_time").isNotNull()))
    return (r.groupBy(F.window("rental_start_time", "1 day").alias("rental_date"))
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.avg("total_amount").alias("average_transaction_value"),
                 F.max("rental_hours").alias("max_rental_duration"),
                 F.min("rental_hours").alias("min_rental_duration"),
                 F.avg("rental_hours").alias("avg_rental_duration")))


def user_metrics(rentals: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per user: transactions, revenue, spending statistics and total rental hours."""
    r = _with_hours(_distinct(rentals, deduplicated).where(F.col("user_id").isNotNull()))
    return (r.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_user_transactions"),
                 F.sum("total_amount").alias("user_total_revenue"),
                 F.avg("total_amount").alias("average_user_spending"),
                 F.sum("rental_hours").alias("total_user_rental_hours"),
                 F.max("total_amount").alias("max_user_spending"),
                 F.min("total_amount").alias("min_user_spending")))


def rentals_at_known_sites(rentals: DataFrame, sites: DataFrame, vehicles: DataFrame,
                           deduplicated: bool = False) -> DataFrame:
    """Distinct rentals inner-joined to their pickup site and vehicle.

    Sites and vehicles are lookup tables; adaptive execution broadcasts them when their
    measured size is small, and splits the hot pickup site's partition otherwise.
    """
    r = _with_hours(_distinct(rentals, deduplicated))
    s = sites.select(F.col("location_id").alias("pickup_location"))
    v = vehicles.select("vehicle_id", "vehicle_type")
    return (r.join(s, "pickup_location").join(v, "vehicle_id")
            .withColumnRenamed("pickup_location", "location_id"))


def location_performance(joined: DataFrame) -> DataFrame:
    return (joined.groupBy("location_id")
            .agg(F.sum("total_amount").alias("location_total_revenue"),
                 F.count(F.lit(1)).alias("location_total_transactions"),
                 F.avg("total_amount").alias("average_transaction_amount_at_location"),
                 F.max("total_amount").alias("max_transaction_amount"),
                 F.min("total_amount").alias("min_transaction_amount"),
                 F.count_distinct("vehicle_id").alias("unique_vehicles_used_at_location")))


def vehicle_performance(joined: DataFrame) -> DataFrame:
    return (joined.groupBy("vehicle_type")
            .agg(F.sum("total_amount").alias("type_total_revenue"),
                 F.count(F.lit(1)).alias("type_total_transactions"),
                 F.avg("total_amount").alias("average_transaction_amount_by_type"),
                 F.max("total_amount").alias("max_transaction_amount_by_type"),
                 F.min("total_amount").alias("min_transaction_amount_by_type"),
                 F.avg("rental_hours").alias("avg_rental_duration_by_type")))


# ---------------------------------------------------------------------------- reports

def revenue_trend(metrics: DataFrame, days: int = 30) -> DataFrame:
    """The latest ``days`` daily windows with rentals, newest first."""
    flat = metrics.select(F.col("rental_date.start").alias("date"), "total_transactions",
                          "total_revenue")
    return top_k(flat, [F.col("date").desc()], days)


def top_vehicle_types(perf: DataFrame) -> DataFrame:
    return perf.select("vehicle_type", "type_total_revenue", "type_total_transactions",
                       "avg_rental_duration_by_type").orderBy(
        F.col("type_total_revenue").desc_nulls_last(), F.col("vehicle_type").asc_nulls_last())


def top_locations(perf: DataFrame) -> DataFrame:
    return perf.select("location_id", "location_total_transactions", "location_total_revenue",
                       "unique_vehicles_used_at_location").orderBy(
        F.col("location_total_transactions").desc(), F.col("location_id").asc())


def top_spenders(users: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the highest revenue (NULL last), ties by user_id."""
    return top_k(users.select("user_id", "user_total_revenue", "total_user_transactions",
                              "average_user_spending"),
                 [F.col("user_total_revenue").desc_nulls_last(), F.col("user_id").asc()], n)


# -------------------------------------------------------------------------------- jobs

def run_rental_metrics(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Write the four metric tables as Parquet and register them by name, replacing earlier rows.

    The two transaction tables come from the rentals alone; the location and vehicle-type
    tables from one three-way join. Returns the output path of each table.
    """
    # The distinct transactions feed all four tables: they are written once to the cluster's
    # checkpoint folder instead of being deduplicated four times.
    rentals, staged = stage(spark, distinct_transactions(read_table(spark, input_dir, "rentals")),
                            "distinct-rentals")
    try:
        joined = rentals_at_known_sites(rentals, read_table(spark, input_dir, "rental_sites"),
                                        read_table(spark, input_dir, "vehicles"), True)
        outputs = {
            "transaction_metrics": transaction_metrics(rentals, True),
            "user_metrics": user_metrics(rentals, True),
            "location_performance": location_performance(joined),
            "vehicle_performance": vehicle_performance(joined),
        }
        paths = {name: replace_table(df, output_dir, name) for name, df in outputs.items()}
    finally:
        unstage(spark, staged)
    return paths


def fleet_utilization(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle type and UTC date: hours in use, vehicles used and their share of the fleet's day.

    Rentals are cut at midnight first, so the time that several rentals of a vehicle cover is
    merged within one vehicle and day, however many rentals a vehicle has. Rentals without a
    positive duration and of unknown vehicles do not count; NULL is a vehicle type of its own.
    """
    r = (distinct_transactions(rentals).where(F.col("rental_end_time") > F.col("rental_start_time"))
         .join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
         .select("vehicle_id", F.unix_micros("rental_start_time").alias("start"),
                 F.unix_micros("rental_end_time").alias("end")))
    day_start = F.col("day") * DAY_MICROS
    parts = (r.select("*", F.explode(F.sequence(F.floor(F.col("start") / DAY_MICROS),
                                                F.floor((F.col("end") - 1) / DAY_MICROS))).alias("day"))
             .select("vehicle_id", "day", F.greatest("start", day_start).alias("start"),
                     F.least("end", day_start + DAY_MICROS).alias("end"))
             .groupBy("vehicle_id", "day", "start").agg(F.max("end").alias("end")))
    before = (Window.partitionBy("vehicle_id", "day").orderBy("start")
              .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.coalesce(F.max("end").over(before), F.col("start"))
    used = (parts.withColumn("added", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
            .groupBy("vehicle_id", "day").agg(F.sum("added").alias("used")))
    fleet = vehicles.groupBy(F.col("vehicle_type").alias("fleet_type")).agg(F.count(F.lit(1)).alias("fleet_size"))
    per_type = (used.join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
                .groupBy("vehicle_type", "day")
                .agg((F.sum("used") / 3.6e9).alias("hours_in_use"), F.count(F.lit(1)).alias("vehicles_used")))
    return (per_type.join(fleet, F.col("vehicle_type").eqNullSafe(F.col("fleet_type")))
            .select("vehicle_type", F.date_from_unix_date(F.col("day").cast("int")).alias("use_date"),
                    "hours_in_use", "vehicles_used", "fleet_size",
                    (F.col("hours_in_use") / (24 * F.col("fleet_size"))).alias("utilization")))


def fleet_utilization_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_utilization(_rentals(spark, data_dir), read_table(spark, data_dir, "vehicles"))


def _rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rentals")


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals_at_known_sites(read_table(spark, data_dir, "rentals"),
                                  read_table(spark, data_dir, "rental_sites"),
                                  read_table(spark, data_dir, "vehicles"))


def transaction_metrics_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_metrics(_rentals(spark, data_dir))


def user_metrics_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_metrics(_rentals(spark, data_dir))


def location_performance_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_performance(_joined(spark, data_dir))


def vehicle_performance_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_performance(_joined(spark, data_dir))


def revenue_trend_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_trend(transaction_metrics(_rentals(spark, data_dir)))


def top_vehicle_types_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_vehicle_types(vehicle_performance(_joined(spark, data_dir)))


def top_locations_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_locations(location_performance(_joined(spark, data_dir)))


def top_spenders_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders(user_metrics(_rentals(spark, data_dir)))


_DISTINCT_RENTALS = """
WITH r AS (
  SELECT DISTINCT ON (transaction_id) *,
         (epoch(rental_end_time)::BIGINT - epoch(rental_start_time)::BIGINT) / 3600.0 AS h
  FROM rentals
)"""

_JOINED_RENTALS = _DISTINCT_RENTALS + """, j AS (
  SELECT r.*, s.location_id, v.vehicle_type FROM r
  JOIN rental_sites s ON r.pickup_location = s.location_id
  JOIN vehicles v ON r.vehicle_id = v.vehicle_id
)"""

TRANSACTION_METRICS_SQL = _DISTINCT_RENTALS + """
SELECT {'start': time_bucket(INTERVAL 1 DAY, rental_start_time),
        'end': time_bucket(INTERVAL 1 DAY, rental_start_time) + INTERVAL 1 DAY} AS rental_date,
       COUNT(*)::BIGINT AS total_transactions, SUM(total_amount) AS total_revenue,
       AVG(total_amount) AS average_transaction_value, MAX(h) AS max_rental_duration,
       MIN(h) AS min_rental_duration, AVG(h) AS avg_rental_duration
FROM r WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
GROUP BY time_bucket(INTERVAL 1 DAY, rental_start_time)
"""

USER_METRICS_SQL = _DISTINCT_RENTALS + """
SELECT user_id, COUNT(*)::BIGINT AS total_user_transactions, SUM(total_amount) AS user_total_revenue,
       AVG(total_amount) AS average_user_spending, SUM(h) AS total_user_rental_hours,
       MAX(total_amount) AS max_user_spending, MIN(total_amount) AS min_user_spending
FROM r WHERE user_id IS NOT NULL GROUP BY user_id
"""

LOCATION_PERFORMANCE_SQL = _JOINED_RENTALS + """
SELECT location_id, SUM(total_amount) AS location_total_revenue,
       COUNT(*)::BIGINT AS location_total_transactions,
       AVG(total_amount) AS average_transaction_amount_at_location,
       MAX(total_amount) AS max_transaction_amount, MIN(total_amount) AS min_transaction_amount,
       COUNT(DISTINCT vehicle_id)::BIGINT AS unique_vehicles_used_at_location
FROM j GROUP BY location_id
"""

VEHICLE_PERFORMANCE_SQL = _JOINED_RENTALS + """
SELECT vehicle_type, SUM(total_amount) AS type_total_revenue,
       COUNT(*)::BIGINT AS type_total_transactions,
       AVG(total_amount) AS average_transaction_amount_by_type,
       MAX(total_amount) AS max_transaction_amount_by_type,
       MIN(total_amount) AS min_transaction_amount_by_type,
       AVG(h) AS avg_rental_duration_by_type
FROM j GROUP BY vehicle_type
"""

REVENUE_TREND_SQL = _DISTINCT_RENTALS + """
SELECT time_bucket(INTERVAL 1 DAY, rental_start_time) AS date,
       COUNT(*)::BIGINT AS total_transactions, SUM(total_amount) AS total_revenue
FROM r WHERE user_id IS NOT NULL AND rental_start_time IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""

TOP_VEHICLE_TYPES_SQL = _JOINED_RENTALS + """
SELECT vehicle_type, SUM(total_amount) AS type_total_revenue,
       COUNT(*)::BIGINT AS type_total_transactions, AVG(h) AS avg_rental_duration_by_type
FROM j GROUP BY vehicle_type ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST
"""

TOP_LOCATIONS_SQL = _JOINED_RENTALS + """
SELECT location_id, COUNT(*)::BIGINT AS location_total_transactions,
       SUM(total_amount) AS location_total_revenue,
       COUNT(DISTINCT vehicle_id)::BIGINT AS unique_vehicles_used_at_location
FROM j GROUP BY location_id ORDER BY 2 DESC, 1 ASC
"""

TOP_SPENDERS_SQL = _DISTINCT_RENTALS + """
SELECT user_id, SUM(total_amount) AS user_total_revenue,
       COUNT(*)::BIGINT AS total_user_transactions, AVG(total_amount) AS average_user_spending
FROM r WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY 2 DESC NULLS LAST, 1 ASC LIMIT 20
"""

FLEET_UTILIZATION_SQL = """
WITH r AS (
  SELECT DISTINCT transaction_id, vehicle_id, vehicle_type, rental_start_time AS s, rental_end_time AS e
  FROM rentals JOIN vehicles USING (vehicle_id) WHERE rental_end_time > rental_start_time
), marked AS (
  SELECT *, s > MAX(e) OVER (PARTITION BY vehicle_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap FROM r
), numbered AS (
  SELECT *, SUM(CASE WHEN gap THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id ORDER BY s, e
                                                       ROWS UNBOUNDED PRECEDING) AS island FROM marked
), islands AS (
  SELECT vehicle_id, vehicle_type, MIN(s) AS s, MAX(e) AS e FROM numbered GROUP BY vehicle_id, vehicle_type, island
), days AS (
  SELECT *, UNNEST(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
  FROM islands
), fleet AS (SELECT vehicle_type, COUNT(*) AS fleet_size FROM vehicles GROUP BY vehicle_type)
SELECT days.vehicle_type, CAST(d AS DATE) AS use_date,
       SUM(epoch_us(LEAST(e, d + INTERVAL 1 DAY)) - epoch_us(GREATEST(s, d))) / 3.6e9 AS hours_in_use,
       COUNT(DISTINCT vehicle_id) AS vehicles_used, ANY_VALUE(fleet_size) AS fleet_size,
       SUM(epoch_us(LEAST(e, d + INTERVAL 1 DAY)) - epoch_us(GREATEST(s, d))) / 3.6e9
         / (24 * ANY_VALUE(fleet_size)) AS utilization
FROM days JOIN fleet ON days.vehicle_type IS NOT DISTINCT FROM fleet.vehicle_type
GROUP BY days.vehicle_type, d
"""
