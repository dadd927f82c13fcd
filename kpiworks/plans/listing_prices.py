"""Price history of the apartment listings, and the price each viewer saw.

The history has one row per listing and period (``valid_from`` up to, not including, ``valid_to``,
which is NULL while the price holds). Each load of price changes closes open periods and adds new ones.
All changes are kept beside it, so one that arrives late is put in its place in time, even if the price
before and after it is the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiworks.operators.merge import replace_by_key
from kpiworks.plans.listings import split_viewings
from kpiworks.sources.versions import publish, read_current

CHANGE_SCHEMA = "listing_id bigint, changed_at timestamp, price decimal(10,2), position int"
PERIOD_SCHEMA = "listing_id bigint, price decimal(10,2), valid_from timestamp, valid_to timestamp"


def price_periods(changes: DataFrame) -> DataFrame:
    """Periods of one price each, without gaps or overlaps, from changes (``CHANGE_SCHEMA``, ``load``).

    Changes without a time are left out. Of changes at the same moment the one of the latest load counts,
    within a load the one with the greatest ``position``. A change to the price already in force, NULL
    included, starts no period.
    """
    in_time = Window.partitionBy("listing_id").orderBy("changed_at")
    # A struct around the price tells "no price before" from "the price before was NULL".
    price = F.struct("price")
    return (changes.where(F.col("changed_at").isNotNull())
            .groupBy("listing_id", "changed_at")
            .agg(F.max_by(price, F.struct("load", "position")).getField("price").alias("price"))
            .withColumn("starts", ~price.eqNullSafe(F.lag(price).over(in_time)))
            .where("starts")
            .select("listing_id", "price", F.col("changed_at").alias("valid_from"),
                    F.lead("changed_at").over(in_time).alias("valid_to")))


def run_price_load(spark: SparkSession, changes: DataFrame, warehouse_root: str, run_id: int) -> str:
    """Add price changes (``CHANGE_SCHEMA``) to the history and publish it as version ``run_id``.

    Only listings with new changes get new periods; the rows of the others are carried over. Running a
    failed load again with its id repairs it. Returns the path of the new version.
    """
    log = os.path.join(warehouse_root, "listing_price_changes")
    typed = [F.col(name).cast(kind).alias(name) for name, kind in map(str.split, CHANGE_SCHEMA.split(", "))]
    changes.select(*typed).write.mode("overwrite").parquet(os.path.join(log, f"load={run_id}"))
    kept = spark.read.schema(f"{CHANGE_SCHEMA}, load int").parquet(log).where(F.col("load") <= run_id)
    touched = kept.where(F.col("load") == run_id).select("listing_id").distinct()
    periods = price_periods(kept.join(touched, "listing_id", "left_semi"))
    before = read_current(spark, warehouse_root, "listing_prices", PERIOD_SCHEMA, before=run_id)
    return publish(replace_by_key(before, periods, ["listing_id"]), warehouse_root, "listing_prices", run_id)


def read_price_history(spark: SparkSession, warehouse_root: str) -> DataFrame:
    return read_current(spark, warehouse_root, "listing_prices", PERIOD_SCHEMA)


def viewings_with_prices(views: DataFrame, listings: DataFrame, history: DataFrame) -> DataFrame:
    """Each viewing of a known listing with the price in force at that moment and the price now.

    Viewings are those the raw zone accepts, one per listing, user and time. Both prices are NULL where
    there was none; viewings before a listing's first price have only the current one. At most one
    period fits a viewing, so the join adds no rows.
    """
    now = history.where(F.col("valid_to").isNull()).select(
        F.col("listing_id").alias("apartment_id"), F.col("price").alias("current_price"))
    known = listings.select(F.col("id").alias("apartment_id")).distinct().join(now, "apartment_id", "left")
    viewed = split_viewings(views)[0].join(known, "apartment_id")
    in_force = ((F.col("listing_id") == F.col("apartment_id")) & (F.col("valid_from") <= F.col("viewed_at"))
                & (F.col("valid_to").isNull() | (F.col("viewed_at") < F.col("valid_to"))))
    return viewed.join(history, in_force, "left").select(
        "apartment_id", "user_id", "viewed_at", "price", F.col("valid_from").alias("price_since"), "current_price")
