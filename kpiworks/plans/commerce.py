"""E-commerce order KPIs per day and per day and product category.

Order lines are joined to their order; the order gives the date (its ``created_at`` text),
the status, the item count and the customer. Revenue multiplies each line's price by the
order's ``num_of_item``, repeated on every line of the order: that is the established metric,
kept as it is. Unparseable order times drop out.

Both tables are built from one per-order summary: lines are aggregated per
(date, category, order) first, so each distinct count becomes a plain count of summary rows
and no row-level distinct aggregation is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kpiworks.functions.time import parse_export_time
from kpiworks.operators.merge import replace_by_key
from kpiworks.operators.quality import (admitted_rows, csv_file_headers, file_contract_report,
                                        gate_files)
from kpiworks.sources.files import read_csv_by_header
from kpiworks.sources.lake import stage, unstage
from kpiworks.sources.tables import read_table, table_path
from kpiworks.sources.versions import (BINARY_FILE_SCHEMA, archive_recorded, current_version,
                                       publish, read_current, record_processed, watch_new_files)


def order_category_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (order_date, category, order_id) with the line aggregates of that order."""
    o = orders.select("order_id", F.col("user_id").alias("order_user_id"),
                      F.col("status").alias("order_status"), "num_of_item",
                      F.to_date(parse_export_time("created_at")).alias("order_date"))
    joined = (lines.select("order_id", "category", "sale_price")
              .join(o, "order_id")
              .where(F.col("order_date").isNotNull()))
    return (joined.groupBy("order_date", "category", "order_id", "order_status", "num_of_item",
                           "order_user_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sale_price").alias("price_sum"),
                 F.count("sale_price").alias("price_n"),
                 F.sum(F.col("sale_price") * F.col("num_of_item")).alias("revenue")))


def category_wise_summary(summary: DataFrame) -> DataFrame:
    """Per (order_date, category): revenue, mean item price and share of returned orders."""
    return (summary.where(F.col("category").isNotNull())
            .groupBy("order_date", "category")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue"),
                 (F.sum("price_sum") / F.sum("price_n")).alias("avg_order_value"),
                 (F.count_if(F.col("order_status") == "Returned") / F.count(F.lit(1)))
                 .alias("avg_return_rate")))


def daily_order_summary(summary: DataFrame) -> DataFrame:
    """Per order_date: orders, revenue, items sold, return rate and distinct customers."""
    per_order = (summary.groupBy("order_date", "order_id", "order_status", "num_of_item",
                                 "order_user_id")
                 .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))
    return (per_order.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
                 F.coalesce(F.sum(F.col("num_of_item") * F.col("lines")), F.lit(0))
                 .cast("bigint").alias("total_items_sold"),
                 (F.count_if(F.col("order_status") == "Returned") / F.count(F.lit(1)))
                 .alias("return_rate"),
                 F.count_distinct("order_user_id").alias("unique_customers")))


def customer_order_cohorts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per week of first orders and weeks since: the customers who ordered again, their orders and revenue.

    Weeks begin on Monday. Orders without a customer or a valid time are left out; orders without lines count,
    with no revenue. Orders are reduced to one row per customer and week before anything is compared, so a
    customer with very many orders is as small as any other.
    """
    priced = lines.groupBy("order_id").agg(F.sum("sale_price").alias("prices"))
    week = F.date_trunc("week", parse_export_time("created_at")).cast("date")
    placed = (orders.select("order_id", "user_id", "num_of_item", week.alias("week"))
              .where(F.col("user_id").isNotNull() & F.col("week").isNotNull()))
    weekly = (placed.join(priced, "order_id", "left").groupBy("user_id", "week")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("prices") * F.col("num_of_item")).alias("revenue")))
    first = F.min("week").over(Window.partitionBy("user_id"))
    active = (weekly.withColumn("cohort_week", first)
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
                   F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    # Everyone is active in their first week.
    customers = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("customers", customers).select(
        "cohort_week", "weeks_since", "customers", "active_customers",
        (F.col("active_customers") / F.col("customers")).alias("retention"), "orders", "revenue")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_category_summary(read_table(spark, data_dir, "shop_orders"),
                                  read_table(spark, data_dir, "order_lines"))


def category_wise_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_wise_summary(_summary(spark, data_dir))


def daily_order_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_summary(_summary(spark, data_dir))


def customer_order_cohorts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_cohorts(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines"))


_JOINED_ORDER_LINES = r"""
WITH o AS (
  SELECT order_id, user_id AS order_user_id, status AS order_status, num_of_item,
         CAST(try_strptime(regexp_replace(trim(created_at), '\s*UTC$', ''),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS DATE) AS order_date
  FROM shop_orders
), j AS (
  SELECT l.category, l.sale_price, o.* FROM order_lines l JOIN o ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL
)"""

CATEGORY_WISE_SUMMARY_SQL = _JOINED_ORDER_LINES + """
SELECT order_date, category, COALESCE(SUM(sale_price * num_of_item), 0) AS daily_revenue,
       AVG(sale_price) AS avg_order_value,
       COUNT(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) / COUNT(DISTINCT order_id)
         AS avg_return_rate
FROM j WHERE category IS NOT NULL GROUP BY order_date, category
"""

DAILY_ORDER_SUMMARY_SQL = _JOINED_ORDER_LINES + """
SELECT order_date, COUNT(DISTINCT order_id)::BIGINT AS total_orders,
       COALESCE(SUM(sale_price * num_of_item), 0) AS total_revenue,
       COALESCE(SUM(num_of_item), 0)::BIGINT AS total_items_sold,
       COUNT(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) / COUNT(DISTINCT order_id)
         AS return_rate,
       COUNT(DISTINCT order_user_id)::BIGINT AS unique_customers
FROM j GROUP BY order_date
"""

CUSTOMER_ORDER_COHORTS_SQL = r"""
WITH o AS (
  SELECT order_id, user_id, num_of_item,
         date_trunc('week', try_strptime(regexp_replace(trim(created_at), '\s*UTC$', ''),
                                         ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']))::DATE AS week
  FROM shop_orders WHERE user_id IS NOT NULL
), c AS (SELECT user_id, MIN(week) AS cohort_week FROM o WHERE week IS NOT NULL GROUP BY user_id),
n AS (SELECT cohort_week, COUNT(*) AS customers FROM c GROUP BY cohort_week),
r AS (SELECT order_id, SUM(sale_price * num_of_item) AS revenue FROM order_lines l JOIN o USING (order_id) GROUP BY order_id)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, customers,
       COUNT(DISTINCT user_id) AS active_customers, COUNT(DISTINCT user_id) / customers AS retention,
       COUNT(*) AS orders, COALESCE(SUM(revenue), 0) AS revenue
FROM o JOIN c USING (user_id) JOIN n USING (cohort_week) LEFT JOIN r USING (order_id)
WHERE week IS NOT NULL GROUP BY cohort_week, weeks_since, customers
"""


# ------------------------------------------------------------------------ file checks

# Column contracts of the arriving order files (kinds from kpiworks.operators.quality).
ORDER_CONTRACT = {"order_id": "integer", "user_id": "integer", "num_of_item": "integer",
                  "status": "text", "created_at": "time"}
LINE_CONTRACT = {"id": "integer", "order_id": "integer", "user_id": "integer",
                 "product_id": "integer", "sale_price": "number", "status": "text",
                 "created_at": "time"}


def with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def order_file_validation(orders_files: DataFrame, lines_files: DataFrame) -> DataFrame:
    """Per arriving file: failing contract columns, whether the file, its dataset and the
    whole batch pass. Only rows of passing files are admitted (``admitted_rows``)."""
    reports = (file_contract_report(orders_files, "shop_orders", ORDER_CONTRACT)
               .unionByName(file_contract_report(lines_files, "order_lines", LINE_CONTRACT)))
    return gate_files(reports)


def order_file_validation_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("shop_orders", "order_lines")
    report = order_file_validation(*[with_file_path(read_table(spark, data_dir, n)) for n in names])
    # Files without rows have no failing value; their names come from a listing that reads no content.
    listed = [spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(table_path(data_dir, n))
              .select(F.lit(n).alias("dataset"), F.col("path").alias("file_path")) for n in names]
    checked = listed[0].unionByName(listed[1]).join(report, ["dataset", "file_path"], "left").select(
        "dataset", "file_path", F.coalesce("failing_columns", F.array().cast("array<string>")).alias("failing_columns"),
        F.coalesce("passes", F.lit(True)).alias("passes"))
    return gate_files(checked)


# -------------------------------------------------------------------------------- jobs

CATEGORY_SCHEMA = ("order_date date, category string, daily_revenue double, "
                   "avg_order_value double, avg_return_rate double")
DAILY_SCHEMA = ("order_date date, total_orders bigint, total_revenue double, "
                "total_items_sold bigint, return_rate double, unique_customers bigint")
# Types the admitted rows are read with (text files carry every value as text).
ORDER_TYPES = {"order_id": "bigint", "user_id": "bigint", "status": "string",
               "created_at": "string", "num_of_item": "bigint"}
LINE_TYPES = {"id": "bigint", "order_id": "bigint", "user_id": "bigint", "product_id": "bigint",
              "category": "string", "department": "string", "created_at": "string",
              "sale_price": "double", "status": "string"}


def validate_files(spark: SparkSession, paths: list[str], dataset: str,
                   contract: dict[str, str], columns: list[str] | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Contract report for arriving CSV files (one row per file, header-only files included)
    and the files' rows (``columns``, default the contract's) read by header name as text."""
    text_schema = StructType([StructField(c, StringType()) for c in (columns or list(contract))])
    headers = csv_file_headers(spark, paths)
    rows = with_file_path_of_csv(spark, paths, text_schema)
    values = file_contract_report(rows, dataset, contract).select(
        "file_path", F.col("failing_columns").alias("_value_failing"))
    required = F.array(*[F.lit(c) for c in sorted(contract)])
    report = (headers.join(values, "file_path", "left")
              .select(F.lit(dataset).alias("dataset"), "file_path",
                      F.array_sort(F.array_distinct(F.concat(
                          F.array_except(required, "columns"),
                          F.coalesce("_value_failing", F.array().cast("array<string>")))))
                      .alias("failing_columns"))
              .withColumn("passes", F.size("failing_columns") == 0))
    return report, rows


def with_file_path_of_csv(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """Rows of header CSV files matched to ``schema`` by column name, with their file path."""
    return read_csv_by_header(spark, paths, schema, with_file_path=True)


def run_order_arrivals(spark: SparkSession, watched_dir: str, archive_dir: str,
                       warehouse_root: str, checkpoint_dir: str) -> list[int]:
    """Validate arriving order files once, hold the valid ones and refresh the order KPIs.

    Files arrive under ``watched_dir/shop_orders/`` and ``watched_dir/order_lines/``. Each new
    file is checked against its contract on arrival; the per-file report is kept, and rows of
    valid files are added to the ``held`` tables. Orders and their lines may arrive in different
    runs: the gate opens once both datasets have valid files that no KPI has used yet. Then all
    of them are used, and the KPIs of every date they touch are computed again from all rows used
    so far and stored as whole items by key. Until then valid files stay where they arrived;
    rejected files and used ones move to ``archive_dir``.
    Returns the ids of the batches that opened the gate.
    """
    contracts = {"shop_orders": (ORDER_CONTRACT, ORDER_TYPES),
                 "order_lines": (LINE_CONTRACT, LINE_TYPES)}
    opened: list[int] = []

    def handle(paths: list[str], batch_id: int) -> None:
        for dataset, (contract, types) in contracts.items():
            mine = [p for p in paths if f"/{dataset}/" in p]
            if mine:
                _hold_valid_files(spark, warehouse_root, batch_id, mine, dataset, contract, types)
        if not any(f"/{dataset}/" in p for p in paths for dataset in contracts):
            return
        files = (spark.read.schema(FILE_REPORT_SCHEMA).parquet(os.path.join(warehouse_root, "arrived_files"))
                 .where(F.col("batch") <= batch_id))
        used = _last_used_batch(spark, warehouse_root, batch_id)
        waiting = {r.dataset for r in files.where(F.col("passes") & (F.col("batch") > used))
                   .select("dataset").distinct().collect()}
        gate_open = waiting == set(contracts)
        (files.where(F.col("batch") == batch_id).drop("batch", "of")
         .withColumn("dataset_passes", F.col("dataset").isin(*waiting))
         .withColumn("gate_open", F.lit(gate_open)).write.mode("overwrite")
         .parquet(os.path.join(warehouse_root, "file_reports", f"batch={batch_id}")))
        done = (F.col("batch") == batch_id) & ~F.col("passes")
        if gate_open:
            _refresh_order_kpis(spark, warehouse_root, batch_id, used)
            done = done | (F.col("passes") & (F.col("batch") > used))
            opened.append(batch_id)
        record_processed(spark, warehouse_root, batch_id,
                         [r.file_path for r in files.where(done).select("file_path").collect()])

    watch_new_files(spark, watched_dir, checkpoint_dir, handle, glob="*.csv", recursive=True)
    archive_recorded(spark, warehouse_root, watched_dir, archive_dir)
    return opened


FILE_REPORT_SCHEMA = ("dataset string, file_path string, failing_columns array<string>, "
                      "passes boolean, batch int")


def _hold_valid_files(spark: SparkSession, root: str, batch_id: int, paths: list[str], dataset: str,
                      contract: dict[str, str], types: dict[str, str]) -> None:
    """Store the report of a batch's files of one dataset, and the typed rows of the valid ones."""
    report, rows = validate_files(spark, paths, dataset, contract, list(types))
    report_path = os.path.join(root, "arrived_files", f"batch={batch_id}", f"of={dataset}")
    report.write.mode("overwrite").parquet(report_path)
    valid = admitted_rows(rows, spark.read.parquet(report_path))
    (valid.select(*[F.trim(F.col(c)).try_cast(t).alias(c) if t != "string" else F.col(c)
                    for c, t in types.items()])
     .write.mode("overwrite").parquet(os.path.join(root, "held", dataset, f"batch={batch_id}")))


def _last_used_batch(spark: SparkSession, root: str, batch_id: int) -> int:
    """The last batch before this one whose files the stored KPIs contain; -1 if there is none.
    The daily table is stored last, so its version tells that both tables are complete."""
    path = current_version(spark, root, "daily_order_summary", before=batch_id)
    return -1 if path is None else int(path.rsplit("=", 1)[1])


def _refresh_order_kpis(spark: SparkSession, root: str, batch_id: int, used: int) -> None:
    """Store the KPIs of all dates that batches after ``used`` touch, from all rows up to ``batch_id``."""
    held = lambda name, types: (
        spark.read.schema(", ".join(f"{c} {t}" for c, t in types.items()) + ", batch int")
        .parquet(os.path.join(root, "held", name)).where(F.col("batch") <= batch_id))
    orders = held("shop_orders", ORDER_TYPES).withColumn("order_date", F.to_date(parse_export_time("created_at")))
    lines = held("order_lines", LINE_TYPES)
    new = F.col("batch") > used
    touched = (orders.where(new).select("order_date")
               .union(orders.join(lines.where(new).select("order_id"), "order_id", "left_semi").select("order_date"))
               .distinct())
    # The dates are stored first, so that the planner knows how few they are.
    dates, path = stage(spark, touched, "touched_dates")
    summary, summary_path = stage(spark, order_category_summary(orders.join(dates, "order_date", "left_semi"), lines), "order_summary")
    for name, rows, keys, schema in (
            ("category_wise_summary", category_wise_summary(summary), ["order_date", "category"], CATEGORY_SCHEMA),
            ("daily_order_summary", daily_order_summary(summary), ["order_date"], DAILY_SCHEMA)):
        before = read_current(spark, root, name, schema, before=batch_id)
        publish(replace_by_key(before, rows, keys), root, name, batch_id)
    unstage(spark, path)
    unstage(spark, summary_path)
