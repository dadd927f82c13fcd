import datetime as dt

from kpiworks.plans import clickstream, commerce, rentals

from .oracle import assert_matches

RENTAL_SQL = {
    "transaction_metrics": rentals.TRANSACTION_METRICS_SQL,
    "user_metrics": rentals.USER_METRICS_SQL,
    "location_performance": rentals.LOCATION_PERFORMANCE_SQL,
    "vehicle_performance": rentals.VEHICLE_PERFORMANCE_SQL,
    "revenue_trend": rentals.REVENUE_TREND_SQL,
    "top_vehicle_types": rentals.TOP_VEHICLE_TYPES_SQL,
    "top_locations": rentals.TOP_LOCATIONS_SQL,
    "top_spenders": rentals.TOP_SPENDERS_SQL,
}


def test_rental_tables_match_sql(spark, sf001, odd):
    for data in (sf001, odd):
        for name, sql in RENTAL_SQL.items():
            assert_matches(getattr(rentals, f"{name}_from_tables")(spark, data), data, sql)


def test_rental_reports_are_ordered(spark, sf001):
    rows = rentals.top_locations_from_tables(spark, sf001).collect()
    keys = [(-r.location_total_transactions, r.location_id) for r in rows]
    assert keys == sorted(keys)
    rows = rentals.revenue_trend_from_tables(spark, sf001).collect()
    assert [r.date for r in rows] == sorted((r.date for r in rows), reverse=True)


def test_order_fan_out_golden(spark):
    orders = spark.createDataFrame([(1, 7, "Returned", "2026-03-01 10:00:00 UTC", 2)],
                                   "order_id bigint, user_id bigint, status string, "
                                   "created_at string, num_of_item bigint")
    lines = spark.createDataFrame([(1, 1, 7, 1, "c", 10.0), (2, 1, 7, 2, "c", 30.0)],
                                  "id bigint, order_id bigint, user_id bigint, product_id bigint, "
                                  "category string, sale_price double")
    s = commerce.order_category_summary(orders, lines)
    c = commerce.category_wise_summary(s).collect()[0]
    assert (c.daily_revenue, c.avg_order_value, c.avg_return_rate) == (80.0, 20.0, 1.0)
    d = commerce.daily_order_summary(s).collect()[0]
    assert (d.total_orders, d.total_revenue, d.total_items_sold, d.return_rate,
            d.unique_customers) == (1, 80.0, 4, 1.0, 1)


def test_commerce_tables_match_sql(spark, sf001, odd):
    for data in (sf001, odd):
        assert_matches(commerce.category_wise_summary_from_tables(spark, data), data,
                       commerce.CATEGORY_WISE_SUMMARY_SQL)
        assert_matches(commerce.daily_order_summary_from_tables(spark, data), data,
                       commerce.DAILY_ORDER_SUMMARY_SQL)


def test_file_contract(spark, scratch):
    # Two made-up order files: one with a blank order id, one with an unparseable time.
    import os
    a, b = os.path.join(scratch, "a.csv"), os.path.join(scratch, "b.csv")
    with open(a, "w") as fh:
        fh.write("order_id,user_id,status,created_at,num_of_item\n,1,Complete,2026-03-01 10:00:00,1\n")
    with open(b, "w") as fh:
        fh.write("order_id,user_id,status,created_at,num_of_item\n2,1,Complete,garbage,1\n")
    orders = commerce.with_file_path(spark.read.option("header", True).csv(scratch))
    lines = commerce.with_file_path(spark.read.option("header", True).csv(b))
    rep = {os.path.basename(r.file_path): r for r in
           commerce.order_file_validation(orders, lines).collect() if r.dataset == "shop_orders"}
    assert rep["a.csv"].failing_columns == ["order_id"] and not rep["a.csv"].passes
    assert rep["b.csv"].passes and rep["b.csv"].dataset_passes


def test_click_envelopes_golden(spark):
    # Payloads made up for the test.
    data = [b"{}", b'{"browser": null}', b"[1]", b"{not json"]
    recs = spark.createDataFrame([(i, "clicks", bytearray(d)) for i, d in enumerate(data)],
                                 "seq bigint, stream string, data binary")
    env = sorted(clickstream.click_record_envelopes(recs).collect(), key=lambda r: r.seq)
    assert [r.result for r in env] == ["Ok", "ProcessingFailed", "ProcessingFailed",
                                       "ProcessingFailed"]
    assert bytes(env[0].data) == b'"","","","","","","","No","","Direct","",""\n'
    assert [bytes(r.data) for r in env[1:]] == data[1:]


def test_clickstream_matches_sql(spark, sf001, odd):
    for data in (sf001, odd):
        for name in ["enrich_clickstream", "recent_click_events", "traffic_breakdown",
                     "device_segments", "traffic_attribution", "page_event_counts"]:
            assert_matches(getattr(clickstream, f"{name}_from_tables")(spark, data), data,
                           getattr(clickstream, f"{name.upper()}_SQL"))


def test_transaction_windows_are_utc_days(spark):
    r = spark.createDataFrame(
        [("t1", 1, 1, 1, dt.datetime(2026, 3, 1, 23, 30), dt.datetime(2026, 3, 2, 0, 30), 10.0),
         ("t1", 1, 1, 1, dt.datetime(2026, 3, 1, 23, 30), dt.datetime(2026, 3, 2, 0, 30), 10.0)],
        "transaction_id string, user_id bigint, vehicle_id bigint, pickup_location bigint, "
        "rental_start_time timestamp, rental_end_time timestamp, total_amount double")
    row = rentals.transaction_metrics(r).collect()[0]
    assert row.total_transactions == 1 and row.avg_rental_duration == 1.0
    assert row.rental_date.start == dt.datetime(2026, 3, 1)


def test_click_envelopes_match_sql(spark, sf001, odd):
    for data in (sf001, odd):
        assert_matches(clickstream.click_record_envelopes_from_tables(spark, data), data,
                       clickstream.CLICK_RECORD_ENVELOPES_SQL)
