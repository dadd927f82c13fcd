"""Visits, price history, related tracks and customer cohorts on small rows made up for the tests, and visits and
related tracks against plain versions of the same rules on the tables."""

import datetime as dt
import json
import os
from collections import defaultdict

from kpiworks.plans import clickstream, commerce
from kpiworks.plans.listing_prices import (CHANGE_SCHEMA, read_price_history, run_price_load,
                                           viewings_with_prices)
from kpiworks.sources.tables import read_table
from kpiworks.streaming.jobs import RECORD_SCHEMA
from kpiworks.streaming.visits import current_visits, slot_records, start_visits, visits

from .oracle import assert_matches


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


def folded_visits(records, pause=dt.timedelta(minutes=30)):
    """Visits found by going through each user's records in order."""
    users = defaultdict(list)
    for r in clickstream.typed_click_records(records, "arrived_at", "seq").collect():
        if r.user_id is not None:
            users[r.user_id].append(r)
    found = set()
    for user, rows in users.items():
        rows.sort(key=lambda r: (r.arrived_at, r.seq))
        begins = [0, *[i for i in range(1, len(rows)) if rows[i].arrived_at - rows[i - 1].arrived_at > pause], len(rows)]
        for lo, hi in zip(begins, begins[1:]):
            visit = rows[lo:hi]
            events = {tuple(r)[2:]: r.event_type for r in visit}
            found.add((user, visit[0].arrived_at, visit[-1].arrived_at, visit[0].uri, visit[-1].uri,
                       visit[0].traffic_source_category, len(events), sum(e == "purchase" for e in events.values())))
    return found


def test_visits_equal_a_fold_over_ordered_records(spark, sf001, odd):
    for data in (sf001, odd):
        records = read_table(spark, data, "stream_records")
        rows = visits(slot_records(records)).collect()
        assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == folded_visits(records)


def test_visits_do_not_depend_on_batches_or_their_order(spark, scratch):
    def click(seq, time, uri, event="view", user="7"):
        fields = {"id": uri, "user_id": user, "uri": uri, "event_type": event, "browser": "x", "traffic_source": "y"}
        return seq, "clicks", user, time, bytearray(json.dumps(fields).encode())

    # Pauses of exactly half an hour and of a second more; one event is delivered again in a later slot.
    rows = [click(1, at(1, 9, 59), "a"), click(2, at(1, 10, 29), "b", "purchase"), click(3, at(1, 10, 59), "b", "purchase"),
            click(4, at(1, 11, 29, 1), "c"), click(5, at(1, 11, 29, 1), "d", "Purchase"), click(6, at(1, 9, 0), "e", user="")]
    slots, checkpoint = os.path.join(scratch, "slots"), os.path.join(scratch, "ck")
    for i, part in enumerate((rows[3:4], rows[:1] + rows[2:3], rows[1:2] + rows[4:])):
        spark.createDataFrame(part, RECORD_SCHEMA).write.parquet(os.path.join(scratch, "in", f"part-{i}"))
        start_visits(spark, os.path.join(scratch, "in", "*"), slots, checkpoint, available_now=True).awaitTermination()
    found = sorted((r.visit_start.minute, r.visit_end.minute, r.landing_uri, r.exit_uri, r.events, r.purchases)
                   for r in current_visits(spark, slots).collect())
    assert found == [(29, 29, "c", "d", 2, 0), (59, 59, "a", "b", 2, 1)]


def test_price_history_keeps_closed_periods_and_takes_late_changes(spark, scratch):
    loads = [[(1, at(1), 5, 0), (1, at(3), 5, 1), (1, None, 8, 2), (2, at(1), None, 0), (2, at(2), None, 1)],
             [(1, at(9), 6, 0), (1, at(9), 7, 1)], [(1, at(2), 4, 0)]]
    seen = []
    for run, rows in enumerate(loads, 1):
        run_price_load(spark, spark.createDataFrame(rows, CHANGE_SCHEMA.replace("decimal(10,2)", "int")), scratch, run)
        history = read_price_history(spark, scratch)
        seen.append(sorted((r.listing_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.price and int(r.price))
                           for r in history.collect()))
    assert seen == [[(1, 1, None, 5), (2, 1, None, None)], [(1, 1, 9, 5), (1, 9, None, 7), (2, 1, None, None)],
                    [(1, 1, 2, 5), (1, 2, 3, 4), (1, 3, 9, 5), (1, 9, None, 7), (2, 1, None, None)]]
    views = spark.createDataFrame([(1, 1, at(9), "Y", "x"), (2, 1, at(8, 23), "Y", "x"), (3, 3, at(8), "Y", "x"),
                                   (4, 1, at(1) - dt.timedelta(1), "N", None), (5, 9, at(8), "Y", "x")],
                                  "user_id int, apartment_id bigint, viewed_at timestamp, is_wishlisted string, call_to_action string")
    found = viewings_with_prices(views, spark.createDataFrame([(1,), (2,), (3,)], "id bigint"), history)
    assert sorted((r.user_id, r.price and int(r.price), r.current_price and int(r.current_price)) for r in found.collect()) == [
        (1, 7, 7), (2, 5, 7), (3, None, None), (4, None, 7)]


def test_customer_cohorts(spark, sf001, odd):
    orders = spark.createDataFrame(
        [(1, 1, 2, "2026-03-01 23:00:00"), (2, 1, 1, "2026-03-02 00:00:00 UTC"), (3, 2, 1, "2026-02-23 00:00:00.5"),
         (4, None, 1, "2026-03-02 00:00:00"), (5, 2, 1, "soon"), (6, 2, None, "2026-03-16 00:00:00")],
        "order_id bigint, user_id bigint, num_of_item bigint, created_at string")
    lines = spark.createDataFrame([(1, 5.0), (1, None), (1, 1.0), (6, 3.0), (9, 3.0)], "order_id bigint, sale_price double")
    week = dt.date(2026, 2, 23)
    assert sorted(map(tuple, commerce.customer_order_cohorts(orders, lines).collect())) == [
        (week, 0, 2, 2, 1.0, 2, 12.0), (week, 1, 2, 1, 0.5, 1, 0.0), (week, 3, 2, 1, 0.5, 1, 0.0)]
    for data in (sf001, odd):
        assert_matches(commerce.customer_order_cohorts_from_tables(spark, data), data, commerce.CUSTOMER_ORDER_COHORTS_SQL)
