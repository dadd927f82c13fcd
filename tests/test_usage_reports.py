"""Reports on how the fleet, the taxis and the shop are used, against SQL and sequential folds."""

import datetime as dt

from kpiworks.plans import clickstream, rentals, trips
from kpiworks.sources.tables import read_table

from .oracle import assert_matches


def test_fleet_utilization_and_peak_hours_match_sql(spark, sf001, odd):
    for data in (sf001, odd):
        assert_matches(rentals.fleet_utilization_from_tables(spark, data), data, rentals.FLEET_UTILIZATION_SQL)
        assert_matches(trips.trip_peak_hours_from_tables(spark, data), data, trips.TRIP_PEAK_HOURS_SQL)


def test_overlapping_rentals_over_midnight_count_once(spark):
    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    rows = [("a", 1, at(1, 20), at(2, 2)), ("b", 1, at(1, 23), at(2, 3)), ("c", 1, at(5, 2), at(5, 1)),
            ("d", 9, at(1, 1), at(1, 2)), ("e", 1, None, at(1, 2))]
    rented = spark.createDataFrame(rows, "transaction_id string, vehicle_id bigint, rental_start_time timestamp, "
                                         "rental_end_time timestamp")
    fleet = spark.createDataFrame([(1, None), (2, None), (3, "SUV")], "vehicle_id bigint, vehicle_type string")
    got = sorted(map(tuple, rentals.fleet_utilization(rented, fleet).collect()), key=lambda r: r[1])
    assert got == [(None, dt.date(2026, 3, 1), 4.0, 1, 2, 4 / 48), (None, dt.date(2026, 3, 2), 3.0, 1, 2, 3 / 48)]


def test_purchase_funnel_equals_a_fold_over_ordered_events(spark, sf001, odd):
    steps = ("product", "cart", "purchase")
    for data in (sf001, odd):
        records = read_table(spark, data, "stream_records")
        decoded = clickstream.decode_clicks(clickstream.click_records(records)).where("ok").drop("data", "ok")
        seen, reached = set(), {}
        for row in sorted(decoded.collect(), key=lambda r: r.seq):
            values = tuple(row)[1:]
            if values in seen or not row.user_id_text.strip().isdigit():
                continue
            seen.add(values)
            category, done = reached.get(row.user_id_text.strip(), (row.traffic_source_category, 0))
            if done < len(steps) and row.event_type_text == steps[done]:
                reached[row.user_id_text.strip()] = (category if done else row.traffic_source_category, done + 1)
        expected = set()
        for category in {c for c, _ in reached.values()}:
            users = [sum(c == category and done >= n for c, done in reached.values()) for n in (1, 2, 3)]
            expected |= {(category, n + 1, steps[n], users[n], users[n] / users[0]) for n in range(3)}
        got = clickstream.purchase_funnel(records, steps).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected
