import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiworks.operators.ordered import max_before
from kpiworks.plans import telemetry, trips
from kpiworks.streaming import coverage, trip_state

from .oracle import assert_matches

REC = "seq bigint, stream string, partition_key string, arrived_at timestamp, data binary"


def _rec(seq, stream, payload, arrived):
    data = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return (seq, stream, "k", arrived, bytearray(data))


def test_max_before_matches_brute_force(spark, sf001):
    recs = telemetry.parse_coverage(spark.read.parquet(os.path.join(sf001, "stream_records.parquet")))
    small = max_before(recs, "seq", "event_time", "m", rows_per_block=97).select("seq", "m")
    whole = max_before(recs, "seq", "event_time", "m", rows_per_block=10**9).select("seq", "m")
    a = sorted(tuple(r) for r in small.collect())
    b = sorted(tuple(r) for r in whole.collect())
    exp, best = [], None
    for r in sorted(recs.select("seq", "event_time").collect()):
        exp.append((r.seq, best))
        if r.event_time is not None and (best is None or r.event_time > best):
            best = r.event_time
    assert a == b == exp


def _coverage(hour):
    return {"hour": hour, "signal": "10", "precission": "", "satellites": "4.0",
            "postal_code": "p", "operator": "o", "provider": "gps", "status": "0"}


def test_watermark_golden_batch(spark):
    day = dt.datetime(2026, 3, 1, 0, 10)
    rows = [_rec(1, "coverage", _coverage("00:00:10"), day), _rec(2, "coverage", _coverage("00:01:50"), day),
            _rec(3, "coverage", _coverage("00:04:30"), day), _rec(4, "coverage", _coverage("00:04:40"), day),
            _rec(5, "coverage", _coverage("00:00:20"), day)]
    recs = spark.createDataFrame(rows, REC)
    typed = telemetry.coverage_typed_records(recs)
    assert [r.seq for r in telemetry.late_coverage_records(typed).collect()] == [5]
    out = telemetry.status_count(telemetry.accepted_records(typed)).collect()
    assert [(r.window_start, r.status_count) for r in out] == [(dt.datetime(2026, 3, 1), 2)]


def test_quoted_numbers_average(spark):
    day = dt.datetime(2026, 3, 1, 0, 10)
    rows = [_rec(i, "coverage", dict(_coverage("00:00:1%d" % i), precission=p), day)
            for i, p in enumerate(["51.0", "49.0", ""])]
    rows.append(_rec(9, "coverage", _coverage("00:09:00"), day))
    gps = telemetry.gps_precision_by_provider(
        telemetry.accepted_records(telemetry.coverage_typed_records(spark.createDataFrame(rows, REC))))
    assert [r.average_precision for r in gps.collect()] == [50.0]


def test_telemetry_matches_sql(spark, sf001, odd):
    for data in (sf001, odd):
        for name in ["coverage_typed_records", "signal_strength_by_operator",
                     "gps_precision_by_provider", "status_count", "latest_gps_precision",
                     "latest_signal_strength", "latest_status_counts", "late_coverage_records"]:
            assert_matches(getattr(telemetry, f"{name}_from_tables")(spark, data), data,
                           getattr(telemetry, f"{name.upper()}_SQL"))


def _trip_rows():
    s = lambda t: {"trip_id": t, "pickup_datetime": "2026-03-01 10:00:00", "vendor_id": "1"}
    return [_rec(1, "trip_start", s("A"), None), _rec(2, "trip_end", {"trip_id": "A", "fare_amount": "20"}, None),
            _rec(3, "trip_end", {"trip_id": "B", "fare_amount": "30"}, None), _rec(4, "trip_start", s("B"), None),
            _rec(5, "trip_start", s("C"), None), _rec(6, "trip_end", {"trip_id": "C", "fare_amount": "40"}, None),
            _rec(7, "trip_start", s("C"), None), _rec(8, "trip_end", {"trip_id": "D", "fare_amount": "5"}, None),
            _rec(9, "trip_start", s("E"), None),
            _rec(10, "trip_end", {"trip_id": "E", "fare_amount": "7", "tip_amount": ""}, None)]


def test_trip_order_golden(spark):
    recs = spark.createDataFrame(_trip_rows(), REC)
    got = {r.trip_id: r for r in trips.trip_details(recs).collect()}
    assert set(got) == {"A", "B", "C", "E"}
    assert float(got["A"].fare_amount) == 20 and got["A"].is_completed
    assert all(got[t].fare_amount is None and not got[t].is_completed for t in "BCE")
    fares = trips.daily_trip_fares(trips.trip_details(recs)).collect()[0]
    assert (fares.count_trips, float(fares.total_fare), float(fares.min_fare),
            float(fares.max_fare), fares.average_fare) == (4, 20, 0, 20, 5.0)
    done = trips.daily_trip_fares(trips.trip_details(recs), completed_only=True).collect()[0]
    assert (done.count_trips, done.average_fare) == (1, 20.0)
    out = {r.stream: r for r in trips.trip_event_outcomes(recs).collect()}
    assert (out["trip_end"].processed, out["trip_end"].errors, out["trip_end"].skipped) == (1, 1, 3)


def test_window_stream_emits_final_windows_once(spark, scratch):
    src = os.path.join(scratch, "cov")
    day = dt.datetime(2026, 3, 1, 0, 59)
    batches = [["00:00:10", "00:01:50"], ["00:04:30"], ["00:04:40"], ["00:00:20"]]
    seq = 0
    for i, hours in enumerate(batches):
        rows = []
        for h in hours:
            seq += 1
            rows.append(_rec(seq, "coverage", _coverage(h), day))
        spark.createDataFrame(rows, REC).coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    for name, files in (("each", 1), ("all", None)):
        out = os.path.join(scratch, name)
        for q in coverage.start_coverage_windows(spark, os.path.join(src, "*"), out, os.path.join(scratch, f"ck-{name}"),
                                                 available_now=True, max_files_per_trigger=files).values():
            q.awaitTermination()
        rows = coverage.read_coverage_table(spark, out, "status_count").collect()
        assert [(r.window_start, r.status_count) for r in rows] == [(dt.datetime(2026, 3, 1), 2)]
        assert [r.seq for r in spark.read.parquet(os.path.join(out, "status_count", "late")).collect()] == [5]


def test_trip_queries_match_sql(spark, sf001, odd):
    for data in (sf001, odd):
        for name in ["trip_details", "daily_trip_fares", "daily_trip_fares_completed",
                     "completed_trip_summary", "unapplied_trip_ends", "quarantined_trip_events",
                     "trip_event_outcomes", "trip_details_by_id"]:
            assert_matches(getattr(trips, f"{name}_from_tables")(spark, data), data,
                           getattr(trips, f"{name.upper()}_SQL"))


def test_trip_stream_restart_neither_loses_nor_repeats(spark, sf0001, scratch):
    recs = spark.read.parquet(os.path.join(sf0001, "stream_records.parquet"))
    bucket = F.least(F.floor(F.percent_rank().over(Window.orderBy("seq")) * 4), F.lit(3)).cast("int")
    staged = recs.withColumn("_b", bucket)
    source = os.path.join(scratch, "records")
    root, ckpt = os.path.join(scratch, "trips"), os.path.join(scratch, "ckpt")

    def run():
        for q in trip_state.start_trip_state(spark, os.path.join(source, "*"), root, ckpt,
                                             available_now=True, max_files_per_trigger=1):
            q.awaitTermination()

    for parts in ((0, 1), (2, 3)):
        for i in parts:
            (staged.where(F.col("_b") == i).drop("_b").coalesce(1).sortWithinPartitions("seq")
             .write.parquet(os.path.join(source, f"part={i:03d}")))
        run()
        if parts == (0, 1):
            trip_state.compact_trip_changes(spark, root)
            # As if the job had stopped before it recorded its last batch as done.
            for name in ("1", ".1.crc"):
                os.remove(os.path.join(ckpt, "fold", "commits", name))
    run()  # nothing new: nothing changes
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    current = trip_state.current_trips(spark, root)
    assert rows(current.drop(*trip_state.COUNTS)) == rows(trips.trip_details(recs))
    assert rows(trip_state.unapplied_trip_ends(spark, root)) == rows(trips.unapplied_trip_ends(recs))
    assert rows(trip_state.trip_event_outcomes(spark, root)) == rows(trips.trip_event_outcomes(recs))
    dead = spark.read.parquet(os.path.join(root, "quarantined_trip_events")).drop("batch_id")
    assert rows(dead.drop("data")) == rows(trips.quarantined_trip_events(recs).drop("data"))
    ends = current.agg(F.sum("applied_ends")).first()[0]
    assert ends == trips.trip_event_outcomes(recs).where("stream = 'trip_end'").first().processed
    assert rows(trip_state.current_fares(spark, root)) == rows(trips.daily_trip_fares(trips.trip_details(recs)))
    log = spark.read.parquet(os.path.join(root, "fare_changes"))
    batches = trips.fare_refresh_log(staged, F.col("_b"))
    assert rows(log.select("batch_id", *batches.columns[1:])) == rows(batches)
    shutil.rmtree(os.path.join(root, "changes", "batch_id=3"))
    (staged.limit(5).drop("_b").write.parquet(os.path.join(source, "part=004")))
    with pytest.raises(Exception, match="missing"):
        run()


def test_trip_batches_fold_onto_the_state_without_a_call_per_trip(spark):
    start = lambda seq, trip: _rec(seq, "trip_start", {"trip_id": trip, "vendor_id": seq}, None)
    end = lambda seq, trip, **fields: _rec(seq, "trip_end", {"trip_id": trip, **fields}, None)
    # Made-up events: A restarts in the second batch, B ends in it, C ends before it starts, D never starts.
    batches = [[start(1, "A"), end(2, "A", fare_amount="5"), start(3, "B"), end(4, "C"), end(5, "D")],
               [end(11, "A", fare_amount="6"), start(12, "A"), end(13, "A", rate_code="x"), end(14, "A", rate_code=None),
                end(15, "B", fare_amount="7"), end(16, "D"), start(17, "C")]]
    state = spark.createDataFrame([], f"trip_id string, {trip_state.STATE_SCHEMA}")
    for rows in batches:
        state = trip_state.trip_changes(spark.createDataFrame(rows, REC), state)
    assert "Pandas" not in state._jdf.queryExecution().toString()
    figures = {r.trip_id: (r.start_seq, r.vendor_id, r.fare_amount, r.rate_code, r.is_completed, r.applied_ends, r.unapplied_ends)
               for r in state.collect()}
    assert figures == {"A": (12, "12", None, None, True, 2, 2), "B": (3, "3", "7", None, True, 1, 0),
                       "C": (17, "17", None, None, False, 0, 1), "D": (None, None, None, None, None, 0, 2)}


def test_fare_log_has_moved_and_lost_dates(spark):
    start = lambda seq, trip, day: _rec(seq, "trip_start", {"trip_id": trip, "pickup_datetime": f"2026-03-0{day} 10:00:00"}, None)
    end = lambda seq, trip, fare: _rec(seq, "trip_end", {"trip_id": trip, "fare_amount": fare}, None)
    # Made-up events: A moves from the 1st to the 2nd, which leaves the 1st without trips, and back again.
    rows = [start(1, "A", 1), end(2, "A", "5"), start(3, "B", 2), start(11, "A", 2), end(12, "C", "9"),
            end(21, "A", "7"), end(22, "B", "0"), start(31, "A", 1), end(32, "A", "7")]
    log = trips.fare_refresh_log(spark.createDataFrame(rows, REC), F.floor(F.col("seq") / 10))
    figures = lambda r: (r.batch_end, r.pickup_date[-1], r.count_trips, float(r.total_fare), r.min_fare is None)
    assert sorted(map(figures, log.collect())) == [
        (0, "1", 1, 5, False), (0, "2", 1, 0, False), (1, "1", 0, 0, True), (1, "2", 2, 0, False),
        (2, "2", 2, 7, False), (3, "1", 1, 7, False), (3, "2", 1, 0, False)]
