"""The distributed ordered scan and the trip fold against plain sequential folds, on
generated event sequences (made up for the test)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kpiworks.operators.ordered import max_before
from kpiworks.plans import trips

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2026, 3, 1)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 500)), min_size=1, max_size=40),
       gaps=st.lists(st.integers(1, 50), min_size=40, max_size=40),
       block=st.integers(1, 7))
def test_max_before_equals_a_sequential_scan(spark, values, gaps, block):
    seqs, s = [], 0
    for g in gaps[:len(values)]:
        s += g
        seqs.append(s)
    rows = [(q, None if v is None else BASE + dt.timedelta(minutes=v)) for q, v in zip(seqs, values)]
    df = spark.createDataFrame(rows, "seq bigint, t timestamp")
    got = sorted(tuple(r) for r in max_before(df, "seq", "t", "m", rows_per_block=block)
                 .select("seq", "m").collect())
    expected, best = [], None
    for q, t in rows:
        expected.append((q, best))
        if t is not None and (best is None or t > best):
            best = t
    assert got == expected


event = st.tuples(st.sampled_from(["trip_start", "trip_end"]), st.sampled_from(["A", "B", "C"]),
                  st.one_of(st.none(), st.sampled_from(["1", "2.50", ""])),
                  st.one_of(st.none(), st.sampled_from(["x", "y"])))


def _payload(stream, trip, money, code):
    d = {"trip_id": trip}
    if stream == "trip_start":
        if money is not None:
            d["estimated_fare_amount"] = money
        if code is not None:
            d["pickup_datetime"] = code
    else:
        if money is not None:
            d["fare_amount"] = money
        if code is not None:
            d["rate_code"] = code
    return d


def _sequential(events):
    """Apply valid events one by one in seq order; ends not applied to the trip's final state
    (no start at all, or before its last start, a restart included) are unapplied."""
    state, ends = {}, []
    for seq, stream, d in events:
        money = "estimated_fare_amount" if stream == "trip_start" else "fare_amount"
        if money in d and d[money] == "":
            continue  # invalid: not a decimal number
        t = d["trip_id"]
        if stream == "trip_start":
            state[t] = {"start": seq, "fields": {k: v for k, v in d.items() if k != "trip_id"},
                        "done": False}
        else:
            ends.append((seq, t))
            if t in state and seq > state[t]["start"]:
                state[t]["fields"].update({k: v for k, v in d.items() if k != "trip_id"})
                state[t]["done"] = True
    unapplied = {seq for seq, t in ends if t not in state or seq < state[t]["start"]}
    return state, unapplied


@SETTINGS
@given(evs=st.lists(event, max_size=14))
def test_trip_fold_equals_a_sequential_fold(spark, evs):
    events = [(i + 1, s, _payload(s, t, m, c)) for i, (s, t, m, c) in enumerate(evs)]
    recs = spark.createDataFrame(
        [(q, s, bytearray(json.dumps(d).encode())) for q, s, d in events] or [],
        "seq bigint, stream string, data binary")
    state, unapplied = _sequential(events)
    got = {r.trip_id: r for r in trips.trip_details(recs).collect()}
    assert set(got) == set(state)
    for t, st_ in state.items():
        f = st_["fields"]
        assert got[t].is_completed == st_["done"]
        assert got[t].rate_code == f.get("rate_code")
        assert got[t].pickup_datetime == f.get("pickup_datetime")
        fare = f.get("fare_amount")
        assert (got[t].fare_amount is None) == (fare is None)
    assert {r.seq for r in trips.unapplied_trip_ends(recs).collect()} == unapplied
