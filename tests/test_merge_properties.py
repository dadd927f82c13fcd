"""Properties of the keyed merges over generated small tables (NULL keys included)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpiworks.operators.merge import (assign_surrogate_keys, merge_new_keys, merge_upsert,
                                      put_items, replace_by_key)

SCHEMA = "k int, v string"
keys = st.one_of(st.none(), st.integers(0, 6))
vals = st.one_of(st.none(), st.text("abc", max_size=2))
tables = st.lists(st.tuples(keys, vals), max_size=8)
unique_tables = tables.map(lambda rows: list({r[0]: r for r in rows if r[0] is not None}.values()))
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(map(repr, df.collect()))


@SETTINGS
@given(target=unique_tables, source=unique_tables)
def test_upsert_is_idempotent_and_keeps_untouched_rows(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    once = merge_upsert(t, s, ["k"])
    assert _rows(merge_upsert(once, s, ["k"])) == _rows(once)
    src = {k: v for k, v in source}
    expected = [(k, v) for k, v in target if k not in src] + list(src.items())
    assert sorted(map(repr, once.collect())) == \
        sorted(map(repr, spark.createDataFrame(expected, SCHEMA).collect()))


@SETTINGS
@given(target=tables, source=tables)
def test_replace_by_key_keeps_only_source_rows_for_its_keys(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    out = replace_by_key(t, s, ["k"])
    src_keys = {k for k, _ in source}
    kept = [r for r in target if r[0] not in src_keys]
    assert sorted(map(repr, out.collect())) == \
        sorted(map(repr, spark.createDataFrame(kept + source, SCHEMA).collect()))
    assert sorted(map(repr, replace_by_key(out, s, ["k"]).collect())) == sorted(map(repr, out.collect()))


@SETTINGS
@given(target=unique_tables, source=tables)
def test_insert_only_never_changes_existing_rows(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    once = merge_new_keys(t, s, ["k"])
    assert sorted(map(repr, merge_new_keys(once, s, ["k"]).collect())) == sorted(map(repr, once.collect()))
    got = {r.k: r.v for r in once.collect()}
    for k, v in target:
        assert got[k] == v
    assert set(got) == {k for k, _ in target} | {k for k, _ in source if k is not None}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 4), vals, st.integers(0, 100)), max_size=10))
def test_put_items_last_write_wins(spark, rows):
    src = spark.createDataFrame(rows, "k int, v string, seq int")
    out = put_items(spark.createDataFrame([], "k int, v string, seq int"), src, ["k"], "seq")
    best = {}
    for k, v, s in rows:
        if k not in best or s > best[k][1]:
            best[k] = (v, s)
    got = {r.k: (r.v, r.seq) for r in out.collect()}
    assert {k: s for k, (_, s) in got.items()} == {k: s for k, (_, s) in best.items()}


@SETTINGS
@given(n=st.integers(0, 25), start=st.integers(0, 50))
def test_surrogate_keys_are_unique_stable_and_above_existing(spark, n, start):
    existing = spark.createDataFrame([(start,)], "id bigint")
    base = dt.datetime(2026, 3, 1)
    new = spark.createDataFrame([(i, base + dt.timedelta(minutes=17 * i)) for i in range(n)],
                                "k int, ts timestamp")
    a = assign_surrogate_keys(existing, new, "id", F.date_trunc("hour", "ts"), [F.col("k")])
    b = assign_surrogate_keys(existing, new.repartition(3), "id", F.date_trunc("hour", "ts"),
                              [F.col("k")])
    ids = {r.k: r.id for r in a.collect()}
    assert ids == {r.k: r.id for r in b.collect()}
    assert sorted(ids.values()) == list(range(start + 1, start + 1 + n))
