import datetime as dt
import os

from kpiworks.operators.merge import merge_upsert


def test_merge_golden(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    once = merge_upsert(target, source, ["k"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, None), (3, "c")]
    twice = merge_upsert(once, source, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
