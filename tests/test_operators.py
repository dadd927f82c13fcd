import datetime as dt

from pyspark.sql import functions as F

from kpiworks.functions.records import (decode_envelope, encode_envelope, encode_records,
                                        with_payload)
from kpiworks.operators.merge import update_existing
from kpiworks.plans import telemetry


def test_encode_records_round_trip(spark):
    rows = [(1, "a", 2.5, None), (2, 'q"uote', None, dt.datetime(2026, 3, 1, 10))]
    df = spark.createDataFrame(rows, "id bigint, name string, x double, t timestamp")
    enc = encode_records(df, "id")
    back = with_payload(enc, ["id", "name", "x", "t"]).select("partition_key", F.col("_obj").alias("o")).collect()
    got = {r.partition_key: (r.o.name, r.o.x) for r in back}
    assert got == {"1": ("a", "2.5"), "2": ('q"uote', None)}


def test_envelope_base64_round_trip(spark):
    payload = bytes(range(256)) * 2
    df = spark.createDataFrame([(bytearray(payload),)], "data binary")
    text = df.select(encode_envelope("data").alias("t")).collect()[0].t
    assert "\n" not in text and "\r" not in text
    back = spark.createDataFrame([(text,), ("not base64!",)], "t string") \
        .select(decode_envelope("t").alias("d")).collect()
    assert bytes(back[0].d) == payload and back[1].d is None


def test_update_existing_ignores_unknown_keys(spark):
    target = spark.createDataFrame([("A", "x", None), ("B", "y", "1")], "k string, a string, b string")
    patch = spark.createDataFrame([("A", None, "5", 1), ("A", "z", None, 2), ("C", "w", "9", 3)],
                                  "k string, a string, b string, seq int")
    out = sorted(tuple(r) for r in update_existing(target, patch, ["k"], "seq", ["a", "b"]).collect())
    assert out == [("A", "z", "5"), ("B", "y", "1")]


def test_late_records_carry_their_watermark(spark, sf0001):
    import os
    recs = spark.read.parquet(os.path.join(sf0001, "stream_records.parquet"))
    typed = telemetry.coverage_typed_records(recs)
    for r in telemetry.late_coverage_records(typed).collect():
        assert r.event_time <= r.watermark
