import datetime as dt

from pyspark.sql import functions as F
from kpiworks.functions.records import to_decimal, to_double, with_payload
from kpiworks.functions.time import anchor_time_of_day, parse_export_time
from kpiworks.session import use_utc


def test_export_time_parsing(spark):
    texts = ["2026-04-02 14:47:48 UTC", "2026-03-21 23:47:07.038935 UTC", "2026-03-05 18:58:27",
             "", "not a date", "2026-02-30 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_export_time("t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2026, 4, 2, 14, 47, 48)
    assert got[1] == dt.datetime(2026, 3, 21, 23, 47, 7, 38935)
    assert got[2] == dt.datetime(2026, 3, 5, 18, 58, 27)
    assert got[3:] == [None, None, None, None]


def test_time_of_day_is_anchored_to_arrival(spark):
    rows = [("01:18:32", dt.datetime(2026, 3, 1, 1, 18, 34)),
            ("23:59:50", dt.datetime(2026, 3, 2, 0, 0, 5)),
            ("", dt.datetime(2026, 3, 2, 0, 0, 5)), ("9:00:00", dt.datetime(2026, 3, 2))]
    df = spark.createDataFrame(rows, "h string, a timestamp")
    got = [r.t for r in df.select(anchor_time_of_day("h", "a").alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 1, 18, 32), dt.datetime(2026, 3, 1, 23, 59, 50),
                   None, None]


def test_payload_decoding_never_fails(spark):
    # Payloads made up for the test, including invalid UTF-8 and cut-off JSON.
    data = [b'{"a": "1", "b": 2}', b"\xff\xfe{}", b'{"a": "1", bad', b"[1]", b'{"a": null}']
    df = spark.createDataFrame([(bytearray(d),) for d in data], "data binary")
    got = with_payload(df, ["a", "b"]).select(F.col("_obj").alias("o")).collect()
    assert got[0].o.a == "1" and got[0].o.b == "2"
    assert got[1].o is None and got[2].o is None and got[3].o is None
    assert got[4].o.a is None


def test_only_whole_json_objects_are_decoded(spark):
    # Payloads made up for the test: what follows or surrounds an object decides.
    use_utc(spark)
    cases = {'{"id":"5"}\n': "5", '\t{"id":"5"}': "5", '{"id":"5"}{"id":"6"}': None, '{"id":"5"} x}': None,
             "{'id':'5'}": None, '{"id":"a\nb"}': None, '{"id":"5"}}': None, '{"id":"5"}],[{"id":"6"}': None,
             '{"id":"5"},{"id":"6"}': None, '{"id":"5","id":"5"}': "5", '{"id":"a\\nb"}': "a\nb"}
    df = spark.createDataFrame([(bytearray(t.encode()),) for t in cases], "data binary")
    got = [r[0] for r in with_payload(df, ["id"]).select("_obj.id").collect()]
    assert got == list(cases.values())


def test_long_fractions_are_cut_to_microseconds(spark):
    df = spark.createDataFrame([("2026-03-21 23:47:07.038935999 UTC",)], "t string")
    assert df.select(parse_export_time("t")).first()[0] == dt.datetime(2026, 3, 21, 23, 47, 7, 38935)


def test_number_conversions(spark):
    df = spark.createDataFrame([("4.0",), ("",), ("x",), ("12.345",), (" 7 ",)], "t string")
    got = df.select(to_double("t").alias("d"), to_decimal("t").alias("m")).collect()
    assert [r.d for r in got] == [4.0, None, None, 12.345, 7.0]
    assert [str(r.m) if r.m is not None else None for r in got] == ["4.00", None, None, "12.35", "7.00"]


def test_decimal_rejects_non_numbers(spark):
    df = spark.createDataFrame([("NaN",), ("1e5",), ("-3.5",)], "t string")
    got = df.select(to_decimal(F.col("t")).alias("m")).collect()
    assert got[0].m is None and str(got[2].m) == "-3.50"
