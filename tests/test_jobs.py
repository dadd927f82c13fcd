"""End-to-end runs of the jobs over files they read, write, publish and archive."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiworks.plans import clickstream, commerce, rentals, telemetry
from kpiworks.sources.tables import read_table
from kpiworks.sources.versions import (archive_recorded, current_version, publish, record_processed,
                                       watch_new_files)
from kpiworks.streaming import coverage, jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rounded(df):
    """Rows with sums and means rounded, as their order of addition differs."""
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def _write_csv(df, folder, name):
    tmp = os.path.join(folder, f"_{name}")
    df.coalesce(1).write.option("header", True).option("nullValue", "").csv(tmp)
    src = glob.glob(os.path.join(tmp, "*.csv"))[0]
    os.rename(src, os.path.join(folder, name))


def _plays_text(df):
    return df.select("user_id", "track_id",
                     F.date_format("listen_time", "yyyy-MM-dd HH:mm:ss").alias("listen_time"))


def test_order_arrival_job(spark, sf0001, scratch):
    orders = read_table(spark, sf0001, "shop_orders")
    lines = read_table(spark, sf0001, "order_lines")
    watched = os.path.join(scratch, "in")
    for d in ("shop_orders", "order_lines"):
        os.makedirs(os.path.join(watched, d))
    # One file of orders whose item count is blanked for the test (it fails its contract),
    # and one with the other orders that have an item count.
    bad = F.pmod(F.col("order_id"), F.lit(10)) == 0
    _write_csv(orders.where(bad).withColumn("num_of_item", F.lit(None).cast("bigint")),
               os.path.join(watched, "shop_orders"), "o-bad.csv")
    good_orders = orders.where(~bad & F.col("num_of_item").isNotNull())
    _write_csv(good_orders, os.path.join(watched, "shop_orders"), "o-ok.csv")
    _write_csv(lines, os.path.join(watched, "order_lines"), "l.csv")
    wh, arch = os.path.join(scratch, "wh"), os.path.join(scratch, "archive")
    assert commerce.run_order_arrivals(spark, watched, arch, wh, os.path.join(scratch, "ck")) == [0]
    rep = {os.path.basename(r.file_path): r for r in
           spark.read.parquet(os.path.join(wh, "file_reports")).collect()}
    assert rep["o-bad.csv"].failing_columns == ["num_of_item"] and not rep["o-bad.csv"].passes
    assert rep["o-ok.csv"].passes and rep["l.csv"].passes and rep["l.csv"].gate_open
    expected = commerce.daily_order_summary(commerce.order_category_summary(good_orders, lines))
    got = spark.read.parquet(current_version(spark, wh, "daily_order_summary"))
    assert [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in sorted(got.collect())] == \
        [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in sorted(expected.collect())]
    assert sorted(os.path.relpath(p, arch) for p in glob.glob(os.path.join(arch, "*", "*.csv"))) == [
        "order_lines/l.csv", "shop_orders/o-bad.csv", "shop_orders/o-ok.csv"]


def _order_files(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(rows) + "\n")


def test_valid_order_files_wait_for_each_other(spark, scratch):
    # Made-up orders and lines: they arrive in separate runs, and later lines belong to earlier orders.
    watched, arch, wh, ck = (os.path.join(scratch, n) for n in ("in", "archive", "wh", "ck"))
    orders, lines = (os.path.join(watched, d) for d in ("shop_orders", "order_lines"))
    os.makedirs(orders)
    os.makedirs(lines)
    run = lambda: commerce.run_order_arrivals(spark, watched, arch, wh, ck)
    daily = lambda: {str(r[0]): (r[1], r[2]) for r in spark.read.parquet(current_version(spark, wh, "daily_order_summary")).collect()}
    order_head, line_head = "order_id,user_id,num_of_item,status,created_at", "sale_price,id,order_id,user_id,product_id,status,created_at"
    _order_files(orders, "a.csv", [order_head, "1,7,1,Complete,2026-03-01 10:00:00", "2,8,2,Returned,2026-03-02 10:00:00"])
    _order_files(orders, "bad.csv", [order_head, "3,,1,Complete,2026-03-01 10:00:00"])
    _order_files(orders, "empty.csv", [order_head])
    assert run() == [] and current_version(spark, wh, "daily_order_summary") is None
    assert sorted(os.listdir(orders)) == ["a.csv", "empty.csv"]  # valid files wait, the rejected one is set aside
    reports = {os.path.basename(r.file_path): r.failing_columns for r in spark.read.parquet(os.path.join(wh, "file_reports")).collect()}
    assert reports == {"a.csv": [], "bad.csv": ["user_id"], "empty.csv": []}
    _order_files(lines, "a.csv", [line_head, "5.0,1,1,7,1,Complete,x"])
    _order_files(lines, "suffix.csv", [line_head, "5.0f,9,1,7,1,Complete,x"])
    assert run() == [1] and daily() == {"2026-03-01": (1, 5.0)} and os.listdir(orders) == os.listdir(lines) == []
    _order_files(lines, "b.csv", [line_head, "2.5,2,2,8,1,Complete,x", "1.0,3,1,7,1,Complete,x"])
    assert run() == [] and daily() == {"2026-03-01": (1, 5.0)}
    _order_files(orders, "c.csv", [order_head, "4,9,1,Complete,2026-03-05 10:00:00"])
    assert run() == [3] and daily() == {"2026-03-01": (1, 6.0), "2026-03-02": (1, 5.0)}
    assert run() == [] and sorted(os.listdir(os.path.join(arch, "shop_orders"))) == ["a.csv", "bad.csv", "c.csv", "empty.csv"]


def read_details(spark, ids):
    schema = "id bigint, category string, body string, amenities string, bathrooms decimal(3,1), bedrooms decimal(3,1), " \
             "fee decimal(10,2), has_photo string, pets_allowed string, price_display string, price_type string, square_feet int, " \
             "address string, cityname string, state string, latitude decimal(10,7), longitude decimal(10,7)"
    return spark.createDataFrame([(i, *[None] * 16) for i in ids], schema)


def test_rental_metrics_job(spark, sf0001, scratch):
    paths = rentals.run_rental_metrics(spark, sf0001, scratch)
    assert set(paths) == {"transaction_metrics", "user_metrics", "location_performance",
                          "vehicle_performance"}
    got = spark.table("user_metrics")
    assert _rows(got) == _rows(rentals.user_metrics_from_tables(spark, sf0001))


def _split_records(spark, sf0001, scratch, parts=4):
    recs = spark.read.parquet(os.path.join(sf0001, "stream_records.parquet"))
    src = os.path.join(scratch, "records")
    bucket = F.least(F.floor(F.percent_rank().over(Window.orderBy("seq")) * parts), F.lit(parts - 1))
    for i in range(parts):
        (recs.withColumn("_b", bucket).where(F.col("_b") == i).drop("_b").coalesce(1)
         .sortWithinPartitions("seq").write.parquet(os.path.join(src, f"part={i:03d}")))
    return recs, os.path.join(src, "*")


def test_click_delivery_stream(spark, sf0001, scratch):
    recs, src = _split_records(spark, sf0001, scratch)
    table, dead, ck = (os.path.join(scratch, n) for n in ("clicks", "dead", "ck"))
    for _ in range(2):
        jobs.start_click_delivery(spark, src, table, dead, ck, available_now=True).awaitTermination()
    assert _rows(spark.read.parquet(table).drop("batch_id")) == _rows(clickstream.enrich_clickstream(recs))
    assert _rows(spark.read.parquet(dead).drop("batch_id")) == _rows(clickstream.failed_click_records(recs))


def test_coverage_window_streams(spark, sf0001, scratch):
    _, src = _split_records(spark, sf0001, scratch)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    qs = coverage.start_coverage_windows(spark, src, out, ck, available_now=True)
    for q in qs.values():
        q.awaitTermination()
    coverage.register_coverage_tables(spark, out)
    hours = spark.table("status_count").select("partition_hour").distinct().collect()
    assert all(isinstance(r.partition_hour, str) and len(r.partition_hour) == 2 for r in hours)
    assert spark.table("signal_strength_by_operator").count() > 0


def test_coverage_windows_survive_a_restart(spark, sf0001, scratch):
    recs = spark.read.parquet(os.path.join(sf0001, "stream_records.parquet"))
    bucket = F.least(F.floor(F.percent_rank().over(Window.orderBy("seq")) * 4), F.lit(3))
    staged = recs.withColumn("_b", bucket)

    def write(src, parts):
        for i in parts:
            (staged.where(F.col("_b") == i).drop("_b").coalesce(1).sortWithinPartitions("seq")
             .write.parquet(os.path.join(src, f"part={i:03d}")))

    def run(src, out, ck):
        qs = coverage.start_coverage_windows(spark, os.path.join(src, "*"), out, ck,
                                         available_now=True, max_files_per_trigger=1)
        for q in qs.values():
            q.awaitTermination()

    once_src, twice_src = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write(once_src, range(4))
    run(once_src, os.path.join(scratch, "out_a"), os.path.join(scratch, "ck_a"))
    for parts in ((0, 1), (2, 3)):
        write(twice_src, parts)
        run(twice_src, os.path.join(scratch, "out_b"), os.path.join(scratch, "ck_b"))
    typed = telemetry.accepted_records(telemetry.coverage_typed_records(recs))
    for name in coverage.COVERAGE_TABLES:
        a = _rows(coverage.read_coverage_table(spark, os.path.join(scratch, "out_a"), name))
        b = _rows(coverage.read_coverage_table(spark, os.path.join(scratch, "out_b"), name))
        assert [r[:2] for r in a] == [r[:2] for r in b] and len(a) > 0
        batch = getattr(telemetry, name)(typed)
        for streamed in ("out_a", "out_b"):
            rows = coverage.read_coverage_table(spark, os.path.join(scratch, streamed), name).select(batch.columns)
            assert _rounded(rows) == _rounded(batch)
    # Without the windows that were still open the job must not go on.
    shutil.rmtree(os.path.join(scratch, "out_b", "status_count", "progress"))
    write(twice_src, [4])
    with pytest.raises(Exception, match="is missing"):
        run(twice_src, os.path.join(scratch, "out_b"), os.path.join(scratch, "ck_b"))


def test_retried_click_batch_replaces_its_rows(spark, sf0001, scratch):
    recs = spark.read.parquet(os.path.join(sf0001, "stream_records.parquet")) \
        .where(F.col("stream") == "clicks")
    table, dead = os.path.join(scratch, "clicks"), os.path.join(scratch, "dead")
    for _ in range(2):
        jobs.deliver_click_batch(recs, 7, table, dead)
    assert spark.read.parquet(table).count() == clickstream.enrich_clickstream(recs).count()


def test_order_gate_stays_closed_when_a_dataset_has_no_passing_file(spark, sf0001, scratch):
    orders = read_table(spark, sf0001, "shop_orders")
    watched = os.path.join(scratch, "in")
    os.makedirs(os.path.join(watched, "shop_orders"))
    os.makedirs(os.path.join(watched, "order_lines"))
    _write_csv(orders, os.path.join(watched, "shop_orders"), "o.csv")
    # A made-up line file whose only line has a price that is not a number.
    with open(os.path.join(watched, "order_lines", "l.csv"), "w") as fh:
        fh.write("id,order_id,user_id,product_id,category,sale_price,status,created_at\n"
                 "1,1,1,1,c,abc,Complete,2026-03-01 10:00:00\n")
    wh, arch = os.path.join(scratch, "wh"), os.path.join(scratch, "archive")
    assert commerce.run_order_arrivals(spark, watched, arch, wh, os.path.join(scratch, "ck")) == []
    rep = {os.path.basename(r.file_path): r for r in
           spark.read.parquet(os.path.join(wh, "file_reports")).collect()}
    assert rep["l.csv"].failing_columns == ["sale_price"] and not rep["l.csv"].gate_open
    assert current_version(spark, wh, "daily_order_summary") is None
    assert [os.path.relpath(p, arch) for p in glob.glob(os.path.join(arch, "*", "*.csv"))] == ["order_lines/l.csv"]
    assert os.path.exists(os.path.join(watched, "shop_orders", "o.csv"))  # it waits for valid lines


def test_archived_files_keep_their_folders_and_replace_nothing(spark, tmp_path):
    incoming, archive = tmp_path / "in", tmp_path / "archive"

    def arrive(batch: int, files: dict[str, str]) -> int:
        for name, text in files.items():
            (incoming / name).parent.mkdir(parents=True, exist_ok=True)
            (incoming / name).write_text(text)
        record_processed(spark, str(tmp_path / "wh"), batch, [f"file:{incoming}/{n}" for n in files])
        return archive_recorded(spark, str(tmp_path / "wh"), str(incoming), str(archive))

    assert arrive(0, {"orders/d 1.csv": "a", "lines/d 1.csv": "b"}) == 2
    assert arrive(1, {"orders/d 1.csv": "c"}) == 1
    found = {str(p.relative_to(archive)): p.read_text() for p in archive.rglob("*.csv")}
    assert found == {"orders/d 1.csv": "a", "lines/d 1.csv": "b", "orders/d 1-2.csv": "c"}


def test_files_of_any_age_are_handed_over_once_and_together(spark, tmp_path):
    watched, batches = tmp_path / "in", []
    watched.mkdir()

    def arrive(names: list[str], days_old: int) -> None:
        for name in names:
            (watched / name).write_text("x")
            when = (watched / name).stat().st_mtime - days_old * 86400
            os.utime(watched / name, (when, when))
        watch_new_files(spark, str(watched), str(tmp_path / "ck"),
                        lambda paths, _: batches.append([os.path.basename(p) for p in paths]))

    arrive(["a", "b", "c"], 0)
    arrive(["old"], 10)
    arrive([], 0)
    assert batches == [["a", "b", "c"], ["old"]]
    arrive(["b"], 3)  # a new file under a name used before
    assert batches[2:] == [["b"]]


def test_a_failed_batch_of_files_comes_again(spark, tmp_path):
    watched, seen = tmp_path / "in", []
    watched.mkdir()

    def handle(paths, batch_id):
        seen.append((batch_id, [os.path.basename(p) for p in paths]))
        if len(seen) == 1:
            raise OSError("stopped for the test")

    (watched / "a").write_text("x")
    with pytest.raises(OSError):
        watch_new_files(spark, str(watched), str(tmp_path / "ck"), handle)
    (watched / "b").write_text("x")
    assert watch_new_files(spark, str(watched), str(tmp_path / "ck"), handle) == 1
    assert seen == [(0, ["a"]), (0, ["a"]), (1, ["b"])]
