"""Streams of reports, scraps and scans give the rows of the batch jobs, the last windows included."""

from pathlib import Path

from compare import assert_same_rows

from millstream.plans import reports as batch
from millstream.streaming import in_order, reports


def same(got, exp, columns=None):
    columns = columns or exp.columns
    assert_same_rows([tuple(r) for r in got.select(columns).collect()], [tuple(r) for r in exp.select(columns).collect()])


def test_window_join(spark, data_root, scratch):
    # Scans made up for the test: one 1.5 seconds after each report, so that many share its window.
    made = spark.read.parquet(f"{data_root}/odd/product_reports.parquet")
    made.write.parquet(f"{scratch}/product_reports.parquet")
    scans = made.selectExpr("report_no as scan_id", "ip", "coalesce(log_time, 0) + 1500 as scan_time", "'B1' as badge", "'in' as action")
    scans.dropDuplicates(["scan_id"]).write.parquet(f"{scratch}/operator_scans.parquet")
    exp = batch.report_scan_window_join(spark, scratch)
    assert exp.count() > 50
    same(reports.report_scan_join_stream(spark, scratch), exp)


def test_windows_over_two_streams(spark, data_root):
    d = f"{data_root}/odd"
    got = reports.window_parts_stream(spark, d).persist()
    same(got, batch.good_scrap_cogroup(spark, d))
    same(got, batch.union_window_job(spark, d), ["ip", "window_start", "first_time"])


def test_changelog(spark, data_root):
    d = f"{data_root}/odd"
    same(reports.output_changelog_stream(spark, d), batch.output_changelog(spark, d))


def test_sides_of_a_join_share_their_state(spark, scratch):
    rows = spark.createDataFrame([(1, "m", 86_400_000, 2, "B1", "in")], "id long, ip string, ms long, cnt int, badge string, action string")
    rows.write.parquet(f"{scratch}/rows")
    stream = spark.readStream.schema(rows.schema).parquet(f"{scratch}/rows")
    pairs = reports.report_scan_pairs(stream.selectExpr("id as report_no", "ip", "ms as log_time", "cnt"), stream.selectExpr("id as scan_id", "ip", "ms as scan_time", "badge", "action"))
    in_order.start_table(pairs, f"{scratch}/out", f"{scratch}/checkpoint", True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 1
    stores = [{p.name for p in partition.iterdir() if p.is_dir()} for partition in Path(scratch, "checkpoint/state").glob("*/0")]
    assert len(stores) == 2 and not any("left-keyToNumValues" in names for names in stores)
