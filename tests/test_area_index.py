"""The streaming area index holds the batch job's rows, however its input is cut, repeated or interrupted."""

import json
import random

from compare import assert_same_rows
from pyspark.sql import functions as F

from millstream.plans import areas
from millstream.streaming import area_index


def batch_of(reports, versions):
    report = F.struct("report_no", "ip", "log_time", "cnt", "arrival_ts").alias("report")
    return reports.select(report).unionByName(versions.select(F.struct("version_id", "ip", "area", "update_time").alias("version")), allowMissingColumns=True)


def documents(spark, folder):
    return [tuple(r) for r in area_index.read_index(spark, folder).select("ip", "area", "window_end", "c_sum", "doc_id").collect()]


def test_any_cut_with_repeated_batches(spark, data_root, scratch, seed=2, cuts=3):
    d = f"{data_root}/odd"
    reports, versions = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("product_reports", "machine_versions"))
    order = random.Random(seed).sample(range(cuts), cuts)
    for i, k in enumerate(order):
        part = batch_of(*(t.where(F.pmod(F.xxhash64(c, F.lit(seed)), F.lit(cuts)) == k) for t, c in ((reports, "report_no"), (versions, "version_id"))))
        for _ in range(1 + (i == 1)):  # the second batch is retried
            area_index.merge_batch(part, scratch, i)
    area_index.merge_batch(batch_of(reports.limit(50), versions.limit(50)), scratch, cuts)  # rows that arrive again
    assert_same_rows(documents(spark, scratch), [tuple(r) for r in areas.area_output_job(spark, d).collect()])


def test_late_version_moves_documents(spark, scratch):
    # Machines, areas and reports are made up for the test.
    reports = spark.createDataFrame([(1, "m", 60_000, 5), (2, "m", 95_000, 7), (3, "m", 200_000, None), (4, "n", 60_000, 1)], "report_no long, ip string, log_time long, cnt int").withColumn("arrival_ts", F.current_timestamp())
    version = lambda *rows: spark.createDataFrame(rows, "version_id long, ip string, area string, update_time string")
    held = lambda: {(r.ip, r.area, r.window_end.minute * 60 + r.window_end.second): r.c_sum for r in area_index.read_index(spark, scratch).collect()}
    none = reports.where("false")
    area_index.merge_batch(batch_of(reports, version()), scratch, 0)
    assert held() == {}
    area_index.merge_batch(batch_of(none, version((1, "m", "A", "1970-01-01 00:00:00"))), scratch, 1)
    assert held() == {("m", "A", 90): 5, ("m", "A", 120): 7, ("m", "A", 210): None}
    late = batch_of(none, version((2, "m", None, "1970-01-01 00:01:31.000")))
    for _ in range(2):
        area_index.merge_batch(late, scratch, 2)
        assert held() == {("m", "A", 90): 5, ("m", None, 120): 7, ("m", None, 210): None}
    area_index.merge_batch(batch_of(none, version((3, "m", "C", "1970-01-01 00:01:00.000"))), scratch, 3)
    assert held() == {("m", "C", 90): 5, ("m", None, 120): 7, ("m", None, 210): None}


def test_streamed_with_restarts(spark, data_root):
    d = f"{data_root}/sf0.001"
    got, exp = area_index.area_output_stream_documents(spark, d), areas.area_output_job(spark, d)
    assert_same_rows([tuple(r) for r in got.select(exp.columns).collect()], [tuple(r) for r in exp.collect()])
    shown = {tuple(json.loads(r.doc).values()) for r in got.collect()}
    assert shown == {tuple(json.loads(r.doc).values()) for r in areas.area_output_documents(spark, d).collect()}
