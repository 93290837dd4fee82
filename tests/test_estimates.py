"""Estimated distinct counts and quantiles stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from millstream.plans import areas
from millstream.plans import telemetry as T
from millstream.sources import versions as V
from millstream.sources.reports import blank_to_null


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_badges_per_area(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = areas.badges_per_area_approx(spark, d)
    scans = V.area_as_of(spark.read.parquet(f"{d}/operator_scans.parquet"),
                         spark.read.parquet(f"{d}/machine_versions.parquet"), "scan_time")
    exact = scans.groupBy(F.col("_ver.area").alias("a"), F.to_date(F.timestamp_millis("scan_time")).alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(blank_to_null(F.col("badge"))).alias("x"))
    j = est.join(exact, est["area"].eqNullSafe(exact["a"]) & (est["day"] == exact["d"]), "full")
    rows = j.collect()
    assert all(r["area"] == r["a"] and r["scans"] == r["n"] for r in rows)
    for r in rows:
        if r["x"] < 100:
            assert r["badges"] == r["x"]
        else:
            assert abs(r["badges"] - r["x"]) <= 0.05 * r["x"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_machines_per_hour(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    est = T.machines_reporting_approx(spark, d)
    exact = T.decoded(spark, d).groupBy(F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("ip", "machine_id")).alias("x"))
    rows = est.join(exact, "hour", "full").collect()
    assert all(r["rows"] == r["n"] and abs(r["machines"] - r["x"]) <= 0.05 * r["x"] for r in rows)
