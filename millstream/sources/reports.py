"""Production, scrap and operator-scan reports.

Production reports can be resent: rows sharing `report_no` are copies of one
report.  `unique_reports` reduces them to one row per report with one
aggregation on `report_no` (partial aggregation before the shuffle, so a resend
storm costs one narrow row per map task, not one per copy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["report_no", "ip", "log_time", "cnt", "arrival_ts"]


def unique_reports(reports: DataFrame) -> DataFrame:
    """One row per report_no: the values of its earliest-arrived copy, with first_arrival and copies."""
    first = F.min(F.struct("arrival_ts", "ip", "log_time", "cnt")).alias("_f")
    return (
        reports.groupBy("report_no")
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(
            "report_no",
            F.col("_f.ip").alias("ip"),
            F.col("_f.log_time").alias("log_time"),
            F.col("_f.cnt").alias("cnt"),
            F.col("_f.arrival_ts").alias("first_arrival"),
            "copies",
        )
    )


def good_and_scrap(reports: DataFrame, scraps: DataFrame) -> DataFrame:
    """Good-part reports (one per report_no) and scrap reports as one table of parts.

    Columns: source ('good' or 'scrap'), source_id, ip, event_ms, parts (bigint).
    """
    good = unique_reports(reports).select(
        F.lit("good").alias("source"),
        F.col("report_no").alias("source_id"),
        "ip",
        F.col("log_time").alias("event_ms"),
        F.col("cnt").cast("long").alias("parts"),
    )
    scrap = scraps.select(
        F.lit("scrap").alias("source"),
        F.col("scrap_id").alias("source_id"),
        "ip",
        F.col("scrap_time").alias("event_ms"),
        F.col("qty").cast("long").alias("parts"),
    )
    return good.unionByName(scrap)


def blank_to_null(text_col) -> F.Column:
    """Trimmed text, null when null or blank."""
    t = F.trim(text_col)
    return F.when(t != "", t)
