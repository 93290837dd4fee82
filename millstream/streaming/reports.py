"""Reports of parts, scrap and badges as streams: window join, co-group, union and changelog.

Each function takes streams and returns one; the batch jobs of the same names
in `plans.reports` give the same rows.  Reports and scans may be late by
`LATENESS`; with several inputs the slowest one holds the watermark back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators.windows import sum_or_null
from millstream.sources.tables import read_table
from millstream.streaming.in_order import in_event_order, start_table
from millstream.streaming.jobs import FAR_AHEAD_MS
from millstream.streaming.replay import closing_row, replay

LATENESS = "1 day"
TEN_SECONDS = "10 seconds"


def timed(rows: DataFrame, ms: str) -> DataFrame:
    """Rows with a time, as `at`, with a watermark on it."""
    return rows.where(F.col(ms).isNotNull()).withColumn("at", F.timestamp_millis(ms)).withWatermark("at", LATENESS)


def unique_reports(reports: DataFrame) -> DataFrame:
    """Timed reports without resent copies; a report is remembered for as long as it may be late."""
    return timed(reports, "log_time").dropDuplicatesWithinWatermark(["report_no"])


def report_scan_pairs(reports: DataFrame, scans: DataFrame) -> DataFrame:
    """Every report with every scan of the same machine in the same 10-second window; both sides wait in state for each other."""
    left = unique_reports(reports).select("report_no", "ip", "log_time", "cnt", F.window("at", TEN_SECONDS).alias("w"))
    right = timed(scans, "scan_time").select("scan_id", F.col("ip").alias("scan_ip"), "badge", "action", F.window("at", TEN_SECONDS).alias("scan_w"))
    pairs = left.join(right, (F.col("ip") == F.col("scan_ip")) & (F.col("w") == F.col("scan_w")))
    return pairs.select("report_no", "scan_id", "ip", F.col("w.start").alias("window_start"), "log_time", "cnt", "badge", "action")


def window_parts(reports: DataFrame, scraps: DataFrame) -> DataFrame:
    """(ip, window_start, good, scrap, total, first_time) per machine and 10-second window of either stream."""
    none = F.lit(None).cast("long")
    good = unique_reports(reports).select("ip", "at", F.col("cnt").cast("long").alias("good"), none.alias("scrap"))
    scrap = timed(scraps, "scrap_time").select("ip", "at", none.alias("good"), F.col("qty").alias("scrap"))
    sums = good.unionByName(scrap).groupBy("ip", F.window("at", TEN_SECONDS).alias("w"))
    found = sums.agg(sum_or_null("good").alias("good"), sum_or_null("scrap").alias("scrap"), F.min("at").alias("first"))
    total = F.coalesce("good", F.lit(0)) + F.coalesce("scrap", F.lit(0))
    return found.select("ip", F.col("w.start").alias("window_start"), "good", "scrap", total.alias("total"), F.date_format("first", "yyyy-MM-dd HH:mm:ss").alias("first_time"))


def output_changes(reports: DataFrame) -> DataFrame:
    """(ip, seq, op, report_no, c_sum): each report takes back its machine's old total and gives the new one, in order of arrival."""
    # Ordered by arrival, which takes the place of the event time.
    rows = reports.select("ip", F.col("arrival_ts").alias("event_time"), "arrival_ts", "report_no", "cnt")

    def advance(carried, block):
        (seq, total), out = carried or (0, None), []
        block = block.drop_duplicates(["slot", "report_no"])  # copies of a report are equal, so they wait together
        for report, count in zip(block["report_no"], block["cnt"], strict=True):
            if seq:
                out.append((seq + 1, "-", report, total))
            if not pd.isna(count):
                total = (total or 0) + int(count)
            seq += 1
            out.append((seq, "+", report, total))
        found = pd.DataFrame(out, columns=["seq", "op", "report_no", "c_sum"]).assign(ip=block["ip"].iloc[0])
        return (seq, total), found.astype({"c_sum": "Int64"})[["ip", "seq", "op", "report_no", "c_sum"]]

    return in_event_order(rows, ["ip"], ["event_time", "report_no"], advance, "ip string, seq long, op string, report_no long, c_sum long", LATENESS)


def replayed(spark: SparkSession, data_dir: str, tables: dict[str, str], job) -> DataFrame:
    """What `job` writes when tables (name -> column of their times) are replayed, with a restart in between and closing rows."""
    rows = {name: read_table(spark, data_dir, name) for name in tables}
    ahead = {"arrival_ts": F.timestamp_millis(F.lit(FAR_AHEAD_MS)), "report_no": F.lit(-1)}
    closing = {name: closing_row(rows[name], **ahead, **{ms: F.lit(FAR_AHEAD_MS)}) for name, ms in tables.items()}
    start = lambda streams, work, checkpoint: start_table(job(*streams.values()), f"{work}/results", checkpoint, True)
    arrival = lambda name: F.unix_millis("arrival_ts") if "arrival_ts" in rows[name].columns else F.col(tables[name])
    return spark.read.parquet(replay(spark, {name: (rows[name], arrival(name)) for name in tables}, start, 2, closing=closing) + "/results")


def report_scan_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and badge scans of one machine within 10 seconds, joined as two streams."""
    return replayed(spark, data_dir, {"product_reports": "log_time", "operator_scans": "scan_time"}, report_scan_pairs)


def window_parts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and scrapped parts per machine and 10-second window, from two streams."""
    return replayed(spark, data_dir, {"product_reports": "log_time", "scrap_reports": "scrap_time"}, window_parts)


def output_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog of each machine's running output, kept up to date by a stream."""
    return replayed(spark, data_dir, {"product_reports": "log_time"}, output_changes)
