"""Jobs over production reports and scrap reports.

Every job here starts from the deduplicated reports (one row per report_no)
and expresses its work as hash aggregations, window functions or equi-joins on
the machine address, so Spark plans partial aggregation before each shuffle
and pushes the column selection into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators.sequence import hour_bucket, ordered_scan
from millstream.operators.windows import sum_or_null, window_end, window_start, window_start_ms
from millstream.sources.reports import good_and_scrap, unique_reports
from millstream.sources.tables import read_table
from millstream.sources.versions import known_ips

TEN_SECONDS_MS = 10_000
THIRTY_SECONDS_MS = 30_000


def report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report number with its first arrival and number of copies."""
    return unique_reports(read_table(spark, data_dir, "product_reports"))


def report_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report twice, tagged 'map1' and 'map2', from a single read of the input."""
    r = unique_reports(read_table(spark, data_dir, "product_reports"))
    tags = F.explode(F.array(F.lit("map1"), F.lit("map2"))).alias("tag")
    return r.select(tags, "report_no", "ip", "log_time", "cnt")


def write_fanout(spark: SparkSession, data_dir: str, map1_dir: str, map2_dir: str) -> None:
    """Write the 'map1' and 'map2' copies of every report to their own outputs, reading the input once."""
    from pyspark import StorageLevel

    both = report_fanout(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        both.where(F.col("tag") == "map1").write.mode("overwrite").parquet(map1_dir)
        both.where(F.col("tag") == "map2").write.mode("overwrite").parquet(map2_dir)
    finally:
        both.unpersist()


def parts_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and scrap parts per machine with a running total after every row.

    The running sum is an ordered scan per ip cut into hourly pieces, so a
    machine that sends a large share of all reports is still summed by many
    tasks; the pieces are stitched by a per-(ip, hour) partial sum.
    """
    parts = good_and_scrap(
        read_table(spark, data_dir, "product_reports"), read_table(spark, data_dir, "scrap_reports")
    )
    # 'good' sorts before 'scrap', which is the order the totals are defined in;
    # rows without a time come after every timed row of their machine.
    untimed = F.col("event_ms").isNull()
    scanned = ordered_scan(
        parts.withColumn("_untimed", untimed),
        keys=["ip"],
        order=["_untimed", "event_ms", "source", "source_id"],
        bucket=F.when(untimed, F.lit(2**62)).otherwise(F.floor(F.col("event_ms") / F.lit(3_600_000))).cast("long"),
        running_sum={"running_parts": F.col("parts")},
    )
    return scanned.select("source", "source_id", "ip", "event_ms", "parts", "running_parts")


def parts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good, scrap and combined parts per machine over the whole input."""
    parts = good_and_scrap(
        read_table(spark, data_dir, "product_reports"), read_table(spark, data_dir, "scrap_reports")
    )
    good = sum_or_null(F.when(F.col("source") == "good", F.col("parts")))
    scrap = sum_or_null(F.when(F.col("source") == "scrap", F.col("parts")))
    return (
        parts.groupBy("ip")
        .agg(good.alias("good"), scrap.alias("scrap"))
        .withColumn("total", F.coalesce("good", F.lit(0)) + F.coalesce("scrap", F.lit(0)))
    )


def report_scan_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (report, scan) pair of one machine inside one 10-second window.

    An equi-join on (ip, window start): both sides are shuffled on that pair,
    so a busy machine is spread over all its windows instead of one task.
    """
    r = unique_reports(read_table(spark, data_dir, "product_reports")).where(
        F.col("ip").isNotNull() & F.col("log_time").isNotNull()
    )
    s = read_table(spark, data_dir, "operator_scans").where(F.col("ip").isNotNull())
    r = r.select("report_no", "ip", "log_time", "cnt", window_start_ms("log_time", TEN_SECONDS_MS).alias("_w"))
    s = s.select("scan_id", F.col("ip").alias("_sip"), "badge", "action",
                 window_start_ms("scan_time", TEN_SECONDS_MS).alias("_sw"))
    j = r.join(s, (r["ip"] == s["_sip"]) & (r["_w"] == s["_sw"]), "inner")
    return j.select(
        "report_no", "scan_id", "ip", F.timestamp_millis("_w").alias("window_start"),
        "log_time", "cnt", "badge", "action",
    )


def good_scrap_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and 10-second window seen on either side: good, scrap and total parts.

    A co-group is a tagged union grouped once; no join and no Python.
    """
    parts = good_and_scrap(
        read_table(spark, data_dir, "product_reports"), read_table(spark, data_dir, "scrap_reports")
    ).where(F.col("event_ms").isNotNull())
    g = parts.groupBy("ip", window_start_ms("event_ms", TEN_SECONDS_MS).alias("_w")).agg(
        sum_or_null(F.when(F.col("source") == "good", F.col("parts"))).alias("good"),
        sum_or_null(F.when(F.col("source") == "scrap", F.col("parts"))).alias("scrap"),
    )
    return g.select(
        "ip", F.timestamp_millis("_w").alias("window_start"), "good", "scrap",
        (F.coalesce("good", F.lit(0)) + F.coalesce("scrap", F.lit(0))).alias("total"),
    )


def output_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported output per machine in 30-second windows, with each window's end."""
    r = unique_reports(read_table(spark, data_dir, "product_reports")).where(F.col("log_time").isNotNull())
    g = r.groupBy("ip", window_start_ms("log_time", THIRTY_SECONDS_MS).alias("_w")).agg(
        sum_or_null("cnt").alias("c_sum")
    )
    return g.select("ip", F.timestamp_millis(F.col("_w") + F.lit(THIRTY_SECONDS_MS)).alias("window_end"), "c_sum")


def union_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and scrap parts unioned, per machine and 10-second window: first time and total."""
    parts = good_and_scrap(
        read_table(spark, data_dir, "product_reports"), read_table(spark, data_dir, "scrap_reports")
    ).where(F.col("event_ms").isNotNull())
    g = parts.groupBy("ip", window_start_ms("event_ms", TEN_SECONDS_MS).alias("_w")).agg(
        F.min("event_ms").alias("_first"), sum_or_null("parts").alias("total")
    )
    return g.select(
        "ip",
        F.timestamp_millis("_w").alias("window_start"),
        F.date_format(F.timestamp_millis("_first"), "yyyy-MM-dd HH:mm:ss").alias("first_time"),
        "total",
    )


def output_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract/add changelog of the running output sum per machine, in arrival order.

    The running sum and row numbers come from one ordered scan per ip cut by
    arrival hour; each report then gives its '-' row (previous total) and '+'
    row (new total) from a two-element explode, no second pass.
    """
    r = unique_reports(read_table(spark, data_dir, "product_reports"))
    scanned = ordered_scan(
        r,
        keys=["ip"],
        order=["first_arrival", "report_no"],
        bucket=hour_bucket("first_arrival"),
        position="seq",
        running_sum={"_total": F.col("cnt").cast("long")},
        keep_partitioning=True,
    )
    # The total before a report is the running total of the report before it;
    # the second scan reuses the first one's partitioning (no new shuffle).
    before = ordered_scan(
        scanned,
        keys=["ip"],
        order=["first_arrival", "report_no"],
        bucket=hour_bucket("first_arrival"),
        prev={"_pt": ["_total"]},
    )
    rows = F.explode(
        F.array(
            F.struct(F.lit("-").alias("op"), F.col("_pt._total").alias("c_sum"), (F.col("seq") > 1).alias("_keep")),
            F.struct(F.lit("+").alias("op"), F.col("_total").alias("c_sum"), F.lit(True).alias("_keep")),
        )
    ).alias("_e")
    return (
        before.select("ip", F.col("seq").cast("long").alias("seq"), "report_no", rows)
        .where(F.col("_e._keep"))
        .select("ip", "seq", F.col("_e.op").alias("op"), "report_no", F.col("_e.c_sum").alias("c_sum"))
    )


def report_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: reports, mean and largest arrival delay, and the share later than a minute."""
    r = unique_reports(read_table(spark, data_dir, "product_reports"))
    d = r.withColumn("_d", F.unix_millis("first_arrival") - F.col("log_time"))
    return d.groupBy("ip").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("_d").alias("mean_delay_ms"),
        F.max("_d").alias("max_delay_ms"),
        (F.sum(F.when(F.col("_d") > 60_000, 1).otherwise(0)) / F.count(F.lit(1))).alias("late_share"),
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report with its validity and each reason it fails.

    The address check is a left join against the distinct addresses of the
    version table (small; adaptive execution broadcasts it when it is).
    """
    r = unique_reports(read_table(spark, data_dir, "product_reports"))
    known = known_ips(read_table(spark, data_dir, "machine_versions")).select(
        F.col("ip").alias("_kip"), F.lit(True).alias("_known")
    )
    j = r.join(known, r["ip"] == known["_kip"], "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("cnt").isNull(), F.lit("null_cnt")),
            F.when(F.col("cnt") < 0, F.lit("negative_cnt")),
            F.when(F.col("cnt") > 1_000_000, F.lit("huge_cnt")),
            F.when(F.col("_known").isNull(), F.lit("unknown_ip")),
            F.when(F.col("log_time").isNull(), F.lit("null_time")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select(
        "report_no", "ip", F.timestamp_millis("log_time").alias("log_time"), "cnt",
        (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
    )


def unknown_machine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and scrap reports whose address no machine version names (null addresses included)."""
    parts = good_and_scrap(
        read_table(spark, data_dir, "product_reports"), read_table(spark, data_dir, "scrap_reports")
    )
    known = known_ips(read_table(spark, data_dir, "machine_versions"))
    # A null address never equals a known one, so the anti join keeps it.
    out = parts.join(known, "ip", "left_anti")
    return out.select("source", F.col("source_id").alias("id"), "ip", "event_ms", "parts")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
_UNIQUE_REPORTS = (
    "select report_no, min(ip) ip, min(log_time) log_time, min(cnt) cnt, min(arrival_ts) first_arrival, "
    "count(*) copies from product_reports group by report_no"
)
_PARTS = (
    f"select 'good' source, report_no source_id, ip, log_time event_ms, cast(cnt as bigint) parts from ({_UNIQUE_REPORTS}) "
    "union all select 'scrap', scrap_id, ip, scrap_time, qty from scrap_reports"
)
REPORT_DEDUP_SQL = _UNIQUE_REPORTS
REPORT_FANOUT_SQL = f"""
with r as ({_UNIQUE_REPORTS})
select 'map1' tag, report_no, ip, log_time, cnt from r
union all select 'map2', report_no, ip, log_time, cnt from r
"""
PARTS_TOTAL_SQL = f"""
select ip, cast(sum(parts) filter (where source = 'good') as bigint) good,
       cast(sum(parts) filter (where source = 'scrap') as bigint) scrap,
       cast(coalesce(sum(parts) filter (where source = 'good'), 0)
            + coalesce(sum(parts) filter (where source = 'scrap'), 0) as bigint) total
from ({_PARTS}) p group by ip
"""
PARTS_RUNNING_TOTAL_SQL = f"""
select source, source_id, ip, event_ms, parts,
       cast(sum(parts) over (partition by ip order by event_ms nulls last, source, source_id
                             rows between unbounded preceding and current row) as bigint) running_parts
from ({_PARTS}) p
"""
GOOD_SCRAP_COGROUP_SQL = f"""
select ip, make_timestamp((event_ms - event_ms % 10000) * 1000) window_start,
       cast(sum(parts) filter (where source = 'good') as bigint) good,
       cast(sum(parts) filter (where source = 'scrap') as bigint) scrap,
       cast(coalesce(sum(parts) filter (where source = 'good'), 0)
            + coalesce(sum(parts) filter (where source = 'scrap'), 0) as bigint) total
from ({_PARTS}) p where event_ms is not null group by ip, event_ms - event_ms % 10000
"""
OUTPUT_TUMBLE_SUM_SQL = f"""
select ip, make_timestamp((log_time - log_time % 30000 + 30000) * 1000) window_end, cast(sum(cnt) as bigint) c_sum
from ({_UNIQUE_REPORTS}) r where log_time is not null group by ip, log_time - log_time % 30000
"""
UNION_WINDOW_SQL = f"""
select ip, make_timestamp((event_ms - event_ms % 10000) * 1000) window_start,
       strftime(make_timestamp(min(event_ms) * 1000), '%Y-%m-%d %H:%M:%S') first_time, cast(sum(parts) as bigint) total
from ({_PARTS}) p where event_ms is not null group by ip, event_ms - event_ms % 10000
"""
REPORT_SCAN_WINDOW_JOIN_SQL = f"""
select r.report_no, s.scan_id, r.ip, make_timestamp((r.log_time - r.log_time % 10000) * 1000) window_start,
       r.log_time, r.cnt, s.badge, s.action
from ({_UNIQUE_REPORTS}) r join operator_scans s
  on r.ip = s.ip and r.log_time - r.log_time % 10000 = s.scan_time - s.scan_time % 10000
"""
OUTPUT_CHANGELOG_SQL = f"""
with r as (
  select ip, report_no, row_number() over (partition by ip order by first_arrival, report_no) seq,
         cast(sum(cnt) over (partition by ip order by first_arrival, report_no
                             rows between unbounded preceding and current row) as bigint) c_sum
  from ({_UNIQUE_REPORTS}) u),
l as (select *, lag(c_sum) over (partition by ip order by seq) prev from r)
select ip, seq, '+' op, report_no, c_sum from l
union all select ip, seq, '-' op, report_no, prev from l where seq > 1
"""
REPORT_ARRIVAL_DELAY_SQL = f"""
select ip, count(*) reports, avg(epoch_ms(first_arrival) - log_time) mean_delay_ms,
       max(epoch_ms(first_arrival) - log_time) max_delay_ms,
       avg(case when epoch_ms(first_arrival) - log_time > 60000 then 1.0 else 0.0 end) late_share
from ({_UNIQUE_REPORTS}) r group by ip
"""
UNKNOWN_MACHINE_REPORTS_SQL = f"""
select source, source_id id, ip, event_ms, parts from ({_PARTS}) p
where ip is null or ip not in (select ip from machine_versions where ip is not null)
"""
REPORT_VALIDATION_SQL = f"""
select report_no, ip, make_timestamp(log_time * 1000) log_time, cnt,
       len(reasons) = 0 valid, reasons
from (select r.*, list_filter([
         case when cnt is null then 'null_cnt' end,
         case when cnt < 0 then 'negative_cnt' end,
         case when cnt > 1000000 then 'huge_cnt' end,
         case when ip is null or ip not in (select ip from machine_versions where ip is not null) then 'unknown_ip' end,
         case when log_time is null then 'null_time' end], lambda x: x is not null) reasons
      from ({_UNIQUE_REPORTS}) r)
"""
