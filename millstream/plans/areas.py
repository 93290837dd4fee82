"""Jobs that give facts the machine area valid at their time (the versioned dimension).

Every lookup is one as-of join (`sources.versions.area_as_of`): facts and
versions meet in one ordered scan per (machine, hour), never a range join,
and the aggregations after it are plain hash aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.layouts import area_document, plant_hour_group
from millstream.functions.timefmt import PLANT_OFFSET_MS
from millstream.operators.windows import sum_or_null, window_start_ms
from millstream.sources import versions as V
from millstream.sources.reports import blank_to_null, good_and_scrap, unique_reports
from millstream.sources.tables import read_table

THIRTY_SECONDS_MS = 30_000
EIGHT_HOURS_MS = 8 * 3_600_000


def version_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version times parsed as UTC, and shifted by the plant's eight-hour offset as time and text."""
    v = V.parsed_versions(read_table(spark, data_dir, "machine_versions"))
    local = F.col("update_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(PLANT_OFFSET_MS / 1000.0))
    return v.select(
        "version_id", "update_ts", "update_ms", local.alias("local_ts"),
        F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSS").alias("local_text"),
    )


def area_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current area per address: the latest version, ties to the largest version_id."""
    u = V.usable_versions(read_table(spark, data_dir, "machine_versions"))
    best = F.max_by(F.struct("version_id", "area", "update_ts"), F.struct("update_ms", "version_id"))
    return u.groupBy("ip").agg(best.alias("_b")).select("ip", "_b.version_id", "_b.area", "_b.update_ts")


def area_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of machine areas, one per effective version."""
    return V.version_history(read_table(spark, data_dir, "machine_versions"))


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions with an unparsable time, a null area, or a rival area at the same instant."""
    v = V.parsed_versions(read_table(spark, data_dir, "machine_versions"))
    # Distinct areas per (ip, time), null counted as a value of its own.
    per_instant = (
        v.where(F.col("update_ts").isNotNull())
        .groupBy("ip", "update_ms")
        .agg(F.count_distinct(F.struct("area")).alias("_areas"))
    )
    j = v.join(per_instant, ["ip", "update_ms"], "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("update_ts").isNull(), F.lit("bad_time")),
            F.when(F.col("area").isNull(), F.lit("null_area")),
            F.when(F.col("_areas") > 1, F.lit("conflict")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select("version_id", "ip", "area", F.col("update_ts").alias("valid_from"), reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def reports_with_area(spark: SparkSession, data_dir: str, time_col: str = "log_time") -> DataFrame:
    """Deduplicated reports with the version valid at `time_col` (epoch ms); reports without one dropped."""
    r = unique_reports(read_table(spark, data_dir, "product_reports"))
    if time_col == "first_arrival":
        r = r.withColumn("_t", F.unix_millis("first_arrival"))
    else:
        r = r.withColumn("_t", F.col(time_col))
    return V.area_as_of(r, read_table(spark, data_dir, "machine_versions"), "_t")


def report_area_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with the area valid at its time."""
    j = reports_with_area(spark, data_dir)
    return j.select("report_no", "ip", "log_time", "cnt", "_ver.area", "_ver.version_id", "_ver.update_time")


def _area_window_sums(j: DataFrame) -> DataFrame:
    g = j.groupBy("ip", F.col("_ver.area").alias("area"), window_start_ms("_t", THIRTY_SECONDS_MS).alias("_w")).agg(
        sum_or_null("cnt").alias("c_sum")
    )
    return g.select("ip", "area", F.timestamp_millis(F.col("_w") + F.lit(THIRTY_SECONDS_MS)).alias("window_end"), "c_sum")


def document_id(*cols: str) -> F.Column:
    """Stable document id of a key: SHA-256 of its JSON form (nulls kept distinct from any text)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def output_by_area(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Output per machine, area and 30-second window of report time; rows that share report_no are one report."""
    timed = unique_reports(reports).withColumn("_t", F.col("log_time"))
    return _area_window_sums(V.area_as_of(timed, versions, "_t"))


def area_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output per machine, area and 30-second window of report time."""
    return _area_window_sums(reports_with_area(spark, data_dir))


def area_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area output rows with a document id that is the same for the same key in every run."""
    out = area_output(spark, data_dir)
    return out.withColumn("doc_id", document_id("ip", "area", "window_end"))


def area_output_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As area_output_job, but area lookup and windows on each report's arrival time."""
    return _area_window_sums(reports_with_area(spark, data_dir, "first_arrival"))


def area_output_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area output rows as dashboard documents, window end shown in plant-local time."""
    out = area_output(spark, data_dir)
    d = out.select("ip", "area", plant_hour_group("window_end").alias("hour_group"), "c_sum")
    return d.withColumn("doc", area_document())


def area_daily_output_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good parts per area and plant-local day."""
    j = reports_with_area(spark, data_dir)
    day = F.to_date(F.timestamp_millis(F.col("log_time") + F.lit(EIGHT_HOURS_MS)))
    return j.groupBy(F.col("_ver.area").alias("area"), day.alias("local_day")).agg(
        F.count_distinct("ip").alias("machines"),
        F.count(F.lit(1)).alias("reports"),
        sum_or_null("cnt").alias("parts"),
    )


def scrap_reason_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrapped quantity per area and reason code."""
    s = read_table(spark, data_dir, "scrap_reports")
    j = V.area_as_of(s, read_table(spark, data_dir, "machine_versions"), "scrap_time")
    return j.groupBy(F.col("_ver.area").alias("area"), "reason_code").agg(
        F.count(F.lit(1)).alias("reports"), sum_or_null("qty").alias("qty")
    )


def scrap_rate_by_area_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrap rate per area and UTC day, good and scrap each with the area of their time."""
    parts = good_and_scrap(
        read_table(spark, data_dir, "product_reports"), read_table(spark, data_dir, "scrap_reports")
    )
    j = V.area_as_of(parts, read_table(spark, data_dir, "machine_versions"), "event_ms")
    g = j.groupBy(F.col("_ver.area").alias("area"), F.to_date(F.timestamp_millis("event_ms")).alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("source") == "good", F.col("parts"))), F.lit(0)).cast("long").alias("good"),
        F.coalesce(F.sum(F.when(F.col("source") == "scrap", F.col("parts"))), F.lit(0)).cast("long").alias("scrap"),
    )
    tot = F.col("good") + F.col("scrap")
    return g.withColumn("rate", F.when(tot > 0, F.col("scrap") / tot))


def badges_per_area_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans and an estimate of distinct badges per area and UTC day.

    The estimate is a DataSketches HLL sketch (2^14 buckets, about 0.8%
    standard error); sketches merge before the shuffle, and below a few
    thousand distinct values the sketch still holds the hashed values
    themselves, so small counts come out exact.
    """
    s = read_table(spark, data_dir, "operator_scans")
    j = V.area_as_of(s, read_table(spark, data_dir, "machine_versions"), "scan_time")
    return j.groupBy(F.col("_ver.area").alias("area"), F.to_date(F.timestamp_millis("scan_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("scans"),
        F.hll_sketch_estimate(F.hll_sketch_agg(blank_to_null(F.col("badge")), 14)).alias("badges"),
    )


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
PARSED_VERSIONS_SQL = r"""
select version_id, ip, area, update_time,
       case when regexp_full_match(update_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?')
            then try_strptime(update_time, ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) end update_ts
from machine_versions
"""
VERSION_TIME_PARSE_SQL = f"""
select version_id, update_ts, epoch_ms(update_ts) update_ms, update_ts + interval 8 hours local_ts,
       strftime(update_ts + interval 8 hours, '%Y-%m-%d %H:%M:%S.%g') local_text
from ({PARSED_VERSIONS_SQL}) v
"""
AREA_CURRENT_SQL = f"""
select ip, version_id, area, update_ts from (
  select *, row_number() over (partition by ip order by update_ts desc, version_id desc) rn
  from ({PARSED_VERSIONS_SQL}) v where update_ts is not null and ip is not null) where rn = 1
"""
AREA_HISTORY_SQL = f"""
with e as (
  select * from (select *, row_number() over (partition by ip, update_ts order by version_id desc) rn
                 from ({PARSED_VERSIONS_SQL}) v where update_ts is not null and ip is not null) where rn = 1)
select ip, version_id, area, update_ts valid_from, lead(update_ts) over (partition by ip order by update_ts) valid_to from e
"""
REPORT_AREA_ASOF_SQL = f"""
with r as (select report_no, min(ip) ip, min(log_time) log_time, min(cnt) cnt from product_reports group by report_no),
c as (select r.*, v.area, v.version_id, v.update_time,
             row_number() over (partition by r.report_no order by v.update_ts desc, v.version_id desc) rn
      from r join ({PARSED_VERSIONS_SQL}) v on r.ip = v.ip and epoch_ms(v.update_ts) <= r.log_time)
select report_no, ip, log_time, cnt, area, version_id, update_time from c where rn = 1
"""
SCRAP_REASON_BY_AREA_SQL = f"""
with c as (select s.*, v.area, row_number() over (partition by s.scrap_id order by v.update_ts desc, v.version_id desc) rn
           from scrap_reports s join ({PARSED_VERSIONS_SQL}) v on s.ip = v.ip and epoch_ms(v.update_ts) <= s.scrap_time)
select area, reason_code, count(*) reports, cast(sum(qty) as bigint) qty from c where rn = 1 group by area, reason_code
"""
VERSION_CONFLICTS_SQL = f"""
with v as (select * from ({PARSED_VERSIONS_SQL}) p),
a as (select ip, update_ts, count(distinct coalesce(area, chr(0) || 'null')) n from v where update_ts is not null group by ip, update_ts)
select version_id, ip, area, update_ts valid_from, reasons from (
  select v.version_id, v.ip, v.area, v.update_ts, list_filter([
      case when v.update_ts is null then 'bad_time' end,
      case when v.area is null then 'null_area' end,
      case when a.n > 1 then 'conflict' end], lambda x: x is not null) reasons
  from v left join a on v.ip = a.ip and v.update_ts = a.update_ts) where len(reasons) > 0
"""
AREA_OUTPUT_SQL = f"""
with r as (select report_no, min(ip) ip, min(log_time) log_time, min(cnt) cnt from product_reports group by report_no),
c as (select r.*, v.area, row_number() over (partition by r.report_no order by v.update_ts desc, v.version_id desc) rn
      from r join ({PARSED_VERSIONS_SQL}) v on r.ip = v.ip and epoch_ms(v.update_ts) <= r.log_time)
select ip, area, make_timestamp((log_time - log_time % 30000 + 30000) * 1000) window_end, cast(sum(cnt) as bigint) c_sum
from c where rn = 1 group by ip, area, log_time - log_time % 30000
"""
AREA_OUTPUT_ARRIVAL_TIME_SQL = f"""
with r as (select report_no, min(ip) ip, epoch_ms(min(arrival_ts)) t, min(cnt) cnt from product_reports group by report_no),
c as (select r.*, v.area, row_number() over (partition by r.report_no order by v.update_ts desc, v.version_id desc) rn
      from r join ({PARSED_VERSIONS_SQL}) v on r.ip = v.ip and epoch_ms(v.update_ts) <= r.t)
select ip, area, make_timestamp((t - t % 30000 + 30000) * 1000) window_end, cast(sum(cnt) as bigint) c_sum
from c where rn = 1 group by ip, area, t - t % 30000
"""
AREA_DAILY_OUTPUT_LOCAL_SQL = f"""
with r as (select report_no, min(ip) ip, min(log_time) log_time, min(cnt) cnt from product_reports group by report_no),
c as (select r.*, v.area, row_number() over (partition by r.report_no order by v.update_ts desc, v.version_id desc) rn
      from r join ({PARSED_VERSIONS_SQL}) v on r.ip = v.ip and epoch_ms(v.update_ts) <= r.log_time)
select area, cast(make_timestamp((log_time + 28800000) * 1000) as date) local_day, count(distinct ip) machines,
       count(*) reports, cast(sum(cnt) as bigint) parts
from c where rn = 1 group by all
"""
SCRAP_RATE_BY_AREA_DAY_SQL = f"""
with r as (select report_no, min(ip) ip, min(log_time) t, cast(min(cnt) as bigint) good, cast(0 as bigint) scrap
           from product_reports group by report_no),
p as (select ip, t, good, scrap, 'g' || report_no k from r
      union all select ip, scrap_time, 0, qty, 's' || scrap_id from scrap_reports),
c as (select p.*, v.area, row_number() over (partition by p.k order by v.update_ts desc, v.version_id desc) rn
      from p join ({PARSED_VERSIONS_SQL}) v on p.ip = v.ip and epoch_ms(v.update_ts) <= p.t)
select area, cast(make_timestamp(t * 1000) as date) "day", cast(coalesce(sum(good), 0) as bigint) good,
       cast(coalesce(sum(scrap), 0) as bigint) scrap,
       case when coalesce(sum(good), 0) + coalesce(sum(scrap), 0) > 0
            then coalesce(sum(scrap), 0) / (coalesce(sum(good), 0) + coalesce(sum(scrap), 0)) end rate
from c where rn = 1 group by area, cast(make_timestamp(t * 1000) as date)
"""
