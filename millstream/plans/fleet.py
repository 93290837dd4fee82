"""Reports over the whole fleet: the master table of machines, machining programs, and machines in alarm at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions import state_rules as S
from millstream.operators.sequence import hour_bucket, ordered_scan
from millstream.plans.areas import area_current
from millstream.plans.telemetry import MACHINE, MACHINE_ORDER, decoded, state_segments
from millstream.session import cut_lineage
from millstream.sources.tables import read_table
from millstream.sources.versions import usable_versions
from millstream.streaming.io import scratch_folder
from millstream.streaming.ledger import newest, read_parts, write_part

FEEDS = ["bus", "good", "log", "scan", "scrap", "version"]


def machine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all feeds together know about each machine address.

    The feeds are reduced to (address, feed, id, time) and aggregated once, so
    that no feed is joined to another.
    """
    table = lambda name: read_table(spark, data_dir, name)
    rows = {
        "bus": decoded(spark, data_dir).select("ip", "machine_id", F.unix_millis("event_time").alias("ms")),
        "good": table("product_reports").select("ip", F.col("log_time").alias("ms")),
        "log": table("log_files").select("ip", "machine_id"),
        "scan": table("operator_scans").select("ip", F.col("scan_time").alias("ms")),
        "scrap": table("scrap_reports").select("ip", F.col("scrap_time").alias("ms")),
        "version": table("machine_versions").select("ip"),
    }
    heard = None
    for place, feed in enumerate(FEEDS):
        part = rows[feed].withColumn("feed", F.lit(place))
        heard = part if heard is None else heard.unionByName(part, allowMissingColumns=True)
    machine_id = F.lower(F.trim("machine_id"))
    records = heard.where(F.col("ip") != "").groupBy("ip").agg(
        F.array_sort(F.collect_set("feed")).alias("feeds"),
        F.array_sort(F.collect_set(F.when(machine_id != "", machine_id))).alias("machine_ids"),
        F.min("ms").alias("first_seen_ms"), F.max("ms").alias("last_seen_ms"),
    )
    names = F.array(*map(F.lit, FEEDS))
    records = records.withColumn("feeds", F.transform("feeds", lambda place: F.get(names, place)))
    areas = area_current(spark, data_dir).select("ip", "area")
    return records.join(areas, "ip", "left").select("ip", "feeds", "machine_ids", "area", "first_seen_ms", "last_seen_ms")


def update_master(records: DataFrame, master_dir: str) -> DataFrame:
    """Bring the master table up to date with the records that are new or differ, and return it.

    The same records again write nothing; an address that no feed names any more stays.
    """
    spark = records.sparkSession
    kept = read_parts(spark, master_dir, records.withColumn("deleted", F.lit(False)).schema)
    last = kept.agg(F.max("batch")).first()[0]
    known = newest(kept, "ip").select(F.struct(*records.columns).alias("_known"))
    changed = records.join(known, F.struct(*records.columns).eqNullSafe(F.col("_known")), "left_anti")
    changed = cut_lineage(changed)
    if not changed.isEmpty():
        write_part(changed.withColumn("deleted", F.lit(False)), master_dir, 0 if last is None else last + 1)
    return newest(read_parts(spark, master_dir, kept.drop("batch").schema), "ip").select(*records.columns)


def machine_master_job(spark: SparkSession, data_dir: str, master_dir: str | None = None) -> DataFrame:
    """One record per machine address: the feeds that know it, its ids and area, and when it was first and last heard."""
    return update_master(machine_records(spark, data_dir), master_dir or scratch_folder(spark, "machine-master"))


def program_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts and running time of each machine by machining program, and its time per part beside the fleet's.

    What happens between two readings belongs to the program of the earlier
    one.  A counter that falls was reset, and counts from zero.
    """
    readings = decoded(spark, data_dir).where(F.col("cnt") >= 0).select(*MACHINE, *MACHINE_ORDER, F.col("cnt").cast("long").alias("cnt"), "mp", "run")
    readings = ordered_scan(readings, keys=MACHINE, order=MACHINE_ORDER, bucket=hour_bucket("event_time"), prev={"before": ["cnt", "mp", "run", "event_time"]})
    last = F.col("before.cnt")
    made = F.when(F.col("cnt") >= last, F.col("cnt") - last).otherwise(F.col("cnt"))
    passed = F.unix_millis("event_time") - F.unix_millis("before.event_time")
    spans = readings.where(last.isNotNull())
    machines = cut_lineage(spans.groupBy(*MACHINE, F.col("before.mp").alias("program")).agg(
        F.sum(made).alias("parts"), F.sum(F.when(F.col("before.run") == S.START, passed).otherwise(0)).alias("run_ms"),
    ))
    pace = F.when(F.col("parts") != 0, F.col("run_ms") / F.col("parts"))
    fleet = machines.groupBy(F.col("program").alias("_program")).agg(F.sum("parts").alias("parts"), F.sum("run_ms").alias("run_ms"))
    fleet = fleet.select("_program", pace.alias("fleet_ms_per_part"))
    rows = machines.withColumn("ms_per_part", pace).join(fleet, F.col("program").eqNullSafe(F.col("_program")))
    return rows.select(*MACHINE, "program", "parts", "run_ms", "ms_per_part", "fleet_ms_per_part")


def alarm_spans(segments: DataFrame, versions: DataFrame) -> DataFrame:
    """(ip, machine_id, area, start, end): when each machine was in alarm, cut where its area changes."""
    alarmed = F.col("state").isin(S.ALARMED, S.TOOL_LIFE, S.NEW_TOOL_STATE) & (F.col("seg_end") > F.col("seg_start"))
    edge = lambda at, step: F.struct(F.col(at).alias("at"), F.lit(step).cast("long").alias("step"))
    edges = cut_lineage(segments.where(alarmed).select(*MACHINE, F.inline(F.array(edge("seg_start", 1), edge("seg_end", -1)))))
    # Each machine behind an address gets the address's versions.
    changes = usable_versions(versions).select("ip", F.col("update_ts").alias("at"), F.struct("version_id", "area").alias("version"))
    changes = edges.select(*MACHINE).distinct().join(changes, "ip")
    moments = edges.unionByName(changes, allowMissingColumns=True).groupBy(*MACHINE, "at").agg(
        F.coalesce(F.sum("step"), F.lit(0)).alias("step"), F.max("version").alias("version")
    )
    spans = ordered_scan(
        moments, keys=MACHINE, order=["at"], bucket=hour_bucket("at"), next={"after": ["at"]},
        fill_forward={"valid": F.col("version")}, running_sum={"open": F.col("step")},
    )
    return spans.where((F.col("open") > 0) & F.col("valid").isNotNull()).select(*MACHINE, "valid.area", F.col("at").alias("start"), F.col("after.at").alias("end"))


def alarm_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and UTC day: how many machines were in alarm, the most at one time, when that began and how long it lasted.

    Every alarm adds one to its area when it starts and takes one away when it
    ends; the running sum is the number of machines in alarm.
    """
    spans = alarm_spans(state_segments(spark, data_dir), read_table(spark, data_dir, "machine_versions"))
    days = F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("interval 1 microsecond")))
    spans = cut_lineage(spans.select("*", F.explode(days).alias("day")))
    first, last = F.greatest("start", F.col("day").cast("timestamp")), F.least("end", F.date_add("day", 1).cast("timestamp"))
    machines = spans.groupBy("area", "day").agg(F.countDistinct(F.struct(*MACHINE)).alias("machines"))
    edge = lambda at, step: F.struct(at.alias("at"), F.lit(step).cast("long").alias("step"))
    moments = spans.select("area", "day", F.inline(F.array(edge(first, 1), edge(last, -1)))).groupBy("area", "day", "at").agg(F.sum("step").alias("step"))
    levels = ordered_scan(moments, keys=["area", "day"], order=["at"], bucket=hour_bucket("at"), next={"after": ["at"]}, running_sum={"peak": F.col("step")})
    passed = F.unix_millis("after.at") - F.unix_millis("at")
    levels = levels.where(F.col("peak") > 0).groupBy("area", "day", "peak").agg(F.min("at").alias("peak_start"), F.sum(passed).alias("peak_ms"))
    peaks = levels.groupBy("area", "day").agg(F.max(F.struct("peak", "peak_start", "peak_ms")).alias("top")).select("area", "day", "top.*")
    columns = ["machines", "peak", "peak_start", "peak_ms"]
    return machines.unionByName(peaks, allowMissingColumns=True).groupBy("area", "day").agg(*[F.max(c).alias(c) for c in columns])
