"""Effectiveness of plant areas: how much of their machines' time is spent running, and how many parts are good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions import state_rules as S
from millstream.operators.sequence import hour_bucket, ordered_scan
from millstream.plans.areas import AREA_HISTORY_SQL, SCRAP_RATE_BY_AREA_DAY_SQL, scrap_rate_by_area_day
from millstream.plans.telemetry import split_by_day, state_segments
from millstream.sources.tables import read_table
from millstream.sources.versions import usable_versions

COUNTED = ["machine", "running", "alarm"]


def machine_time_by_area(segments: DataFrame, versions: DataFrame) -> DataFrame:
    """(area, day, machine_ms, running_ms, alarm_ms) over closed state segments, each instant in the area valid then.

    Segments and versions never meet in a range join.  Each address becomes one
    sequence of moments at which a segment starts or ends or the area changes;
    between two moments, the number of open segments times the time that passes
    goes to the area of the last version.
    """
    closed = segments.where(F.col("seg_end") > F.col("seg_start"))
    kinds = [F.lit(True), F.col("state") == S.RUNNING, F.col("state").isin(S.ALARMED, S.TOOL_LIFE, S.NEW_TOOL_STATE)]
    edge = lambda at, step: F.struct(F.col(at).alias("at"), *[F.when(k, step).otherwise(0).cast("long").alias(n) for n, k in zip(COUNTED, kinds, strict=True)])
    edges = closed.select("ip", F.inline(F.array(edge("seg_start", 1), edge("seg_end", -1))))
    changes = usable_versions(versions).select("ip", F.col("update_ts").alias("at"), F.struct("version_id", "area").alias("version"))
    moments = edges.unionByName(changes, allowMissingColumns=True).groupBy("ip", "at").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in COUNTED], F.max("version").alias("version")
    )
    spans = ordered_scan(
        moments, keys=["ip"], order=["at"], bucket=hour_bucket("at"), next={"after": ["at"]},
        fill_forward={"valid": F.col("version")}, running_sum={f"open_{n}": F.col(n) for n in COUNTED},
    ).withColumn("until", F.col("after.at"))
    spans = spans.where((F.col("open_machine") > 0) & F.col("valid").isNotNull())
    days = spans.select("valid.area", *[f"open_{n}" for n in COUNTED], F.inline(split_by_day("at", "until")))
    return days.groupBy("area", "day").agg(*[F.sum(F.col(f"open_{n}") * F.col("ms")).alias(f"{n}_ms") for n in COUNTED])


def area_effectiveness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily effectiveness of each area: share of machine time spent running, times share of good parts.

    A day with parts but no machine time, or the other way round, keeps its
    row with a null share.
    """
    time = machine_time_by_area(state_segments(spark, data_dir), read_table(spark, data_dir, "machine_versions"))
    parts = scrap_rate_by_area_day(spark, data_dir).drop("rate")
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*[f"{n}_ms" for n in COUNTED], "good", "scrap")]
    both = time.unionByName(parts, allowMissingColumns=True).groupBy("area", "day").agg(*sums)
    made = F.col("good") + F.col("scrap")
    shares = both.withColumn("availability", F.when(F.col("machine_ms") > 0, F.col("running_ms") / F.col("machine_ms")))
    shares = shares.withColumn("quality", F.when(made > 0, F.col("good") / made))
    return shares.withColumn("effectiveness", F.col("availability") * F.col("quality"))


# Reference SQL (DuckDB).  Besides the tables it reads the view `segments` (rows of state_segments).
AREA_EFFECTIVENESS_SQL = f"""
with h as ({AREA_HISTORY_SQL}), p as ({SCRAP_RATE_BY_AREA_DAY_SQL}),
c as (select h.area, s.state, greatest(s.seg_start, h.valid_from) a, least(s.seg_end, coalesce(h.valid_to, s.seg_end)) b
      from segments s join h on s.ip = h.ip and s.seg_end > h.valid_from and s.seg_start < coalesce(h.valid_to, s.seg_end)
      where s.seg_end > s.seg_start),
d as (select *, unnest(generate_series(date_trunc('day', a), b, interval 1 day)) d0 from c),
m as (select area, cast(d0 as date) "day", state, epoch_ms(least(b, d0 + interval 1 day)) - epoch_ms(greatest(a, d0)) ms from d),
u as (select area, "day", ms, case when state = 1 then ms else 0 end run, case when state in (3, 7, 8) then ms else 0 end al, 0 good, 0 scrap
      from m where ms > 0
      union all select area, "day", 0, 0, 0, good, scrap from p),
g as (select area, "day", cast(sum(ms) as bigint) machine_ms, cast(sum(run) as bigint) running_ms, cast(sum(al) as bigint) alarm_ms,
             cast(sum(good) as bigint) good, cast(sum(scrap) as bigint) scrap from u group by area, "day"),
r as (select *, case when machine_ms > 0 then running_ms / machine_ms end availability,
             case when good + scrap > 0 then good / (good + scrap) end quality from g)
select *, availability * quality effectiveness from r
"""
