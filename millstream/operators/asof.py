"""As-of joins: each fact row takes the latest dimension row at or before its time.

Spark has no as-of join, and a range join (fact time between a version's
valid-from and valid-to) would compare every fact with every version of its
key.  Instead facts and versions are put into one sequence per key, ordered by
time with versions first on equal times, and every fact reads the last version
seen so far.  That is one ordered scan (see `sequence.ordered_scan`): the rows
are cut into (key, time bucket) pieces, so a machine holding a large share of
the facts is still spread over many tasks, and the last version of each earlier
bucket is handed forward through a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.operators.sequence import number_bucket, ordered_scan

HOUR_MS = 3_600_000


def asof_lookup(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    fact_time: str | Column,
    dim_time: str | Column,
    dim_tiebreak: str | Column,
    dim_value: Column,
    name: str,
    *,
    inner: bool = True,
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """Add struct column `name` to `facts`: `dim_value` of the latest dim row of the same key.

    fact_time, dim_time -- epoch-millisecond (bigint) times
    dim_tiebreak        -- among dim rows of equal time, the largest wins
    inner               -- drop facts with no dim row at or before them (else keep with null)

    A dim row at exactly the fact's time counts.  Rows with a null key never
    match: text keys are compared exactly and null equals nothing.
    """
    ft = F.col(fact_time) if isinstance(fact_time, str) else fact_time
    dt = F.col(dim_time) if isinstance(dim_time, str) else dim_time
    tb = F.col(dim_tiebreak) if isinstance(dim_tiebreak, str) else dim_tiebreak

    fact_cols = facts.columns
    f = facts.select(
        F.col(key).alias("_ak"), ft.cast("long").alias("_at"), F.lit(1).alias("_as"),
        F.lit(None).cast("long").alias("_atb"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_af"),
        F.lit(None).cast(dims.select(dim_value.alias("x")).schema["x"].dataType).alias("_adv"),
    )
    d = dims.where(F.col(key).isNotNull() & dt.isNotNull()).select(
        F.col(key).alias("_ak"), dt.cast("long").alias("_at"), F.lit(0).alias("_as"),
        tb.cast("long").alias("_atb"),
        F.lit(None).cast(f.schema["_af"].dataType).alias("_af"),
        dim_value.alias("_adv"),
    )
    both = f.where(F.col("_ak").isNotNull() & F.col("_at").isNotNull()).unionByName(d)
    scanned = ordered_scan(
        both,
        keys=["_ak"],
        order=["_at", "_as", "_atb"],
        bucket=number_bucket("_at", bucket_ms),
        fill_forward={"_alast": F.col("_adv")},
    ).where(F.col("_as") == 1)
    if inner:
        scanned = scanned.where(F.col("_alast").isNotNull())
    matched = scanned.select("_af.*", F.col("_alast").alias(name))
    if inner:
        return matched
    # Facts whose key or time is null never enter the scan; keep them unmatched.
    unmatched = facts.where(F.col(key).isNull() | ft.isNull()).withColumn(
        name, F.lit(None).cast(matched.schema[name].dataType)
    )
    return matched.unionByName(unmatched)


def asof_window_counts(
    points: DataFrame,
    point_id: str,
    events: DataFrame,
    key: str,
    start: str | Column,
    end: str | Column,
    event_time: str | Column,
    event_tiebreak: str | Column,
    event_value: Column,
    *,
    bucket_ms: int = HOUR_MS,
) -> DataFrame:
    """For each `points` row (unique in `point_id`), the events of its key with start <= time <= end.

    Adds `_last` (event_value of the latest such event, ties to the largest
    tiebreak, null when none) and `_count` (how many such events).  Both come
    from one ordered scan over the events and the two ends of every interval: a
    running count of events gives the count inside the interval as the count
    at its end minus the count just before its start.
    """
    st = F.col(start) if isinstance(start, str) else start
    en = F.col(end) if isinstance(end, str) else end
    et = F.col(event_time) if isinstance(event_time, str) else event_time
    tb = F.col(event_tiebreak) if isinstance(event_tiebreak, str) else event_tiebreak

    pts = points.withColumn("_pid", F.col(point_id))
    vtype = events.select(event_value.alias("x")).schema["x"].dataType
    # side 0: interval start (before events of equal time), 1: event, 2: interval end.
    starts = pts.select(F.col(key).alias("_ak"), st.cast("long").alias("_at"), F.lit(0).alias("_as"),
                        F.lit(None).cast("long").alias("_atb"), F.col("_pid"),
                        F.lit(None).cast(vtype).alias("_av"),
                        F.lit(None).cast("long").alias("_et"))
    ends = pts.select(F.col(key).alias("_ak"), en.cast("long").alias("_at"), F.lit(2).alias("_as"),
                      F.lit(None).cast("long").alias("_atb"), F.col("_pid"),
                      F.lit(None).cast(vtype).alias("_av"),
                      F.lit(None).cast("long").alias("_et"))
    evs = events.where(F.col(key).isNotNull() & et.isNotNull()).select(
        F.col(key).alias("_ak"), et.cast("long").alias("_at"), F.lit(1).alias("_as"),
        tb.cast("long").alias("_atb"), F.lit(None).cast(pts.schema["_pid"].dataType).alias("_pid"),
        event_value.alias("_av"),
        et.cast("long").alias("_et"),
    )
    both = starts.unionByName(ends).unionByName(evs).where(F.col("_ak").isNotNull() & F.col("_at").isNotNull())
    scanned = ordered_scan(
        both,
        keys=["_ak"],
        order=["_at", "_as", "_atb"],
        bucket=number_bucket("_at", bucket_ms),
        fill_forward={"_alast": F.when(F.col("_as") == 1, F.struct(F.col("_et"), F.col("_av")))},
        running_sum={"_acnt": F.when(F.col("_as") == 1, F.lit(1)).otherwise(F.lit(0))},
    ).where(F.col("_as") != 1)
    s = scanned.select("_pid", "_as", "_alast", "_acnt")
    at_start = s.where(F.col("_as") == 0).select("_pid", F.col("_acnt").alias("_c0"))
    at_end = s.where(F.col("_as") == 2).select("_pid", F.col("_acnt").alias("_c1"), F.col("_alast").alias("_l1"))
    # As many rows as there are points, so none of these sides is fit for a broadcast.
    j = at_end.join(at_start.hint("merge"), "_pid")
    out = pts.join(j.hint("merge"), "_pid", "left")
    in_range = F.col("_l1._et") >= st.cast("long")
    return out.select(
        *[F.col(c) for c in points.columns],
        F.when(in_range, F.col("_l1._av")).alias("_last"),
        (F.coalesce(F.col("_c1"), F.lit(0)) - F.coalesce(F.col("_c0"), F.lit(0))).cast("long").alias("_count"),
    )
