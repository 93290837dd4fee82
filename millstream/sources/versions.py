"""The versioned machine dimension: which area each machine address belongs to, and since when.

Versions arrive as (version_id, ip, area, update_time text).  A version is
usable when its time parses; among versions of one address with the same
time, the largest version_id is the effective one.  `area_as_of` gives any
table of timed rows the area valid at each row's time (see
`operators.asof`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.timefmt import parse_version_time
from millstream.operators.asof import asof_lookup


def parsed_versions(versions: DataFrame) -> DataFrame:
    """All versions with `update_ts` (null when the text does not parse) and `update_ms`."""
    ts = parse_version_time("update_time")
    return versions.withColumn("update_ts", ts).withColumn("update_ms", F.unix_millis(F.col("update_ts")))


def usable_versions(versions: DataFrame) -> DataFrame:
    """Versions with a parsed time and a non-null address."""
    return parsed_versions(versions).where(F.col("update_ts").isNotNull() & F.col("ip").isNotNull())


def effective_versions(versions: DataFrame) -> DataFrame:
    """Usable versions, keeping for each (ip, update time) only the largest version_id.

    The dimension is small next to the facts, so this one aggregation is cheap;
    it is keyed by (ip, update_ms), so a machine with a long history is spread
    over many tasks.
    """
    u = usable_versions(versions)
    best = F.max_by(F.struct("version_id", "area", "update_time", "update_ts"), F.col("version_id"))
    return (
        u.groupBy("ip", "update_ms")
        .agg(best.alias("_v"))
        .select("ip", "update_ms", "_v.*")
    )


def area_as_of(
    facts: DataFrame,
    versions: DataFrame,
    time_ms: str | Column,
    *,
    name: str = "_ver",
    inner: bool = True,
) -> DataFrame:
    """Add struct `name` (area, version_id, update_time) of the version valid at `time_ms`.

    The version of the same ip with the latest update time at or before the
    row's time wins; equal times go to the largest version_id.  With
    inner=True rows without such a version are dropped.
    """
    u = usable_versions(versions)
    return asof_lookup(
        facts,
        u,
        key="ip",
        fact_time=time_ms,
        dim_time="update_ms",
        dim_tiebreak="version_id",
        dim_value=F.struct("area", "version_id", "update_time"),
        name=name,
        inner=inner,
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Validity intervals: one row per effective version, valid_to = next effective version's time.

    The next version comes from an ordered scan per address cut by month of
    update time, so even an address with a long history is never sorted by
    one task.
    """
    from millstream.operators.sequence import ordered_scan

    e = effective_versions(versions)
    s = ordered_scan(
        e, keys=["ip"], order=["update_ms"],
        bucket=F.floor(F.col("update_ms") / F.lit(30 * 86_400_000)).cast("long"), next={"_n": ["update_ts"]},
    )
    return s.select("ip", "version_id", "area", F.col("update_ts").alias("valid_from"), F.col("_n.update_ts").alias("valid_to"))


def known_ips(versions: DataFrame) -> DataFrame:
    """Distinct non-null addresses named by any version row."""
    return versions.where(F.col("ip").isNotNull()).select("ip").distinct()
