"""Jobs over price ticks: V-shaped movements and late ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators.patterns import falling_runs_then_rise
from millstream.operators.sequence import number_bucket, ordered_scan
from millstream.sources.tables import read_table

HOUR_MS = 3_600_000
ARRIVAL_BUCKET = 100_000
TICK_LAG_MS = 1500


def vshapes(ticks: DataFrame) -> DataFrame:
    """V-shaped movements per symbol in (rowtime, tick_id) order."""
    m = falling_runs_then_rise(
        ticks, keys=["symbol"], order=["rowtime", "tick_id"], time_col="rowtime", price="price", id_col="tick_id",
        bucket=number_bucket("rowtime", HOUR_MS),
    )
    return m.select(
        "symbol", F.timestamp_millis("start_time").alias("start_tstamp"),
        F.timestamp_millis("bottom_time").alias("bottom_tstamp"), F.timestamp_millis("end_time").alias("end_tstamp"),
        "end_tick_id",
    )


def vshape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """V-shaped price movements: a falling run of 3+ ticks, then a rise above its second-to-last price."""
    return vshapes(read_table(spark, data_dir, "price_ticks"))


def vshape_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """V-shape count per symbol and UTC day of the bottom."""
    v = vshape_job(spark, data_dir)
    return v.groupBy("symbol", F.to_date("bottom_tstamp").alias("day")).agg(F.count(F.lit(1)).alias("matches"))


def with_arrival_max(ticks: DataFrame) -> DataFrame:
    """Ticks with `_max`: largest rowtime among the symbol's earlier-arrived ticks (arrival = tick_id order)."""
    return ordered_scan(
        ticks, keys=["symbol"], order=["tick_id"], bucket=number_bucket("tick_id", ARRIVAL_BUCKET),
        running_max_before={"_max": F.col("rowtime")},
    )


def tick_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks behind their symbol's watermark (running maximum time minus 1.5 s)."""
    t = with_arrival_max(read_table(spark, data_dir, "price_ticks").select("tick_id", "symbol", "rowtime"))
    wm = F.col("_max") - F.lit(TICK_LAG_MS)
    late = t.where(F.col("rowtime") < wm)
    return late.select("tick_id", "symbol", F.timestamp_millis("rowtime").alias("rowtime"),
                       F.timestamp_millis(wm).alias("watermark"), (wm - F.col("rowtime")).alias("behind_ms"))


def vshape_stream_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """V shapes over the ticks kept by an in-order stream: ticks behind their symbol's maximum are dropped."""
    t = with_arrival_max(read_table(spark, data_dir, "price_ticks"))
    kept = t.where(F.col("_max").isNull() | (F.col("rowtime") >= F.col("_max"))).drop("_max")
    return vshapes(kept)


# Reference SQL (DuckDB) for the late-tick audit, over the tables registered as views.
TICK_LATE_ROWS_SQL = """
select tick_id, symbol, make_timestamp(rowtime * 1000) rowtime, make_timestamp((mx - 1500) * 1000) watermark,
       mx - 1500 - rowtime behind_ms
from (select *, max(rowtime) over (partition by symbol order by tick_id rows between unbounded preceding and 1 preceding) mx
      from price_ticks) t
where rowtime < mx - 1500
"""
