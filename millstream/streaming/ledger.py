"""Append-only tables that streaming jobs keep: every micro-batch writes its own folders and never touches another's.

A retried batch replaces exactly what its first attempt wrote, so a job that
was killed at any point loses and doubles nothing.  Rows that change over time
are written anew with the number of their batch; the newest one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstream.streaming.io import exists


def write_part(rows: DataFrame, table_dir: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write what one batch adds to a table, in folders of its own below those of `by`."""
    parts = rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    parts.partitionBy(*by, "batch").parquet(table_dir)


def read_parts(spark: SparkSession, table_dir: str, schema: str | StructType) -> DataFrame:
    """All rows of a table with their `batch`; none where nothing was written yet.

    The schema includes the columns that the folders are named by, but for `batch`.
    """
    empty = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long"))
    return spark.read.schema(empty.schema).parquet(table_dir) if exists(spark, table_dir) else empty


def newest(rows: DataFrame, key: str) -> DataFrame:
    """The row of the newest batch for each key, unless it says `deleted`."""
    last = F.max_by(F.struct(*rows.columns), F.col("batch"))
    return rows.groupBy(key).agg(last.alias("_row")).select("_row.*").where(~F.col("deleted")).drop("deleted", "batch")


def add_new(rows: DataFrame, table_dir: str, key: str) -> None:
    """Add to a table the rows whose key it doesn't hold yet, so that a rerun adds nothing.

    Runs on the same table follow one another; one that was killed is made up for by the next.
    """
    known = read_parts(rows.sparkSession, table_dir, rows.schema)
    last = known.agg(F.max("batch")).first()[0]
    write_part(rows.join(known.select(key), key, "left_anti"), table_dir, 0 if last is None else last + 1)
