"""Reading the input tables (one parquet dataset per table under a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.session import prepare


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` (parquet), with the session prepared for the jobs."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
