"""Gaps in the telemetry history filled from exported machine log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.session import cut_lineage
from millstream.sources.logfiles import readings
from millstream.sources.tables import read_table
from millstream.streaming.io import scratch_folder
from millstream.streaming.jobs import HISTORY, merge_history_batch
from millstream.streaming.ledger import add_new, read_parts, write_part

REJECTED = ["line_uid", "file_id", "line_no", "reason"]


def backfill_history(lines: DataFrame, files: DataFrame, history_dir: str, rejected_dir: str) -> DataFrame:
    """Add to the telemetry history the logged readings that it lacks, and return them.

    A reading is there already when its machine has a row of the same time.
    Lines that repeat a machine's reading count once, by the smallest
    line_uid.  Lines without a readable reading go to the table of rejected
    lines.  Both tables stay as they are when the same files come again.  Run
    this when the bus has delivered its late messages: one that comes
    afterwards is added beside its logged reading.
    """
    spark = lines.sparkSession
    read = cut_lineage(readings(lines, files))
    add_new(read.where(F.col("reason").isNotNull()).select(*REJECTED), rejected_dir, "line_uid")
    fields = [c for c in read.columns if c not in {*REJECTED, "reading", "ip", "machine_id"}]
    first = F.min_by(F.struct("line_uid", *fields), F.col("line_uid")).alias("_line")
    once = read.where(F.col("reason").isNull()).groupBy("ip", "machine_id", "reading").agg(first)
    once = once.select("_line.line_uid", "ip", "machine_id", *[f"_line.{c}" for c in fields])
    history = read_parts(spark, history_dir, HISTORY)
    known = history.select(F.col("ip").alias("_ip"), F.col("machine_id").alias("_id"), F.col("event_time").alias("_time"))
    same = (F.col("ip") == F.col("_ip")) & F.col("machine_id").eqNullSafe(F.col("_id")) & (F.col("event_time") == F.col("_time"))
    missing = cut_lineage(once.join(known, same, "left_anti"))
    # Numbers below zero keep these rows apart from the batches of the bus.
    number = min(history.agg(F.min("batch")).first()[0] or 0, 0) - 1
    rows = missing.withColumn("corrects", F.lit(False)).withColumn("day", F.to_date("event_time"))
    unsent = [F.lit(None).cast(f.dataType).alias(f.name) for f in history.schema if f.name not in {*rows.columns, "batch"}]
    write_part(rows.select("*", *unsent).drop("line_uid"), history_dir, number, ("day",))
    return missing


def telemetry_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings in the machines' log files that never arrived over the bus, added to a history of the bus."""
    work = scratch_folder(spark, "backfill")
    merge_history_batch(read_table(spark, data_dir, "bus_messages"), f"{work}/history", 0)
    lines, files = read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files")
    return backfill_history(lines, files, f"{work}/history", f"{work}/rejected_lines")
