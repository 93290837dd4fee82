"""Replaying tables as streams: slices arrive one after another, and the job is stopped and restarted between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.streaming.io import scratch_folder


def arrival_slices(rows: DataFrame, order: Column, slices: int) -> list[DataFrame]:
    """`rows` cut into about equal parts by a numeric column; rows without a value come first."""
    if slices == 1:
        return [rows]
    at = rows.select(order.cast("double").alias("at"))
    cuts = sorted(set(at.approxQuantile("at", [k / slices for k in range(1, slices)], 0.01)))
    behind = [order.cast("double") >= c for c in cuts]
    first = rows.where(order.isNull() | ~behind[0]) if cuts else rows
    return [first] + [rows.where(a & ~b) for a, b in zip(behind, behind[1:])] + ([rows.where(behind[-1])] if cuts else [])


def closing_row(rows: DataFrame, **times: Column) -> DataFrame:
    """A row far ahead of all others in the given columns and null in the rest, which lets a stream finish its last windows."""
    return rows.sparkSession.range(1).select(*[times.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema])


def replay(
    spark: SparkSession,
    tables: dict[str, tuple[DataFrame, Column]],
    start: Callable,
    slices: int = 3,
    work_dir: str | None = None,
    closing: dict[str, DataFrame] | None = None,
) -> str:
    """Feed tables to a streaming job in slices; returns the job's work folder.

    `tables` names each table's rows and the numeric column that they arrive
    by.  `start(streams, folder, checkpoint)` starts the job on streams of the
    same names, works off what is there and returns the query.  After each
    slice the query ends; the next one resumes from its checkpoint.  The
    `closing` rows, where given, arrive after all slices.
    """
    work = scratch_folder(spark, "replay", work_dir)
    cut = {name: arrival_slices(rows, order, slices) for name, (rows, order) in tables.items()}
    for k in range(slices + bool(closing)):
        for name, parts in cut.items():
            part = closing[name] if k == slices else parts[k] if k < len(parts) else parts[0].limit(0)
            part.write.parquet(f"{work}/arrived/{name}/{k}")
        streams = {name: spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{work}/arrived/{name}") for name, (rows, _) in tables.items()}
        start(streams, f"{work}/job", f"{work}/checkpoint").awaitTermination()
    return f"{work}/job"
