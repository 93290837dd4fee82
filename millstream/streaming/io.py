"""Stream sources and idempotent batch sinks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.session import checkpoint_dir, prepare


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a stream of appended files, with the table's own schema declared up front."""
    prepare(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def bus_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Telemetry from a message bus: the same columns as the bus table (value as text).

    Needs the Kafka connector on the classpath.  Offsets live in the query's
    checkpoint, so a restarted query resumes after the last committed batch.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        F.col("partition").alias("bus_partition"),
        F.col("offset").alias("bus_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def write_bus(df: DataFrame, servers: str, topic: str, key_col: str = "key", value_col: str = "value") -> None:
    """Publish a batch of (key, value) text rows to a bus topic (all replicas acknowledge)."""
    (
        df.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", "all")
        .option("kafka.compression.type", "snappy")
        .option("topic", topic)
        .save()
    )


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders directly under `path` that start with `prefix`, sorted.

    Listed through the path's Hadoop file system (local disk, HDFS, object
    stores alike); a missing `path` has none.
    """
    folder, fs = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def finished(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers n of the folders `<prefix><n>` under `path` whose write came to its end, in order.

    A write that was killed leaves a folder without its success marker.
    """
    jvm = spark.sparkContext._jvm
    _, fs = _file_system(spark, path)
    names = subfolders(spark, path, prefix)
    return sorted(int(n[len(prefix):]) for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")))


def scratch_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A new folder under `root`, else under the session's shared checkpoint folder."""
    base = root or checkpoint_dir(spark)
    if not base:
        raise ValueError("no folder given and spark.checkpoint.dir is not set")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def append_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into `table_dir/batch=<id>`, replacing any earlier attempt of that batch.

    Each batch owns its own folder, so a retried batch overwrites only its own
    rows and readers of the table never see a batch twice.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(table_dir, f"batch={batch_id}"))


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """All batches written by `append_batch` (without the batch column)."""
    df = spark.read.option("basePath", table_dir).parquet(table_dir)
    return df.drop("batch") if "batch" in df.columns else df
