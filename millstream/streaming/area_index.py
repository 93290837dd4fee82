"""Output per machine, area and 30-second window, kept in a document index by a stream of reports and machine versions.

Reports and versions may arrive in any order and at any time.  A batch names
the windows that it changes: those of its reports, and those in which a new
version takes over.  Only these windows are summed again, from the days that
hold them; their documents are replaced, and those whose group is gone deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions.layouts import area_document, plant_hour_group
from millstream.operators.windows import window_start_ms
from millstream.plans.areas import THIRTY_SECONDS_MS, document_id, output_by_area
from millstream.session import cut_lineage
from millstream.sources.tables import read_table
from millstream.sources.versions import usable_versions
from millstream.streaming.ledger import newest, read_parts, write_part
from millstream.streaming.replay import replay

REPORTS = "report_no long, ip string, log_time long, cnt int, arrival_ts timestamp, day date"
VERSIONS = "version_id long, ip string, area string, update_time string"
DOCUMENTS = "doc_id string, ip string, area string, window_end timestamp, c_sum long, doc string, deleted boolean, day date"


def _day(ms: str):
    return F.to_date(F.timestamp_millis(ms))


def changed_windows(reports: DataFrame, versions: DataFrame, batch_id: int) -> DataFrame:
    """(ip, w) of the windows whose sums a batch may change."""
    w = window_start_ms("log_time", THIRTY_SECONDS_MS).alias("w")
    own = reports.where(F.col("batch") == batch_id).select("ip", w)
    new = usable_versions(versions.where(F.col("batch") == batch_id)).groupBy("ip").agg(F.min("update_ms").alias("start"), F.max("update_ms").alias("last"))
    span = new.agg(F.min("start")).first()[0]
    if span is None:
        return own.distinct()
    # The last of the new versions holds until the next one that is known.
    later = usable_versions(versions).select("ip", "update_ms").join(new, "ip").where(F.col("update_ms") > F.col("last"))
    until = later.groupBy("ip").agg(F.min("update_ms").alias("stop"))
    held = new.join(until, "ip", "left").select("ip", "start", "stop")
    during = (F.col("log_time") >= F.col("start")) & (F.col("stop").isNull() | (F.col("log_time") < F.col("stop")))
    taken_over = reports.where(F.col("day") >= F.to_date(F.timestamp_millis(F.lit(span)))).join(held, "ip").where(during).select("ip", w)
    return own.unionByName(taken_over).distinct()


def merge_batch(batch: DataFrame, work_dir: str, batch_id: int) -> None:
    """Take in one batch of rows (report, version), one of which is null, and bring the index up to date."""
    spark = batch.sparkSession
    reports = batch.where(F.col("report").isNotNull()).select("report.*").where(F.col("ip").isNotNull() & F.col("log_time").isNotNull())
    write_part(reports.withColumn("day", _day("log_time")), f"{work_dir}/reports", batch_id, ("day",))
    write_part(batch.where(F.col("version").isNotNull()).select("version.*"), f"{work_dir}/versions", batch_id)

    known, versions = read_parts(spark, f"{work_dir}/reports", REPORTS), read_parts(spark, f"{work_dir}/versions", VERSIONS)
    changed = cut_lineage(changed_windows(known, versions, batch_id))
    days = [r[0] for r in changed.select(_day("w")).distinct().collect()]
    known = known.withColumn("w", window_start_ms("log_time", THIRTY_SECONDS_MS)).where(F.col("day").isin(days))
    sums = output_by_area(known.join(changed, ["ip", "w"], "left_semi").drop("w", "batch", "day"), versions.drop("batch"))
    documents = sums.withColumn("doc_id", document_id("ip", "area", "window_end")).withColumn("hour_group", plant_hour_group("window_end"))
    day = _day(F.unix_millis("window_end") - F.lit(THIRTY_SECONDS_MS))
    documents = cut_lineage(documents.select("doc_id", "ip", "area", "window_end", "c_sum", area_document().alias("doc"), F.lit(False).alias("deleted"), day.alias("day")))

    index = read_parts(spark, f"{work_dir}/index", DOCUMENTS).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
    held = newest(index, "doc_id").withColumn("w", F.unix_millis("window_end") - F.lit(THIRTY_SECONDS_MS))
    gone = held.join(changed, ["ip", "w"], "left_semi").join(documents, "doc_id", "left_anti").withColumn("deleted", F.lit(True))
    write_part(documents.unionByName(gone.select(documents.columns)), f"{work_dir}/index", batch_id, ("day",))


def start_area_index(reports: DataFrame, versions: DataFrame, work_dir: str, checkpoint: str, available_now: bool = False):
    """Keep the index under `work_dir` from streams of production reports and machine versions."""
    report = F.struct("report_no", "ip", "log_time", "cnt", "arrival_ts").alias("report")
    version = F.struct("version_id", "ip", "area", "update_time").alias("version")
    facts, dimension = reports.select(report), versions.select(version)
    both = facts.unionByName(dimension, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(lambda batch, i: merge_batch(batch, work_dir, i)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_index(spark: SparkSession, work_dir: str) -> DataFrame:
    """The documents that the index holds now."""
    return newest(read_parts(spark, f"{work_dir}/index", DOCUMENTS), "doc_id").drop("day")


def area_output_stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the index holds after reports and versions arrived in slices, with a restart after each."""
    tables = {
        "reports": (read_table(spark, data_dir, "product_reports"), F.unix_millis("arrival_ts")),
        "versions": (read_table(spark, data_dir, "machine_versions"), F.col("version_id")),
    }
    return read_index(spark, replay(spark, tables, lambda s, work, checkpoint: start_area_index(s["reports"], s["versions"], work, checkpoint, True)))
