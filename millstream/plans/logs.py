"""Jobs over exported machine log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.sources.logfiles import MARKER, clean_line, rewrite
from millstream.sources.tables import read_table
from millstream.streaming.io import scratch_folder
from millstream.streaming.ledger import write_part
from millstream.streaming.publish import FolderTopic, Topic, publish_in_order


def file_to_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line with its bus message or reject reason."""
    return rewrite(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files"))


def publish_lines(lines: DataFrame, files: DataFrame, topic: Topic, outbox_dir: str, rejected_dir: str, batch_id: int = 0) -> DataFrame:
    """Publish the messages of log lines, each file in the order of its lines, and set rejected lines aside.

    Returns the published lines.  The same batch again changes nothing.
    """
    rows = rewrite(lines, files)
    write_part(rows.where(F.col("reason").isNotNull()).drop("value"), rejected_dir, batch_id)
    sent = rows.where(F.col("reason").isNull()).select("line_uid", "file_id", "line_no", F.col("file_id").cast("string").alias("key"), "value")
    return publish_in_order(sent, topic, outbox_dir, batch_id, ["file_id"], "line_no").drop("key")


def file_to_bus_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Log lines published as bus messages, one per line that carries the topic marker; others go to a table of rejects."""
    work_dir = work_dir or scratch_folder(spark, "log-lines")
    lines, files = read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files")
    return publish_lines(lines, files, FolderTopic(f"{work_dir}/topic"), f"{work_dir}/outbox", f"{work_dir}/rejected")


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be published, for the quarantine table."""
    return file_to_bus(spark, data_dir).where(F.col("reason").isNotNull()).select("line_uid", "file_id", "line_no", "reason")


def log_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, published, rejected, first rejected line and what a reader stopping there sends.

    Two aggregations on file_id (partial before the shuffle) and a join on it;
    no per-file sort of the lines.
    """
    lines = read_table(spark, data_dir, "log_lines")
    files = read_table(spark, data_dir, "log_files")
    ok = F.instr(clean_line(), MARKER) > 0
    per = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("published"),
        F.min(F.when(~ok, F.col("line_no"))).alias("first_rejected"),
    )
    marked = lines.join(per.select("file_id", "first_rejected"), "file_id").where(ok)
    before = marked.groupBy("file_id").agg(
        F.count_if(F.col("first_rejected").isNull() | (F.col("line_no") < F.col("first_rejected"))).alias("sent_before_abort")
    )
    j = files.join(per, "file_id", "left").join(before, "file_id", "left")
    return j.select(
        "file_id", "path",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("published", F.lit(0)).cast("long").alias("published"),
        (F.coalesce("lines", F.lit(0)) - F.coalesce("published", F.lit(0))).cast("long").alias("rejected"),
        F.col("first_rejected").cast("int").alias("first_rejected"),
        F.coalesce("sent_before_abort", F.lit(0)).cast("long").alias("sent_before_abort"),
    )


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
_CLEAN_LINES = r"""
select l.line_uid, l.file_id, l.line_no, regexp_replace(l.line, '\r$', '') text, f.ip, f.machine_id, f.file_id is not null has_file
from log_lines l left join log_files f on l.file_id = f.file_id
"""
FILE_TO_BUS_SQL = f"""
select line_uid, file_id, line_no,
       '{{"ip":"' || coalesce(ip, 'null') || '","id":"' || coalesce(machine_id, 'null') || '",'
       || substr(text, strpos(text, '"topic"')) || '}}' value
from ({_CLEAN_LINES}) c where has_file and strpos(text, '"topic"') > 0
"""
LOG_FILE_STATUS_SQL = f"""
with c as (select * from ({_CLEAN_LINES}) x where has_file),
p as (select file_id, count(*) lines, count(*) filter (where strpos(text, '"topic"') > 0) published,
             min(line_no) filter (where strpos(text, '"topic"') = 0) first_rejected from c group by file_id)
select f.file_id, f.path, coalesce(p.lines, 0) lines, coalesce(p.published, 0) published,
       coalesce(p.lines, 0) - coalesce(p.published, 0) rejected, p.first_rejected,
       (select count(*) from c where c.file_id = f.file_id and strpos(c.text, '"topic"') > 0
          and (p.first_rejected is null or c.line_no < p.first_rejected)) sent_before_abort
from log_files f left join p on f.file_id = p.file_id
"""
