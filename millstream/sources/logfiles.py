"""Exported machine log files turned into bus messages.

A log line carries a JSON object from the `"topic"` marker on, after a prefix
that may name another machine.  Rewriting keeps the text from the first marker
to the end and puts the file's own machine address and id in front.  The join
of lines to files is on file_id; the file table is small next to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.sources import telemetry as T

MARKER = '"topic"'


def numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """(path, line_no, line) of text files and of the files below folders; lines end at a line feed.

    A large file is read by several tasks, of which none knows how many lines
    come before its own.  So the lines of each piece are counted first, and
    their running sum gives every piece the number that it starts with.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths))
    # Row numbers go up within a task, and a task reads each piece from start to end.
    lines = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    )
    pieces = lines.groupBy("path", "piece").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select("path", "piece", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(pieces, ["path", "piece"]).select("path", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def exported_lines(spark: SparkSession, files: DataFrame, *paths: str) -> DataFrame:
    """Lines of exported files as rows of the line table; `files` names each file by its path, without scheme and host.

    Lines of files that the table doesn't list have a null file_id.
    """
    lines = numbered_lines(spark, *paths).withColumn("path", F.regexp_replace("path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""))
    known = lines.join(files.select("path", "file_id"), "path", "left")
    uid = F.shiftleft(F.col("file_id"), 32) + F.col("line_no")
    return known.select(uid.alias("line_uid"), "file_id", F.col("line_no").cast("int").alias("line_no"), "line", "path")


def clean_line() -> F.Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(F.col("line"), "\r\\z", "")


def lines_with_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with their file's ip and machine_id, `_text` (cleaned) and `_pos` (1-based marker position, 0 if none)."""
    f = files.select("file_id", F.col("ip").alias("_fip"), F.col("machine_id").alias("_fid"), F.lit(True).alias("_has_file"))
    j = lines.join(f, "file_id", "left")
    return j.withColumn("_text", clean_line()).withColumn("_pos", F.instr(F.col("_text"), MARKER))


def _json_text_or_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("null"))


def rewrite(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line with `value` (the bus message, null when rejected) and `reason` (null when published)."""
    j = lines_with_files(lines, files)
    value = F.concat(
        F.lit('{"ip":"'), _json_text_or_null("_fip"), F.lit('","id":"'), _json_text_or_null("_fid"), F.lit('",'),
        F.expr("substring(_text, _pos)"), F.lit("}"),
    )
    reason = F.when(F.col("_has_file").isNull(), F.lit("no_file")).when(F.col("_pos") == 0, F.lit("no_topic"))
    return j.select("line_uid", "file_id", "line_no", F.when(reason.isNull(), value).alias("value"), reason.alias("reason"))


def readings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line with the reading it holds, decoded, and `reason` (null when it can be read).

    The reading starts at the first marker.  It belongs to the machine of the
    line's file, whatever address or id the reading itself names.
    """
    text = F.when(F.col("_pos") > 0, F.concat(F.lit("{"), F.expr("substring(_text, _pos)")))
    j = lines_with_files(lines, files).withColumn("reading", text)
    parsed = F.when(T.is_one_object(F.col("reading")), F.try_parse_json("reading"))
    v = F.col("_v")
    # As for bus messages, a one-row generator keeps the parse from being repeated for every field.
    j = j.select("*", F.inline(F.array(F.struct(parsed.alias("_v")))))
    reason = (
        F.when(F.col("_has_file").isNull(), F.lit("no_file"))
        .when(F.col("reading").isNull(), F.lit("no_topic"))
        .when(v.isNull(), F.lit("not_json"))
        .when(F.col("_fip").isNull() | (F.col("_fip") == ""), F.lit("no_ip"))
        .when(T.reading_time(v).isNull(), F.lit("bad_time"))
    )
    return j.select(
        "line_uid", "file_id", "line_no", reason.alias("reason"), "reading", F.col("_fip").alias("ip"),
        F.col("_fid").alias("machine_id"), T.reading_time(v).alias("event_time"), *T.reading_fields(v),
    )
