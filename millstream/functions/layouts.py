"""JSON layouts of the messages and documents the jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nulls are written as JSON null instead of leaving the field out.
KEEP_NULLS = {"ignoreNullFields": "false"}


def to_json_keep_nulls(struct_col: Column) -> Column:
    """A struct as one JSON object text, null fields written as null."""
    return F.to_json(struct_col, KEEP_NULLS)


def telemetry_wire(topic: str = "state") -> Column:
    """A decoded telemetry row in the wire layout (time as UTC text with milliseconds)."""
    return to_json_keep_nulls(
        F.struct(
            F.col("ip").alias("ip"),
            F.col("machine_id").alias("id"),
            F.lit(topic).alias("topic"),
            F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSS").alias("time"),
            "aut", "run", "alarm", "mp", "sp", "cnt", "an", "am", "door", "tml", "tul",
        )
    )


def telemetry_record() -> Column:
    """A decoded telemetry row as a JSON object, its time in epoch milliseconds."""
    time, machine = F.unix_millis("event_time").alias("time"), F.col("machine_id").alias("id")
    return to_json_keep_nulls(F.struct("ip", machine, time, "aut", "run", "alarm", "mp", "sp", "cnt", "an", "am", "door", "tml", "tul"))


def alarm_detail() -> Column:
    """A classified state row as an alarm-detail message."""
    return to_json_keep_nulls(
        F.struct(
            F.unix_millis("event_time").alias("time"),
            F.col("ip").alias("ip"),
            F.col("machine_id").alias("id"),
            "door",
            "alarm",
            F.col("alarm_msg").alias("alarmMsg"),
            "state",
        )
    )


def plant_hour_group(window_end: str) -> Column:
    """A window's end as plant-local text, eight hours ahead of UTC, with one fraction digit (windows end on whole seconds)."""
    return F.concat(F.date_format(F.col(window_end) + F.expr("INTERVAL 8 HOURS"), "yyyy-MM-dd HH:mm:ss"), F.lit(".0"))


def area_document() -> Column:
    """An area output row as the dashboard's index document."""
    return to_json_keep_nulls(
        F.struct(
            F.col("ip").alias("ip"),
            F.col("area").alias("area"),
            F.col("hour_group").alias("hourGroup"),
            F.col("c_sum").alias("cSum"),
        )
    )
