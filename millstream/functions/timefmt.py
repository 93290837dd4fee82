"""Time parsing and formatting used across the jobs (all in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format of telemetry times, and the plant's fixed offset from UTC.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
PLANT_OFFSET_MS = 8 * 3_600_000

_WIRE_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
_VERSION_TIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wire_time(text: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss.SSS' (UTC) to timestamp; anything else gives null."""
    t = _c(text)
    return F.when(t.rlike(_WIRE_TIME_RE), F.try_to_timestamp(t, F.lit(WIRE_TIME_FORMAT)))


def parse_version_time(text: str | Column) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss' with optional '.SSS' (UTC) to timestamp; else null."""
    t = _c(text)
    return F.when(
        t.rlike(_VERSION_TIME_RE),
        F.when(F.length(t) == 19, F.try_to_timestamp(t, F.lit(SECONDS_FORMAT))).otherwise(
            F.try_to_timestamp(t, F.lit(WIRE_TIME_FORMAT))
        ),
    )


def ms_to_ts(ms: str | Column) -> Column:
    """Epoch milliseconds to timestamp."""
    return F.timestamp_millis(_c(ms))


def ts_to_ms(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_c(ts))


def wire_text(ts: str | Column) -> Column:
    """Timestamp as UTC text 'yyyy-MM-dd HH:mm:ss.SSS'."""
    return F.date_format(_c(ts), WIRE_TIME_FORMAT)


def plant_local(ts: str | Column) -> Column:
    """Timestamp shifted by the plant's fixed eight-hour offset."""
    return _c(ts) + F.expr("INTERVAL 8 HOURS")


def tumble_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned tumbling window of `size_ms` holding `ms`."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(size_ms))
