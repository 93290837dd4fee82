"""Epoch-aligned tumbling windows over epoch-millisecond times.

A window is identified by its start in epoch ms, a plain bigint, so grouping
by it stays a cheap hash aggregation (Spark's `window()` struct would work as
well but carries two timestamps through every shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start (epoch ms) of the tumbling window of `size_ms` holding `ms`."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(size_ms))


def window_start(ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window as a timestamp."""
    return F.timestamp_millis(window_start_ms(ms, size_ms))


def window_end(ms: str | Column, size_ms: int) -> Column:
    """End of the tumbling window (start + size) as a timestamp."""
    return F.timestamp_millis(window_start_ms(ms, size_ms) + F.lit(size_ms))


def sum_or_null(c: str | Column) -> Column:
    """64-bit sum ignoring nulls, null when every value is null."""
    return F.sum(_c(c).cast("long"))
