"""Event-time tumbling windows, epoch-aligned and half-open."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import MICROS_PER_SECOND


def window_seconds_from_minutes(minutes: float) -> int:
    """Window length in whole seconds for a size in minutes: ``int(minutes * 60)``.

    2.05 minutes gives 122 s and 0.125 gives 7 s. Sizes under one second are rejected.
    """
    if isinstance(minutes, bool) or not isinstance(minutes, (int, float)) or not math.isfinite(minutes):
        raise ValueError(f"window size must be a finite number of minutes, got {minutes!r}")
    seconds = int(minutes * 60)
    if seconds < 1:
        raise ValueError(f"window size of {minutes} minutes is shorter than one second")
    return seconds


def tumbling(ts: Column, seconds: int) -> Column:
    """``struct<start, end>`` of the epoch-aligned window of ``seconds`` holding ``ts``.

    Uses Spark's ``window`` so that streaming aggregations can evict state by watermark.
    Rows with a null time get a null window.
    """
    if seconds < 1:
        raise ValueError("window length must be at least one second")
    return F.window(ts, f"{int(seconds)} seconds")


def window_start_for(ts: Column, seconds: Column) -> Column:
    """Start of the epoch-aligned window when the length varies per row."""
    us = F.unix_micros(ts)
    length = seconds.cast("long") * F.lit(MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, length))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC (floor)."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
