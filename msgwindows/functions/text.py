"""Payload decoding and text rendering, all as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def raw_text(payload: Column) -> Column:
    """Payload bytes viewed as a string without any check (may hold invalid UTF-8)."""
    return payload.cast("string")


def is_utf8(payload: Column) -> Column:
    """True when the bytes are well-formed UTF-8 as the Unicode Standard defines it.

    Overlong forms, encoded surrogates, code points above U+10FFFF, stray continuation
    bytes and cut-off sequences all fail. An empty payload is well-formed.
    """
    return F.is_valid_utf8(raw_text(payload))


def lenient_text(payload: Column) -> Column:
    """Decode as UTF-8, replacing each maximal ill-formed subpart with one U+FFFD."""
    return F.make_valid_utf8(raw_text(payload))


def strict_text(payload: Column) -> Column:
    """Decode as UTF-8 exactly; null for payloads that are not well-formed.

    Callers quarantine the null rows instead of failing the job.
    """
    return F.when(is_utf8(payload), raw_text(payload))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, always six fraction digits.

    Built from epoch arithmetic so the result does not depend on the session time zone.
    """
    us = F.unix_micros(ts)
    micros_of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    seconds_of_day = (micros_of_day / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.concat(
        utc_date(ts).cast("string"),
        F.format_string(
            " %02d:%02d:%02d.%06d",
            (seconds_of_day / 3600).cast("int"),
            F.pmod(seconds_of_day / 60, F.lit(60)).cast("int"),
            F.pmod(seconds_of_day, F.lit(60)).cast("int"),
            F.pmod(micros_of_day, F.lit(MICROS_PER_SECOND)).cast("int"),
        ),
    )


def printf(template: str, value: Column) -> Column:
    """Apply a Java printf-style template to one value, as the log printer does.

    Percent signs inside the value are data, never conversions. A template that cannot
    format its argument (``%d`` on text) fails the job rather than skipping rows.
    """
    return F.format_string(template, value)
