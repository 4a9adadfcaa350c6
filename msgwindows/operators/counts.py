"""Windowed counts per key: job A's aggregate and its variants.

The job views typed rows as a table, selects one column and counts its non-null values
per tumbling window of publish time and per key (``false`` counts too). ``only_true``
counts rows whose value is true instead, the intent stated for the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import utc_date
from ..functions.windows import tumbling
from .dedup import one_per_message


def windowed_count(rows: DataFrame, key: str = "eyeColor", value: str = "isActive", window_seconds: int = 60,
                   by: tuple[str, ...] = ("subscription",), only_true: bool = False, drop_null_key: bool = False,
                   dedup: bool = True, output: str | None = None) -> DataFrame:
    """Count ``value`` per ``by``, window and ``key``.

    Rows are first reduced to one per message (map-side, then a shuffle on the message
    key), so the aggregate's own shuffle only moves partial counts. Works unchanged on a
    stream that carries a watermark on ``publish_time``.
    """
    out = output or ("active" if only_true else value)
    sel = rows.select(*by, "message_id", tumbling(F.col("publish_time"), window_seconds).alias("window"), key, value)
    if drop_null_key:
        sel = sel.filter(F.col(key).isNotNull())
    if dedup:
        sel = one_per_message(sel, keys=(*by, "message_id"), event_time="window")
    measure = F.count_if(F.col(value)) if only_true else F.count(F.col(value))
    counted = (sel.groupBy(*by, "window", key)
                  .agg(measure.cast("long").alias(out)))
    return counted.select(*by, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          key, out)


def daily_counts_by(rows: DataFrame, key: str = "gender", flag: str = "isActive",
                    by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """All and flagged messages per ``by``, UTC day and ``key`` (one count per message)."""
    sel = one_per_message(rows.select(*by, "message_id", "publish_time", key, flag), keys=(*by, "message_id"))
    return (sel.groupBy(*by, utc_date(F.col("publish_time")).alias("day"), key)
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col(flag)).cast("long").alias("active")))


def distinct_people(rows: DataFrame, window_seconds: int = 3600, key: str = "eyeColor", person: str = "id",
                    flag: str = "isActive", by: tuple[str, ...] = ("subscription",),
                    approx_rsd: float | None = None) -> DataFrame:
    """Distinct ``person`` values among flagged rows per ``by``, window and ``key``.

    Groups without a flagged row show 0. Exact counting shuffles ``(group, person)``
    pairs after a map-side distinct; with ``approx_rsd`` a mergeable HyperLogLog++
    sketch replaces the pairs, so the shuffle is one sketch per group and task.
    Duplicate messages cannot change a distinct count, so no message deduplication runs.
    """
    active_person = F.when(F.col(flag), F.col(person))
    measure = (F.count_distinct(active_person) if approx_rsd is None
               else F.approx_count_distinct(active_person, approx_rsd))
    window = tumbling(F.col("publish_time"), window_seconds)
    return (rows.groupBy(*by, window.alias("window"), key)
                .agg(measure.cast("long").alias("people"))
                .select(*by, F.col("window.start").alias("window_start"), key, "people"))
