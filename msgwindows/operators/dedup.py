"""Collapsing redeliveries and stored copies.

Redeliveries and stored copies of a message carry its payload and publish time, so
after projecting away the delivery columns they are equal rows. In batch they collapse
in a hash aggregate over all projected columns (no sort, and map-side first, so even a
message with very many copies sends one row per task into the shuffle). In a stream
the deduplication keys on the message identity plus its window (or its publish time), which lets the
watermark evict the deduplication state. Where a job counts by window the key must be the window: a late
message is then dropped once its window has closed, not as soon as it is older than the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_message(df: DataFrame, keys: tuple[str, ...] = ("subscription", "message_id"),
                    event_time: str | None = "publish_time") -> DataFrame:
    """Keep one row per message (``keys``), whatever its redeliveries and copies.

    ``df`` must hold only columns that are equal across a message's rows (no receipt
    time or delivery attempt). ``event_time`` is the column with the watermark.
    """
    if not df.isStreaming:
        return df.dropDuplicates()
    cols = list(keys)
    if event_time and event_time in df.columns:
        cols.append(event_time)
    return df.dropDuplicates(cols)


def delivery_summary(df: DataFrame) -> DataFrame:
    """One row per subscription and message with its first receipt and delivery counts.

    ``deliveries`` counts distinct delivery attempts and ``copies`` stored rows. Invalid
    payloads and null publish times are kept. The set of attempt numbers per message is
    small, so it is collected and merged map-side.
    """
    return (df.groupBy("subscription", "message_id")
              .agg(F.first("publish_time", ignorenulls=True).alias("publish_time"),
                   F.first("payload").alias("payload"),
                   F.min("received_at").alias("first_received_at"),
                   F.size(F.collect_set("delivery_attempt")).cast("long").alias("deliveries"),
                   F.count(F.lit(1)).alias("copies")))
