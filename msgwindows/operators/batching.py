"""Job B's steps: decode, stamp, window, shard, group per window and shard, format.

Messages are decoded as strict UTF-8 (others are quarantined), paired with their
publish time as UTC text, placed in a tumbling window and given a repeatable shard.
The messages of one window and shard form a batch; each message of a batch becomes one
line ``got <shard> with message received at : <time>, payload: <body>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import shard_of
from ..functions.text import is_utf8, raw_text, utc_text
from ..functions.windows import tumbling
from .dedup import one_per_message

LINE_PREFIX = "got "
LINE_MIDDLE = " with message received at : "
LINE_PAYLOAD = ", payload: "


def decoded(df: DataFrame) -> DataFrame:
    """Rows whose payload is well-formed UTF-8, with ``body`` as its exact text."""
    return df.filter(is_utf8(F.col("payload"))).withColumn("body", raw_text(F.col("payload")))


def rejected(df: DataFrame, keep: tuple[str, ...] = ("subscription", "message_id")) -> DataFrame:
    """Quarantine of messages that get no line: no publish time, or a payload that is not well-formed UTF-8."""
    reason = F.when(F.col("publish_time").isNull(), "null_publish_time").when(~is_utf8(F.col("payload")), "not_utf8")
    return df.select(*keep, "payload", reason.alias("reason")).filter(F.col("reason").isNotNull())


def stamped(df: DataFrame) -> DataFrame:
    """Add ``publish_time_text``: publish time in UTC with six fraction digits."""
    return df.withColumn("publish_time_text", utc_text(F.col("publish_time")))


def sharded(df: DataFrame, num_shards: int = 5, shard: F.Column | None = None) -> DataFrame:
    """Add ``shard``; by default the repeatable hash shard of the message id."""
    return df.withColumn("shard", shard if shard is not None else shard_of(F.col("message_id"), num_shards))


def windowed(df: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Add ``window``, which takes over a stream's watermark from ``publish_time``: a stream has one event-time column."""
    rows = df.withColumn("window", tumbling(F.col("publish_time"), window_seconds))
    return rows.withColumn("publish_time", F.timestamp_micros(F.unix_micros("publish_time"))) if rows.isStreaming else rows


def accepted_messages(df: DataFrame, window_seconds: int = 60, num_shards: int = 5,
                      by: tuple[str, ...] = ("subscription",), dedup: bool = True,
                      shard: F.Column | None = None) -> DataFrame:
    """Decoded, deduplicated, stamped, windowed and sharded messages (one row each).

    The decoded ``body`` replaces the payload bytes, of which only ``payload_bytes`` is
    kept, so deduplication does not shuffle each payload twice.
    """
    rows = decoded(df.filter(F.col("publish_time").isNotNull()))
    rows = rows.select(*by, "message_id", "publish_time", "body",
                       F.octet_length("payload").cast("long").alias("payload_bytes"))
    rows = windowed(rows, window_seconds)
    if dedup:
        rows = one_per_message(rows, keys=(*by, "message_id"), event_time="window")
    rows = rows.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end"))
    return sharded(stamped(rows), num_shards, shard)


def line_of(shard: F.Column, time_text: F.Column, body: F.Column) -> F.Column:
    """The log line of one message (the space before the first colon is intended)."""
    return F.concat(F.lit(LINE_PREFIX), shard.cast("string"), F.lit(LINE_MIDDLE), time_text,
                    F.lit(LINE_PAYLOAD), body)


def window_shard_batches(messages: DataFrame, by: tuple[str, ...] = ("subscription",),
                         with_ids: bool = False) -> DataFrame:
    """Collect each window and shard into one batch, ordered by time text then body.

    One batch is one array value, so it must fit in a task's memory; the shard count
    spreads a window over more, smaller batches.
    """
    parts = [F.col("publish_time_text"), F.col("body")] + ([F.col("message_id")] if with_ids else [])
    collected = F.sort_array(F.collect_list(F.struct(*parts)))
    return (messages.groupBy(*by, "window", "shard")
                    .agg(F.count(F.lit(1)).alias("messages"), collected.alias("_batch"))
                    .select(*by, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                            "shard", "messages",
                            F.transform("_batch", lambda e: F.struct(
                                e["body"].alias("message_body"), e["publish_time_text"].alias("publish_time_text"),
                                *([e["message_id"].alias("message_id")] if with_ids else []))).alias("batch")))


def flatten_batches(batches: DataFrame, by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """One line per message of each batch (batches built ``with_ids``)."""
    rows = batches.select(*by, "window_start", "shard", F.inline("batch"))
    return rows.select(*by, "message_id", "window_start", "shard",
                       line_of(F.col("shard"), F.col("publish_time_text"), F.col("message_body")).alias("line"))


def grouped_lines(messages: DataFrame, by: tuple[str, ...] = ("subscription",), gather: bool = False) -> DataFrame:
    """One line per message, formatted from the message's window-and-shard batch.

    In a stream the batches are windowed state: each batch is collected per window and
    shard and emitted once, after its window closes, then flattened into lines. In a
    batch run every window is already closed and a line depends only on its own
    message, so lines are formatted directly: no shuffle gathers a batch into one task,
    and a hot window or shard cannot become a straggler. ``gather`` builds the batches there too.
    """
    if messages.isStreaming or gather:
        return flatten_batches(window_shard_batches(messages, by, with_ids=True), by)
    return messages.select(*by, "message_id", "window_start", "shard",
                           line_of(F.col("shard"), F.col("publish_time_text"), F.col("body")).alias("line"))
