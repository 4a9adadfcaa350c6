"""Periods in which a device kept logging, followed live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks.batches import start_batches
from ..sinks.folders import complete_folders
from ..streaming.replay import drop_heartbeat

SESSION = "subscription string, device string, session_start timestamp, last_seen timestamp, messages bigint"


def device_sessions(texts: DataFrame, silence_seconds: int = 6 * 3600, watermark: str = "8 hours") -> DataFrame:
    """One row per device and period without a silence of more than ``silence_seconds``.

    A device is a subscription and ordering key; messages without one or without a publish time are left
    out. ``messages`` counts each message once, however often it was delivered: deliveries of a message have the same
    publish time. In a stream a session is emitted once, after it has closed. A delivery
    may be as late as ``watermark`` allows, and can then still join two sessions.

    Copies are dropped before sessions are built, so a session's state is two times and a count, however busy its device.
    """
    if texts.isStreaming:
        texts = drop_heartbeat(texts.withWatermark("publish_time", watermark))
    # one condition on the time column: Spark would filter by the key alone before the watermark sees the rows
    rows = texts.where("CASE WHEN publish_time IS NOT NULL THEN ordering_key END IS NOT NULL")
    unique = rows.select("subscription", F.col("ordering_key").alias("device"), "message_id", "publish_time").dropDuplicates()
    found = unique.groupBy("subscription", "device", F.session_window("publish_time", f"{silence_seconds} seconds").alias("session"))
    # a session's window ends one silence after its last message
    last = F.col("session.end") - F.make_dt_interval(secs=F.lit(silence_seconds))
    return found.agg(F.count("*").alias("messages")).select("subscription", "device", F.col("session.start").alias("session_start"), last.alias("last_seen"), "messages")


def start_device_sessions(stream: DataFrame, path: str, checkpoint: str, silence_seconds: int = 6 * 3600, watermark: str = "8 hours",
                          trigger: dict | None = None) -> StreamingQuery:
    """Write each session to ``path`` once it has closed. A restart from ``checkpoint`` goes on where the stream stopped."""
    sessions = device_sessions(stream, silence_seconds, watermark)
    return start_batches(sessions, lambda batch, i, name: batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}/batch={i}"),
                         checkpoint, trigger or {"availableNow": True})


def read_device_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The sessions at ``path``, once each, also where streams with different checkpoints have written them."""
    folders = complete_folders(spark, path)
    return spark.read.schema(SESSION).parquet(*folders).distinct() if folders else spark.createDataFrame([], SESSION)
