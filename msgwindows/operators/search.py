"""Searching the message log, with what the same device logged around each hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import stored
from .batching import accepted_messages, decoded, line_of

DEVICE = ["subscription", "device"]


def search_log(texts: DataFrame, text: str, context: int = 3, num_shards: int = 5, slice_seconds: int = 3600) -> DataFrame:
    """Messages whose body holds ``text`` (in any letter case), and ``context`` messages of the same device before and after.

    ``texts`` are captured messages. Those without a publish time or with a payload that is not UTF-8 are left
    out; of redeliveries the first remaining one counts. A device is a subscription and ordering key; its
    messages are in order of publish time, then id. Messages without an ordering key have no context. ``line`` is job B's line.

    Places in a device's log are counted within slices of ``slice_seconds`` and shifted by the sizes of earlier
    slices, so no busy device's log is sorted in one task. Only ids and times take part in that.
    """
    if context < 0:
        raise ValueError("context must not be negative")
    first = F.min_by(F.struct("ordering_key", "publish_time", "payload"), "delivery_attempt").alias("first")
    known = decoded(texts.where("publish_time IS NOT NULL")).groupBy("subscription", "message_id").agg(first).select("subscription", "message_id", "first.*")
    messages = accepted_messages(known, num_shards=num_shards, by=("subscription", "ordering_key"), dedup=False)
    rows = stored(messages.select("subscription", "message_id", F.col("ordering_key").alias("device"), "publish_time",
                                  F.contains(F.lower("body"), F.lower(F.lit(text))).alias("hit"),
                                  line_of(F.col("shard"), F.col("publish_time_text"), F.col("body")).alias("line")), "log_search")

    logs = rows.where("device IS NOT NULL").select(*DEVICE, "message_id", "publish_time", "hit")
    logs = logs.join(logs.where("hit").select(*DEVICE).distinct(), DEVICE, "left_semi")
    logs = logs.withColumn("slice", F.floor(F.unix_seconds("publish_time") / slice_seconds))
    earlier = Window.partitionBy(*DEVICE).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = logs.groupBy(*DEVICE, "slice").agg(F.count("*").alias("n")).select(*DEVICE, "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*DEVICE, "slice").orderBy("publish_time", "message_id")
    placed = logs.withColumn("place", F.row_number().over(within)).join(before, [*DEVICE, "slice"]).withColumn("place", F.col("place") + F.col("before"))

    around = F.explode(F.sequence(F.col("place") - context, F.col("place") + context)).alias("place")
    near = placed.where("hit").select(*DEVICE, around).distinct()
    shown = placed.join(near, [*DEVICE, "place"]).select("subscription", "message_id")
    return rows.where("device IS NULL AND hit").unionByName(rows.join(shown, ["subscription", "message_id"], "left_semi"))
