"""Which deliveries arrive behind their subscription's publish-time watermark.

Each subscription is one stream ordered by receipt time. A delivery's watermark is the
greatest publish time among earlier-received rows of its subscription; it is late when
its window has already ended at that watermark.

The running maximum is computed without sorting a subscription in one task: rows are
reduced to one value per distinct receipt microsecond, and prefix maxima are taken in
three nested levels (microseconds within a second, seconds within a minute, minutes
within the subscription). The first two levels hold at most 1,000,000 and 60 rows per
group, and the last one row per active minute, however many messages arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import MICROS_PER_SECOND
from ..functions.windows import tumbling

_PRIOR = Window.unboundedPreceding


def _floor_div(c: F.Column, d: int) -> F.Column:
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def late_arrivals(df: DataFrame, window_seconds: int = 60, allowed_delay_seconds: int = 0) -> DataFrame:
    """One row per subscription, message and delivery attempt with its watermark and lateness."""
    rows = (df.filter(F.col("publish_time").isNotNull())
              .select("subscription", "message_id", "delivery_attempt", "publish_time", "received_at")
              .dropDuplicates(["subscription", "message_id", "delivery_attempt"])
              .withColumn("r_us", F.unix_micros("received_at")))

    per_us = (rows.groupBy("subscription", "r_us").agg(F.max("publish_time").alias("pmax"))
                  .withColumn("sec", _floor_div(F.col("r_us"), MICROS_PER_SECOND)))
    per_us = per_us.withColumn("in_second", F.max("pmax").over(
        Window.partitionBy("subscription", "sec").orderBy("r_us").rowsBetween(_PRIOR, -1)))

    per_sec = (per_us.groupBy("subscription", "sec").agg(F.max("pmax").alias("smax"))
                     .withColumn("minute", _floor_div(F.col("sec"), 60)))
    per_sec = per_sec.withColumn("in_minute", F.max("smax").over(
        Window.partitionBy("subscription", "minute").orderBy("sec").rowsBetween(_PRIOR, -1)))

    per_min = per_sec.groupBy("subscription", "minute").agg(F.max("smax").alias("mmax"))
    per_min = per_min.withColumn("before_minute", F.max("mmax").over(
        Window.partitionBy("subscription").orderBy("minute").rowsBetween(_PRIOR, -1)))

    marks = (per_us.join(per_sec.select("subscription", "sec", "minute", "in_minute"), ["subscription", "sec"])
                   .join(per_min.select("subscription", "minute", "before_minute"), ["subscription", "minute"])
                   .select("subscription", "r_us",
                           F.greatest("in_second", "in_minute", "before_minute").alias("watermark")))

    window_end = tumbling(F.col("publish_time"), window_seconds).end
    limit = F.col("watermark") - F.make_dt_interval(secs=F.lit(allowed_delay_seconds))
    return (rows.join(marks, ["subscription", "r_us"])
                .select("subscription", "message_id", "delivery_attempt", "publish_time", "received_at", "watermark",
                        F.coalesce(window_end <= limit, F.lit(False)).alias("late")))


def losses_by_delay(df: DataFrame, delays: tuple[int, ...], window_seconds: int = 60) -> DataFrame:
    """Messages per subscription that a stream would lose under each allowed delay in seconds.

    A message is lost if every delivery of it arrives once its window has been closed for the
    delay, so the least overdue delivery decides; one without a watermark always counts.
    """
    overdue = F.unix_micros("watermark") - F.unix_micros(tumbling(F.col("publish_time"), window_seconds).end)
    messages = (late_arrivals(df, window_seconds).select("subscription", "message_id", F.coalesce(overdue, F.lit(-1)).alias("overdue"))
                .groupBy("subscription", "message_id").agg(F.min("overdue").alias("overdue")))
    lost = [F.struct(F.lit(d).alias("delay_seconds"), F.count_if(F.col("overdue") >= d * MICROS_PER_SECOND).alias("lost")) for d in delays]
    found = messages.groupBy("subscription").agg(F.count("*").alias("messages"), F.array(*lost).alias("delays"))
    return (found.select("subscription", "messages", F.inline("delays"))
            .select("subscription", "delay_seconds", "messages", "lost", (F.col("lost") / F.col("messages")).alias("lost_share")))
