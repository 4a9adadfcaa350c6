"""What is known about people at the end of each day, from the messages they sent so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utc_date


def people_at_day_end(rows: DataFrame) -> DataFrame:
    """Known and active people per subscription, UTC day and eye colour.

    ``rows`` are typed events, copies allowed. A person's newest message counts until a newer one;
    of several at the same time, the one with the greatest id. Each person is first reduced to one
    status per day. A status adds the person to its colour on its day and takes them away on the day
    of the next one, so only sums per day are carried forward and no busy person or colour is
    gathered in one task.
    """
    newest = F.max(F.struct("publish_time", "message_id", "isActive", "eyeColor")).alias("status")
    daily = rows.groupBy("subscription", "id", utc_date(F.col("publish_time")).alias("day")).agg(newest)
    until = F.lead("day").over(Window.partitionBy("subscription", "id").orderBy("day"))
    spans = daily.select("subscription", "status.eyeColor", F.col("status.isActive").cast("int").alias("active"), "day", until.alias("until"))
    steps = F.array(F.struct(F.col("day"), F.lit(1).alias("people"), F.col("active")),
                    F.struct(F.col("until").alias("day"), F.lit(-1).alias("people"), (-F.col("active")).alias("active")))
    changes = (spans.select("subscription", "eyeColor", F.inline(steps)).where("day IS NOT NULL")
               .groupBy("subscription", "eyeColor", "day").agg(F.sum("people").alias("people"), F.sum("active").alias("active")))
    colour = Window.partitionBy("subscription", "eyeColor").orderBy("day")
    last = F.max("day").over(Window.partitionBy("subscription"))
    totals = changes.select("subscription", "eyeColor", "day", F.sum("people").over(colour).alias("people"), F.sum("active").over(colour).alias("active"),
                            F.coalesce(F.date_sub(F.lead("day").over(colour), 1), last).alias("last"))
    return totals.where("people > 0").select("subscription", F.explode(F.sequence("day", "last")).alias("day"), "eyeColor", "people", "active")


def status_periods(rows: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """One row per person and period in which neither ``isActive`` nor ``eyeColor`` changed.

    ``rows`` are typed events, copies allowed. ``valid_from`` is the time of the period's first message,
    ``valid_to`` that of the next period's (null for the last one) and ``messages`` their number. Of
    several messages at the same time only the one with the greatest id counts.

    Runs of equal status are first found within slices of ``slice_seconds``. Only a slice's first and last
    status decide whether a run goes on in the next one, so a person's whole history is one short row per slice, and no busy
    person's messages are gathered in one task.
    """
    person = ["subscription", "id"]
    newest = F.max(F.struct("message_id", "isActive", "eyeColor")).alias("newest")
    part = F.floor(F.unix_seconds("publish_time") / slice_seconds).alias("slice")
    kept = rows.groupBy(*person, "publish_time").agg(newest).select(*person, part, "publish_time", F.struct("newest.isActive", "newest.eyeColor").alias("status"))

    within = Window.partitionBy(*person, "slice").orderBy("publish_time")
    changed = ~F.col("status").eqNullSafe(F.lag("status").over(within))
    runs = (kept.withColumn("changed", changed).withColumn("run", F.sum(F.col("changed").cast("int")).over(within))
            .groupBy(*person, "slice", "run").agg(F.min("publish_time").alias("start"), F.count("*").alias("messages"), F.first("status").alias("status")))
    runs = runs.withColumn("next", F.lead("start").over(Window.partitionBy(*person, "slice").orderBy("run")))

    ends = runs.groupBy(*person, "slice").agg(
        F.min_by("status", "run").alias("first"), F.max_by("status", "run").alias("last"), F.max("start").alias("last_start"), F.max("run").alias("runs"),
        F.min("start").alias("start"), F.min(F.when(F.col("run") == 2, F.col("start"))).alias("second"))
    forward, back = (Window.partitionBy(*person).orderBy(order) for order in (F.asc("slice"), F.desc("slice")))
    ends = ends.withColumn("goes_on", F.col("first").eqNullSafe(F.lag("last").over(forward)))
    began = F.when((F.col("runs") > 1) | ~F.col("goes_on"), F.col("last_start"))  # where the run that leaves this slice began, if in it
    first_new = F.when(F.col("goes_on"), F.col("second")).otherwise(F.col("start"))
    earlier = Window.unboundedPreceding, -1
    ends = ends.select(*person, "slice", "goes_on", F.last(began, ignorenulls=True).over(forward.rowsBetween(*earlier)).alias("began"),
                       F.last(first_new, ignorenulls=True).over(back.rowsBetween(*earlier)).alias("after"))

    whole = runs.join(ends, [*person, "slice"])
    since = F.when((F.col("run") == 1) & F.col("goes_on"), F.col("began")).otherwise(F.col("start")).alias("valid_from")
    periods = whole.groupBy(*person, since).agg(F.max(F.coalesce("next", "after")).alias("valid_to"), F.first("status").alias("status"),
                                                F.sum("messages").alias("messages"))
    return periods.select(*person, "valid_from", "valid_to", "status.isActive", "status.eyeColor", "messages")
