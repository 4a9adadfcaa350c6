"""Job A for many launch requests at once: one scan, each launch with its own schema and output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import is_sampled
from ..functions.windows import tumbling
from ..sinks.batches import write_quarantine
from ..sinks.csv import write_window_csv
from ..sinks.log import log_batch
from ..sources.by_schema import rows_by_schema
from ..workspace import stored
from .jobs import CountSpec


def launched_rows(messages: DataFrame, launches: DataFrame, registry: DataFrame, spec: CountSpec = CountSpec(), threshold: float = 0.1) -> DataFrame | None:
    """Every message under each schema that a launch reads its subscription with, parsed in one scan and stored.

    ``launches`` has ``launch_id``, ``subscription``, ``schema_id`` and ``csv_output_location``. Returns None where no launch can run.
    """
    columns = messages.select("subscription", "message_id", "publish_time", "payload")
    tapped = is_sampled(F.col("message_id"), threshold) & F.col("publish_time").isNotNull()
    rows = rows_by_schema(columns, launches.select("subscription", "schema_id").distinct(), registry, spec.key, spec.value, tapped)
    if rows is None:
        return None
    rows = rows.withColumn("valid", F.col("valid") & F.col("publish_time").isNotNull())
    return stored(rows.withColumn("payload", F.when(~F.col("valid"), F.col("payload"))), "launched_rows")


def launch_counts(rows: DataFrame, launches: DataFrame, spec: CountSpec = CountSpec()) -> DataFrame:
    """Counts per launch, window and non-null key; every launch with the same subscription and schema has the same."""
    one = ["subscription", "schema_id"]
    window = tumbling(F.col("publish_time"), spec.window_seconds).alias("window")
    valid = rows.where("valid AND key IS NOT NULL").select(*one, "message_id", window, "key", "counted").distinct()
    counts = valid.groupBy(*one, "window", "key").agg(F.count_if("counted").alias(spec.value))
    return launches.join(counts, one).select("launch_id", "subscription", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                                             F.col("key").alias(spec.key), spec.value)


def launch_tap(rows: DataFrame, launches: DataFrame) -> DataFrame:
    """The log lines of each launch's sampled rows, null fields included."""
    lines = rows.where("valid AND line IS NOT NULL").select("subscription", "schema_id", "message_id", "line").distinct()
    return launches.join(lines, ["subscription", "schema_id"]).select("launch_id", "message_id", "line")


def run_launches(spark: SparkSession, messages: DataFrame, launches: DataFrame, registry: DataFrame, root: str, spec: CountSpec = CountSpec()) -> DataFrame | None:
    """Run job A for all ``launches`` and return their counts.

    Each launch's CSV goes to its own location below ``root``, which launches with the same options share. The tap log and the
    quarantine of all launches are written once, beside them.
    """
    rows = launched_rows(messages, launches, registry, spec)
    if rows is None:
        return None
    counts = stored(launch_counts(rows, launches, spec), "launch_counts")
    log_batch(launch_tap(rows, launches), f"{root}/tap")
    reason = F.when(F.col("publish_time").isNull(), "null_publish_time").otherwise("invalid").alias("reason")
    write_quarantine(rows.where("NOT valid").select("subscription", "message_id", "publish_time", "payload", reason).distinct(), f"{root}/quarantine")
    places = launches.groupBy("csv_output_location", "subscription", "schema_id").agg(F.min("launch_id").alias("launch_id"))
    for place in places.toLocalIterator():
        own = counts.where(F.col("launch_id") == place["launch_id"])
        write_window_csv(own, f"{root}/{place['csv_output_location'].strip('/')}", spec.key, spec.value, by=spec.by)
    return counts
