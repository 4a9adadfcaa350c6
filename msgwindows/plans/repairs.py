"""Correcting what was published or rejected without counting or storing anything twice.

Repairs of counts write whole windows and keep their other groups. All repairs can stop anywhere and run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ..functions.avro import column_of
from ..functions.coercion import repaired_json
from ..functions.windows import tumbling
from ..sinks.csv import read_window_csv, write_window_csv
from ..sinks.folders import complete_folders
from ..sinks.tables import add_typed_rows
from ..workspace import stored
from .jobs import CountSpec, judged_events


def repair_short_windows(spark: SparkSession, path: str, complete: DataFrame, spec: CountSpec = CountSpec()) -> DataFrame:
    """Replace the windows at ``path`` in which a group counts less than in ``complete``; returns these groups.

    ``complete`` holds the right counts of all groups (as ``windowed_counts_frame`` gives them). Each
    returned row has the ``published`` and the ``complete`` count; a second run returns none.
    """
    group = [*spec.by, "window_start", spec.key]
    complete = stored(complete.select(*group, spec.value), "complete_counts")
    published = read_window_csv(spark, path, spec.key, spec.value, by=spec.by).withColumnRenamed(spec.value, "published")
    both = complete.join(published, group, "left").withColumn("published", F.coalesce("published", F.lit(0)))
    short = stored(both.where(F.col("published") < F.col(spec.value)).select(*group, "published", F.col(spec.value).alias("complete")), "short_windows")
    write_window_csv(complete.join(short, group[:-1], "left_semi"), path, spec.key, spec.value, by=spec.by)
    return short


def read_quarantine(spark: SparkSession, path: str, by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """The rejected messages at ``path``, once each, without those that a replay has recovered."""
    schema = ", ".join([*(f"{b} string" for b in by), "message_id string, publish_time timestamp, payload binary, reason string"])
    folders = complete_folders(spark, path)
    rejected = spark.read.schema(schema).parquet(*folders).distinct() if folders else spark.createDataFrame([], schema)
    recovered = [f for f in complete_folders(spark, _replays(path)) if f.endswith("/messages")]
    if not recovered:
        return rejected
    known = spark.read.schema(", ".join(f"{c} string" for c in (*by, "message_id"))).parquet(*recovered)
    return rejected.join(known, [*by, "message_id"], "left_anti")


def _replays(quarantine: str) -> str:
    return f"{quarantine.rstrip('/')}_replays"


def replay_quarantine(spark: SparkSession, counts: str, quarantine: str, struct: StructType, spec: CountSpec = CountSpec()) -> DataFrame:
    """Check the quarantined messages against another row type and add those that now fit to the published ``counts``.

    Returns a row for each group with a recovered message: its ``published``, ``recovered`` and
    ``corrected`` count. Recovered messages leave the quarantine; those without a key join no group.

    The new content of all touched windows is stored first, then the list of recovered messages, which
    settles the replay. A run that stops later is finished by the next one, which writes the same content again.
    """
    _finish(spark, counts, quarantine, spec)
    replay = f"{_replays(quarantine)}/{uuid.uuid4().hex}"
    left = read_quarantine(spark, quarantine, spec.by)
    keys = [F.col(column_of(struct, name)).alias(name) for name in (spec.key, spec.value)]
    fit = judged_events(left, struct, spec.by).where("_valid").select(*spec.by, "message_id", "publish_time", *keys)
    fit = stored(fit.distinct(), "recovered")

    group = [*spec.by, "window_start", spec.key]
    windowed = fit.where(F.col(spec.key).isNotNull()).withColumn("window_start", tumbling(F.col("publish_time"), spec.window_seconds).start)
    recovered = windowed.groupBy(group).agg(F.count(spec.value).alias("recovered"))
    published = read_window_csv(spark, counts, spec.key, spec.value, by=spec.by).withColumnRenamed(spec.value, "published")
    touched = published.join(recovered, group[:-1], "left_semi").join(recovered, group, "full")
    amounts = [F.coalesce(c, F.lit(0)) for c in ("published", "recovered")]
    windows = touched.select(*group, amounts[0].alias("published"), "recovered", (amounts[0] + amounts[1]).alias("corrected"))
    windows.write.parquet(f"{replay}/windows")
    fit.select(*spec.by, "message_id").write.parquet(f"{replay}/messages")
    _finish(spark, counts, quarantine, spec)
    return spark.read.parquet(f"{replay}/windows").where("recovered IS NOT NULL")


def _finish(spark: SparkSession, counts: str, quarantine: str, spec: CountSpec) -> None:
    """Write the windows of settled replays that are not marked as done."""
    complete = complete_folders(spark, _replays(quarantine))
    settled, done = ({f.rsplit("/", 1)[0] for f in complete if f.endswith(mark)} for mark in ("/messages", "/done"))
    for folder in sorted(settled - done):
        windows = spark.read.parquet(f"{folder}/windows")
        rows = windows.select(*spec.by, "window_start", spec.key, F.col("corrected").alias(spec.value))
        write_window_csv(rows, counts, spec.key, spec.value, by=spec.by)
        rows.limit(0).write.parquet(f"{folder}/done")


def repair_quarantine(spark: SparkSession, table: str, quarantine: str, struct: StructType) -> DataFrame:
    """Mend quarantined messages whose values only have the wrong type or letter case, and add them to the typed ``table``.

    Returns the mended messages with their values and ``repaired``, the fields that were changed
    (:func:`msgwindows.functions.coercion.repaired_record`). They leave the quarantine once the table holds them; messages
    without a publish time stay. The table must be one that :func:`add_typed_rows` or a stream writes.
    """
    @F.arrow_udf("string")
    def mended(payloads):
        import pyarrow as pa

        return pa.array([repaired_json(p, struct) for p in payloads.to_pylist()], pa.string())

    result = StructType().add("record", struct).add("repaired", ArrayType(StringType()))
    left = read_quarantine(spark, quarantine).where("publish_time IS NOT NULL")
    found = left.select("subscription", "message_id", "publish_time", mended("payload").alias("found")).where("found IS NOT NULL").distinct()
    rows = stored(found.select("subscription", "message_id", "publish_time", F.from_json("found", result).alias("found"))
                  .select("subscription", "message_id", "publish_time", "found.record.*", "found.repaired"), "repaired")
    run = uuid.uuid4().hex
    add_typed_rows(rows.drop("repaired"), table, f"repair-{run}")
    settled = f"{_replays(quarantine)}/{run}"
    rows.limit(0).select("message_id").write.parquet(f"{settled}/done")  # no windows are to be written for it
    rows.select("subscription", "message_id").write.parquet(f"{settled}/messages")
    return rows
