"""The typed event table: one row per valid message, partitioned by publish date.

Batch backfills overwrite only the dates they write, so rerunning over the same input
leaves the same rows. Continuous ingest gives each micro-batch a folder of its own in every date, which
a replay replaces. Redeliveries and stored copies arriving within the watermark are dropped by
streaming deduplication, and later ones fall behind the watermark and are dropped as late. A stream
with a new checkpoint, which may read old messages again, leaves out those that other streams
have written. So no message is written twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from ..functions.text import utc_date
from ..streaming.replay import drop_heartbeat
from .batches import start_batches, write_quarantine
from .folders import matching

TYPED_TABLE_KEYS = ("subscription", "message_id")
PARTITION = "publish_date"
DEFAULT_WATERMARK = "8 hours"


def table_layout(rows: DataFrame, fields: list[str]) -> DataFrame:
    return rows.select("subscription", "message_id", "publish_time",
                       utc_date(F.col("publish_time")).alias(PARTITION), *fields)


def write_typed_table(rows: DataFrame, path: str, files_per_date: int | None = None) -> None:
    """Batch write of deduplicated typed rows; a rerun replaces the dates it writes.

    Each date's rows are spread over ``files_per_date`` write tasks (default: the
    cluster's parallelism) by a hash of the message key, so a busy day is written in
    parallel rather than by one task, and every date folder gets a bounded file count.
    """
    (_spread_by_date(rows, files_per_date).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(path))


def _spread_by_date(rows: DataFrame, files_per_date: int | None = None) -> DataFrame:
    spread = files_per_date or rows.sparkSession.sparkContext.defaultParallelism
    fields = [c for c in rows.columns if c not in ("subscription", "message_id", "publish_time")]
    bucket = F.pmod(F.xxhash64("subscription", "message_id"), F.lit(spread))
    return table_layout(rows, fields).repartition(PARTITION, bucket)


def read_typed_table(spark: SparkSession, path: str, struct: StructType) -> DataFrame:
    """Read the table with its declared column types."""
    schema = (StructType().add("subscription", "string").add("message_id", "string")
              .add("publish_time", "timestamp"))
    for f in struct.fields:
        schema = schema.add(f.name, f.dataType, f.nullable)
    schema = schema.add(PARTITION, DateType())
    if not matching(spark, path, (f"/{PARTITION}=*",)):
        return spark.createDataFrame([], schema).select("subscription", "message_id", "publish_time", PARTITION, *struct.fieldNames())
    df = spark.read.schema(schema).parquet(path)
    return df.select("subscription", "message_id", "publish_time", PARTITION, *struct.fieldNames())


def start_typed_ingest(stream: DataFrame, struct: StructType, path: str, checkpoint: str,
                       quarantine: str | None = None, watermark: str = DEFAULT_WATERMARK,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Continuously append valid typed rows to the table (and invalid ones to a quarantine).

    One query writes both, so that messages are read, deduplicated and checked once.
    """
    from ..plans.jobs import typed_events

    prepared = drop_heartbeat(stream.withWatermark("publish_time", watermark))
    unique = prepared.dropDuplicates(["subscription", "message_id", "publish_time"])
    judged = typed_events(unique, struct).judged()

    def write(batch: DataFrame, batch_id: int, name: str) -> None:
        batch = batch.persist()
        try:
            _write_new(table_layout(batch.where("_valid"), struct.fieldNames()), path, batch_id, name)
            if quarantine:
                bad = batch.where("NOT _valid").select("subscription", "message_id", F.col("_payload").alias("payload"), F.col("_reason").alias("reason"))
                write_quarantine(bad, f"{quarantine.rstrip('/')}/{name}", batch_id)
        finally:
            batch.unpersist()

    return [start_batches(judged if quarantine else judged.drop("_payload", "_reason"), write, f"{checkpoint}/table", trigger or {"availableNow": True})]


def add_typed_rows(rows: DataFrame, path: str, name: str) -> None:
    """Add typed rows, one per message, to a table that streams may write too, without the messages that it holds already.

    ``name`` tells this writer's folders from others; writing again under the same name replaces its rows of these dates.
    """
    _append(_spread_by_date(rows), path, 0, f"stream={name}")


def _append(batch: DataFrame, path: str, batch_id: int, name: str) -> None:
    """:func:`_write_new` for rows that are costly to compute."""
    batch = batch.persist()
    try:
        _write_new(batch, path, batch_id, name)
    finally:
        batch.unpersist()


def _write_new(batch: DataFrame, path: str, batch_id: int, name: str) -> None:
    """Write one micro-batch to its own folders, without the messages that other streams have written."""
    spark = batch.sparkSession
    dates = [r[0] for r in batch.select(F.col(PARTITION).cast("string")).distinct().collect()]
    others = [f for f in matching(spark, path, tuple(f"/{PARTITION}={d}/stream=*" for d in dates)) if not f.endswith(f"/{name}")] if dates else []
    new = batch
    if others:
        written = spark.read.schema("subscription string, message_id string").option("basePath", path).parquet(*others)
        new = batch.join(written.select("subscription", "message_id"), ["subscription", "message_id"], "left_anti").select(batch.columns)
    (new.withColumn("stream", F.lit(name.removeprefix("stream="))).withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION, "stream", "batch").parquet(path))
