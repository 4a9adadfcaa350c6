"""The message envelope: message id, payload bytes and publish time.

Every source is projected to this envelope (plus the subscription and delivery
columns it carries) before any job logic runs. Files are read here; a broker
connector's key, value and timestamp columns fit the same projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE_COLUMNS = ("message_id", "payload", "publish_time")

# Stored layout of a broker capture; ``attributes`` is optional and never read.
CAPTURE_SCHEMA = StructType([
    StructField("message_id", StringType()),
    StructField("subscription", StringType()),
    StructField("publish_time", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("delivery_attempt", IntegerType()),
    StructField("ordering_key", StringType()),
    StructField("payload", BinaryType()),
])

ATTRIBUTES_FIELD = StructField(
    "attributes",
    ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())])),
)


def as_capture(df: DataFrame, message_id: str, subscription: str = "topic", payload: str = "value",
               publish_time: str = "timestamp") -> DataFrame:
    """Rows of another source, batch or stream, with the columns that the jobs read.

    Each argument is a SQL expression over the source's columns. The defaults fit a broker
    connector with the columns topic, value and timestamp; where it has no message id, one can be
    built from what identifies a message, such as ``concat_ws('-', topic, partition, offset)``.
    """
    return df.select(F.expr(subscription).cast("string").alias("subscription"), F.expr(message_id).cast("string").alias("message_id"),
                     F.expr(publish_time).cast("timestamp").alias("publish_time"), F.expr(payload).cast("binary").alias("payload"))


def envelope(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project rows to the envelope, keeping ``keep`` columns in front.

    Rows with a null publish time cannot be placed in a window; they are left out here
    and returned by :func:`null_time_quarantine`.
    """
    return df.filter(F.col("publish_time").isNotNull()).select(*keep, *ENVELOPE_COLUMNS)


def null_time_quarantine(df: DataFrame, keep: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """Rows without a publish time, with their message id and a reason."""
    return (df.filter(F.col("publish_time").isNull())
              .select(*keep, "message_id", "payload", F.lit("null_publish_time").alias("reason")))


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1,
                        with_attributes: bool = False) -> DataFrame:
    """Read a folder of parquet capture files as a stream, oldest files first."""
    schema = CAPTURE_SCHEMA
    if with_attributes:
        schema = StructType(CAPTURE_SCHEMA.fields[:-1] + [ATTRIBUTES_FIELD, CAPTURE_SCHEMA.fields[-1]])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
