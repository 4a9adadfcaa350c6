"""Replay a stored capture through a streaming job in arrival order.

A capture is staged as parquet files, one group per slice of receipt time. One pass over the capture
writes all slices; their files get modification times in the order of the slices, so that a file stream
(oldest files first, ``maxFilesPerTrigger``) reads them in arrival order. Rows within a slice may come in
any order, as rows with equal receipt times may in the live stream.

Spark only advances a watermark when newer data arrives, so the last windows of a
finite replay would never close. The replay can therefore end with one *end-of-input
heartbeat*: a control row with an empty payload whose publish time lies beyond every
window. Jobs drop it right after applying their watermark (:func:`drop_heartbeat`), with
a predicate on the event-time column that Spark keeps above the watermark, so the
heartbeat moves the watermark and never reaches an output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import MICROS_PER_SECOND
from ..sinks.folders import matching

SLICE, PART = "replay_slice", "replay_part"
HEARTBEAT_ID = "end-of-input"
HEARTBEAT_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


def is_heartbeat(event_time: str = "publish_time") -> Column:
    """True for the end-of-input heartbeat row (reads the event-time column on purpose)."""
    return (F.col("message_id") == F.lit(HEARTBEAT_ID)) & (F.col(event_time) >= F.lit(HEARTBEAT_TIME))


def drop_heartbeat(df: DataFrame, event_time: str = "publish_time") -> DataFrame:
    """Remove the heartbeat; apply right after ``withWatermark``."""
    return df.filter(~F.coalesce(is_heartbeat(event_time), F.lit(False)))


def _slice_bounds(df: DataFrame, order_col: str) -> tuple[int, int] | None:
    row = df.agg(F.min(F.unix_micros(order_col)).alias("lo"), F.max(F.unix_micros(order_col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def files_per_slice(df: DataFrame) -> int:
    """How many tasks write, and how many files hold, one slice of ``df``: as many as Spark reads it with.

    Pass it to ``read_capture_stream`` too, so that a micro-batch takes about one slice.
    """
    return max(1, df.rdd.getNumPartitions())


@contextmanager
def state_sized_for(df: DataFrame, per_core: bool = True):
    """Streams started meanwhile keep their state in as many parts as ``df`` is read in, and at least one per core.

    Every part writes its own files in every micro-batch, whether or not it has rows, so the parts must follow
    the size of the data. Without ``per_core`` small data has fewer parts than there are cores, which suits many
    short micro-batches. A stream that restarts from a checkpoint keeps the number it began with.
    """
    spark, key = df.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism if per_core else 1, files_per_slice(df))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _append_slices(df: DataFrame, stage_dir: str, order_col: str, lo: int, width: int, slices: range) -> None:
    """Write each slice's rows to ``files_per_slice`` files and add them to ``stage_dir`` in order."""
    spark, files = df.sparkSession, files_per_slice(df)
    new = f"{stage_dir.rstrip('/')}_slices/{uuid.uuid4().hex}"
    start, stop = (dt.datetime.fromtimestamp((lo + i * width) / MICROS_PER_SECOND, tz=dt.timezone.utc) for i in (slices[0], slices[-1] + 1))
    number = F.floor((F.unix_micros(order_col) - F.lit(lo)) / F.lit(width))
    part = F.pmod(F.xxhash64("message_id", order_col), F.lit(files))
    rows = df.filter((F.col(order_col) >= F.lit(start)) & (F.col(order_col) < F.lit(stop))).withColumns({SLICE: number, PART: part})
    tasks = max(spark.sparkContext.defaultParallelism, files)
    rows.repartition(tasks, SLICE, PART).write.partitionBy(SLICE, PART).parquet(new)
    written = {folder.split(f"/{SLICE}=")[1] for folder in matching(spark, new, (f"/{SLICE}=*/{PART}=*",))}
    missing = [name for i in slices for k in range(files) if (name := f"{i}/{PART}={k}") not in written]
    if missing:  # every slice needs the same number of files, so that each micro-batch takes one slice
        df.limit(0).write.parquet(f"{new}/empty")
        hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
        empty = hadoop.Path(matching(spark, f"{new}/empty", ("/*.parquet",))[0])
        system = empty.getFileSystem(conf)
        for name in missing:
            hadoop.FileUtil.copy(system, empty, system, hadoop.Path(f"{new}/{SLICE}={name}/empty.parquet"), False, conf)
    _move_in_order(spark, new, stage_dir)


def _move_in_order(spark: SparkSession, new: str, stage_dir: str) -> None:
    """Move the files of the slices at ``new`` to ``stage_dir``, each slice with a later modification time than the one before.

    Storage that sets the time itself when a file is moved gives the same order.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    system = path(stage_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(path(stage_dir))
    files = matching(spark, new, (f"/{SLICE}=*/{PART}=*/*.parquet",))
    order = sorted((int(f.split(f"/{SLICE}=")[1].split("/")[0]), f) for f in files)
    earlier = max((found.getModificationTime() for found in system.listStatus(path(stage_dir))), default=0)
    first = max(earlier + 1, system.getFileStatus(path(new)).getModificationTime())
    for number, file in order:
        system.setTimes(path(file), first + number - order[0][0], -1)
        system.rename(path(file), path(f"{stage_dir.rstrip('/')}/slice-{number:06d}-{uuid.uuid4().hex}.parquet"))


def stage_replay(df: DataFrame, stage_dir: str, slice_seconds: int = 86_400, order_col: str = "received_at",
                 first_slice: int = 0, last_slice: int | None = None, heartbeat: bool = True) -> int:
    """Append arrival slices ``first_slice .. last_slice`` of ``df`` to ``stage_dir``.

    Returns the number of slices of the whole capture. Staging can be split over calls
    (e.g. to test a stop and restart); the heartbeat is written after the last slice.
    However many slices there are, the capture is read once; a slice without rows gets empty files.
    """
    bounds = _slice_bounds(df, order_col)
    if bounds is None:
        return 0
    lo, hi = bounds
    width = slice_seconds * MICROS_PER_SECOND
    count = (hi - lo) // width + 1
    end = count - 1 if last_slice is None else min(last_slice, count - 1)
    if first_slice <= end:
        _append_slices(df, stage_dir, order_col, lo, width, range(first_slice, end + 1))
    if heartbeat and end == count - 1:
        spark = df.sparkSession
        last = dt.datetime.fromtimestamp(hi / MICROS_PER_SECOND, tz=dt.timezone.utc)
        beat = spark.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
        overrides = {
            "message_id": F.lit(HEARTBEAT_ID), "subscription": F.lit(HEARTBEAT_ID),
            "publish_time": F.lit(HEARTBEAT_TIME), "received_at": F.lit(last),
            "delivery_attempt": F.lit(1), "payload": F.lit(b"").cast("binary"),
        }
        beat = beat.select(*[overrides[f.name].cast(f.dataType).alias(f.name) if f.name in overrides
                             else F.col(f.name) for f in df.schema.fields])
        new = f"{stage_dir.rstrip('/')}_slices/{uuid.uuid4().hex}"
        beat.coalesce(1).write.parquet(f"{new}/{SLICE}={count}/{PART}=0")
        _move_in_order(spark, new, stage_dir)
    return count
