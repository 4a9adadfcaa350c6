"""Log sink: one INFO log record per line, plus a durable log that reads back whole.

Records are emitted by the executors that hold them. The durable log stores each
record as one JSON object per text line, so records holding newlines, carriage
returns, tabs, quotes, percent signs or any Unicode text read back unchanged, one row
per record. In a stream, each micro-batch is written under its own batch folder, so a
batch replayed after a restart replaces its own earlier output instead of adding to it.
Only folders that Spark has marked complete are read, so what a stopped write left
behind never shows, and writing again completes the log.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..shipping import ship_with_tasks
from .folders import complete_folders

ship_with_tasks(__name__)

LOGGER_NAME = "msgwindows.log_sink"


def _emit(rows, column: str, logger_name: str) -> None:
    logger = logging.getLogger(logger_name)
    if not logger.handlers:
        logger.addHandler(logging.StreamHandler())
    logger.setLevel(logging.INFO)
    for row in rows:
        logger.info("%s", row[column])


def emit_info_records(df: DataFrame, column: str = "line", logger_name: str = LOGGER_NAME) -> None:
    """Emit each value of ``column`` as one INFO record on the executor holding it."""
    df.select(column).foreachPartition(lambda rows: _emit(rows, column, logger_name))


def write_durable_log(df: DataFrame, path: str, batch_id: int | None = None) -> str:
    """Write records as JSON lines and return the folder that holds them.

    With ``batch_id`` (a stream's micro-batch) the records go to that batch's own folder,
    which a replay of the same batch after a restart replaces. Without it the records are
    the whole log: each attempt has a new folder, and a log that is already complete is refused.
    """
    if batch_id is not None:
        folder = f"{path.rstrip('/')}/batch={int(batch_id)}"
        df.write.mode("overwrite").json(folder)
        return folder
    if complete_folders(df.sparkSession, path):
        raise FileExistsError(f"the log is already complete: {path}")
    folder = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    df.write.json(folder)
    return folder


def read_durable_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the durable log back, one row per record."""
    folders = complete_folders(spark, path)
    return spark.read.schema(schema).json(folders) if folders else spark.createDataFrame([], schema)


def log_batch(df: DataFrame, path: str, batch_id: int | None = None, column: str = "line",
              logger_name: str = LOGGER_NAME, cached: bool = False) -> None:
    """Write records durably, then emit their INFO records from what was written.

    Reading the durable output back (instead of caching or recomputing the input)
    keeps a large backfill from holding all its lines, and logs exactly what was kept.
    Records made of ``cached`` rows are emitted from those, which saves reading and parsing them again.
    """
    folder = write_durable_log(df, path, batch_id)
    if not cached:
        df = df.sparkSession.read.schema(df.select(column).schema).json(folder)
    emit_info_records(df, column, logger_name)
