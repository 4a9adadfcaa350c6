"""A stored table with the newest record of each key, kept up to date by micro-batches.

Each micro-batch adds a small folder with its own newest records; reading takes the newest of
all. So the order of arrival does not matter, and a replayed batch or a repeated message changes
nothing. After some batches the records are merged into one set that later reads start from::

    merged/generation=3             all records up to the third merge
    updates/generation=3/stream=<id>/batch=<n>   what has arrived since

Folders of earlier generations are no longer read. One stream writes to a table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .folders import complete_folders, matching

AGE = ("publish_time", "message_id")


def newest(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The row of each key with the greatest publish time; of several, the one with the greatest message id."""
    rest = [c for c in rows.columns if c not in (*keys, *AGE)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*AGE, *rest)).alias("newest"))
    return best.select(*keys, "newest.*").select(rows.columns)


def _generation(spark: SparkSession, path: str) -> int:
    return max([int(f.rsplit("=", 1)[1]) for f in complete_folders(spark, f"{path}/merged", 1)], default=0)


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: tuple[str, ...]) -> DataFrame:
    """The table as it is now: one row for each key."""
    generation = _generation(spark, path)
    updates = [mark.rsplit("/", 1)[0] for mark in matching(spark, path, ("/updates/generation=*/stream=*/batch=*/_SUCCESS",))]
    folders = [f for f in updates if int(f.split("/generation=")[1].split("/")[0]) >= generation]
    folders += [f"{path}/merged/generation={generation}"] if generation else []
    return newest(spark.read.schema(schema).parquet(*folders), keys) if folders else spark.createDataFrame([], schema)


def update_latest(batch: DataFrame, path: str, keys: tuple[str, ...], batch_id: int, stream: str, merge_every: int = 50) -> None:
    """Add one micro-batch (``stream`` is its stream's folder name) and merge the table after every ``merge_every`` batches."""
    spark, generation = batch.sparkSession, _generation(batch.sparkSession, path)
    newest(batch, keys).write.mode("overwrite").parquet(f"{path}/updates/generation={generation}/{stream}/batch={batch_id}")
    if (batch_id + 1) % merge_every == 0:
        read_latest(spark, path, batch.schema, keys).write.mode("overwrite").parquet(f"{path}/merged/generation={generation + 1}")
