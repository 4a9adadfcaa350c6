"""Reading stored captures and registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.avro import UnsupportedSchema


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (a file or a folder of parquet files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def registered_schema_text(registry: DataFrame, schema_id: int) -> str:
    """The Avro schema text registered under ``schema_id``.

    The registry holds one row per schema id, so at most one small row reaches the driver.
    """
    rows = registry.filter(F.col("schema_id") == F.lit(schema_id)).select("schema_text").limit(2).collect()
    if len(rows) != 1:
        raise UnsupportedSchema(f"schema {schema_id} is not registered exactly once")
    return rows[0][0]
