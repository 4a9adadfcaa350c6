"""Schema-registry work: checking schema texts and parsing per registered schema."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ..functions import jsoncheck
from ..functions.avro import UnsupportedSchema, avro_to_struct, check_schema_text, payload_name, spark_type_name
from ..shipping import ship_with_tasks

ship_with_tasks(__name__)

_CHECK_TYPE = StructType([StructField("accepted", BooleanType()), StructField("reason", StringType())])
_FIELDS_TYPE = ArrayType(StructType([
    StructField("position", IntegerType()), StructField("name", StringType()),
    StructField("spark_type", StringType()), StructField("nullable", BooleanType()),
]))


@F.pandas_udf(_CHECK_TYPE)
def _check_texts(texts: pd.Series) -> pd.DataFrame:
    results = [check_schema_text(t) for t in texts]
    return pd.DataFrame({"accepted": [a for a, _ in results], "reason": [r for _, r in results]})


@F.pandas_udf(_FIELDS_TYPE)
def _field_lists(texts: pd.Series) -> pd.Series:
    def fields(text):
        try:
            struct = avro_to_struct(text)
        except UnsupportedSchema:
            return []
        return [{"position": i + 1, "name": payload_name(f), "spark_type": spark_type_name(f.dataType),
                 "nullable": f.nullable} for i, f in enumerate(struct.fields)]
    return pd.Series([fields(t) for t in texts])


def schema_checks(registry: DataFrame) -> DataFrame:
    """``schema_id, accepted, reason`` for every registered schema text."""
    return registry.select("schema_id", _check_texts(F.col("schema_text")).alias("c")) \
                   .select("schema_id", "c.accepted", "c.reason")


def schema_fields(registry: DataFrame) -> DataFrame:
    """One row per top-level field of each accepted schema, in declaration order."""
    return registry.select("schema_id", F.explode(_field_lists(F.col("schema_text"))).alias("f")) \
                   .select("schema_id", "f.position", "f.name", "f.spark_type", "f.nullable")


def _registered_structs(subscriptions: DataFrame, registry: DataFrame) -> dict[StructType, list[int]]:
    """The different row types that subscriptions use, each with its schema ids (unsupported ones are skipped).

    Only the schema texts in use reach the driver, where each is converted once.
    """
    used = registry.join(subscriptions.select("schema_id").distinct(), "schema_id", "left_semi")
    structs: dict[StructType, list[int]] = {}
    for r in used.select("schema_id", "schema_text").collect():
        try:
            structs.setdefault(avro_to_struct(r["schema_text"]), []).append(int(r["schema_id"]))
        except UnsupportedSchema:
            continue
    return structs


def typed_by_registered_schema(messages: DataFrame, subscriptions: DataFrame, registry: DataFrame,
                               fields: tuple[str, ...]) -> DataFrame:
    """Messages parsed with their subscription's schema, one row per valid message.

    All schemas are checked in one pass: the payload is parsed once and each row's check is
    chosen by its schema id; versions with the same row type share one check. ``fields``
    missing from a schema come out null.
    """
    structs = _registered_structs(subscriptions, registry)
    subs = subscriptions.filter(F.col("schema_id").isin([i for ids in structs.values() for i in ids])).select("subscription", "schema_id")
    rows = (messages.filter(F.col("publish_time").isNotNull())
                    .select("subscription", "message_id", "publish_time", "payload")
                    .join(subs, "subscription"))
    parsed = jsoncheck.parse_payloads(rows)
    doc = F.col("_doc")
    valid = F.lit(False)
    values = {f: F.lit(None) for f in fields}
    out_types = {}
    for struct, ids in structs.items():
        ok, _ = jsoncheck.record_check(doc, F.col("payload"), struct)
        mine = F.col("schema_id").isin(ids)
        valid = F.when(mine, ok).otherwise(valid)
        extracted = dict(zip(struct.fieldNames(), jsoncheck.record_values(doc, struct)))
        for f in fields:
            if f in extracted:
                out_types.setdefault(f, struct[f].dataType)
                values[f] = F.when(mine, extracted[f]).otherwise(values[f])
    typed = parsed.select("subscription", "message_id", "schema_id", valid.alias("_valid"),
                          *[values[f].cast(out_types.get(f, StringType())).alias(f) for f in fields])
    # Copies parse to equal rows; they collapse after parsing, so no payload is shuffled.
    return typed.filter(F.col("_valid")).drop("_valid").dropDuplicates()
