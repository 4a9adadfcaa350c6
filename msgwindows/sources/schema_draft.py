"""Avro schemas for feeds that have none registered, drawn from the messages themselves."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType

from ..functions.avro import RESERVED_FIELD_NAMES
from ..functions.records import fits, json_object
from ..shipping import ship_with_tasks
from ..workspace import stored

ship_with_tasks(__name__)

# Types a field can get, the first that fits wins.
CANDIDATES = {
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "array<string>": ArrayType(StringType(), False),
    "array<long>": ArrayType(LongType(), False),
    "array<double>": ArrayType(DoubleType(), False),
    "array<boolean>": ArrayType(BooleanType(), False),
}


def _field_counts(batches: Iterator) -> Iterator:
    """Per batch, subscription and field: non-null values and how many of them fit each type. A null field counts the messages."""
    import pyarrow as pa

    for batch in batches:
        present, fitting = Counter(), Counter()
        for subscription, payload in zip(*(batch.column(c).to_pylist() for c in ("subscription", "payload"))):
            found = json_object(payload)
            if found is None:
                continue
            present[subscription, None] += 1
            for name, value in found.items():
                if value is not None:
                    name = name.encode("utf-8", "replace").decode()
                    present[subscription, name] += 1
                    fitting.update((subscription, name, i) for i, t in enumerate(CANDIDATES.values()) if fits(value, t))
        rows = [{"subscription": s, "field": f, "present": n, "fitting": [fitting[s, f, i] for i in range(len(CANDIDATES))]} for (s, f), n in present.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("subscription", pa.string()), ("field", pa.string()), ("present", pa.int64()), ("fitting", pa.list_(pa.int64()))]))


def drafted_fields(messages: DataFrame, rare: float = 0.01) -> DataFrame:
    """The top-level fields of each subscription's JSON messages, with the type that fits them.

    Messages count once, with the payload of their first delivery, and only if it is one strict JSON
    object (``messages``). Fields that are non-null (``present``) in less than a share ``rare`` of them are left out; a field is
    ``nullable`` if more than ``rare`` of them lack it. Its type is the first of ``CANDIDATES`` that fits all but a share ``rare`` of its
    values, else the one that fits most; null if none fits any. Tasks send one row of counts per field and batch.
    """
    first = messages.groupBy("subscription", "message_id").agg(F.min_by("payload", "delivery_attempt").alias("payload")).select("subscription", "payload")
    counts = first.mapInArrow(_field_counts, "subscription string, field string, present long, fitting array<long>")
    fitting = [F.sum(F.col("fitting")[i]).alias(f"_{i}") for i in range(len(CANDIDATES))]
    sums = stored(counts.groupBy("subscription", "field").agg(F.sum("present").alias("present"), *fitting), "field_counts")  # read twice below
    totals = sums.where("field IS NULL").select("subscription", F.col("present").alias("messages"))
    most = F.greatest(*(f"_{i}" for i in range(len(CANDIDATES))))
    percent = round(100 * rare)  # whole numbers keep the limits exact
    enough = [F.when(100 * F.col(f"_{i}") >= (100 - percent) * F.col("present"), name) for i, name in enumerate(CANDIDATES)]
    best = [F.when((most > 0) & (F.col(f"_{i}") == most), name) for i, name in enumerate(CANDIDATES)]
    fields = sums.where("field IS NOT NULL").join(totals, "subscription").where(100 * F.col("present") >= percent * F.col("messages"))
    return fields.select("subscription", "field", F.coalesce(*enough, *best).alias("type"),
                         (100 * F.col("present") < (100 - percent) * F.col("messages")).alias("nullable"), "messages", "present")


def drafted_schemas(fields: DataFrame) -> DataFrame:
    """One Avro schema text per subscription from its :func:`drafted_fields`; those without a type or with a reserved name are left out."""
    usable = fields.where(F.col("type").isNotNull() & ~F.col("field").isin(*RESERVED_FIELD_NAMES))
    item = F.regexp_extract("type", "^array<(.*)>$", 1)
    kind = F.when(item != "", F.concat(F.lit('{"type":"array","items":"'), item, F.lit('"}'))).otherwise(F.concat(F.lit('"'), "type", F.lit('"')))
    kind = F.when(F.col("nullable"), F.concat(F.lit('["null",'), kind, F.lit("]"))).otherwise(kind)
    named = F.regexp_replace(F.to_json(F.struct(F.col("field").alias("name"))), r"\}$", "")
    texts = usable.groupBy("subscription").agg(F.sort_array(F.collect_list(F.concat(named, F.lit(',"type":'), kind, F.lit("}")))).alias("fields"))
    schema = F.concat(F.lit('{"type":"record","name":"Message","fields":['), F.array_join("fields", ","), F.lit("]}"))
    return texts.select("subscription", schema.alias("schema_text"))
