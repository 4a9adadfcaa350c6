"""Messages under many schemas at once: which fit, and what they hold under the schema of each run."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.avro import avro_to_struct
from ..functions.records import declared, fits, json_object
from ..operators.sampling import TAP_PREFIX
from ..shipping import ship_with_tasks
from .registry import schema_checks

ship_with_tasks(__name__)


def _rounds(registry: DataFrame, most_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The accepted schemas (id, text), in lists of at most ``most_bytes`` of text or one schema."""
    accepted = registry.join(schema_checks(registry).where("accepted"), "schema_id", "left_semi")
    some, size = [], 0
    for row in accepted.select("schema_id", "schema_text").toLocalIterator():
        if some and size + len(row[1]) > most_bytes:
            yield some
            some, size = [], 0
        some.append((int(row[0]), row[1]))
        size += len(row[1])
    if some:
        yield some


def _structs(texts: list[tuple[int, str]]) -> dict[int, StructType]:
    return {schema_id: avro_to_struct(text) for schema_id, text in texts}


def _each_round(registry: DataFrame, most_bytes: int, build) -> DataFrame | None:
    result = None
    for texts in _rounds(registry, most_bytes):
        part = build(registry.sparkSession.sparkContext.broadcast(texts))
        result = part if result is None else result.union(part)
    return result


def schema_fit(messages: DataFrame, registry: DataFrame, most_bytes: int = 1 << 24) -> DataFrame:
    """How many messages of each subscription are valid under each accepted schema of ``registry``.

    One row for each pair: ``messages`` (distinct ids), ``valid`` and ``valid_share``. Schemas are broadcast
    ``most_bytes`` at a time. A message is shuffled as one row with a flag for each schema, without its payload.
    """

    def counted(shared) -> DataFrame:
        @F.arrow_udf("array<boolean>")
        def flags(payloads):
            import pyarrow as pa

            structs = list(_structs(shared.value).values())
            objects = (json_object(p.as_py()) for p in payloads)
            return pa.array([[o is not None and fits(o, s) for s in structs] for o in objects], pa.list_(pa.bool_()))

        ids = F.from_json(F.lit(str([i for i, _ in shared.value])), "array<bigint>")
        rows = messages.select("subscription", "message_id", flags("payload").alias("flags")).distinct()
        each = rows.select("subscription", F.explode(F.arrays_zip(ids.alias("schema_id"), "flags")).alias("one"))
        return each.groupBy("subscription", F.col("one.schema_id").alias("schema_id")).agg(
            F.count("*").alias("messages"), F.count_if("one.flags").alias("valid"))

    found = _each_round(registry, most_bytes, counted)
    if found is None:
        return messages.sparkSession.createDataFrame([], "subscription string, schema_id bigint, messages bigint, valid bigint, valid_share double")
    return found.withColumn("valid_share", F.col("valid") / F.col("messages"))


ROW = "valid boolean, key string, counted boolean, line string"


def rows_by_schema(messages: DataFrame, runs: DataFrame, registry: DataFrame, key: str, value: str, tapped, most_bytes: int = 1 << 24) -> DataFrame:
    """What job A needs of each message under the schema of each run.

    ``runs`` has distinct ``subscription`` and ``schema_id``. Returns, for each message and run of its subscription,
    ``schema_id``, the message's columns, ``valid``, the text of the field ``key``, ``counted`` (whether the
    field ``value`` is not null) and the tap's ``line`` where the condition ``tapped`` holds. Runs whose schema is not
    accepted or lacks one of the two fields give no rows.
    """

    def read(shared) -> DataFrame:
        able = [i for i, s in _structs(shared.value).items() if {key, value} <= set(declared({}, s))]

        @F.arrow_udf(ROW)
        def parsed(payloads, schema_ids, taps):
            import json

            import pyarrow as pa

            structs, rows, payload, found = _structs(shared.value), [], None, None
            for raw, schema_id, tap in zip(payloads, schema_ids, taps):
                if raw is not payload:
                    payload, found = raw, json_object(raw.as_py())
                struct = structs[schema_id.as_py()]
                if found is None or not fits(found, struct):
                    rows.append({"valid": False})
                    continue
                held = declared(found, struct)
                text = held[key] if isinstance(held[key], str) else None if held[key] is None else json.dumps(held[key])
                text = text and text.encode("utf-8", "replace").decode()  # half a surrogate pair becomes a question mark, as in the JVM
                rows.append({"valid": True, "key": text, "counted": held[value] is not None, "line": TAP_PREFIX + json.dumps(held) if tap.as_py() else None})
            kinds = [("valid", pa.bool_()), ("key", pa.string()), ("counted", pa.bool_()), ("line", pa.string())]
            return pa.array(rows, pa.struct(kinds))

        used = runs.select("subscription", "schema_id").where(F.col("schema_id").isin(able)).distinct()
        joined = messages.join(used, "subscription")
        row = parsed.asNondeterministic()("payload", "schema_id", F.coalesce(tapped, F.lit(False))).alias("row")
        return joined.select("schema_id", *messages.columns, row).select("schema_id", *messages.columns, "row.*")

    return _each_round(registry.join(runs, "schema_id", "left_semi"), most_bytes, read)
