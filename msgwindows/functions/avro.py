"""Convert Avro schema text into the Spark row type used for typed parsing.

Avro is only the schema language here: payloads are plain JSON. A schema is accepted
when it is one record whose fields all have supported types, at any depth:

* primitives ``string``, ``boolean``, ``int``, ``long``, ``float``, ``double``
  (bare or as ``{"type": ...}``),
* ``array`` of a supported type,
* a nested ``record`` of supported fields,
* a two-branch union of ``null`` and a supported type (a nullable value).

``default``, ``doc``, ``namespace`` and ``order`` attributes are ignored. ``map``,
``enum``, ``bytes``, ``fixed``, any ``logicalType``, other unions, text that is not
complete JSON and top-level fields named like the envelope columns are rejected.

Spark does not tell columns apart by case, and typed rows carry columns of their own. A field whose
name is taken gets a number behind it (``Id`` beside ``id`` becomes ``Id_2``); its metadata keep the
name that payloads use, which :func:`payload_name` returns.

The conversion runs once per schema text: on the driver for a job's declared schema,
or inside a task for each row of a schema registry.
"""

from __future__ import annotations

import json

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ..shipping import ship_with_tasks

ship_with_tasks(__name__)

# Avro primitive type names and the Spark types they become.
PRIMITIVES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
}

# Columns that every typed row carries beside its fields; a schema may not reuse them.
RESERVED_FIELD_NAMES = ("message_id", "publish_time", "window")
# Other columns that may stand beside the fields; a field of that name is renamed.
TAKEN_COLUMN_NAMES = ("subscription", "payload", "publish_date", "received_at", "delivery_attempt", "ordering_key", "reason", "schema_id", "stream", "batch")
_NAME = "payload_name"


class UnsupportedSchema(ValueError):
    """The schema text cannot be turned into a supported row type."""


def _convert(node, where: str) -> tuple[DataType, bool]:
    """Return ``(spark_type, nullable)`` for one Avro type node."""
    if isinstance(node, str):
        if node in PRIMITIVES:
            return PRIMITIVES[node], False
        raise UnsupportedSchema(f"unsupported type {node!r} at {where}")
    if isinstance(node, list):
        if len(node) != 2 or node.count("null") != 1:
            raise UnsupportedSchema(f"only a union of null and one type is supported at {where}")
        other = node[1] if node[0] == "null" else node[0]
        inner, inner_nullable = _convert(other, where)
        if inner_nullable:
            raise UnsupportedSchema(f"nested nullable union at {where}")
        return inner, True
    if isinstance(node, dict):
        if "logicalType" in node:
            raise UnsupportedSchema(f"logical type {node['logicalType']!r} at {where}")
        kind = node.get("type")
        if kind == "record":
            return _record(node, where), False
        if kind == "array":
            if "items" not in node:
                raise UnsupportedSchema(f"array without items at {where}")
            items, items_nullable = _convert(node["items"], f"{where}[]")
            return ArrayType(items, containsNull=items_nullable), False
        if isinstance(kind, str) and kind in PRIMITIVES:
            return PRIMITIVES[kind], False
        raise UnsupportedSchema(f"unsupported type {kind!r} at {where}")
    raise UnsupportedSchema(f"malformed type at {where}")


def _record(node: dict, where: str) -> StructType:
    fields = node.get("fields")
    if not isinstance(fields, list):
        raise UnsupportedSchema(f"record without a field list at {where}")
    out = []
    seen = set()
    for i, field in enumerate(fields):
        if not isinstance(field, dict) or not isinstance(field.get("name"), str) or "type" not in field:
            raise UnsupportedSchema(f"malformed field {i + 1} at {where}")
        name = field["name"]
        if name in seen:
            raise UnsupportedSchema(f"duplicate field {name!r} at {where}")
        seen.add(name)
        dtype, nullable = _convert(field["type"], f"{where}.{name}" if where else name)
        out.append(StructField(name, dtype, nullable))
    return StructType(out)


def payload_name(field: StructField) -> str:
    """The field's exact name in payloads and in the Avro schema."""
    return field.metadata.get(_NAME, field.name)


def _with_column_names(dtype: DataType, taken: tuple[str, ...] = ()) -> DataType:
    """The type with field names that differ in more than case, at any depth."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_column_names(dtype.elementType), dtype.containsNull)
    if not isinstance(dtype, StructType):
        return dtype
    used, fields = set(taken), []
    exact = {f.name.lower() for f in dtype.fields}
    for f in dtype.fields:
        name, number = f.name, 2
        while name.lower() in used or (name != f.name and name.lower() in exact):
            name, number = f"{f.name}_{number}", number + 1
        used.add(name.lower())
        fields.append(StructField(name, _with_column_names(f.dataType), f.nullable, {} if name == f.name else {_NAME: f.name}))
    return StructType(fields)


def with_payload_names(dtype: DataType) -> DataType:
    """The type with the fields' names in payloads, for casting values back before they are rendered."""
    if isinstance(dtype, ArrayType):
        return ArrayType(with_payload_names(dtype.elementType))
    if isinstance(dtype, StructType):
        return StructType([StructField(payload_name(f), with_payload_names(f.dataType)) for f in dtype.fields])
    return dtype


def column_of(struct: StructType, name: str) -> str:
    """The column that holds the field which payloads call ``name``."""
    found = [f.name for f in struct.fields if payload_name(f) == name]
    if not found:
        raise UnsupportedSchema(f"the schema has no field {name!r}")
    return found[0]


def avro_to_struct(schema_text: str) -> StructType:
    """Parse Avro schema text (white space around it allowed) into a ``StructType``.

    Field nullability is true exactly for unions with null. Raises ``UnsupportedSchema``.
    """
    if schema_text is None:
        raise UnsupportedSchema("no schema text")
    try:
        node = json.loads(schema_text)
    except (ValueError, TypeError) as err:
        raise UnsupportedSchema(f"not complete JSON: {err.__class__.__name__}") from None
    if not isinstance(node, dict) or node.get("type") != "record":
        raise UnsupportedSchema("top level is not a record")
    struct = _record(node, "")
    for name in RESERVED_FIELD_NAMES:
        if name in struct.fieldNames():
            raise UnsupportedSchema(f"field {name!r} collides with an envelope column")
    return _with_column_names(struct, TAKEN_COLUMN_NAMES)


def check_schema_text(schema_text: str) -> tuple[bool, str | None]:
    """``(accepted, reason)``; reason is None when accepted."""
    try:
        avro_to_struct(schema_text)
    except UnsupportedSchema as err:
        return False, str(err) or "unsupported"
    return True, None


def spark_type_name(dtype: DataType) -> str:
    """Spark SQL type notation without spaces, e.g. ``struct<a:bigint,b:array<string>>``."""
    return with_payload_names(dtype).simpleString()
