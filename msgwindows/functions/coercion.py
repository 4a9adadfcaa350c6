"""Reading JSON records whose values only have the wrong type or whose names only have the wrong letter case."""

from __future__ import annotations

import json
import re
from decimal import Decimal

from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, FloatType, IntegerType, LongType, StringType, StructType

from ..shipping import ship_with_tasks
from .avro import payload_name
from .records import declared, fits, json_object

ship_with_tasks(__name__)

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}  # only ASCII letters lose their case


def _coerced(value, dtype: DataType):
    """The value in the given type if nothing is lost by that, else the value as it is."""
    if isinstance(dtype, ArrayType) and isinstance(value, list):
        return [_coerced(v, dtype.elementType) for v in value]
    if isinstance(dtype, BooleanType):
        return {"true": True, "false": False}.get(value, value) if isinstance(value, str) else value
    if isinstance(dtype, StringType):
        return str(value) if isinstance(value, int) and not isinstance(value, bool) else value
    if isinstance(dtype, (LongType, IntegerType, DoubleType, FloatType)):
        if isinstance(value, str) and _NUMBER.fullmatch(value):
            value = Decimal(value)
        if isinstance(value, Decimal):
            if isinstance(dtype, (DoubleType, FloatType)):
                return float(value)
            if not value or value.adjusted() < 20 and value == value.to_integral_value():
                return int(value)
    return value


def _plain(value):
    """The value with numbers as Python's own, which the type checks expect."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return [_plain(v) for v in value] if isinstance(value, list) else float(value) if isinstance(value, Decimal) else value


def repaired_record(payload: bytes | None, struct: StructType) -> tuple[dict, list[str]] | None:
    """The record's values by column name and the fields that had to be renamed or changed, or None if it cannot be repaired.

    The payload is one strict JSON object or an array of exactly one. A field is read by its exact name, else by the only
    name that differs from it in the case of ASCII letters. A value changes its type only without loss: whole numbers written with a
    fraction or as text, numbers and truth values as text, and integers where text is due. Nothing else is mended.
    """
    held = json_object(payload, parse_float=Decimal, in_array=True)
    if held is None:
        return None
    folded: dict[str, list[str]] = {}
    for name in held:
        folded.setdefault(name.translate(_CAPITALS), []).append(name)
    values, changed = {}, []
    for field in struct.fields:
        name = payload_name(field)
        alike = [name] if name in held else folded.get(name.translate(_CAPITALS), [])
        value = held[alike[0]] if len(alike) == 1 else None
        given = _plain(value)
        if fits(given, field.dataType, field.nullable):
            new = given
        else:
            new = _plain(_coerced(value, field.dataType))
            if not fits(new, field.dataType, field.nullable):
                return None
        if new is not given or len(alike) == 1 and alike != [name]:
            changed.append(name)
        values[field.name] = declared(new, field.dataType)
    return values, changed


def repaired_json(payload: bytes | None, struct: StructType) -> str | None:
    """:func:`repaired_record` as JSON text, with the changed fields as ``repaired`` beside the ``record``."""
    found = repaired_record(payload, struct)
    return found and json.dumps({"record": found[0], "repaired": found[1]})
