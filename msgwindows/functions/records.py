"""Strict JSON checks by schemas that are themselves data, in Arrow batches.

The rules are those of :mod:`msgwindows.functions.jsoncheck`. That module turns one known schema
into column expressions; here the schema differs from row to row, so tasks look it up and the query
plan does not grow with the number of schemas. Each payload is parsed once for all of them.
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
    StructType,
)

from ..shipping import ship_with_tasks
from .avro import payload_name

ship_with_tasks(__name__)

_MISSING = object()
_LARGEST_INT = {IntegerType: 2**31, LongType: 2**63}
_TOO_LARGE = {FloatType: 2.0**128 - 2.0**103, DoubleType: float("inf")}  # rounds to infinity from here on


def _unique(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) != len(pairs):
        raise ValueError("repeated key")
    return found


def _refused(constant: str):
    raise ValueError(f"{constant} is not JSON")


def json_object(payload: bytes | None, parse_float=None, in_array: bool = False) -> dict | None:
    """The one strict JSON object that the payload holds, or None. With ``in_array`` it may stand alone in an array."""
    try:
        found = json.loads(payload.decode("utf-8"), object_pairs_hook=_unique, parse_constant=_refused, parse_float=parse_float)
    except (ValueError, AttributeError, RecursionError):
        return None
    if in_array and isinstance(found, list) and len(found) == 1:
        found = found[0]
    return found if isinstance(found, dict) else None


def fits(value, dtype: DataType, nullable: bool = False) -> bool:
    """Whether a parsed JSON value (or a missing one) is valid for the type."""
    if value is None or value is _MISSING:
        return nullable
    if isinstance(dtype, StructType):
        return isinstance(value, dict) and all(fits(value.get(payload_name(f), _MISSING), f.dataType, f.nullable) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return isinstance(value, list) and all(fits(v, dtype.elementType, dtype.containsNull) for v in value)
    if isinstance(dtype, StringType):
        return isinstance(value, str)
    if isinstance(dtype, BooleanType):
        return isinstance(value, bool)
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return False
    if type(dtype) in _LARGEST_INT:
        return isinstance(value, int) and -_LARGEST_INT[type(dtype)] <= value < _LARGEST_INT[type(dtype)]
    try:
        return abs(float(value)) < _TOO_LARGE[type(dtype)]
    except OverflowError:
        return False


def declared(value, dtype: DataType):
    """The value with the fields that its type declares, absent ones as None, and no others."""
    if isinstance(value, dict) and isinstance(dtype, StructType):
        return {payload_name(f): declared(value.get(payload_name(f)), f.dataType) for f in dtype.fields}
    if isinstance(value, list) and isinstance(dtype, ArrayType):
        return [declared(v, dtype.elementType) for v in value]
    return value
