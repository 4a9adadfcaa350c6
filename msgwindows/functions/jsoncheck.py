"""Strict JSON payload checks against a Spark row type, evaluated inside the JVM.

A payload is valid when it is well-formed UTF-8 holding exactly one strict JSON object
(double quotes, no NaN or Infinity, no repeated key, white space around it allowed) and
every field of the row type is present under its exact name with a value of the right
JSON kind:

* string fields: JSON strings; boolean fields: ``true`` or ``false``;
* long fields: JSON integers within the signed 64-bit range, without fraction or
  exponent; int fields likewise within 32 bits;
* double and float fields: finite JSON numbers, integers allowed;
* arrays: JSON arrays whose elements all pass the element check (possibly empty);
* records: JSON objects checked field by field;
* nullable fields (unions with null) may also be JSON null or absent.

Unknown extra fields are allowed. The payload is parsed once into a variant; the
checks read token kinds through ``schema_of_variant``, which reports integers as
``BIGINT``, numbers with a fraction as ``DECIMAL`` and exponent forms as ``DOUBLE``.
``parse_json`` itself ignores anything after the first value, so the payload is
wrapped as ``[payload,"<token>"]``: trailing content either breaks the wrapper or
displaces the token.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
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

from .avro import payload_name
from .text import is_utf8, raw_text

# Closing element appended after the payload; trailing content cannot reproduce it.
_END_TOKEN = "end-" + secrets.token_hex(12)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# Largest finite float and double: numbers beyond them (JSON like 1e400) are rejected.
_FLOAT_MAX = 3.4028234663852886e38
_DOUBLE_MAX = 1.7976931348623157e308


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return F.substring(kind, 1, 3).isin("BIG", "DOU", "DEC")  # BIGINT, DOUBLE or DECIMAL(..)


def _value_ok(v: Column, dtype: DataType) -> Column:
    """Check a variant value against a Spark type; false or null for a missing value and for JSON null."""
    kind = _kind(v)
    if isinstance(dtype, StringType):
        return kind == "STRING"
    if isinstance(dtype, BooleanType):
        return kind == "BOOLEAN"
    if isinstance(dtype, LongType):
        return kind == "BIGINT"
    if isinstance(dtype, IntegerType):
        as_long = F.try_variant_get(v, "$", "bigint")
        return (kind == "BIGINT") & as_long.between(_INT_MIN, _INT_MAX)
    if isinstance(dtype, (DoubleType, FloatType)):
        magnitude = F.abs(F.try_variant_get(v, "$", "double"))
        limit = _FLOAT_MAX if isinstance(dtype, FloatType) else _DOUBLE_MAX
        return _is_number(kind) & (magnitude <= F.lit(limit))
    if isinstance(dtype, ArrayType):
        elems = F.try_variant_get(v, "$", "array<variant>")
        return kind.startswith("ARRAY") & F.forall(
            elems, lambda e: _nullable_ok(e, dtype.elementType, dtype.containsNull)
        )
    if isinstance(dtype, StructType):
        checks = [kind.startswith("OBJECT")]
        for f in dtype.fields:
            checks.append(_nullable_ok(F.try_variant_get(v, _path(payload_name(f)), "variant"), f.dataType, f.nullable))
        return _all(checks)
    raise TypeError(f"unsupported type {dtype.simpleString()}")


def _nullable_ok(v: Column, dtype: DataType, nullable: bool) -> Column:
    """Check a possibly missing (SQL null) or JSON-null variant value."""
    if nullable:
        return v.isNull() | (_kind(v) == "VOID") | _value_ok(v, dtype)
    return _value_ok(v, dtype)


def _all(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def _extract(v: Column, dtype: DataType) -> Column:
    """Typed value of a validated variant; numbers are the nearest value of the type."""
    if isinstance(dtype, StructType):
        return F.when(
            v.isNotNull() & (_kind(v) != "VOID"),
            F.struct(*[_extract(F.try_variant_get(v, _path(payload_name(f)), "variant"), f.dataType).alias(f.name)
                       for f in dtype.fields]),
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: _extract(e, dtype.elementType))
    return F.try_variant_get(v, "$", dtype.simpleString())


def parsed_payload(payload: Column) -> Column:
    """The payload parsed once into a variant, wrapped with the end token (null if not UTF-8)."""
    text = raw_text(payload)
    return F.when(is_utf8(payload), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_TOKEN}"]'))))


def parse_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_doc``: :func:`parsed_payload` of the payload column.

    A one-element ``explode`` keeps the parse in a single projection: filters on
    values derived from ``_doc`` are not pushed below it, so the JSON text is parsed
    once per row even when both a filter and a projection read it.
    """
    return (df.withColumn("_doc_once", parsed_payload(F.col(payload)))
              .withColumn("_doc", F.explode(F.array(F.col("_doc_once"))))
              .drop("_doc_once"))


def record_check(doc: Column, payload: Column, schema: StructType) -> tuple[Column, Column]:
    """``(valid, reason)`` for a parsed ``_doc`` column; reason is a short code or null."""
    obj = F.try_variant_get(doc, "$[0]", "variant")
    steps: list[tuple[str, Column]] = [
        ("not_utf8", is_utf8(payload)),
        ("not_json", doc.isNotNull()
         & (F.try_variant_get(doc, "$[1]", "string") == F.lit(_END_TOKEN))
         & F.try_variant_get(doc, "$[2]", "variant").isNull()),
        ("not_object", raw_text(payload).rlike(r"^[ \t\r\n]*\{")),
    ]
    for f in schema.fields:
        v = F.try_variant_get(obj, _path(payload_name(f)), "variant")
        if not f.nullable:
            steps.append((f"missing:{payload_name(f)}", v.isNotNull() & (_kind(v) != "VOID")))
        steps.append((f"type:{payload_name(f)}", _nullable_ok(v, f.dataType, f.nullable)))
    # A missing field fails its type check too, so validity needs no check of its own for that.
    valid = F.coalesce(_all([c for code, c in steps if not code.startswith("missing:")]), F.lit(False))
    reason = F.coalesce(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(code)) for code, c in steps])
    return valid, F.when(~valid, reason)


def record_values(doc: Column, schema: StructType) -> list[Column]:
    """One typed column per schema field, in schema order, read from a parsed ``_doc``."""
    obj = F.try_variant_get(doc, "$[0]", "variant")
    return [_extract(F.try_variant_get(obj, _path(payload_name(f)), "variant"), f.dataType).alias(f.name)
            for f in schema.fields]
