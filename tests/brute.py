"""Plain-Python restatements of the payload rules, used as brute-force checks."""

from __future__ import annotations

import json

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


class _Reject(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def _no_constants(_):
    raise _Reject("non-finite constant")


def load_strict(payload: bytes):
    """The one JSON value of a payload, or raise for anything that is not strict JSON."""
    text = bytes(payload).decode("utf-8")
    return json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)


def value_ok(v, t) -> bool:
    """``t`` is an Avro-like type: name, ('array', t), ('record', fields) or ('null', t)."""
    if isinstance(t, tuple) and t[0] == "null":
        return v is None or value_ok(v, t[1])
    if v is None:
        return False
    if t == "string":
        return isinstance(v, str)
    if t == "boolean":
        return isinstance(v, bool)
    if t in ("long", "int"):
        lo, hi = INT64 if t == "long" else INT32
        return isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi
    if t in ("double", "float"):
        return isinstance(v, (int, float)) and not isinstance(v, bool) and abs(float(v)) != float("inf")
    if t[0] == "array":
        return isinstance(v, list) and all(value_ok(e, t[1]) for e in v)
    if t[0] == "record":
        return record_ok(v, t[1])
    raise ValueError(t)


def record_ok(obj, fields) -> bool:
    if not isinstance(obj, dict):
        return False
    for name, t in fields:
        nullable = isinstance(t, tuple) and t[0] == "null"
        if name not in obj and not nullable:
            return False
        if not value_ok(obj.get(name), t):
            return False
    return True


def payload_ok(payload: bytes, fields) -> bool:
    try:
        obj = load_strict(payload)
    except (UnicodeDecodeError, ValueError):
        return False
    return record_ok(obj, fields)


EVENT_FIELDS = [
    ("id", "string"), ("isActive", "boolean"), ("balance", "double"), ("picture", "string"),
    ("age", "long"), ("eyeColor", "string"), ("name", "string"), ("gender", "string"),
    ("company", "string"), ("email", "string"), ("phone", "string"), ("address", "string"),
    ("registered", "long"), ("latitude", "double"), ("longitude", "double"),
    ("tags", ("array", "string")), ("timestamp", "long"), ("about", "string"),
    ("about2", "string"), ("about3", "string"), ("about4", "string"), ("about5", "string"),
]

NULLABLE_IN_V2 = {"isActive", "eyeColor", "company", "phone"}
EVENT_FIELDS_V2 = [(n, ("null", t)) if n in NULLABLE_IN_V2 else (n, t) for n, t in EVENT_FIELDS]
