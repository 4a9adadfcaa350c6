import json

import pytest

from msgwindows.functions.avro import UnsupportedSchema, avro_to_struct, check_schema_text, payload_name, spark_type_name


def record(*fields, **extra):
    return json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields], **extra})


def test_primitives_arrays_records_and_nullable_unions():
    text = record(("s", "string"), ("b", "boolean"), ("i", "int"), ("l", "long"), ("f", "float"), ("d", "double"),
                  ("a", {"type": "array", "items": "string"}),
                  ("n", {"type": "record", "name": "N", "fields": [{"name": "x", "type": ["null", "double"]}]}),
                  ("u", ["null", {"type": "array", "items": ["null", "string"]}]),
                  ("o", {"type": "long"}), doc="ignored")
    struct = avro_to_struct("  \n" + text + "\n ")
    got = [(f.name, spark_type_name(f.dataType), f.nullable) for f in struct.fields]
    assert got == [("s", "string", False), ("b", "boolean", False), ("i", "int", False), ("l", "bigint", False),
                   ("f", "float", False), ("d", "double", False), ("a", "array<string>", False),
                   ("n", "struct<x:double>", False), ("u", "array<string>", True), ("o", "bigint", False)]
    assert struct["u"].dataType.containsNull


@pytest.mark.parametrize("text", [
    record(("m", {"type": "map", "values": "string"})),
    record(("e", {"type": "enum", "name": "E", "symbols": ["A"]})),
    record(("b", "bytes")),
    record(("x", {"type": "fixed", "name": "F", "size": 4})),
    record(("t", {"type": "long", "logicalType": "timestamp-millis"})),
    record(("u", ["null", "string", "long"])),
    record(("u", ["string", "long"])),
    record(("publish_time", "string")),
    record(("window", "long")),
    record(("message_id", "string")),
    record(("a", {"type": "array", "items": "bytes"})),
    '{"type": "record", "name": "R", "fields": [{"name": "id", "type": "str',
    '[]',
    '"string"',
])
def test_rejected_schemas(text):
    ok, reason = check_schema_text(text)
    assert not ok and reason
    with pytest.raises(UnsupportedSchema):
        avro_to_struct(text)


def test_case_distinct_names_are_kept():
    struct = avro_to_struct(record(("id", "string"), ("Id", "string")))
    assert [payload_name(f) for f in struct.fields] == ["id", "Id"]
    assert struct.fieldNames() == ["id", "Id_2"]  # Spark does not tell columns apart by case
    assert check_schema_text(record(("id", "string"))) == (True, None)
