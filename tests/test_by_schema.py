import json

from msgwindows.functions.avro import avro_to_struct
from msgwindows.functions.records import fits, json_object
from msgwindows.plans import queries
from msgwindows.sources.by_schema import schema_fit
from msgwindows.sources.typed import checked
from tests.test_jsoncheck import CASES, EVENT_SCHEMA


def schema(*fields):
    return json.dumps({"type": "record", "name": "R", "fields": [{"name": n, "type": t} for n, t in fields]})


NESTED = schema(("i", "int"), ("f", "float"), ("subscription", ["null", "string"]), ("id", "string"), ("Id", "long"),
                ("n", ["null", {"type": "record", "name": "N", "fields": [{"name": "x", "type": {"type": "array", "items": ["null", "double"]}}]}]))
GOOD = {"i": 5, "f": 1.5, "subscription": None, "id": "a", "Id": 7, "n": {"x": [1, None]}}
NESTED_CASES = [GOOD, {**GOOD, "i": 2**31}, {**GOOD, "i": -2**31}, {**GOOD, "f": 1e39}, {**GOOD, "subscription": 4}, {**GOOD, "Id": "a"}, {**GOOD, "id": None},
                {**GOOD, "n": None}, {**GOOD, "n": {}}, {**GOOD, "n": {"x": ["a"]}}, {**GOOD, "n": []}, {"i": 1, "f": 2, "id": "", "Id": 0}]


def test_both_checks_agree(spark):
    for text, cases in ((EVENT_SCHEMA, [c[1] for c in CASES]), (NESTED, map(json.dumps, NESTED_CASES))):
        payloads = [c.encode() for c in cases]
        rows = spark.createDataFrame([(str(i), p) for i, p in enumerate(payloads)], "message_id string, payload binary")
        columns = {int(r.message_id): r._valid for r in checked(rows, text, keep=("message_id",)).collect()}
        struct = avro_to_struct(text)
        assert columns == {i: (o := json_object(p)) is not None and fits(o, struct) for i, p in enumerate(payloads)}
    assert sum(columns.values()) == 4


def test_fit_of_every_schema_in_any_number_of_rounds(spark):
    texts = [EVENT_SCHEMA, NESTED, "{", schema(("id", "string"))]
    registry = spark.createDataFrame(list(enumerate(texts)), "schema_id long, schema_text string")
    rows = [("s", f"m{i}", json.dumps(c).encode()) for i, c in enumerate(NESTED_CASES)] + [("t", "m0", b"{"), ("s", "m0", json.dumps(GOOD).encode())]
    messages = spark.createDataFrame(rows, "subscription string, message_id string, payload binary")
    expected = {("s", 0): (12, 0), ("s", 1): (12, 4), ("s", 3): (12, 11), ("t", 0): (1, 0), ("t", 1): (1, 0), ("t", 3): (1, 0)}
    for most in (1 << 24, 10):
        found = schema_fit(messages, registry, most).collect()
        assert {(r.subscription, r.schema_id): (r.messages, r.valid) for r in found} == expected
        assert all(r.valid_share == r.valid / r.messages for r in found)
    assert schema_fit(messages, registry.limit(0)).isEmpty()
