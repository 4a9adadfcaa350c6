import json

import pytest
from pyspark.sql import functions as F

from msgwindows.functions.avro import avro_to_struct
from msgwindows.sources.tables import read_table, registered_schema_text
from msgwindows.sources.typed import checked, failfast_rows, typed_source
from tests import brute

# A made-up person record of the 22-field Event shape, used as the valid base case.
BASE = {
    "id": "5e0000000000000000000001", "isActive": True, "balance": 1745.85, "picture": "p.png", "age": 31,
    "eyeColor": "brown", "name": "Ada Example", "gender": "female", "company": "ACME", "email": "a@example.com",
    "phone": "+1 (555) 000-0000", "address": "1 Main St", "registered": 1600000000000, "latitude": 1.5,
    "longitude": -2, "tags": ["x", "y"], "timestamp": 1748842916121, "about": "é 😀 \"q\"", "about2": "",
    "about3": "", "about4": "", "about5": "",
}
EVENT_SCHEMA = json.dumps({"type": "record", "name": "Event", "fields": [
    {"name": n, "type": t if isinstance(t, str) else {"type": "array", "items": "string"}}
    for n, t in brute.EVENT_FIELDS]})


def dump(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()

CASES = [
    ("valid", dump(), True),
    ("extra field", dump(extra={"n": 1}), True),
    ("integer double", dump(balance=2), True),
    ("exponent double", dump().replace('"balance": 1745.85', '"balance": 1e3'), True),
    ("empty array", dump(tags=[]), True),
    ("spaces around", "  \n" + dump() + " \r\n\t", True),
    ("escaped text", dump(name="é\u0000 "), True),
    ("truncated", dump()[:-5], False),
    ("top-level array", "[" + dump() + "]", False),
    ("trailing text", dump() + " x", False),
    ("two objects", dump() + dump(), False),
    ("string long", dump(age="31"), False),
    ("fraction long", dump().replace('"age": 31', '"age": 31.0'), False),
    ("half long", dump(age=31.5), False),
    ("huge long", dump(age=2**63), False),
    ("min long", dump(age=-(2**63)), True),
    ("string boolean", dump(isActive="true"), False),
    ("string double", dump(balance="1.5"), False),
    ("missing field", dump(eyeColor=_DROP), False),
    ("null field", dump(eyeColor=None), False),
    ("wrong case", dump(eyeColor=_DROP).replace('"name"', '"eyecolor": "blue", "name"'), False),
    ("number for string", dump(phone=5551234), False),
    ("object for string", dump(company={"a": 1}), False),
    ("null in tags", dump(tags=["a", None]), False),
    ("number in tags", dump(tags=["a", 1]), False),
    ("NaN", dump().replace("1745.85", "NaN"), False),
    ("string NaN", dump(balance="NaN"), False),
    ("infinite", dump().replace("1745.85", "1e400"), False),
    ("single quotes", dump().replace('"', "'"), False),
    ("duplicate key", dump().replace('"age": 31', '"age": 31, "age": 32'), False),
    ("nested duplicate", dump(extra={"a": 1}).replace('{"a": 1}', '{"a": 1, "a": 2}'), False),
    ("empty", "", False),
    ("blank", "  \n", False),
]


@pytest.fixture(scope="module")
def case_frame(spark):
    rows = [(name, text.encode("utf-8")) for name, text, _ in CASES] + [("bad utf8", dump().encode()[:-3] + b"\xff\"}")]
    return spark.createDataFrame(rows, "message_id string, payload binary")


def test_strict_cases(case_frame):
    out = {r.message_id: (r._valid, r._reason) for r in
           checked(case_frame, EVENT_SCHEMA, keep=("message_id",)).collect()}
    for name, _, expected in CASES:
        valid, reason = out[name]
        assert valid == expected, name
        assert (reason is None) == expected, name
    assert out["bad utf8"] == (False, "not_utf8")


def test_values_survive_parsing(case_frame):
    src = typed_source(case_frame.withColumn("publish_time", F.current_timestamp()), EVENT_SCHEMA)
    row = src.rows.filter(F.col("message_id") == "escaped text").first().asDict()
    expected = json.loads(dump(name="é\u0000 "))
    for k, v in expected.items():
        assert row[k] == v, k
    assert src.quarantine.count() == sum(1 for _, _, ok in CASES if not ok) + 1


def test_failfast_stops_on_bad_payload(case_frame):
    with pytest.raises(Exception, match="does not match the schema"):
        failfast_rows(case_frame.withColumn("publish_time", F.current_timestamp()), EVENT_SCHEMA).collect()
    good = case_frame.filter(F.col("message_id") == "valid").withColumn("publish_time", F.current_timestamp())
    assert failfast_rows(good, EVENT_SCHEMA).count() == 1


@pytest.mark.parametrize("schema_id,fields", [(101, brute.EVENT_FIELDS), (102, brute.EVENT_FIELDS_V2)])
def test_matches_brute_force_on_odd_rows(spark, odd, schema_id, fields):
    text = registered_schema_text(read_table(spark, odd, "avro_schemas"), schema_id)
    rows = checked(read_table(spark, odd, "event_messages"), avro_to_struct(text), keep=("payload",)) \
        .select("payload", "_valid").collect()
    mismatches = [bytes(r.payload)[:80] for r in rows if brute.payload_ok(bytes(r.payload), fields) != r._valid]
    assert not mismatches
    assert any(r._valid for r in rows) and not all(r._valid for r in rows)
