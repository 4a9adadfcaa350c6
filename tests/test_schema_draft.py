import json

from msgwindows.functions.avro import avro_to_struct
from msgwindows.sources.schema_draft import drafted_fields, drafted_schemas


def test_types_follow_nearly_all_values(spark):
    # made-up payloads of one feed, a few of them odd
    payloads = []
    for i in range(300):
        one = {"flag": True, "count": i, "share": i if i % 2 else i / 7, "name": "n", "tags": [] if i % 2 else ["t"], "sizes": [1, 2.5], "when": None, 'a "b"': 1,
               "mixed": "x" if i % 3 else 5, "nested": {"k": 1}, "window": 1, "late": i}
        if i < 3:
            one |= {"count": "odd", "rare": 1}
        if i < 2:
            one["rarer"] = 1
        if i < 4:
            del one["late"]
        payloads.append(json.dumps(one).encode())
    rows = [("s", f"m{i}", attempt, p if attempt == 1 else b"{}") for i, p in enumerate(payloads) for attempt in (1, 2)]
    rows += [("s", "bad1", 1, b"[1]"), ("s", "bad2", 1, b'{"a": 1, "a": 2}'), ("s", "bad3", 1, b"\xff"), ("empty", "m", 1, b"{}"), ("none", "m", 1, b"x")]
    messages = spark.createDataFrame(rows, "subscription string, message_id string, delivery_attempt int, payload binary")
    fields = drafted_fields(messages)
    found = {r.field: (r.type, r.nullable, r.messages, r.present) for r in fields.collect()}
    whole = {"flag": "boolean", "count": "long", "share": "double", "name": "string", "tags": "array<string>", "sizes": "array<double>",
             'a "b"': "long", "mixed": "string", "nested": None, "window": "long"}
    assert found == {**{k: (t, False, 300, 300) for k, t in whole.items()}, "rare": ("long", True, 300, 3), "late": ("long", True, 300, 296)}
    (schema,) = drafted_schemas(fields).collect()
    struct = avro_to_struct(schema.schema_text)
    assert schema.subscription == "s" and set(struct.fieldNames()) == set(found) - {"nested", "window"}
    assert {f.name for f in struct.fields if f.nullable} == {"rare", "late"} and struct["sizes"].dataType.simpleString() == "array<double>"
    assert drafted_fields(messages.limit(0)).isEmpty()
