"""Listed reports against plain-Python recomputations over the odd capture."""

import json
from collections import defaultdict

from msgwindows.plans import queries as q
from msgwindows.sources.tables import read_table
from tests import brute

SCHEMA_FIELDS = {101: brute.EVENT_FIELDS, 102: brute.EVENT_FIELDS_V2}


def _events(spark, odd):
    return read_table(spark, odd, "event_messages").collect()


def test_typed_rows_by_registered_schema(spark, odd):
    schema_of = {r.subscription: r.schema_id for r in read_table(spark, odd, "subscriptions").collect()}
    expected = {}
    for r in _events(spark, odd):
        sid = schema_of.get(r.subscription)
        if r.publish_time is None or sid not in SCHEMA_FIELDS:
            continue
        payload = bytes(r.payload)
        if brute.payload_ok(payload, SCHEMA_FIELDS[sid]):
            doc = json.loads(payload.decode("utf-8"))
            expected[(r.subscription, r.message_id)] = (sid, doc["id"], doc.get("isActive"), doc.get("eyeColor"),
                                                        doc["age"])
    got = {(r.subscription, r.message_id): (r.schema_id, r.id, r.isActive, r.eyeColor, r.age)
           for r in q.typed_rows_by_registered_schema(spark, odd).collect()}
    assert got == expected and got


def test_distinct_active_people_hourly(spark, odd):
    people = defaultdict(set)
    groups = set()
    for r in _events(spark, odd):
        payload = bytes(r.payload)
        if r.publish_time is None or not brute.payload_ok(payload, brute.EVENT_FIELDS):
            continue
        doc = json.loads(payload.decode("utf-8"))
        key = (r.subscription, r.publish_time.replace(minute=0, second=0, microsecond=0), doc["eyeColor"])
        groups.add(key)
        if doc["isActive"]:
            people[key].add(doc["id"])
    got = {(r.subscription, r.window_start, r.eyeColor): r.people
           for r in q.distinct_active_people_hourly(spark, odd).collect()}
    assert got == {k: len(people[k]) for k in groups}


def test_sample_tap_log_lines(spark, odd):
    import hashlib

    from msgwindows.operators.sampling import TAP_PREFIX

    names = [n for n, _ in brute.EVENT_FIELDS]
    expected = {}
    for r in _events(spark, odd):
        payload = bytes(r.payload)
        if r.publish_time is None or not brute.payload_ok(payload, brute.EVENT_FIELDS):
            continue
        draw = int(hashlib.md5(f"sample:{r.message_id}".encode()).hexdigest()[:8], 16) / 2**32
        if draw >= 0.1:
            doc = json.loads(payload.decode("utf-8"))
            expected[(r.subscription, r.message_id)] = {n: doc[n] for n in names}
    got = {}
    for r in q.sample_tap_log(spark, odd).collect():
        assert r.line.startswith(TAP_PREFIX)
        got[(r.subscription, r.message_id)] = json.loads(r.line[len(TAP_PREFIX):])
    assert got.keys() == expected.keys() and got
    for k, fields in expected.items():
        assert list(got[k]) == names
        assert got[k] == fields, k
