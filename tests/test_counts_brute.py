"""Job A's counts against a plain-Python recount of the odd capture."""

import datetime as dt
import json
from collections import Counter

import pytest

from msgwindows.plans import jobs
from msgwindows.sources.tables import read_table, registered_schema_text
from tests import brute


def recount(rows, fields, key, only_true=False, drop_null_key=False):
    seen = set()
    counts = Counter()
    groups = set()
    for r in rows:
        if r.publish_time is None or (r.subscription, r.message_id) in seen:
            continue
        payload = bytes(r.payload)
        if not brute.payload_ok(payload, fields):
            continue
        seen.add((r.subscription, r.message_id))
        doc = json.loads(payload.decode("utf-8"))
        if drop_null_key and doc.get(key) is None:
            continue
        start = r.publish_time.replace(second=0, microsecond=0)
        group = (r.subscription, start, doc.get(key))
        groups.add(group)
        value = doc.get("isActive")
        counts[group] += int(value is True) if only_true else int(value is not None)
    return {g: counts[g] for g in groups}


@pytest.mark.parametrize("schema_id,fields,spec", [
    (101, brute.EVENT_FIELDS, jobs.CountSpec()),
    (101, brute.EVENT_FIELDS, jobs.CountSpec(only_true=True)),
    (101, brute.EVENT_FIELDS, jobs.CountSpec(key="gender")),
    (102, brute.EVENT_FIELDS_V2, jobs.CountSpec(drop_null_key=True)),
])
def test_counts_match_recount(spark, odd, schema_id, fields, spec):
    msgs = read_table(spark, odd, "event_messages")
    schema = registered_schema_text(read_table(spark, odd, "avro_schemas"), schema_id)
    out = jobs.windowed_counts_frame(msgs, schema, spec)
    value = "active" if spec.only_true else "isActive"
    got = {(r.subscription, r.window_start, r[spec.key]): r[value] for r in out.collect()}
    rows = sorted(msgs.collect(), key=lambda r: r.received_at or dt.datetime.min)
    assert got == recount(rows, fields, spec.key, spec.only_true, spec.drop_null_key)
