import datetime as dt
import json

import pytest
from pyspark.sql.types import ArrayType, StringType, StructType

from msgwindows.functions.coercion import repaired_record
from msgwindows.plans import jobs, repairs
from msgwindows.sinks.tables import add_typed_rows, read_typed_table
from msgwindows.sources.envelope import CAPTURE_SCHEMA

STRUCT = (StructType().add("eyeColor", "string", False).add("age", "long", False).add("balance", "double", False).add("isActive", "boolean", False)
          .add("tags", ArrayType(StringType(), False), False))
GOOD = {"eyeColor": "blue", "age": 31, "balance": 2, "isActive": True, "tags": ["a"]}


def changed(**fields):
    return json.dumps({**GOOD, **fields}).encode()


@pytest.mark.parametrize("payload, repaired, values", [
    (b"[" + changed() + b"]", [], {}),
    (changed(age=31.0), ["age"], {}),
    (changed(age="3.1e1"), ["age"], {}),
    (changed(age=5, balance="1e2"), ["balance"], {"age": 5, "balance": 100.0}),
    (changed(isActive="false", eyeColor=-12), ["eyeColor", "isActive"], {"isActive": False, "eyeColor": "-12"}),
    (changed(tags=["a", 7]), ["tags"], {"tags": ["a", "7"]}),
    (changed().replace(b"eyeColor", b"EYECOLOR"), ["eyeColor"], {}),
    (changed(age="9223372036854775807"), ["age"], {"age": 2**63 - 1}),
])
def test_values_change_without_loss(payload, repaired, values):
    assert repaired_record(payload, STRUCT) == ({**GOOD, **values}, repaired)


@pytest.mark.parametrize("payload", [
    changed(age=31.5), changed(age=" 31"), changed(age="031"), changed(age=True), changed(age=None), changed(age="9223372036854775808"), changed(age="1e999999999"),
    changed(balance="1e400"), changed(balance="NaN"), changed(isActive="True"), changed(isActive=1), changed(eyeColor=1.0), changed(eyeColor=True), changed(tags="a"),
    changed(tags=["a", None]), changed(AGE=31).replace(b'"age"', b'"Age"'), changed().replace(b"eyeColor", b"eye"), b"[" + changed() + b"," + changed() + b"]",
    changed() + b"x", changed()[:-1] + b', "age": 31}', b"\xff", b"[]", b"", None])
def test_other_faults_stay(payload):
    assert repaired_record(payload, STRUCT) is None


def test_mended_messages_move_to_the_table_once(spark, scratch, monkeypatch):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    payloads = {"good": changed(), "whole": changed(age=31.0), "lost": changed(age=0.5), "array": b"[" + changed() + b"]", "no time": changed(age="31")}
    rows = [(i, "s", None if i == "no time" else at, at, n, None, p) for i, p in payloads.items() for n in (1, 2)]
    events = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    add_typed_rows(jobs.typed_events(events, STRUCT).rows.distinct(), table, "capture")
    bad = jobs.judged_events(events, STRUCT).where("NOT _valid").selectExpr("subscription", "message_id", "publish_time", "payload", "_reason AS reason")
    jobs.write_quarantine(bad.distinct(), quarantine)

    def state():
        return (sorted(r.message_id for r in read_typed_table(spark, table, STRUCT).collect()),
                sorted(r.message_id for r in repairs.read_quarantine(spark, quarantine).collect()))

    assert state() == (["good"], ["array", "lost", "no time", "whole"])
    with monkeypatch.context() as stopped:  # the first run stops when the table is written and the quarantine is not
        calls = [False, True]
        stopped.setattr(repairs, "_replays", lambda path: f"{path}_replays" if calls.pop() else pytest.fail("stopped"))
        with pytest.raises(BaseException, match="stopped"):
            repairs.repair_quarantine(spark, table, quarantine, STRUCT)
    assert state() == (["array", "good", "whole"], ["array", "lost", "no time", "whole"])
    found = {r.message_id: r for r in repairs.repair_quarantine(spark, table, quarantine, STRUCT).collect()}
    assert {i: r.repaired for i, r in found.items()} == {"whole": ["age"], "array": []} and found["whole"].age == 31
    assert state() == (["array", "good", "whole"], ["lost", "no time"])
    assert repairs.repair_quarantine(spark, table, quarantine, STRUCT).isEmpty()
    assert state() == (["array", "good", "whole"], ["lost", "no time"])
