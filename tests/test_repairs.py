import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from msgwindows.functions.avro import avro_to_struct
from msgwindows.operators.people import status_periods
from msgwindows.plans import jobs, repairs
from msgwindows.sinks.csv import read_window_csv
from msgwindows.sinks.latest import read_latest, update_latest
from msgwindows.sources.envelope import CAPTURE_SCHEMA

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def schema(nullable):
    kind = (lambda t: ["null", t]) if nullable else (lambda t: t)
    return avro_to_struct(json.dumps({"type": "record", "name": "E", "fields": [
        {"name": "eyeColor", "type": kind("string")}, {"name": "isActive", "type": kind("boolean")}]}))


def captured(spark, messages):
    """Made-up messages from (id, second, payload object)."""
    rows = [(i, "s", None if s is None else START + dt.timedelta(seconds=s), START, 1, None, json.dumps(p).encode()) for i, s, p in messages]
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def counts(spark, path):
    return {(r.window_start.minute, r.eyeColor): r.isActive for r in read_window_csv(spark, path, "eyeColor", "isActive").collect()}


def test_short_windows_are_replaced_whole(spark, scratch):
    messages = [(f"m{i}", 20 * i, {"eyeColor": "blue" if i % 4 else "brown", "isActive": i % 2 == 0}) for i in range(12)]
    published = captured(spark, messages).where("message_id NOT IN ('m1', 'm8', 'm10')")
    jobs.run_windowed_counts(spark, published, schema(False), jobs.Outputs(f"{scratch}/counts"))
    complete = jobs.windowed_counts_frame(captured(spark, messages), schema(False))
    short = {(r.window_start.minute, r.eyeColor): (r.published, r.complete) for r in repairs.repair_short_windows(spark, f"{scratch}/counts", complete).collect()}
    assert short == {(0, "blue"): (1, 2), (2, "brown"): (0, 1), (3, "blue"): (2, 3)}
    assert counts(spark, f"{scratch}/counts") == Counter((i // 3, "blue" if i % 4 else "brown") for i in range(12))
    assert repairs.repair_short_windows(spark, f"{scratch}/counts", complete).isEmpty()


def test_recovered_messages_count_once_even_after_a_stop(spark, scratch, monkeypatch):
    messages = [("a", 1, {"eyeColor": "blue", "isActive": True}), ("b", 2, {"eyeColor": "brown", "isActive": True}), ("c", 3, {"eyeColor": "blue"}),
                ("d", 4, {"isActive": True}), ("e", 5, {"eyeColor": "green", "isActive": None}), ("f", 70, {"eyeColor": "blue", "isActive": "no"}),
                ("g", 130, {"eyeColor": "blue", "isActive": True}), ("h", None, {"eyeColor": "blue", "isActive": None})]
    outputs = jobs.Outputs(f"{scratch}/counts", quarantine=f"{scratch}/quarantine")
    jobs.run_windowed_counts(spark, captured(spark, messages + messages[2:3]), schema(False), outputs)
    before = counts(spark, outputs.result)
    with monkeypatch.context() as stopped:  # the first replay stops before it writes any window
        stopped.setattr(repairs, "write_window_csv", lambda *_, **__: pytest.fail("stopped"))
        with pytest.raises(BaseException, match="stopped"):
            repairs.replay_quarantine(spark, outputs.result, outputs.quarantine, schema(True))
    assert counts(spark, outputs.result) == before == {(0, "blue"): 1, (0, "brown"): 1, (2, "blue"): 1}
    assert repairs.replay_quarantine(spark, outputs.result, outputs.quarantine, schema(True)).isEmpty()
    assert counts(spark, outputs.result) == {**before, (0, "green"): 0}
    assert sorted(r.message_id for r in repairs.read_quarantine(spark, outputs.quarantine).collect()) == ["f", "h"]
    late = captured(spark, [("i", 131, {"eyeColor": "blue", "isActive": None}), ("j", 132, {"eyeColor": "blue", "isActive": None})])
    jobs.write_quarantine(late.select("subscription", "message_id", "publish_time", "payload", F.lit("type").alias("reason")), outputs.quarantine)
    row, = repairs.replay_quarantine(spark, outputs.result, outputs.quarantine, schema(True)).collect()
    assert (row.window_start.minute, row.eyeColor, row.published, row.recovered, row.corrected) == (2, "blue", 1, 0, 1)


def test_newest_records_whatever_the_order(spark, scratch):
    draw = random.Random(3)
    rows = [("s", f"m{i:03}", START + dt.timedelta(seconds=draw.randrange(40)), draw.choice(["a", "A", "b", "c "]), i) for i in range(200)]
    expected = {}
    for row in sorted(rows, key=lambda r: (r[2], r[1])):
        expected[row[3]] = row
    columns = "subscription string, message_id string, publish_time timestamp, id string, n int"
    for attempt in range(2):
        draw.shuffle(rows)
        for i, at in enumerate(range(0, 200, 40)):
            part = spark.createDataFrame(rows[at:at + 40] + rows[:5], columns)
            for _ in range(1 + (i == 2)):  # one batch is written again, as after a restart
                update_latest(part, f"{scratch}/{attempt}", ("subscription", "id"), i, "stream=x", merge_every=2)
        found = read_latest(spark, f"{scratch}/{attempt}", part.schema, ("subscription", "id")).collect()
        assert sorted((r.id, r.message_id, r.n) for r in found) == sorted((r[3], r[1], r[4]) for r in expected.values())


def test_status_periods_match_a_walk_through_each_person(spark):
    draw = random.Random(4)
    rows = [("s", f"m{i:03}", START + dt.timedelta(seconds=draw.randrange(900)), draw.choice(["a", "b", "B"]), draw.random() < 0.7,
             draw.choice(["blue", "blue", "blue", "brown"])) for i in range(300)]
    expected = []
    for person in "abB":
        newest = {r[2]: r for r in sorted(rows) if r[3] == person}
        mine = [newest[t] for t in sorted(newest)]
        starts = [i for i in range(len(mine)) if i == 0 or mine[i][4:] != mine[i - 1][4:]]
        expected += [("s", person, mine[a][2], mine[b][2] if b < len(mine) else None, *mine[a][4:], b - a) for a, b in zip(starts, [*starts[1:], len(mine)])]
    events = spark.createDataFrame(rows + rows[:20], "subscription string, message_id string, publish_time timestamp, id string, isActive boolean, eyeColor string")
    for seconds in (10, 100, 3600):
        found = [(r.subscription, r.id, r.valid_from.replace(tzinfo=UTC), r.valid_to and r.valid_to.replace(tzinfo=UTC), r.isActive, r.eyeColor, r.messages)
                 for r in status_periods(events, seconds).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_backfill_checks_each_payload_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(payload):
        seen.add(1)
        return payload

    messages = [("a", 1, {"eyeColor": "blue", "isActive": True}), ("b", 2, {"eyeColor": "blue"}), ("c", 3, "text"), ("d", 4, {"eyeColor": "", "isActive": False})]
    events = captured(spark, messages).withColumn("payload", counted.asNondeterministic()("payload"))
    outputs = jobs.Outputs(f"{scratch}/counts", quarantine=f"{scratch}/quarantine")
    jobs.run_windowed_counts(spark, events, schema(False), outputs)
    assert seen.value == len(messages)
    assert counts(spark, outputs.result) == {(0, "blue"): 1, (0, ""): 1}
    assert {r.message_id for r in repairs.read_quarantine(spark, outputs.quarantine).collect()} == {"b", "c"}
