import datetime as dt
import json

from msgwindows.operators.counts import distinct_people, windowed_count
from msgwindows.plans import jobs

UTC = dt.timezone.utc
NULLABLE = json.dumps({"type": "record", "name": "E", "fields": [
    {"name": "id", "type": "string"}, {"name": "eyeColor", "type": ["null", "string"]},
    {"name": "isActive", "type": ["null", "boolean"]}]})


def at(h, m, s, us=0):
    return dt.datetime(2024, 1, 1, h, m, s, us, tzinfo=UTC)


def msg(spark, rows):
    # Made-up messages: (message_id, subscription, publish_time, eyeColor, isActive).
    data = [(mid, sub, t, json.dumps({"id": f"p{mid}", "eyeColor": eye, "isActive": act}).encode(), 1)
            for mid, sub, t, eye, act in rows]
    return spark.createDataFrame(data, "message_id string, subscription string, publish_time timestamp, "
                                       "payload binary, delivery_attempt int")


def test_counts_and_window_edges(spark):
    df = msg(spark, [("1", "s", at(0, 0, 0), "blue", True), ("2", "s", at(0, 0, 30), "brown", False),
                     ("3", "s", at(0, 0, 59, 999999), "blue", False), ("4", "s", at(0, 1, 0), "blue", True),
                     ("5", "s", at(0, 3, 10), "green", None), ("6", "s", at(0, 3, 20), None, True),
                     ("3", "s", at(0, 0, 59, 999999), "blue", False)])
    counts = jobs.windowed_counts_frame(df, NULLABLE, jobs.CountSpec(drop_null_key=True))
    got = sorted((r.window_start.strftime("%H:%M"), r.eyeColor, r.isActive) for r in counts.collect())
    assert got == [("00:00", "blue", 2), ("00:00", "brown", 1), ("00:01", "blue", 1), ("00:03", "green", 0)]
    active = jobs.windowed_counts_frame(df, NULLABLE, jobs.CountSpec(drop_null_key=True, only_true=True))
    got = sorted((r.window_start.strftime("%H:%M"), r.eyeColor, r.active) for r in active.collect())
    assert got == [("00:00", "blue", 1), ("00:00", "brown", 0), ("00:01", "blue", 1), ("00:03", "green", 0)]


def test_counts_sum_to_distinct_non_null_input(spark, sf001):
    from msgwindows.plans import queries as q

    rows = q._valid_events(spark, sf001)
    counts = windowed_count(rows)
    total = counts.groupBy().sum("isActive").first()[0]
    assert total == rows.dropDuplicates(["subscription", "message_id"]).count()


def test_distinct_people_exact_and_approx(spark):
    rows = [(f"m{i}", "s", at(0, i % 50, 0), "blue", i % 3 != 0, f"p{i % 7}") for i in range(200)]
    df = spark.createDataFrame(rows, "message_id string, subscription string, publish_time timestamp, "
                                     "eyeColor string, isActive boolean, id string")
    exact = distinct_people(df, window_seconds=3600).first()
    approx = distinct_people(df, window_seconds=86400, approx_rsd=0.01).first()
    want = len({f"p{i % 7}" for i in range(200) if i % 3 != 0})
    assert exact.people == want
    assert abs(approx.people - want) <= max(2, 0.05 * want)


def test_tap_changes_nothing(spark, sf001):
    from collections import Counter

    from msgwindows.operators.sampling import sample_tap
    from msgwindows.plans import queries as q

    rows = q._valid_events(spark, sf001)
    tapped = sample_tap(rows)
    assert tapped.rows is rows
    assert Counter(windowed_count(tapped.rows).collect()) == Counter(windowed_count(rows).collect())
    assert 0 < tapped.tapped.count() < rows.count()
