import datetime as dt
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from msgwindows.operators import batching
from msgwindows.plans import jobs

UTC = dt.timezone.utc


def texts(spark, rows):
    # Made-up log messages: (message_id, subscription, publish_time, payload bytes).
    return spark.createDataFrame([(m, s, t, p, 1) for m, s, t, p in rows],
                                 "message_id string, subscription string, publish_time timestamp, "
                                 "payload binary, delivery_attempt int")


@pytest.fixture(scope="module")
def small(spark):
    return texts(spark, [
        ("0", "s", dt.datetime(2024, 1, 1, tzinfo=UTC), b"hello"),
        ("1", "s", dt.datetime(2024, 1, 1, tzinfo=UTC), b"hello"),
        ("3", "s", dt.datetime(2024, 1, 1, 0, 0, 59, 999999, tzinfo=UTC), "größe".encode()),
        ("6", "s", dt.datetime(2024, 1, 1, 0, 1, 0, 500000, tzinfo=UTC), b"5%d"),
        ("6", "s", dt.datetime(2024, 1, 1, 0, 1, 0, 500000, tzinfo=UTC), b"5%d"),
        ("7", "s", dt.datetime(2024, 1, 1, 0, 1, 1, tzinfo=UTC), b"a\xffb"),
        ("8", "s", dt.datetime(2024, 1, 1, 0, 1, 2, tzinfo=UTC), b" line\nwith \"quotes\",\ttabs\r "),
    ])


def test_lines(small):
    got = {r.message_id: r.line for r in jobs.message_log_frame(small).collect()}
    assert got["0"] == "got 1 with message received at : 2024-01-01 00:00:00.000000, payload: hello"
    assert got["1"] == "got 1 with message received at : 2024-01-01 00:00:00.000000, payload: hello"
    assert got["3"] == "got 0 with message received at : 2024-01-01 00:00:59.999999, payload: größe"
    assert got["6"] == "got 4 with message received at : 2024-01-01 00:01:00.500000, payload: 5%d"
    assert got["8"].endswith('payload:  line\nwith "quotes",\ttabs\r ')
    assert "7" not in got and len(got) == 5


def test_batches_hold_every_message_once(small):
    msgs = batching.accepted_messages(small)
    batches = batching.window_shard_batches(msgs).collect()
    flat = Counter((e.message_body, e.publish_time_text) for b in batches for e in b.batch)
    assert sum(flat.values()) == msgs.count() == 5
    assert sum(b.messages for b in batches) == 5
    for b in batches:
        assert [(e.publish_time_text, e.message_body) for e in b.batch] == \
            sorted((e.publish_time_text, e.message_body) for e in b.batch)


def test_group_then_flatten_preserves_lines(small):
    msgs = batching.accepted_messages(small)
    flattened = batching.flatten_batches(batching.window_shard_batches(msgs, with_ids=True))
    direct = jobs.message_log_frame(small)
    assert Counter(flattened.select("message_id", "line").collect()) == \
        Counter(direct.select("message_id", "line").collect())


def test_templates(small):
    short = jobs.message_log_frame(small, jobs.LogSpec(template="%.20s"))
    assert all(len(r.line) <= 20 for r in short.collect())
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.message_log_frame(small, jobs.LogSpec(template="%d")).collect()


def test_shards_do_not_depend_on_partitioning(spark, sf001):
    from msgwindows.plans import queries as q

    a = {(r.subscription, r.message_id): r.shard for r in q.shard_assignment(spark, sf001).collect()}
    b = q.shard_assignment(spark, sf001)
    b = {(r.subscription, r.message_id): r.shard for r in b.repartition(13).collect()}
    assert a == b and set(a.values()) <= set(range(5))


def test_printf_truncates_to_utf16_units(spark, sf001):
    from msgwindows.plans import queries as q
    from msgwindows.sources.tables import read_table

    lines = {(r.subscription, r.message_id): r.line
             for r in jobs.message_log_frame(read_table(spark, sf001, "text_messages")).collect()}
    got = {(r.subscription, r.message_id): r.formatted for r in q.printf_log_lines(spark, sf001).collect()}
    assert got.keys() == lines.keys()
    longer = 0
    for key, line in lines.items():
        units = line.encode("utf-16-le")
        head = units[:400]
        if len(units) > 400:
            longer += 1
        if 0xD800 <= int.from_bytes(head[-2:], "little") <= 0xDBFF and len(units) > 400:
            continue  # a cut inside a surrogate pair has no exact text form
        assert got[key] == head.decode("utf-16-le"), key
    assert longer > 0
