import datetime as dt
import random

from msgwindows.__main__ import STREAMING_DEFAULTS, main
from msgwindows.operators.search import search_log
from msgwindows.sources.envelope import CAPTURE_SCHEMA

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def made_up_logs():
    """Made-up log messages: busy and silent devices, ties in time, redeliveries, and rows that do not count."""
    draw = random.Random(4)
    rows = []
    for i in range(400):
        device = draw.choice(["a", "a", "a", "b", "", None])
        at = None if i % 50 == 7 else START + dt.timedelta(minutes=draw.randrange(0, 3_000, 5))
        body = draw.choice([b"fine"] * 12 + [b"100% ERROR.", b"terrors", b"\xff error"])
        for attempt in range(1, draw.choice([2, 2, 3])):
            rows.append((f"m{i}", "s", at, START, attempt, device, body))
    return rows + rows[:20]


def expected(rows, text, context):
    kept = {r[0]: r for r in rows if r[2] and b"\xff" not in r[6]}
    found = {}
    for device in {r[5] for r in kept.values()}:
        log = sorted((r for r in kept.values() if r[5] == device), key=lambda r: (r[2], r[0]))
        hits = [text in r[6].decode().lower() for r in log]
        reach = context if device is not None else 0
        found |= {r[0]: hits[i] for i, r in enumerate(log) if any(hits[max(0, i - reach):i + reach + 1])}
    return found


def test_hits_come_with_what_their_device_logged_around_them(spark):
    rows = made_up_logs()
    texts = spark.createDataFrame([(*r[:6], r[6]) for r in rows], CAPTURE_SCHEMA)
    for text, context in (("Error", 3), ("error.", 0), ("%", 1), ("nothing", 3)):
        found = search_log(texts, text, context).collect()
        assert len(found) == len({r.message_id for r in found})
        assert {r.message_id: r.hit for r in found} == expected(rows, text.lower(), context)
        assert all(r.line.startswith("got ") for r in found)
    assert search_log(texts.limit(0), "error").isEmpty()


def test_search_command(spark, scratch):
    rows = made_up_logs()
    spark.createDataFrame(rows, CAPTURE_SCHEMA).write.parquet(f"{scratch}/texts")
    before = {k: spark.conf.get(k, None) for k in STREAMING_DEFAULTS}
    try:
        assert main(["log_search", "--input_subscription", "s", "--source_path", f"{scratch}/texts", "--text", "error", "--context", "2",
                     "--output_location", f"{scratch}/found"]) == 0
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert {r.message_id: r.hit for r in spark.read.json(f"{scratch}/found").collect()} == expected(rows, "error", 2)
