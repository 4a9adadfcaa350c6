from collections import defaultdict
from msgwindows.plans import queries as q
from msgwindows.sources.tables import read_table


def test_late_arrivals_match_brute_force(spark, odd):
    raw = read_table(spark, odd, "event_messages").select(
        "subscription", "message_id", "delivery_attempt", "publish_time", "received_at").collect()
    by_sub = defaultdict(list)
    for r in raw:
        if r.publish_time is not None:
            by_sub[r.subscription].append(r)
    expected = {}
    for sub, rows in by_sub.items():
        for r in rows:
            earlier = [x.publish_time for x in rows if x.received_at < r.received_at]
            mark = max(earlier) if earlier else None
            start = r.publish_time.replace(second=0, microsecond=0)
            end = start.timestamp() + 60
            expected[(sub, r.message_id, r.delivery_attempt)] = (mark, mark is not None and end <= mark.timestamp())
    got = {(r.subscription, r.message_id, r.delivery_attempt): (r.watermark, r.late)
           for r in q.late_arrivals(spark, odd).collect()}
    assert got == expected
    assert any(late for _, late in got.values())


def test_registry_queries(spark, sf001):
    checks = {r.schema_id: (r.accepted, r.reason) for r in q.avro_schema_check(spark, sf001).collect()}
    assert checks[101] == (True, None) and checks[102] == (True, None)
    assert sum(1 for ok, _ in checks.values() if not ok) >= 1
    assert all(reason for ok, reason in checks.values() if not ok)
    fields = q.avro_schema_fields(spark, sf001).filter("schema_id = 102").orderBy("position").collect()
    assert [f.name for f in fields][:3] == ["id", "isActive", "balance"]
    assert [f.nullable for f in fields][:3] == [False, True, False]
    assert all(" " not in f.spark_type for f in fields)
    typed = q.typed_rows_by_registered_schema(spark, sf001)
    assert typed.count() == typed.dropDuplicates(["subscription", "message_id"]).count() > 0
