"""Daily status of people and losses by watermark delay, against plain Python recomputations."""

from collections import defaultdict
from datetime import datetime, timedelta

from msgwindows.operators.lateness import late_arrivals, losses_by_delay
from msgwindows.operators.people import people_at_day_end

START = datetime(2025, 6, 2)


def test_people_keep_their_status_on_silent_days(spark):
    sent = [("s", "p", "1", 0, True, "brown"), ("s", "p", "2", 0, False, "brown"), ("s", "p", "2", 0, False, "brown"),
            ("s", "q", "3", 30, True, "brown"), ("s", "p", "4", 80, True, ""), ("s", "P", "5", 100, True, "brown"),
            ("t", "p", "6", 50, False, "blue")]
    rows = spark.createDataFrame([(s, p, m, START + timedelta(hours=h), a, e) for s, p, m, h, a, e in sent],
                                 "subscription string, id string, message_id string, publish_time timestamp, isActive boolean, eyeColor string")
    expected = set()
    for feed in ("s", "t"):
        hours = [h for s, _, _, h, _, _ in sent if s == feed]
        for day in range(min(hours) // 24, max(hours) // 24 + 1):
            status = {p: (a, e) for s, p, m, h, a, e in sorted(sent, key=lambda r: (r[3], r[2])) if s == feed and h < 24 * (day + 1)}
            groups = defaultdict(list)
            for active, eyes in status.values():
                groups[eyes].append(active)
            expected |= {(feed, (START + timedelta(days=day)).date(), eyes, len(g), sum(g)) for eyes, g in groups.items()}
    found = [tuple(r) for r in people_at_day_end(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_a_message_is_lost_only_if_all_its_deliveries_are(spark):
    sent = [("a", 1, 0, 1), ("b", 1, 600, 601), ("c", 1, 10, 700), ("d", 1, 20, 702), ("a", 2, 0, 900), ("e", 1, 500, 901)]
    rows = spark.createDataFrame([("s", m, n, START + timedelta(seconds=p), START + timedelta(seconds=r)) for m, n, p, r in sent],
                                 "subscription string, message_id string, delivery_attempt int, publish_time timestamp, received_at timestamp")
    found = {r.delay_seconds: (r.messages, r.lost) for r in losses_by_delay(rows, (0, 60, 61, 540, 541)).collect()}
    assert found == {0: (5, 3), 60: (5, 3), 61: (5, 2), 540: (5, 2), 541: (5, 0)}
    assert {r.message_id for r in late_arrivals(rows).where("late").collect()} == {"a", "c", "d", "e"}
