"""Estimates and fresh random draws stay within their stated tolerances."""

import math
from collections import Counter

from msgwindows.functions.text import utc_date
from msgwindows.operators.counts import distinct_people
from msgwindows.plans import queries as q
from pyspark.sql import functions as F


def test_approx_daily_people_within_tolerance(spark, sf001):
    approx = {(r.subscription, r.day, r.eyeColor): r.people
              for r in q.approx_distinct_active_people_daily(spark, sf001).collect()}
    exact_df = distinct_people(q._valid_events(spark, sf001), window_seconds=86_400)
    exact = {(r.subscription, r.day, r.eyeColor): r.people for r in
             exact_df.select("subscription", utc_date(F.col("window_start")).alias("day"), "eyeColor", "people")
             .collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(2, 0.05 * n), k
        assert n > 0 or approx[k] == 0


def test_random_tap_rate(spark, sf001):
    valid = q._valid_events(spark, sf001).select("subscription", "message_id").distinct()
    per_sub = Counter(r.subscription for r in valid.collect())
    tapped = q.random_sample_tap(spark, sf001).collect()
    assert len(tapped) == len(set(tapped))
    got = Counter(r.subscription for r in tapped)
    for sub, n in list(per_sub.items()) + [("all", sum(per_sub.values()))]:
        k = sum(got.values()) if sub == "all" else got[sub]
        assert abs(k - 0.9 * n) <= max(5, 5 * math.sqrt(0.09 * n))


def test_random_shards_are_uniform(spark, sf001):
    rows = q.random_shard_batches(spark, sf001).collect()
    n = len(rows)
    counts = Counter(r.shard for r in rows)
    assert set(counts) <= set(range(5))
    for shard in range(5):
        assert abs(counts[shard] - n / 5) <= max(5, 5 * math.sqrt(0.16 * n))


def test_tap_rate_matches_tap_log(spark, sf001):
    rates = q.tap_rate_by_subscription(spark, sf001).collect()
    tapped = q.sample_tap_log(spark, sf001).count()
    assert sum(r.tapped for r in rates) == tapped
    total = sum(r.messages for r in rates)
    assert abs(tapped - 0.9 * total) <= max(5, 5 * math.sqrt(0.09 * total))
