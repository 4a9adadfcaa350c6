from collections import Counter
from itertools import permutations
from math import comb

import numpy as np
from pyspark.sql import functions as F

from msgwindows.llm import shuffling


def test_draws_follow_the_hypergeometric_law_at_every_size():
    rng = np.random.default_rng(1)
    expected = [comb(6, k) * comb(5, 4 - k) / comb(11, 4) for k in range(5)]
    for most in (10**9, 2):  # the second never uses numpy's own sampler
        found = Counter(shuffling.drawn_good(rng, 6, 5, 4, most) for _ in range(20_000))
        assert all(abs(found[k] / 20_000 - p) < 0.015 for k, p in enumerate(expected))
    big = [shuffling.drawn_good(rng, 3 * 10**11, 10**11, 10**11) for _ in range(200)]
    assert abs(np.mean(big) - 0.75e11) < 1e5 and 0.8 < np.std(big) / (1e11 * 0.75 * 0.25 * 0.75) ** 0.5 < 1.2


def test_rows_of_the_matrix_fit_together():
    sizes, room = [5, 0, 17, 3, 1, 40], np.array([20, 20, 26, 0])
    ends = np.append(0, np.cumsum(sizes))
    for most in (10**9, 5):
        matrix = np.array([shuffling.rows_sent(part, ends, room, 3, most) for part in range(6)])
        assert matrix.sum(axis=1).tolist() == sizes and matrix.sum(axis=0).tolist() == room.tolist() and matrix.min() >= 0


def test_all_orders_of_two_parts_are_equally_likely():
    found = Counter()
    for seed in range(12_000):
        order = []
        for part, rows in enumerate(("ab", "c")):
            blocks = np.repeat(np.arange(3), shuffling.rows_sent(part, [0, 2, 3], np.ones(3, int), seed))
            order += zip(np.random.default_rng([seed, part]).permutation(blocks).tolist(), rows)
        found["".join(row for _, row in sorted(order))] += 1
    assert set(found) == {"".join(p) for p in permutations("abc")} and all(abs(n - 2_000) < 250 for n in found.values())


def test_shards_are_exact_and_slots_gapless(spark):
    rows = [(None if i % 7 == 0 else i % 50, None if i % 5 == 0 else "x" * (i % 90), "mine", i) for i in range(1_003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, id int").repartition(6)
    for per_block in (250_000, 40):
        found = shuffling.shuffled(docs, 4, seed=5, rows_per_block=per_block)
        assert found.columns == ["doc_id", "text", "id", "shard", "slot"]
        placed = found.collect()
        assert sorted(r.id for r in placed) == list(range(1_003))
        assert all((r.doc_id, r.text) == rows[r.id][:2] for r in placed)
        slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(4)}
        assert slots == {s: list(range(251 if s < 3 else 250)) for s in range(4)}
        order = [r.id for r in sorted(placed, key=lambda r: (r.shard, r.slot))]
        assert abs(np.corrcoef(order, range(1_003))[0, 1]) < 0.15
    assert shuffling.shuffled(docs.limit(0), 4).count() == 0
    few = shuffling.shuffled(docs.where(F.col("id") < 2), 4).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (1, 0)]
