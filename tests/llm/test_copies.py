import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from msgwindows.llm import passages
from msgwindows.llm.near_vectors import near_vectors
from msgwindows.llm.shared import connected_components
from msgwindows.llm.simhash import near_copies


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    expected = {k: v for k, v in smallest_reachable({x for pair in links for x in pair}, links).items() if k != v}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(3)
    base = [" ".join(draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(400)) for _ in range(4)]
    texts = [None, "", " \n", "One", "one", "one two", *base]
    for text in base:  # copies with one or two changed words, some of them repeated
        for _ in range(25):
            words = text.split()
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(400)] = "changed"
            texts.append(" ".join(words))
    prints = [fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    for crowded in (20_000, 3):  # the second splits shards again
        found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_copies(docs, crowded=crowded).collect()}
        assert found == {i: (prints[i], expected[i]) for i in range(len(texts))}
    assert near_copies(docs.limit(0)).count() == 0


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 32))
    vectors = [(c + draw.normal(size=32) * 0.12).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    values = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = values @ values.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n_links int")
    expected = smallest_reachable(range(len(vectors)), zip(*np.nonzero(linked)))
    for block in (1_024, 5):  # the second compares buckets block by block
        found = {r.vec_id: r for r in near_vectors(rows, block=block).collect()}
        assert [found[i].n_links for i in range(len(vectors))] == linked.sum(axis=1).tolist()
        assert all(found[i].component_id == expected[i] and found[i].kept == (expected[i] == i) for i in expected)
        assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(vectors) + len(odd)))
    assert near_vectors(rows.limit(0)).count() == 0


def test_compact_windows_are_all_wide_stretches_with_one_minimum():
    values = np.random.default_rng(2).integers(1 << 40, 1 << 62, 300, np.uint64)
    values[50:60] = values[50]  # ties go to the first
    ranks = (values >> np.uint64(28)).tolist()
    expected = set()
    for at in range(300):
        left, right = at, at
        while left and ranks[left - 1] > ranks[at]:
            left -= 1
        while right < 299 and ranks[right + 1] >= ranks[at]:
            right += 1
        if right - left + 1 >= 20:
            expected.add((left, at, right))
    assert set(passages.compact_windows(values, 20)) == expected
    assert passages.compact_windows(values[:19], 20) == []


def test_repeated_passages_are_found_and_cut(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    some = lambda n: [word() for _ in range(n)]
    shared, near = some(60), some(100)
    changed = [*near[:50], "changed", *near[51:]]
    texts = [some(80) + shared + some(30), some(10) + shared + some(90), shared, some(200), near + some(40), some(30) + changed,
             some(70) + shared[:40]]
    texts = [" ".join(t) for t in texts] + [None, "", "short"]
    texts.append(texts[3])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, first_id string")
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.start_word, r.n_words, r.first_id) for r in found} == {(1, 10, 60, 0), (2, 0, 60, 0), (5, 30, 100, 4), (10, 0, 200, 3)}
    left = {r.doc_id: r for r in passages.without_passages(docs, spark.createDataFrame(found)).collect()}
    assert set(left) == set(range(len(texts))) - {2, 10}
    assert left[1].text.split() == texts[1].split()[:10] + texts[1].split()[70:]
    assert all(left[i].text == texts[i] and left[i].first_id == "x" for i in (0, 3, 4, 6, 7, 8, 9))
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_similar_parts_of_edited_stretches_are_found():
    draw = np.random.default_rng(4)
    some = lambda n: draw.integers(1, 1 << 62, n, np.uint64)
    # hashes of a passage with one changed word, beside text in which every sixth to tenth shingle is left
    passage, edited = some(110), some(120)
    other = np.concatenate([some(40), passage, edited, some(40)])
    changed = passage.copy()
    changed[40:45] = some(5)
    changed[80:85] = some(5)
    rewritten = np.where(np.arange(120) % 8 == 7, edited, some(120))
    one = np.concatenate([some(30), changed, rewritten, some(30)])
    (start, end), = passages.shared_stretches(one, other, 46, 0.8)
    assert start == 30 and 139 <= end < 175


def test_unchanged_runs_in_repetitive_texts_are_found():
    draw = np.random.default_rng(9)
    few = draw.integers(1, 1 << 62, 60, np.uint64)
    run = few[draw.integers(0, 60, 100)]
    one = np.concatenate([few[draw.integers(0, 60, 300)], run, few[draw.integers(0, 60, 300)]])
    other = np.concatenate([few[:5], run, draw.integers(1, 1 << 62, 900, np.uint64), few])
    assert any(a <= 300 and b >= 399 for a, b in passages.shared_stretches(one, other, 46, 0.8))


def test_passages_are_found_behind_earlier_holders_of_their_shingles(spark):
    draw = random.Random(12)
    some = lambda n: ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n)]
    passage = some(120)
    parts = [some(60) + passage[at:at + 30] + some(60) for at in range(0, 120, 15) for _ in range(3)]  # too short to be passages
    texts = [*parts, some(40) + passage + some(40), some(70) + passage + some(10)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.start_word, r.n_words, r.first_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(25, 70, 120, 24)}


def test_vectors_of_other_lengths_do_not_hide_links(spark):
    vectors = [[1.0, 2.0, 3.0, 4.0], [1.0, 2.0], [1.0, 2.0, 3.0, 4.1], [1.0, 2.1], [1.0, 0.0, 0.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(rows, width=1e9).collect()}  # one bucket for all
    assert found == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 4)}


def test_a_phrase_of_many_texts_brings_none_together(spark):
    draw = random.Random(15)
    some = lambda n: ["".join(draw.choice("abcdefghij") for _ in range(7)) for _ in range(n)]
    phrase, passage = some(30), some(70)
    texts = [some(60) + phrase + some(60) for _ in range(300)] + [some(20) + phrase + passage, passage[:30] + ["changed"] + passage[31:] + some(40) + phrase]
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(texts)), (None, " ".join(texts[0]))], "doc_id long, text string")
    sizes = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts[:300])], "doc_id long, text string")
    assert passages._windows(sizes, 4, 46, 0.8, 45_000).count() == 0
    found = passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.first_id, r.start_word, r.n_words) for r in found] == [(301, 300, 0, 70)]


def test_places_travel_in_little_space():
    places = np.cumsum(np.random.default_rng(5).integers(0, 50, 100_000))
    content = passages.packed(places)
    assert np.array_equal(passages.unpacked(content), places)
    assert len(pa.compress(content, codec="lz4", asbytes=True)) < 1.1 * len(places)
    assert len(passages.unpacked(passages.packed(places[:0]))) == 0


def test_each_row_with_a_copied_text_is_one_passage(spark):
    text, other = (" ".join(f"{start}{i}" for i in range(60)) for start in "ab")
    docs = spark.createDataFrame([(1, text), (2, text), (2, text), (2, other)], "doc_id long, text string")
    assert [tuple(r) for r in passages.repeated_passages(docs).collect()] == [(2, 0, 60, 1)] * 2
