import random

import numpy as np

from msgwindows.llm import turn_trie


def trie(conversations):
    """The same nodes by taking every prefix of every conversation; turns are (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    result = {}
    for path, convs in sorted(members.items(), key=lambda m: -len(m[0])):
        children = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        below = [result[min(members[p]), len(p)] for p in children]
        words = len(path[-1][1].split()) if path else 0
        ends = sorted(c for c in convs if len(conversations[c]) == len(path))
        result[min(convs), len(path)] = (min(members[path[:-1]]) if path else None, len(convs), len(children), sum(b[3] for b in below) or 1,
                                         sum(b[4] for b in below) + (len(convs) - 1) * words, min(ends, default=None), len(ends))
    return result


def random_conversations(draw, n, texts, longest):
    return {i: [(draw.choice(["user", "assistant"]), draw.choice(texts)) for _ in range(draw.randint(0, longest))] for i in range(n)}


def test_nodes_match_all_prefixes(spark):
    draw = random.Random(2)
    conversations = random_conversations(draw, 150, ["", "one", "two words", "a b c"], 5)
    long = [("user", f"turn {i}") for i in range(90)]
    conversations |= {200: long, 201: long[:70] + [("user", "other")], 202: long[:64], 203: long, 150: []}
    rows = [(c, t, role or None, text or None, "mine") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, None) for c in conversations] + [(None, 1, "user", "of no conversation", "")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(5)
    expected = trie(conversations)
    sequences = turn_trie.turn_sequences(turns)
    for size in (500_000, 60):  # the second cuts the trie into many ranges
        found = turn_trie.turn_trie(sequences, size).collect()
        assert len(found) == len(expected)
        assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.first_end, r.n_ends) for r in found} == expected
    ends = {r.conv_id: r.first_end for r in turn_trie.conversation_ends(sequences).collect()}
    assert ends == {c: min(d for d in conversations if conversations[d] == conversations[c]) for c in conversations}
    assert turn_trie.turn_trie(turn_trie.turn_sequences(turns.limit(0))).count() == 0


def test_narrow_matrices_give_the_same_order():
    draw = np.random.default_rng(7)
    some = sorted({tuple(draw.integers(1, 3, draw.integers(0, 12)).tolist()) for _ in range(300)}, key=lambda s: hash(s))
    sizes = np.array([len(s) for s in some])
    codes = np.array([c for s in some for c in s], np.int32)
    for width in (1, 5, 32):
        order = turn_trie.in_order(codes, np.cumsum(sizes) - sizes, sizes, width)
        assert [some[i] for i in order] == sorted(some)
