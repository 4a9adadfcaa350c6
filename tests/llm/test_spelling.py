import random
import re
from collections import Counter

from msgwindows.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def forms(texts, least_letters, times):
    """The same result by comparing all pairs of words."""
    runs = re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= 2}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (n, len(around[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def test_forms_match_all_pairs(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("aaabbcÉéß÷") for _ in range(draw.randint(3, 8))) for _ in range(60)]
    texts = [None, "", " \n", "x" * 3_000, "x" * 3_000 + " " + "x" * 2_999, "x" * 2_999]
    for word in words:
        for times in (1, 4, 40):  # ever more frequent variants, so that forms have forms
            at = draw.randrange(len(word))
            variant = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("abz") + word[at:], word[:at] + "b" + word[at + 1:]])
            texts.append((variant + draw.choice(" .,3")) * times * draw.randint(1, 3))
    docs = spark.createDataFrame([(i, t, "mine", i) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(3)
    for least, times, size in ((3, 3, 1 << 24), (4, 2, 1_200)):  # the second splits the filters into several rounds
        found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_forms(docs, least, times=times, filter_bytes=size).collect()}
        assert found == forms(texts, least, times)
        assert any(r[4] not in (w, r[2]) for w, r in found.items())
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_filters_are_cut_to_the_bound():
    plan = spelling.filter_plan({3: 10, 7: 4_000, 8: 100}, 300)
    assert all(start + size <= 300 for filters in plan for some in filters.values() for _, _, start, size in some)
    assert sorted(part for filters in plan for part, parts, _, _ in filters.get(7, []) if parts == 4) == [0, 1, 2, 3]
