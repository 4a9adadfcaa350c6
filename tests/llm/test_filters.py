import random
import re
from collections import Counter

from pyspark.sql import functions as F

from msgwindows.llm import quality, surrogates
from msgwindows.llm.queries import URL_RULES
from msgwindows.llm.surrogates import with_surrogates
from msgwindows.llm.toxicity import judged_toxicity
from msgwindows.llm.url_filter import judged_urls

WORD = r"[^\x20\x09-\x0D]+"


def statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_text_statistics_match_plain_python(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a a a a a", "x y\n x y\nx y\n\n\n", "one$ \x1c \u3000 \u00e9\U0001f600 |"]
    texts += ["".join(draw.choice("ab  \n#") for _ in range(draw.randint(0, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: tuple(r[n] for n in names) for r in quality.text_statistics(docs).collect()}
    assert found == {i: statistics(t) for i, t in enumerate(texts)}


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    usual = [(i, " ".join(word() for _ in range(draw.randint(60, 300))), "en", draw.choice(["a", "b", None])) for i in range(600)]
    odd = [(1_000 + i, " ".join(word() + "$$$" for _ in range(100)), "en", "a") for i in range(60)]
    short = [(2_000, None, None, None), (2_001, "too short", "en", "a"), (2_002, "again and again " * 40, "xx", "a")]
    rows = quality.judged(spark.createDataFrame(usual + odd + short, "doc_id long, text string, lang string, source string")).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(rows) == 663 and kept == set(range(600))
    assert {r.doc_id for r in rows if r.base_failed} == {2_000, 2_001, 2_002}


def test_surrogates_keep_kind_format_and_identity(spark):
    # all of this is made up for the test
    texts = ["Mail Bo.B12@mail8.example.com, later bo.b12@MAIL8.example.com", "call +1 (415) 555-3221, or 415-555-3221.",
             "card 4984763833005551 or 4984 7638 3300 5551", "from 42.144.35.254.", "again 42.144.35.254 and 42.144.35.253",
             "Mrs. Ann Smith met Mr Smith", None, "", "version 3.14 of 2024-01-02 at 12:30"]
    docs = spark.createDataFrame([(i % 8, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    found = [r for r in with_surrogates(docs, "key").collect()]
    new = {next(t for t in texts if t is not None and t[:5] == r.text[:5]) if r.text else r.text: r for r in found}
    mails = re.findall(r"\S+@\S+\.example\b", new[texts[0]].text)
    assert len(mails) == 2 and mails[0].lower() == mails[1].lower() and "b12" not in mails[0].lower()
    phones = re.search(r"^call \+1 \((\d{3})\) (\d{3})-(\d{4}), or (\d{3})-(\d{3})-(\d{4})\.$", new[texts[1]].text).groups()
    assert phones[:3] == phones[3:] and phones[:3] != ("415", "555", "3221")
    cards = re.fullmatch(r"card (4\d{15}) or ([\d ]{19})", new[texts[2]].text).groups()
    assert cards[0] == cards[1].replace(" ", "") != "4984763833005551"
    first = re.search(r"[\d.]+\d", new[texts[3]].text)[0]
    both = re.findall(r"[\d.]+\d", new[texts[4]].text)
    assert both[0] == first and len({*both, "42.144.35.254", "42.144.35.253"}) == 4
    names = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr (\w+)", new[texts[5]].text).groups()
    assert names[1] == names[2] != "Smith" and names[0] != "Ann"
    assert len(found) == len(texts) and new[None].n_replaced == new[""].n_replaced == 0
    assert new[texts[8]].text == texts[8]


def test_surnames_stay_together_and_never_run_out(spark, monkeypatch):
    # all of these people and numbers are made up for the test
    monkeypatch.setattr(surrogates, "_SYLLABLES", {script: "βα γα" if script == "greek" else "ba be" for script in surrogates._SYLLABLES})
    first = ["A" + "".join("abcdefghij"[int(d)] for d in str(i)) for i in range(60)]
    texts = [f"Mr {name} Smith" for name in first] + ["Ms Smith and Mr Jones", "Mr Παππας", "at 1700000000000 and 1234567890123456, order 2024010112345678"]
    texts += [f"Mr Smi{name.lower()}" for name in first[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r for r in with_surrogates(docs, "key").collect()}
    smith, = {new[i].text.split()[2] for i in range(60)}
    assert len({new[i].text.split()[1] for i in range(60)}) == 60
    assert new[60].text.split()[1] == smith != "Smith" and new[60].n_replaced == 2
    assert re.fullmatch(r"Mr [Α-Ω][α-ω]+", new[61].text) and new[61].text != texts[61]
    assert new[62].text == texts[62] and new[62].n_replaced == 0
    assert len({new[i].text for i in range(63, 83)} | {f"Mr {smith}"}) == 21
    assert with_surrogates(docs.limit(0), "key").count() == 0


def test_longest_rule_decides_urls(spark):
    urls = {"https://a.example.org/es/4": "block", "http://example.org/en/17?x=/": "block", "x://EXAMPLE.org/en/2": "allow", "http://b.com/fr/": "allow",
            "http://b.com/de/#a": "block", "http://notexample.org/es/": "allow"}
    others = [None, "", "no scheme/es/", "http://example.org", "http://b.net/de/1", "http://example.orgs/es/"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate([*urls, *others])], "page_id long, url string, verdict int")
    rows = {r.page_id: r for r in judged_urls(pages, URL_RULES, trees=2).collect()}
    assert [rows[i].verdict for i in range(len(urls))] == list(urls.values())
    assert all(rows[i].rule is None and rows[i].verdict in ("allow", "block") for i in range(len(urls), len(rows))) and len(rows) == 12
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("example.org", "/en/17", "example.org/en/1")
    assert (rows[6].host, rows[6].path) == ("", "") and rows[9].path == ""
    assert judged_urls(pages.limit(0), URL_RULES).count() == 0


def test_trees_judge_held_out_urls(spark):
    pages = spark.range(600).select(F.col("id").alias("page_id"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("http://a.com/fr/"), "id"))
                                    .otherwise(F.concat(F.lit("http://b-b-b.com/de/1/2/3/4/5?q=1&r="), "id")).alias("url"))
    unseen = pages.select((F.col("page_id") + 1_000).alias("page_id"), F.replace("url", F.lit(".com/"), F.lit(".net/")).alias("url"))
    rows = judged_urls(pages.union(unseen), URL_RULES, trees=3).where("rule IS NULL").collect()
    right = sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows)
    assert len(rows) == 600 and right > 0.95 * 600


def test_toxicity_on_held_out_documents(spark):
    draw = random.Random(6)  # the insults are made up for the test
    text = lambda toxic: " ".join([draw.choice(["tree", "house", "river", "stone", "cloud"]) + draw.choice("abc") for _ in range(30)]
                                  + (["grumph" + draw.choice("xyz")] * 2 if toxic else []))
    rows = [(i, text(i % 4 == 0), "kept") for i in range(800)] + [(900, None, ""), (901, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 8 == 0)) for i in range(0, 400)], "doc_id long, rude int, toxic int")
    found = {r.doc_id: r for r in judged_toxicity(docs, labels, ["toxic", "rude"], reject="rude").collect()}
    assert len(found) == 802 and found[900].kept and found[901].kept
    assert sum(found[i].kept == (i % 4 != 0) for i in range(400, 800)) > 390
    nothing = judged_toxicity(docs, labels.limit(0), ["toxic", "rude"], reject="rude")
    assert nothing.where("kept").count() == 802


def test_secrets_in_capitals_are_replaced(spark):
    secret = "9233A8EC" * 4  # made up for the test
    docs = spark.createDataFrame([(1, f'TOKEN = "{secret}"'), (2, secret.lower())], "doc_id long, text string")
    found = {r.doc_id: r.text for r in with_surrogates(docs, "key").collect()}
    new = re.fullmatch(r'TOKEN = "([0-9A-F]{32})"', found[1])[1]
    assert new != secret and new.lower() == found[2]


def test_outliers_of_rare_languages_are_rejected(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    usual = [(i, " ".join(word() for _ in range(100)), f"l{i % 10}", "a") for i in range(400)]
    odd = [(1_000 + i, " ".join(word() + "$$$" for _ in range(100)), f"l{i}", "a") for i in range(5)]
    rows = quality.judged(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(400))
