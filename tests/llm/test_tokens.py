import base64
import os
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from msgwindows.llm import byte_bpe
from msgwindows.llm.packing import packed_windows
from msgwindows.llm.shared import share_file
from msgwindows.llm.token_rollup import TokenRollup, token_changes

# made up for the test: spaces of all kinds, contractions, separators, long runs, text that looks like a special token
ODD = [None, "", " ", "  a", "a  b   c \n\n d\t\te\x1cf \x1d g\u3000h\x85i  ", "don't we'll 'S 12ab3 \u00e9 e\u0301 \U0001f642",
       "x" * 3000 + " " * 50 + "\u00e9" * 77, "a\n b\n\nc \n", "<|endoftext|>", "\u0391\u03a3 \u0130 \u03a3a", "same text", "same text"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").limit(60).collect()
    return ODD + [r.text for r in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


def word_ids(folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_byte_bpe_matches_the_library_and_decodes(spark, docs, texts, folder):
    import tiktoken

    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    shared = share_file(spark, path)
    found = docs.select("doc_id", byte_bpe.encoded(F.col("text"), shared).alias("ids"))
    for row in found.select("*", byte_bpe.decoded(F.col("ids"), shared).alias("bytes")).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), shared).alias("both")).collect()
    assert all(r.both.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.both.bytes) == (texts[r.doc_id] or "").encode() for r in both)


def test_packed_pieces_hold_every_token_once(docs, texts, folder):
    rows = packed_windows(docs, f"{folder}/word_bpe_49k.json").collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for doc_id, ids in enumerate(word_ids(folder, texts)):
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in own) == b"".join(i.to_bytes(4, "little") for i in [*ids, 1])
        assert all(r.doc_tokens == len(ids) + 1 and r.length == len(r.ids) // 4 for r in own)
    short = 0
    for own in windows.values():
        place = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        short += place != own[0].window
        assert place <= own[0].window <= 2048
    assert short <= 3  # one for each task


def test_packing_an_empty_table(spark, folder):
    assert packed_windows(spark.createDataFrame([], "doc_id long, text string"), f"{folder}/word_bpe_49k.json").count() == 0


def test_rollup_adds_signed_changes_once(spark, scratch, folder):
    path = f"{folder}/word_bpe_49k.json"
    texts = ["one two", "three", None, "one two three four"]
    sizes = [len(ids) for ids in word_ids(folder, texts)]
    rollup = TokenRollup(spark, scratch)
    schema = "text string, source string, lang string, sign int"
    first = spark.createDataFrame([(texts[0], "a", "en", 1), (texts[1], "a", "en", 1), (texts[2], None, "en", 1)], schema)
    revised = spark.createDataFrame([(texts[0], "a", "en", -1), (texts[3], "a", "en", 1), (None, None, "en", -1)], schema)
    assert rollup.totals().count() == 0
    assert rollup.commit("monday", token_changes(first, path, "v1"))
    assert not rollup.commit("monday", token_changes(first, path, "v1"))
    before = {tuple(r) for r in rollup.totals().collect()}
    assert before == {("a", "en", "v1", 2, sizes[0] + sizes[1]), (None, "en", "v1", 1, 0)}
    assert rollup.commit("tuesday", token_changes(revised, path, "v1"))
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 2, sizes[1] + sizes[3])]
    with pytest.raises(ValueError):
        rollup.commit("../monday", token_changes(first, path, "v1"))


def test_crc_of_ids_is_that_of_their_bytes(docs, folder):
    row = packed_windows(docs, f"{folder}/word_bpe_49k.json").select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids)) and Counter([len(row.ids) % 4]) == {0: 1}


def test_long_runs_of_letters_match_the_library(folder):
    import random

    import pyarrow as pa
    import tiktoken

    from msgwindows.llm.word_bpe import WordBpe

    with open(f"{folder}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        raw = file.read()
    library = tiktoken.Encoding("test", pat_str=r"\S+|\s+", mergeable_ranks={t: r for r, t in byte_bpe.tokens_by_rank(raw).items()}, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(1_001, 3_000))) for letters in ("ab", "aaab", "the", "etaoinshrdlu", "éàüß") * 8]
    texts += [("abcab" * 900)[:n] for n in (1_000, 1_001, 4_000)]
    ids, ends = byte_bpe.ByteBpe(raw).encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in library.encode_ordinary(t)]
    with open(f"{folder}/word_bpe_49k.json", "rb") as file:
        ids, ends = WordBpe(file.read()).encode(pa.array(texts))
    assert ids.tolist() == [i for some in word_ids(folder, texts) for i in some]
