"""Passages that documents share: compact windows of token min-hashes find them, shingles verify them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored

SHINGLE = 5
_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_hashes(texts) -> tuple:
    """Hashes of all five-word shingles in an Arrow array of strings, one after another, and each text's end.

    Words are runs without ASCII white space, with A-Z in lower case.
    """
    import numpy as np
    import pyarrow.compute as pc
    import xxhash

    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # the split leaves empty strings at a text's ends
    text = np.repeat(np.arange(len(sizes)), sizes)[filled]
    sizes = np.bincount(text, minlength=len(sizes))
    coded = words.filter(filled).dictionary_encode() if len(words) else words.dictionary_encode()
    codes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.uint64)
    each = codes[coded.indices.to_numpy(zero_copy_only=False)]
    if len(each) < SHINGLE:
        return np.empty(0, np.uint64), np.zeros(len(sizes), np.int64)
    hashes = np.zeros(len(each) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashes = hashes * np.uint64(_MULTIPLIER) + each[i:len(hashes) + i]
    return hashes[text[:len(hashes)] == text[SHINGLE - 1:]], np.cumsum(np.maximum(sizes - SHINGLE + 1, 0))


def mixed(hashes, function: int):
    """The ``function``-th min-hash order: another even shuffling of all hashes."""
    import numpy as np

    x = hashes ^ np.uint64((function + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
    for shift in (32, 29):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def compact_windows(values, width: int) -> list[tuple[int, int, int]]:
    """(left, lowest, right) of all compact windows of at least ``width`` values.

    Every stretch from left..lowest to lowest..right has its smallest value at ``lowest``; these
    are the wide nodes of the values' Cartesian tree. Only smallest values of some stretch of
    ``width`` can be such nodes, and a node's neighbours in the tree are wide if it is, so the tree
    is built from these few alone.
    """
    import numpy as np

    if len(values) < width:
        return []
    place = np.uint64((1 << 28) - 1)  # the low bits hold the position, so the first of equal values is lowest
    order = values & ~place | np.arange(len(values), dtype=np.uint64)
    lows, span = order, 1
    while span < width:  # smallest of each stretch, by doubling its length
        step = min(span, width - span)
        lows, span = np.minimum(lows[:-step], lows[step:]), span + step
    at = np.unique(lows[np.append(True, lows[1:] != lows[:-1])] & place).astype(np.int64)
    result, stack = [], []
    for place, value in zip(at.tolist(), order[at].tolist()):
        left = 0
        while stack and stack[-1][1] > value:
            start, _, low = stack.pop()
            result.append((start, low, place - 1))
        if stack:
            left = stack[-1][2] + 1
        stack.append((left, value, place))
    result += [(start, low, len(values) - 1) for start, _, low in stack]
    return [w for w in result if w[2] - w[0] + 1 >= width]


def packed(rising) -> bytes:
    """Rising numbers as their steps, all lowest bytes first, so that the many zero bytes compress away."""
    import numpy as np

    return np.diff(rising, prepend=0).astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def unpacked(content: bytes):
    """The numbers that :func:`packed` was given."""
    import numpy as np

    return np.cumsum(np.ascontiguousarray(np.frombuffer(content, "u1").reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


def _slices(parts: int, rows: int = 1_000):
    """A function over batches of documents that deals their shingle hashes out to ``parts`` parts.

    One row for each part and slice of ``rows`` documents: the hashes, their places and texts in the slice, and (in one
    row of each slice) the documents' ids and ends. Blocks of numbers travel much cheaper than a row for each shingle.
    """

    def dealt(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                hashes, ends = shingle_hashes(some.column("text"))
                ids = some.column("doc_id").to_numpy()
                part = (hashes >> np.uint64(16)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(1, parts))
                places = np.split(order, cuts)
                text = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
                columns = [[int(ids[0])] * parts, range(parts), [hashes[p].tobytes() for p in places], [packed(p) for p in places], [packed(text[p]) for p in places],
                           [np.concatenate([ids, ends]).tobytes(), *[None] * (parts - 1)]]
                types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["slice", "part", "hashes", "places", "texts", "docs"])

    return dealt


def _only_repeated(rows):
    """The blocks of one part without the hashes that occur in no other text."""
    import numpy as np

    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
    sizes = np.array([len(h) // 8 for h in rows["hashes"]])
    text = np.repeat(np.arange(len(sizes)) << 16, sizes) | np.concatenate([unpacked(t) for t in rows["texts"]])  # rises from row to row
    order, cuts = np.argsort(hashes, kind="stable"), np.cumsum(sizes)[:-1]
    first = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] ^ np.uint64(1)))  # of each run of equal hashes
    last = np.append(first[1:], len(order)) - 1
    again = np.zeros(len(hashes), bool)
    again[order] = np.repeat(text[order[first]] != text[order[last]], last - first + 1)
    rows["places"] = [packed(unpacked(p)[keep]) for p, keep in zip(rows["places"], np.split(again, cuts))]
    rows["texts"] = None
    rows["hashes"] = [h[keep].tobytes() for h, keep in zip(np.split(hashes, cuts), np.split(again, cuts))]
    return rows


def repeated_regions(again, ends, width: int, least: float) -> Iterator[tuple[int, int, int]]:
    """(text, first, end) of the regions in which stretches of ``width`` shingles can have their like in another text.

    ``again`` tells which shingles of the texts, one after another, occur elsewhere; a stretch needs a share of ``least``.
    """
    import numpy as np

    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    if len(text) < width:
        return
    known = np.append(0, np.cumsum(again))
    starts = np.flatnonzero((known[width:] - known[:-width] >= least * width) & (text[width - 1:] == text[:len(text) - width + 1]))
    open_ends = np.zeros(len(text) + 1, np.int64)
    np.add.at(open_ends, starts, 1)
    np.add.at(open_ends, starts + width, -1)
    inside = np.where(np.cumsum(open_ends[:-1]) > 0, text, -1)
    edges = np.append(np.append(0, np.flatnonzero(np.diff(inside)) + 1), len(text))
    for first, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if inside[first] >= 0:
            yield int(inside[first]), first, end


def _windows(docs: DataFrame, functions: int, width: int, least: float, words: int) -> DataFrame:
    """Every document's compact windows under each min-hash function; ``key`` is the function and the lowest shingle.

    Only regions made of shingles that occur more than once are looked at. A text that shares no more than
    a phrase with others has none, so a phrase that very many texts share brings none of them together.
    """

    def windows(rows):
        import numpy as np
        import pandas as pd

        ids, ends = np.frombuffer(rows["docs"].dropna().iloc[0], np.int64).reshape(2, -1)
        places, found = np.concatenate([unpacked(p) for p in rows["places"]]), [np.empty((6, 0), np.int64)]
        hashes, again = np.zeros(ends[-1], np.uint64), np.zeros(ends[-1], bool)
        hashes[places], again[places] = np.frombuffer(b"".join(rows["hashes"]), np.uint64), True
        orders = [np.where(again, mixed(hashes, f), ~np.uint64(0)) for f in range(functions)]
        begins = np.append(0, ends)
        for text, first, end in repeated_regions(again, ends, width, least):
            for function, order in enumerate(orders):
                if some := compact_windows(order[first:end], width):
                    left, low, right = np.array(some).T + first
                    one = np.array([order[low].view(np.int64), np.full(len(low), ids[text]), np.full(len(low), function), *(np.array([left, low, right]) - begins[text])])
                    found.append(one[:, again[low]])
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["key", "doc_id", "function", "left", "low", "right"])

    parts = max(1, -(-words // 4_000_000))
    dealt = docs.select("doc_id", "text").mapInArrow(_slices(parts), "slice long, part int, hashes binary, places binary, texts binary, docs binary")
    repeated = dealt.groupBy("part").applyInPandas(_only_repeated, dealt.schema)
    return repeated.groupBy("slice").applyInPandas(windows, "key long, doc_id long, function byte, left int, low int, right int")


def shared_stretches(one, other, width: int, least: float) -> list[tuple[int, int]]:
    """First and last index of each stretch of at least ``width`` hashes in ``one`` whose like is in ``other``.

    A stretch counts if its set of hashes and that of some stretch of ``other`` have a Jaccard
    similarity of ``least``. It may hold gaps of up to two changed words; where it is too
    different as a whole, its longest parts that are similar enough count. So does everything
    that ``other`` holds unchanged, also where repetition hides it from a comparison of sets.
    """
    import numpy as np

    def likeness(start: int, end: int) -> tuple[bool, int]:
        """Whether the stretch is similar enough, and how many hashes it shares with its like."""
        part, like = np.zeros((2, size), bool)
        part[mine[start:end + 1]] = True
        there = part[theirs].nonzero()[0]
        reach = there.searchsorted(there + int((end - start + 1) * 1.1) + 1)
        best = (reach - counting[:len(there)]).argmax()
        like[theirs[there[best]:there[reach[best] - 1] + 1]] = True
        both = int(np.count_nonzero(part & like))
        return both >= least * np.count_nonzero(part | like), both

    def parts(starts, ends) -> Iterator[tuple[int, int]]:
        """Parts from the start of one run to the end of another, none within the one before."""
        first, last, reached = starts[0], ends[-1], -1
        span = one[first:last + 1]
        order = np.argsort(span, kind="stable")
        before = np.full(len(span), -1)  # where the same hash was last
        same = span[order[1:]] == span[order[:-1]]
        before[order[1:][same]] = order[:-1][same]
        most = np.full(len(ends), np.inf)  # no part shares more than a longer one, which bounds its size
        for start in starts[starts + width - 1 <= last]:
            new = before[start - first:] < start - first
            hashes, known = np.cumsum(new), np.cumsum(new & is_shared[start:last + 1])
            long = ends >= max(start + width - 1, reached + 1)
            sizes = hashes[ends[long] - start]
            left = np.flatnonzero(long)[known[ends[long] - start] >= least * sizes]
            while len(left := left[hashes[ends[left] - start] <= most[left]]):
                end = int(ends[left[-1]])
                enough, both = likeness(int(start), end)
                if enough:
                    yield int(start), end
                    reached = end
                    break
                most[:left[-1] + 1] = np.minimum(most[:left[-1] + 1], both / least)
                left = left[:-1]

    codes = np.unique(np.concatenate([one, other]), return_inverse=True)[1]  # small numbers make sets into masks
    mine, theirs, size, counting = codes[:len(one)], codes[len(one):], len(codes), np.arange(len(other))
    held = np.zeros(size, bool)
    held[theirs] = True
    is_shared = held[mine]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_shared, [False]])))
    starts, ends = edges[::2], edges[1::2] - 1
    result: list[tuple[int, int]] = []
    for runs in np.split(np.arange(len(starts)), np.flatnonzero(starts[1:] - ends[:-1] > 2 * SHINGLE + 1) + 1):
        if len(runs) and ends[runs[-1]] - starts[runs[0]] + 1 >= width:
            whole = int(starts[runs[0]]), int(ends[runs[-1]])
            result += [whole] if likeness(*whole)[0] else parts(starts[runs], ends[runs])
    long = ends - starts + 1 >= width  # only such runs can hold an unchanged stretch
    if all(any(a <= start and end <= b for a, b in result) for start, end in zip(starts[long].tolist(), ends[long].tolist())):
        return sorted(result)
    return sorted(result + [s for s in _unchanged(one, other, width, result) if not any(a <= s[0] and s[1] <= b for a, b in result)])


def _unchanged(one, other, width: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """First and last index of the stretches of at least ``width`` hashes that ``other`` holds in the same order.

    Stretches inside a ``known`` one are left out.
    """
    import numpy as np

    def joined(hashes):
        span = 1
        while span < width and len(hashes):  # one hash for each stretch, by doubling its length
            step = min(span, width - span)
            hashes, span = mixed(hashes[:-step], 0) + hashes[step:], span + step
        return hashes

    here, there = joined(one), joined(other)
    held = np.flatnonzero(np.diff(np.concatenate([[False], np.isin(here, there), [False]])))
    for start, stop in zip(held[::2].tolist(), held[1::2].tolist()):
        while start < stop and not any(a <= start and stop + width - 2 <= b for a, b in known):
            places, end = np.flatnonzero(there == here[start]), start + 1
            while end < stop:
                following = places[places + 1 < len(there)] + 1
                following = following[there[following] == here[end]]
                if not len(following):
                    break
                places, end = following, end + 1
            yield start, end + width - 2
            start = end


def _verified(hits: DataFrame, width: int, enough: int, least: float) -> DataFrame:
    """The passages of each pair of documents whose windows of enough functions overlap, found by comparing the texts.

    Pairs come sorted by document. Windows whose lowest shingle lies in a passage that an earlier pair has shown need no further pair.
    """

    def verify(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        at, spans = None, []
        for batch in (whole.slice(first, 200) for whole in batches for first in range(0, whole.num_rows, 200)):
            rows = []
            hashes, ends = shingle_hashes(pa.concat_arrays([batch.column("text"), batch.column("first_text")]))
            texts = np.split(hashes, ends[:-1])
            all_windows = batch.column("windows")
            windows = np.array([all_windows.values.field(c).to_numpy() for c in ("function", "left", "low", "right")])
            windows = np.split(windows, all_windows.offsets.to_numpy(), axis=1)[1:-1]
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                if doc_id != at:
                    at, spans = doc_id, []
                function, left, low, right = windows[row]
                waits = np.ones(len(low), bool)
                for start, end in spans:
                    waits &= (low < start) | (low > end)
                if len(set(function[waits].tolist())) < enough:
                    continue
                one, other = texts[row], texts[batch.num_rows + row]
                covered = np.zeros((function.max() + 1, len(one)), bool)
                for f, start, end in zip(function[waits].tolist(), left[waits].tolist(), right[waits].tolist()):
                    covered[f, start:end + 1] = True
                if covered.sum(axis=0).max() >= enough:
                    found = shared_stretches(one, other, width, least)
                    spans += [span for span in found if span not in spans]
                    rows += [(doc_id, start, end - start + SHINGLE, batch.column("first_id")[row].as_py()) for start, end in found]
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start_word", "n_words", "first_id"])

    return hits.mapInArrow(verify, "doc_id long, start_word long, n_words long, first_id long")


def repeated_passages(docs: DataFrame, least_words: int = 50, least: float = 0.8, functions: int = 4, enough: int = 2) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier document holds as well.

    One row per passage: ``doc_id``, ``start_word`` (from 0), ``n_words`` and ``first_id``, a
    document with a smaller id that has it. Passages have at least ``least_words`` words and a
    Jaccard similarity of ``least`` over five-word shingles; passages of one document may overlap.
    ``doc_id`` must be unique; rows without one and null, empty and short texts give no rows, and repetition within a
    document does not count.

    Documents with equal texts collapse to their smallest id, and each copy is one passage. In
    the others, only regions of shingles that occur elsewhere can hold passages; a phrase that
    very many documents share makes no such region. Each min-hash function turns a region into a few compact windows. A window first
    meets the first document with the same lowest shingle, so a passage in very many documents
    gives one row for each, never all pairs. Windows whose lowest shingle lies in no passage yet
    then meet a sample of its other holders, sixteen times as many in each round, until none is
    left to try. Where the windows of ``enough`` functions overlap, the texts are compared.
    """
    width = least_words - SHINGLE + 1
    same = ["hash", "check", "size"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.crc32(F.col("text").cast("binary")).alias("check"), F.octet_length("text").alias("size"))
    sizes = stored(texts.where((F.col("size") >= 2 * least_words - 1) & F.col("doc_id").isNotNull()).drop("text"), "passages")
    firsts = sizes.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = stored(sizes.join(firsts.where("copies > 1").drop("copies"), same).where("doc_id <> first_id").distinct(), "passages")
    n_words = F.size(F.split(F.btrim("text", F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")).cast("long")  # takes long, so only for copies
    copies = texts.join(copies, ["doc_id", *same]).select("doc_id", F.lit(0).cast("long").alias("start_word"), n_words.alias("n_words"), "first_id")
    copies = stored(copies, "passages").where(F.col("n_words") >= least_words)
    own = docs.where("doc_id IS NOT NULL").join(copies.select("doc_id"), "doc_id", "left_anti").select("doc_id", "text")
    words = (sizes.agg(F.sum("size")).first()[0] or 0) // 6  # about
    windows = stored(_windows(own, functions, width, least, words), "passages")
    holders = windows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("holders"))
    shared = stored(windows.join(holders.where("last_id > first_id").drop("last_id"), "key"), "passages")
    text = docs.select("doc_id", "text")

    def compared(pairs: DataFrame) -> DataFrame:
        ids = [stored(pairs.select(F.col(c).alias("doc_id")).distinct(), "passages") for c in ("doc_id", "first_id")]
        own, first = (text.join(some, "doc_id", "left_semi") for some in ids)  # so that only texts to be compared are shuffled
        both = pairs.join(first.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")), "first_id")
        spread = both.repartition(pairs.count() // 100 + 1, "doc_id").join(own, "doc_id")  # few rows, but each takes long
        return stored(_verified(spread.sortWithinPartitions("doc_id", "first_id"), width, enough, least), "passages")

    waiting = shared.where("doc_id > first_id")
    pairs = stored(_pairs(waiting, enough), "passages")
    found, tried, tries = compared(pairs), pairs.select("doc_id", "first_id", "n_windows"), 1
    while True:
        waiting = stored(_outside(waiting, found), "passages")
        most = waiting.agg(F.max("holders")).first()[0] or 0
        if most <= max(2, tries):  # of two holders, one is the window's own document
            return found.unionByName(copies)
        tries *= 16
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)  # the same documents come first for every shingle
        others = shared.where(place * F.col("holders") < tries).select("key", F.col("doc_id").alias("first_id")).distinct()
        met = waiting.drop("first_id").join(others, "key").where("doc_id > first_id")
        pairs = _pairs(met, enough).join(found.select("doc_id", "first_id"), ["doc_id", "first_id"], "left_anti")
        pairs = stored(pairs.join(tried, ["doc_id", "first_id", "n_windows"], "left_anti"), "passages")
        tried = tried.union(pairs.select(*tried.columns))
        found = found.union(compared(pairs))


def _pairs(met: DataFrame, enough: int) -> DataFrame:
    """The pairs of documents in ``met`` that windows of ``enough`` functions name, with these windows."""
    pairs = met.groupBy("doc_id", "first_id").agg(F.collect_list(F.struct("function", "left", "low", "right")).alias("windows"),
                                                  F.count("*").alias("n_windows"), F.count_distinct("function").alias("functions"))
    return pairs.where(F.col("functions") >= enough).drop("functions")


def _outside(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """The ``windows`` whose lowest shingle lies in none of ``passages``."""
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("spans"))
    inside = F.exists("spans", lambda s: F.col("low").between(s["start_word"], s["start_word"] + s["n_words"] - SHINGLE))
    return windows.join(spans, "doc_id", "left").where(~F.coalesce(inside, F.lit(False))).drop("spans")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the words of ``passages`` (``doc_id``, ``start_word``, ``n_words``) cut out of ``text``.

    The text around a passage stays as it is. A document of which no word is left is dropped.
    """
    def cut(text, spans):
        import re

        if text is None:
            return None
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        kept, done = [], 0
        for start, size in sorted((s["start_word"], s["n_words"]) for s in spans):
            start, end = max(start, done), start + size
            if start < end:
                kept.append(text[words[done - 1][1] if done else 0:words[start][0]])
                done = end
        rest = "".join([*kept, text[words[done - 1][1]:]])
        return rest if rest.strip(" \t\n\x0b\f\r") else None

    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "n_words")).alias("_spans"))
    found = docs.join(spans, "doc_id", "left")
    rest = F.udf(cut, "string").asNondeterministic()(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans")  # called once per row
    found = found.withColumn("_rest", rest).where("_spans IS NULL OR _rest IS NOT NULL")
    return found.select(*(F.coalesce("_rest", "text").alias(c) if c == "text" else F.col(c) for c in docs.columns))
