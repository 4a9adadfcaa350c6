"""Spelling variants: rare words that differ from a much more frequent one by a single letter."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored

#: Latin letters with and without accents, as they stand once A-Z are in lower case.
LETTERS = "a-zÀ-ÿ"
_BITS = 5  # that a word sets in its block of 64


def vocabulary(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``: the words of all whole texts (``text``) with their number of occurrences.

    Words are maximal runs of ``LETTERS`` with A-Z in lower case; a null text has none. Words with
    fewer than ``least_letters`` letters or ``least_count`` occurrences are left out. Each task counts
    its own words before anything is shuffled.
    """

    def counted(batches: Iterator) -> Iterator:
        import re
        from collections import Counter

        import pyarrow as pa
        import pyarrow.compute as pc

        run, counts = re.compile(f"[{LETTERS}]{{{least_letters},}}"), Counter()

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for texts in batches:
            for text in pc.ascii_lower(texts.column(0)):
                counts.update(found[0] for found in run.finditer(text.as_py() or ""))
                if len(counts) > 500_000:
                    yield batch()
                    counts.clear()
        yield batch()

    found = docs.select("text").mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _mixed(x):
    """An even scrambling of unsigned 64-bit integers."""
    import numpy as np

    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def _placed(place, letter):
    """The share of a letter (its code) at a place in the hash of a word, which is the sum of all shares."""
    import numpy as np

    return _mixed((place << 21 | letter).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


def _matrix(words: list[str], letters: str):
    """The words, all of one length, as a matrix of indexes into ``letters``."""
    import numpy as np

    index = np.zeros(max(map(ord, letters), default=0) + 1, np.int64)
    index[[ord(c) for c in letters]] = np.arange(len(letters))
    return index[np.array(words).view(np.uint32).reshape(len(words), -1)]


def _addresses(hashes, filters: list[tuple[int, int, int, int]]) -> Iterator:
    """For each filter (part, parts, first block, blocks): which hashes belong to it, their blocks and bits."""
    import numpy as np

    low = np.uint64(0xFFFFFFFF)
    mixed, bits = _mixed(hashes), np.zeros(len(hashes), np.uint64)
    for i in range(_BITS):
        bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
    for part, parts, start, blocks in filters:
        mine = np.flatnonzero(hashes % np.uint64(parts) == part) if parts > 1 else np.arange(len(hashes))
        yield mine, ((mixed[mine] >> np.uint64(32) & low) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64) + start, bits[mine]


def _by_length(batches: Iterator, cells: int = 200_000) -> Iterator:
    """Groups of words of one length, with the index of each in its batch, of about ``cells`` letters at most."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        lengths = pc.utf8_length(batch.column("word")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            for at in range(0, len(rows), step := max(1, cells // length)):
                part = rows[at:at + step]
                yield batch, length, part, batch.column("word").take(part).to_pylist()


def filter_plan(sizes: dict[int, int], most: int) -> list[dict[int, list[tuple[int, int, int, int]]]]:
    """Rounds of Bloom filters, one filter for each word length, with ``most`` blocks of 64 bits in a round.

    ``sizes`` holds the number of words of each length. A word has sixteen bits, and a filter 64
    blocks at least, so edits of rare long words hardly ever hit by chance. A length with too
    many words for one round is split by their hash.
    """
    rounds, used = [{}], 0
    for length, words in sorted(sizes.items()):
        blocks = max(64, words // 4 + 1)
        parts = -(-blocks // most)
        for part in range(parts):
            size = -(-blocks // parts)
            if used + size > most and rounds[-1]:
                rounds.append({})
                used = 0
            rounds[-1].setdefault(length, []).append((part, parts, used, size))
            used += size
    return rounds


def _filter(words: DataFrame, letters: str, filters: dict) -> DataFrame:
    """``block`` and ``bits`` of the Bloom filters of one round."""

    def addressed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for _, length, _, some in _by_length(batches):
            hashes = _placed(np.arange(length), _matrix(some, letters)).sum(axis=1, dtype=np.uint64)
            for _, blocks, bits in _addresses(hashes, filters[length]):
                yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(bits.view(np.int64))], ["block", "bits"])

    return (words.where(F.char_length("word").isin(list(filters))).mapInArrow(addressed, "block long, bits long")
            .groupBy("block").agg(F.bit_or("bits").alias("bits")))


def generated_edits(codes, n_letters: int, cells: int = 200_000) -> Iterator:
    """Words one edit away from those in the matrix ``codes``: their length, hashes, and the row, place and new letter (-1: deleted) of each.

    Either of two near words leads to the other, so half of the edits will do: letters are only replaced by
    more frequent ones (``codes`` rise with frequency), and none are inserted, as the longer word's deletions find the shorter.
    """
    import numpy as np

    rows, length = codes.shape
    place = np.arange(length)
    shares = _placed(place, codes)
    whole = shares.sum(axis=1, dtype=np.uint64)
    moved = np.where(place > 0, _placed(np.maximum(place - 1, 0), codes), np.uint64(0))  # shares of letters that move up by one
    before = np.cumsum(shares, axis=1, dtype=np.uint64) - shares
    after = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1] - moved
    distinct = np.ones(codes.shape, bool)  # deleting any letter of a double one gives the same word
    distinct[:, 1:] = codes[:, 1:] != codes[:, :-1]
    row, at = np.nonzero(distinct)
    yield length - 1, (before + after)[row, at], row, at, np.full(len(row), -1)
    flat = codes.ravel()
    for start in range(0, rows * length, cells):
        part = flat[start:start + cells]
        higher = n_letters - 1 - part
        cell = np.repeat(np.arange(len(part)), higher)
        letter = np.arange(len(cell)) - np.repeat(np.cumsum(higher) - higher, higher) + part[cell] + 1
        row, at = np.divmod(cell + start, length)
        yield length, whole[row] - shares[row, at] + _placed(at, letter), row, at, letter


def _candidates(words: DataFrame, letters: str, filters: dict, shared) -> DataFrame:
    """``word``, ``n`` and ``near``: the generated edits of ``words`` that the Bloom filters hold, some by chance."""

    def probed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        blocks_of = np.frombuffer(shared.value, np.uint64)
        for batch, _, place, some in _by_length(batches):
            rows, near = [], []
            for length, hashes, row, at, letter in generated_edits(_matrix(some, letters), len(letters)):
                for mine, blocks, bits in _addresses(hashes, filters.get(length, [])):
                    for hit in mine[blocks_of[blocks] & bits == bits].tolist():
                        word, i, new = some[row[hit]], at[hit], letter[hit]
                        rows.append(row[hit])
                        near.append(word[:i] + (letters[new] if new >= 0 else "") + word[i + 1:])
            found = batch.take(pa.array(place[np.array(rows, np.int64)]))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(near, pa.string())], ["word", "n", "near"])

    lengths = sorted({*filters, *(length + 1 for length in filters)})
    return words.where(F.char_length("word").isin(lengths)).mapInArrow(probed, "word string, n long, near string")


def near_words(words: DataFrame, filter_bytes: int = 1 << 24) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` of all pairs in ``words`` (``word``, ``n``) one inserted, deleted or replaced letter apart.

    Each pair comes in both directions. Edits of every word are generated and looked up in Bloom
    filters of the vocabulary, one for each word length. Only hits are shuffled, to a join with the
    words themselves, which removes those that hit by chance. The filters that are broadcast at a
    time have ``filter_bytes`` at most; a larger vocabulary takes several rounds.
    """
    spark = words.sparkSession
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    each = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").groupBy("letter").count()
    letters = "".join(r["letter"] for r in each.orderBy("count", "letter").collect())  # an alphabet, so few
    pairs = words.select("word", "n", F.lit("").alias("near")).limit(0)
    for filters in filter_plan(sizes, filter_bytes // 8):
        pairs = pairs.union(_candidates(words, letters, filters, spark.sparkContext.broadcast(_packed(_filter(words, letters, filters), filters))))
    found = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    found = stored(found.select("word", "n", "near", "near_n"), "spelling")
    return found.union(found.select("near", "near_n", "word", "n"))


def _packed(blocks: DataFrame, filters: dict) -> bytes:
    """The filters of one round as bytes; their size is bounded by the plan."""
    import numpy as np

    rows = blocks.toArrow()
    result = np.zeros(max(start + size for some in filters.values() for _, _, start, size in some) if filters else 0, np.int64)
    result[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return result.tobytes()


def spelling_forms(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, filter_bytes: int = 1 << 24) -> DataFrame:
    """The frequent form that each word of ``docs`` (``text``) seems to be a variant of.

    One row for each word of :func:`vocabulary`: ``word``, ``n``, ``n_near`` (words one letter away),
    ``form`` (the most frequent of them, the first in code-point order of equally frequent ones, if it occurs at least ``times`` as often; else
    null), ``form_n`` and ``root`` (the last word that following forms leads to; the word itself without
    a form). Null and empty texts add no words; an empty table gives no rows; other columns are ignored.
    """
    words = stored(vocabulary(docs, least_letters, least_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    around = near_words(words, filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = words.join(around, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.less")).alias("near_n"))
    enough = F.col("near_n") >= times * F.col("n")
    found = stored(near.select("word", "n", "n_near", F.when(enough, F.col("near")).alias("form"), F.when(enough, F.col("near_n")).alias("form_n")), "spelling")

    roots, steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    most = found.agg(F.max("n")).first()[0] or 0
    while times**steps * least_count <= most:  # each form is so much more frequent that chains are short; every pass doubles their reach
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling")
        steps *= 2
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
