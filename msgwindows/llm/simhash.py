"""Near copies of documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import connected_components, lowest_linked, stored, with_component, with_units


def fingerprint(text, shingle_words: int = 3):
    """The 64-bit SimHash of a text column.

    Words are runs without ASCII white space, with A-Z in lower case; a bit is set if it is set
    in over half of the hashes (XXH64, seed 42) of all shingles, repeats included. A text with
    fewer words is one shingle; one without words, or null, has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts):
        import numpy as np
        import pyarrow as pa
        import xxhash

        result = np.zeros(len(texts), np.uint64)
        for row, text in enumerate(texts):
            words = (text.as_py() or "").encode().lower().split()
            if not words:
                continue
            total, ones = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
            for at in range(0, total, 50_000):
                some = words[at:at + 50_000 + shingle_words - 1]
                shingles = map(b" ".join, zip(*(some[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
                hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            result[row] = np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]
        return pa.array(result.view(np.int64))

    return simhash(text)


def tree_links(prints, reach: int):
    """For each of ``prints`` (unsigned 64-bit integers) its index and those that differ in at most ``reach`` bits.

    A BK-tree: a node's children are keyed by their Hamming distance to it. All fingerprints
    descend together; at a node at distance d from a query only children keyed d - reach to
    d + reach can hold matches, so each edge is followed by those queries alone.
    """
    import numpy as np

    todo = [(np.arange(len(prints)), np.arange(len(prints)))]
    while todo:
        nodes, queries = todo.pop()
        root, below = nodes[0], nodes[1:]
        away = np.bitwise_count(prints[queries] ^ prints[root]).astype(np.int16)
        near = queries[away <= reach]
        yield root, near
        if len(below):
            keys = np.bitwise_count(prints[below] ^ prints[root])
            for key in np.unique(keys):
                follow = queries[np.abs(away - int(key)) <= reach]
                if len(follow):
                    todo.append((below[keys == key], follow))


def _masks(free: int, reach: int) -> list[int]:
    """Masks over the bits set in ``free``; fingerprints within ``reach`` bits agree under one of them at least.

    The bits are cut into ``reach`` + 2 blocks, of which at least two hold no differing bit.
    """
    bits, n = [i for i in range(64) if free >> i & 1], reach + 2
    blocks = [sum(1 << b for b in bits[len(bits) * i // n:len(bits) * (i + 1) // n]) for i in range(n)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shards(masks):
    """One struct for each mask: the mask and the fingerprint's bits under it."""
    return F.transform(masks, lambda m: F.struct(m.alias("mask"), F.col("fingerprint").bitwiseAND(m).alias("bits")))


def near_copies(docs: DataFrame, shingle_words: int = 3, reach: int = 2, crowded: int = 20_000) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document (``doc_id``, ``text``).

    Documents link if their fingerprints differ in at most ``reach`` bits, whatever their
    length; ``component_id`` is the smallest ``doc_id`` that links reach.

    Equal fingerprints collapse to one row first. The 64 bits are cut into ``reach`` + 2 blocks:
    fingerprints within reach agree in at least two of them, so those that share two blocks form
    a shard with its own BK-tree. Trees travel with their shard through one shuffle, as trees of
    all documents have no size bound for a broadcast. A shard of over ``crowded`` fingerprints is
    split again by the blocks of its other bits; then it holds 65,536 at most. Every document yields a row per input row; an
    empty table gives none, and other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    coarse = _masks((1 << 64) - 1, reach)
    finer = F.create_map(*(part for mask in coarse for part in (
        F.lit(_signed(mask)), F.array(*(F.lit(_signed(mask | more)) for more in _masks(~mask & (1 << 64) - 1, reach))))))
    keyed = stored(distinct.withColumn("shard", F.explode(_shards(F.array(*(F.lit(_signed(m)) for m in coarse))))), "simhash")
    keyed = keyed.join(keyed.groupBy("shard").count().where("count > 1"), "shard")
    split = keyed.where(F.col("count") > crowded).withColumn("shard", F.explode(_shards(finer[F.col("shard.mask")])))
    shards = keyed.where(F.col("count") <= crowded).union(split).select(F.xxhash64("shard").alias("shard"), "fingerprint", "id")

    def links(rows):
        import numpy as np
        import pandas as pd

        rows = rows.sort_values(["shard", "id"], ignore_index=True)
        ends = np.flatnonzero(np.diff(rows["shard"], prepend=rows["shard"].iloc[0] ^ 1, append=rows["shard"].iloc[-1] ^ 1))
        ids, bits, pairs = rows["id"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), []
        for start, end in zip(ends[:-1], ends[1:]):
            if end - start > 1:
                low = lowest_linked(tree_links(bits[start:end], reach), end - start)
                linked = np.flatnonzero(low != np.arange(end - start))
                pairs.append(np.stack([ids[start + linked], ids[start + low[linked]]], axis=1))
        return pd.DataFrame(np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64), columns=["a", "b"])

    found = with_units(stored(shards, "simhash"), "shard", 200_000).groupBy("unit").applyInPandas(links, "a long, b long")
    components = connected_components(found)
    groups = with_component(distinct, "id", components).select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
