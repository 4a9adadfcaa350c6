"""A trie of conversations that start with the same turns, built from padded matrices of turn ids."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored

_NODE = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, words long, "
         "n_children long, n_leaves long, saved_tokens long, first_end long, n_ends long")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end", "n_ends"]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: for each turn two hashes of its role and text, and its word count.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order of ``turn``, null first;
    equal ones in an order that depends on their content alone. A null role or text counts as
    empty. A row without turn, role and text stands for a conversation and adds no turn to it. Rows
    without ``conv_id`` are left out. Only hashes are shuffled, 32 bytes a turn; a conversation's
    own are held as one row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.shiftrightunsigned(F.xxhash64(F.lit(salt), role, text), 1).alias(name) for salt, name in ((0, "key"), (1, "check"))]
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    one = F.when(F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull(), F.struct("turn", *hashes, words))
    gathered = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["check"], t["words"])).alias("turns"))


def padded(codes, starts, sizes, at: int, width: int):
    """A matrix of the codes at places ``at`` to ``at`` + ``width`` of each sequence, zero where it has ended."""
    import numpy as np

    lengths = np.clip(sizes - at, 0, width)
    matrix = np.zeros((len(sizes), min(width, int(lengths.max(initial=0)))), np.int32)
    row = np.repeat(np.arange(len(sizes)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix[row, column] = codes[starts[row] + at + column]
    return matrix


def in_order(codes, starts, sizes, width: int):
    """The order that sorts distinct sequences of codes; shorter ones come before those that continue them.

    Sorts ``width`` columns at a time from the last ones back, where only long sequences are left,
    so one very long sequence does not widen the matrix of all others.
    """
    import numpy as np

    rank = np.zeros(len(sizes), np.int64)
    for at in reversed(range(0, int(sizes.max()), width)):
        rows = np.flatnonzero(sizes > at)
        keys = [*padded(codes, starts[rows], sizes[rows], at, width).T, rank[rows]]
        order = np.lexsort(keys[::-1])
        new = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
        rank[:] = 0
        rank[rows[order]] = np.cumsum(np.append(1, new))
    return np.argsort(rank)


def shard_nodes(keys, checks, words, sizes, firsts, counts, width: int = 32) -> dict:
    """The trie of one shard's distinct sequences, as one array for each node column; parents come before children.

    Nodes on the paths of the first and the last sequence may go on in other shards. They get a
    ``key``, and what they hold themselves is left out of ``n_leaves`` and ``saved_tokens``.
    """
    import hashlib

    import numpy as np

    order = np.lexsort((checks, keys))
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(np.append(1, (keys[order[1:]] != keys[order[:-1]]) | (checks[order[1:]] != checks[order[:-1]])))[:len(keys)]
    starts = np.cumsum(sizes) - sizes
    order = in_order(codes, starts, sizes, width)
    starts, sizes, firsts, counts = starts[order], sizes[order], firsts[order], counts[order]

    rows, new, node, total = np.arange(len(sizes)), np.arange(len(sizes)) == 0, np.zeros(len(sizes), np.int64), 1
    ends = sizes[:1] == 0
    levels = [(np.zeros(1, np.int64), firsts.min(keepdims=True), counts.sum(keepdims=True), np.full(1, -1), np.full(1, -1),
               np.where(ends, firsts[:1], -1), np.where(ends, counts[:1], 0))]
    for at in range(0, int(sizes.max()), width):
        reach = np.flatnonzero(sizes[rows] > at)
        new = np.logical_or.reduceat(new[:reach[-1] + 1], np.append(0, reach[:-1] + 1))  # also changes in rows that end before
        rows = rows[reach]
        matrix = padded(codes, starts[rows], sizes[rows], at, width)
        change = np.ones(matrix.shape, bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[:, 0] |= new
        np.logical_or.accumulate(change, axis=1, out=change)
        for column in range(matrix.shape[1]):
            here, depth = np.flatnonzero(matrix[:, column]), at + column + 1
            begins, members = change[here, column], rows[here]
            begin = np.flatnonzero(begins)
            lead = members[begin]
            ends = sizes[lead] == depth
            levels.append((np.full(len(lead), depth), np.minimum.reduceat(firsts[members], begin), np.add.reduceat(counts[members], begin),
                           node[lead], starts[lead] + depth - 1, np.where(ends, firsts[lead], -1), np.where(ends, counts[lead], 0)))
            node[members] = total + np.cumsum(begins) - 1
            total += len(lead)
        new = change[:, -1]
    depth, conv_id, n_convs, parent, turn, first_end, n_ends = map(np.concatenate, zip(*levels))
    spoken = np.where(turn < 0, 0, words[turn]) if len(words) else np.zeros(total, np.int64)

    edge = np.zeros(total, bool)
    for at in node[0], node[-1]:
        while at >= 0 and not edge[at]:
            edge[at] = True
            at = parent[at]
    key = np.full(total, None, object)
    for at in np.flatnonzero(edge).tolist():
        said = key[parent[at]] + keys[turn[at]].tobytes() + checks[turn[at]].tobytes() if at else b""
        key[at] = hashlib.blake2b(said, digest_size=16).digest()
    inner = ~edge
    children = np.bincount(parent[inner], minlength=total)
    leaves, saved = (children == 0) & inner, (n_convs - 1) * spoken * inner
    totals = np.stack([leaves, saved], axis=1).astype(np.int64)
    sums_up(totals, parent, depth, inner)
    parent_conv = np.where(inner & ~edge[parent], conv_id[parent], -1)
    parent_key = np.where((parent >= 0) & edge[parent], key[parent], None)
    return dict(key=key, parent_key=parent_key, depth=depth, conv_id=conv_id, parent_conv_id=parent_conv, n_convs=n_convs, words=spoken,
                n_children=children, n_leaves=totals[:, 0], saved_tokens=totals[:, 1], first_end=first_end, n_ends=n_ends)


def sums_up(totals, parent, depth, joins) -> None:
    """Add the ``totals`` of nodes that ``joins`` marks to their parents', deepest nodes first."""
    import numpy as np

    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[joins[level] & (parent[level] >= 0)]
        np.add.at(totals, parent[level], totals[level])


def _shard(batches: Iterator) -> Iterator:
    import pyarrow as pa
    import pyarrow.compute as pc

    table = pa.Table.from_batches(batches) if (batches := list(batches)) else []
    if len(table):
        turns = table["turns"].combine_chunks()
        parts = [c.to_numpy(zero_copy_only=False) for c in turns.flatten().flatten()]
        sizes = pc.list_value_length(turns).to_numpy(zero_copy_only=False).astype("i8")
        yield _batch(shard_nodes(*parts, sizes, table["first"].to_numpy(), table["copies"].to_numpy()), _NODE)


def _batch(columns: dict, schema: str):
    import pyarrow as pa

    types = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    names = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], types[t]) for n, t in names], [n for n, _ in names])


def _merged(batches: Iterator) -> Iterator:
    """Nodes that several shards hold a part of: each input row with the whole node, ``chosen`` once per node."""
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    table = pa.Table.from_batches(batches) if (batches := list(batches)) else []
    if not len(table):
        return
    rows = {c: table[c].to_numpy() for c in table.column_names}
    which, keys = pd.factorize(rows["key"])
    one = np.unique(which, return_index=True)[1]
    parent = pd.Index(keys).get_indexer(rows["parent_key"][one])

    def over(name: str, function=np.add, start: int = 0):
        result = np.full(len(keys), start, np.int64)
        function.at(result, which, rows[name])
        return result

    last = np.iinfo(np.int64).max
    n_convs, children = over("n_convs"), over("n_children")
    np.add.at(children, parent[parent >= 0], 1)
    totals = np.stack([over("n_leaves") + (children == 0), over("saved_tokens") + (n_convs - 1) * rows["words"][one]], axis=1)
    sums_up(totals, parent, rows["depth"][one], np.ones(len(keys), bool))
    rows["first_end"] = np.where(rows["first_end"] < 0, last, rows["first_end"])
    first_end, conv_id = over("first_end", np.minimum, last), over("conv_id", np.minimum, last)
    whole = dict(conv_id=conv_id, parent_conv_id=np.where(parent >= 0, conv_id[parent], -1), n_convs=n_convs, n_children=children, n_ends=over("n_ends"),
                 n_leaves=totals[:, 0], saved_tokens=totals[:, 1], first_end=np.where(first_end == last, -1, first_end))
    chosen = np.zeros(len(which), bool)
    chosen[one] = True
    yield _batch({**rows, **{name: values[which] for name, values in whole.items()}, "chosen": chosen}, f"shard long, {_NODE}, chosen boolean")


def turn_trie(sequences: DataFrame, turns_per_shard: int = 500_000) -> DataFrame:
    """The nodes of the trie of all ``sequences`` (as :func:`turn_sequences` gives them, ids from 0 on).

    A node of depth d is a distinct sequence of the first d turns of a conversation; its members
    are the conversations that start with it. ``conv_id`` (the smallest member) and ``depth``
    name it. It has ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children at or below it), ``saved_tokens`` (words that need not be repeated at
    or below it if each node is stored once), ``first_end`` (smallest conversation that ends there, or null) and
    ``n_ends``. The root is there if there is any conversation.

    Equal conversations collapse to one row first. The rest are split into ranges, so that a first
    turn shared by very many conversations spreads over many tasks. Each range sorts a matrix of turn ids and
    reads the nodes off it. Only the nodes on a range's first and last path can go on in its
    neighbours; these few, two paths for each ``turns_per_shard`` turns, are put together in one task.
    """
    distinct = stored(sequences.groupBy("turns").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies")), "turn_trie")
    turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = distinct.repartitionByRange(max(1, -(-turns // turns_per_shard)), "turns")
    nodes = stored(ranges.mapInArrow(_shard, _NODE).select(F.spark_partition_id().cast("long").alias("shard"), "*"), "turn_trie")
    shared = stored(nodes.where("key IS NOT NULL").coalesce(1).mapInArrow(_merged, f"shard long, {_NODE}, chosen boolean"), "turn_trie")
    inner = nodes.where("key IS NULL")
    parents = shared.select("shard", F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = inner.where("parent_key IS NOT NULL").join(parents, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("_parent"))
    whole = [part.select(NODE_COLUMNS) for part in (inner.where("parent_key IS NULL"), below, shared.where("chosen"))]
    unset = [F.when(F.col(c) >= 0, F.col(c)).alias(c) if c in ("parent_conv_id", "first_end") else c for c in NODE_COLUMNS]
    return whole[0].union(whole[1]).union(whole[2]).select(unset)


def conversation_ends(sequences: DataFrame) -> DataFrame:
    """``conv_id`` and ``first_end``, the node where it ends: the smallest conversation with the same turns."""
    copied = sequences.groupBy("turns").agg(F.min("conv_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return sequences.join(copied, "turns", "left").select("conv_id", F.coalesce("first", "conv_id").alias("first_end"))
