"""A uniform random shuffle of all rows into shards of exact sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shared import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits and the row within it below


def drawn_good(rng, good: int, bad: int, draws: int, most: int = 10**9) -> int:
    """How many of ``draws`` items are good, drawn without replacement from ``good`` and ``bad`` ones.

    Numpy's sampler takes fewer than ``most`` items. Beyond that, every item is first taken with the
    same chance; then as many as were taken too often are put back, or the missing ones drawn, the
    same way. Few are left to correct each time, and the result stays exact.
    """
    if good + bad < most:
        return int(rng.hypergeometric(good, bad, draws))
    if draws == 0:
        return 0
    chance = draws / (good + bad)
    taken, others = int(rng.binomial(good, chance)), int(rng.binomial(bad, chance))
    excess = taken + others - draws
    if excess >= 0:
        return taken - drawn_good(rng, taken, others, excess, most)
    return taken + drawn_good(rng, good - taken, bad - others, -excess, most)


def drawn_from_each(rng, room, draws: int, most: int = 10**9):
    """How many of ``draws`` places lie in each block, drawn without replacement from blocks with ``room`` places."""
    import numpy as np

    total = int(room.sum())
    if total < most:
        return rng.multivariate_hypergeometric(room, draws, method="marginals")
    result = np.zeros_like(room)
    for block, places in enumerate(room.tolist()):
        total -= places
        result[block] = drawn_good(rng, places, total, draws, most)
        draws -= int(result[block])
    return result


def rows_sent(part: int, ends, room, seed: int, most: int = 10**9):
    """Row ``part`` of the communication matrix: how many rows that input part sends to each block.

    ``ends`` are the running totals of the parts' sizes, from 0 on. The parts are halved again and
    again; how many places of each block a half gets is drawn from a generator seeded for that half.
    So each task finds its own row, all rows fit together, and nobody holds the whole matrix.
    """
    import numpy as np

    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        first = drawn_from_each(np.random.default_rng([seed, low, high]), room, int(ends[middle] - ends[low]), most)
        low, high, room = (low, middle, first) if part < middle else (middle, high, room - first)
    return room


def shuffled(docs: DataFrame, shards: int = 8, seed: int = 0, rows_per_block: int = 50_000) -> DataFrame:
    """Every row of ``docs`` with a ``shard`` (from 0) and its ``slot`` there (long, gapless from 0), in uniformly random order.

    Shard sizes differ by at most one row. Every order of the rows is equally likely; the same
    ``seed`` and input files give the same order again. Rows may hold nulls and repeat; each takes a slot of its own. An
    empty table gives no rows, and columns of ``docs`` named ``shard`` or ``slot`` are replaced.

    Shards consist of blocks of at most ``rows_per_block`` places. The rows are written once, so that
    a lost executor finds the same parts again. A hypergeometric draw settles how many rows each part
    sends to each block. Every part deals its rows out at random in these numbers, one shuffle
    carries them, and every block puts what it received into random order. Spark's driver sees one count
    for each part, and no task holds more than a block, whatever the data look like.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "shuffled")
    sizes = rows.groupBy(F.shiftright("id", _ROW_BITS).alias("part")).count().toPandas().sort_values("part")
    parts, ends = sizes["part"].tolist(), [0, *sizes["count"].cumsum().tolist()]
    blocks = max(1, -(-ends[-1] // (shards * rows_per_block)))  # of each shard

    @F.arrow_udf("shard int, start long")
    def dealt(ids):
        import numpy as np
        import pyarrow as pa

        shard = np.repeat(np.arange(shards), blocks)
        size = ends[-1] // shards + (shard < ends[-1] % shards)
        start = np.tile(np.arange(blocks), shards) * size // blocks
        room = np.where(np.tile(np.arange(blocks), shards) == blocks - 1, size, np.roll(start, -1)) - start
        ids = ids.to_numpy()
        part, block = ids >> _ROW_BITS, np.empty(len(ids), np.int64)
        for one in np.unique(part):
            if one not in held:
                held.clear()
                place = parts.index(one)
                sent = rows_sent(place, ends, room, seed)
                held[one] = np.random.default_rng([seed, place]).permutation(np.repeat(np.arange(len(room)), sent))
            mine = part == one
            block[mine] = held[one][ids[mine] & (1 << _ROW_BITS) - 1]
        return pa.StructArray.from_arrays([pa.array(shard[block].astype("i4")), pa.array(start[block])], ["shard", "start"])

    held: dict = {}  # where the rows of the part at hand go
    there = rows.select("row", "id", dealt("id").alias("to")).select("row", "id", "to.shard", "to.start")
    order = Window.partitionBy("shard", "start").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    placed = there.withColumn("slot", F.col("start") + F.row_number().over(order) - 1)
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")
