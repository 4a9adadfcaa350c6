"""Byte-pair merging with numpy: matrices of pieces of like length, and texts put together from their distinct chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Cells of one padded matrix.
MATRIX_CELLS = 1 << 20
#: Distinct chunks whose ids a Python worker remembers; beyond that it starts afresh, so memory stays bounded.
REMEMBERED_CHUNKS = 400_000
#: Pieces of more bytes than this are merged one by one.
LONG_PIECE = 1_000
_NONE = (1 << 31) - 1


class PairTable:
    """Which two tokens merge into which: a hash table with open addressing, looked up for whole arrays.

    ``pairs`` yields (left id, right id, merged id); a lower merged id merges earlier.
    """

    def __init__(self, pairs: Iterable[tuple[int, int, int]]):
        import numpy as np

        found = np.array(list(pairs), np.int64).reshape(-1, 3)
        keys, merged = found[:, 0] << 32 | found[:, 1], found[:, 2]
        self.bits = max(4, (8 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ids = np.full(1 << self.bits, _NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ids[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], slots[~placed] + 1 & (1 << self.bits) - 1

    def _slots(self, keys):
        import numpy as np

        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left, right):
        """The merged id of each pair, or a number above all ids where the two do not merge."""
        import numpy as np

        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        result, held = self.ids[slots], self.keys[slots]
        result[held != keys] = _NONE
        rest = np.flatnonzero((held != keys) & (held != -1))
        while len(rest):
            slots[rest] = slots[rest] + 1 & (1 << self.bits) - 1
            held = self.keys[slots[rest]]
            hit = held == keys[rest]
            result[rest[hit]] = self.ids[slots[rest[hit]]]
            rest = rest[~hit & (held != -1)]
        return result.reshape(left.shape)

    def merge(self, pieces: list[bytes], first_ids: Callable) -> list[bytes]:
        """The ids of each piece as 32-bit integers; pieces of like length share a padded matrix.

        ``first_ids`` turns a matrix of bytes and the pieces' sizes into the ids to start from.
        """
        result: list[bytes] = [b""] * len(pieces)
        order, at = sorted(range(len(pieces)), key=lambda i: len(pieces[i])), 0
        while at < len(order):
            shortest, end = len(pieces[order[at]]), at
            if shortest > LONG_PIECE:
                result[order[at]] = self._merge_long(pieces[order[at]], first_ids)
                at += 1
                continue
            while end < len(order) and (end == at or (size := len(pieces[order[end]])) <= min(LONG_PIECE, shortest + shortest // 4)
                                        and (end - at) * size < MATRIX_CELLS):
                end += 1
            self._merge_bucket([pieces[i] for i in order[at:end]], order[at:end], first_ids, result)
            at = end
        return result

    def _merge_bucket(self, pieces: list[bytes], places: list[int], first_ids: Callable, result: list[bytes]) -> None:
        """Each round merges every row's leftmost pair of lowest rank; rows without one leave the matrix."""
        import numpy as np

        sizes, width = np.array([len(p) for p in pieces]), len(pieces[-1])
        cells = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(len(pieces), width)
        ids = np.full((len(pieces), width + 2), _NONE, np.int32)  # a column of padding on either side
        ids[:, 1:-1] = np.where(np.arange(width) < sizes[:, None], first_ids(cells, sizes), _NONE)
        places, ranks = np.array(places), self.merged(ids[:, :-1], ids[:, 1:])
        while len(ids):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            if (done := best == _NONE).any():
                for place, row, size in zip(places[done].tolist(), ids[done], sizes[done].tolist()):
                    result[place] = row[1:size + 1].tobytes()
                ids, ranks, places, sizes, at, best = (x[~done] for x in (ids, ranks, places, sizes, at, best))
                if done.all():
                    break
            rows = np.arange(len(ids))
            ids[rows, at] = best
            ids, ranks = _without(ids, rows, at + 1), _without(ranks, rows, at)
            ranks[rows, at - 1] = self.merged(ids[rows, at - 1], ids[rows, at])
            ranks[rows, at] = self.merged(ids[rows, at], ids[rows, at + 1])
            sizes = sizes - 1

    def _merge_long(self, piece: bytes, first_ids: Callable) -> bytes:
        """The ids of one long piece; each round merges every pair of the lowest rank, from left to right.

        Where a merge gives rise to a pair of still lower rank, that pair comes before the merges to the right of it.
        """
        import numpy as np

        ids = first_ids(np.frombuffer(piece, np.uint8)[None], np.array([len(piece)]))[0].astype(np.int32)
        ranks = self.merged(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == best)
            each = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, each, 0))
            at = at[(each - run) % 2 == 0]  # of overlapping pairs the left one merges
            new = np.full(len(at), best, np.int32)
            left = np.where(np.diff(at, prepend=-2) == 2, new, ids[np.maximum(at - 1, 0)])
            right = ids[np.minimum(at + 2, len(ids) - 1)]
            lower = (self.merged(left, new) < best) & (at > 0) | (self.merged(new, right) < best) & (at + 2 < len(ids))
            if lower.any():
                at = at[:lower.argmax() + 1]
            ids[at] = best
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            for pair in at[at > 0] - 1, at[at < len(ranks)]:
                ranks[pair] = self.merged(ids[pair], ids[pair + 1])
        return ids.tobytes()


def _without(matrix, rows, columns):
    """The matrix without one cell of each row."""
    import numpy as np

    keep = np.ones(matrix.shape, bool)
    keep[rows, columns] = False
    return matrix[keep].reshape(len(rows), -1)


class ChunkMemory:
    """Encodes texts that are given as chunks, each distinct chunk once."""

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]]):
        self._encode, self._known = encode_chunks, {}

    def encode(self, chunks, sizes) -> tuple:
        """All texts' ids in one array, and each text's end in it.

        ``chunks`` is an Arrow array of strings, ``sizes`` how many of them each text has.
        """
        import numpy as np

        coded = chunks.dictionary_encode()
        distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        if len(self._known) > REMEMBERED_CHUNKS:
            self._known.clear()
        found = [self._known.get(c) for c in distinct]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode([distinct[i] for i in new])):
            found[i] = self._known[distinct[i]] = ids
        lengths = np.array([len(ids) for ids in found], np.int64) // 4
        ids = np.frombuffer(b"".join(found), np.int32)
        starts, counts = np.cumsum(lengths) - lengths, lengths[which]
        ends = np.cumsum(counts)
        result = ids[np.repeat(starts[which] - (ends - counts), counts) + np.arange(counts.sum())]
        return result, np.append(0, ends)[np.cumsum(sizes)]
