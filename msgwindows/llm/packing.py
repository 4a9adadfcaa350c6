"""Packing documents into training windows of several lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

from pyspark.sql import DataFrame

from .shared import on_worker, share_file
from .word_bpe import WordBpe

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "window int, step_id long")


class Packer:
    """Cuts and packs token sequences into windows of 2048, 1024, 512 and 256 tokens (with the defaults).

    A document first fills whole longest windows. What remains of it is routed to the shortest
    tier that holds it. Each tier's windows open with one of its pieces, and the gap is filled
    from shorter pieces: the longest that fit, then the front of one that does not. So windows
    are full and a document is cut about once per window. What cannot fill a window waits for
    the next documents; the last windows of a task may stay short.
    """

    def __init__(self, longest: int, shortest: int, step_tokens: int, first_id: int = 0):
        self.tiers = [longest]
        while self.tiers[-1] > shortest:
            self.tiers.append(self.tiers[-1] // 2)
        self.step_tokens = step_tokens
        self.next_sequence = self.next_step = first_id
        self.waiting: list[tuple] = []  # (tokens, doc_id, start, ids, doc_tokens)

    def pack(self, documents: list[tuple[int, bytes]], last: bool = False) -> list[tuple]:
        """Rows of ``SCHEMA`` for the windows that are complete, or for everything when ``last``."""
        longest, full, rest = self.tiers[0], [], self.waiting
        for doc_id, ids in documents:
            tokens = len(ids) // 4
            for start in range(0, tokens, longest):
                part = ids[4 * start:4 * (start + longest)]
                piece = (len(part) // 4, doc_id, start, part, tokens)
                if piece[0] == longest:
                    full.append((longest, [piece]))
                else:
                    rest.append(piece)
        rest.sort(key=_order)
        self.waiting = []
        while rest and not self.waiting:
            pieces = [rest.pop()]
            tier = min(size for size in self.tiers if size >= pieces[0][0])
            gap = tier - pieces[0][0]
            while gap and rest:
                fitting = bisect_right(rest, gap, key=lambda piece: piece[0])
                if fitting:
                    piece = rest.pop(fitting - 1)
                else:
                    piece, left = _cut(rest.pop(), gap)
                    insort(rest, left, key=_order)
                pieces.append(piece)
                gap -= piece[0]
            if gap:  # nothing is left to fill it
                self.waiting = pieces
            else:
                full.append((tier, pieces))
        if last and self.waiting:
            full.append((longest, self.waiting))
            self.waiting = []
        return self._rows(full)

    def _rows(self, windows: list[tuple[int, list[tuple]]]) -> list[tuple]:
        """Deals the windows to step groups of like size and cost, and lays out their pieces."""
        groups = max(1, round(sum(size for size, _ in windows) / self.step_tokens))
        cost = lambda window: (window[0], sum(piece[0] ** 2 for piece in window[1]))
        rows = []
        for at, (size, pieces) in enumerate(sorted(windows, key=cost, reverse=True)):
            turn, place = divmod(at, groups)
            group = groups - 1 - place if turn % 2 else place  # there and back, so that no group gets all the costly ones
            offset = 0
            for length, doc_id, start, ids, tokens in pieces:
                rows.append((doc_id, start, length, ids, tokens, self.next_sequence, offset, size, self.next_step + group))
                offset += length
            self.next_sequence += 1
        self.next_step += groups if windows else 0
        return rows


def _order(piece: tuple) -> tuple:
    return piece[0], piece[1], piece[2]


def _cut(piece: tuple, tokens: int) -> tuple[tuple, tuple]:
    length, doc_id, start, ids, total = piece
    return ((tokens, doc_id, start, ids[:4 * tokens], total),
            (length - tokens, doc_id, start + tokens, ids[4 * tokens:], total))


def packed_windows(docs: DataFrame, vocabulary_path: str, end_id: int = 1, longest: int = 2048, shortest: int = 256,
                   step_tokens: int = 131_072) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) with its place in a training window.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers, ``start`` the
    document's tokens before it, ``window`` the tier's length, and ``step_id`` a group of windows
    to train on together. Every document ends with ``end_id``, so a null or empty text is that
    one token. Repeated rows are packed as often as they occur; other columns are ignored; an
    empty table gives no rows. Each task packs its own documents as they stream by: there is no
    shuffle, and at most one window per task is not full.
    """
    spark = docs.sparkSession
    vocabulary = share_file(spark, vocabulary_path)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = on_worker(vocabulary, WordBpe)
        packer = Packer(longest, shortest, step_tokens, TaskContext.get().partitionId() << 36)
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[part.split()[1]] for part in SCHEMA.split(", ")]

        def table(rows: list[tuple]):
            columns = zip(*rows) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 4_000):
                part = batch.slice(at, 4_000)
                ids, ends = encoder.encode(part.column("text"))
                ids, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
                yield table(packer.pack([(doc_id, ids[start:stop] + end) for doc_id, start, stop
                                         in zip(part.column("doc_id").to_pylist(), ends, ends[1:])]))
        yield table(packer.pack([], last=True))

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
