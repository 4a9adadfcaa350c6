"""Byte-level BPE: whole texts to token ids and back, with numpy matrices of equally long pieces."""

from __future__ import annotations

import base64
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .merging import ChunkMemory, PairTable
from .shared import on_worker

#: Unicode white space, spelled out because Python's classes also hold four separators.
_WS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabularies split a text before merging: contractions, words, numbers, other characters, white space.
PIECE = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+"
#: A run without white space, with the space before it, or the white space between; no piece crosses its ends.
_CHUNK = re.compile(rf" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")


def tokens_by_rank(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id in a rank file; all that decoding needs."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, rank_file.splitlines())}


class ByteBpe:
    """Encoder for a rank file: one base64 token and its rank (which is its id) on each line."""

    def __init__(self, rank_file: bytes):
        import numpy as np
        import regex

        ranks = {token: rank for rank, token in tokens_by_rank(rank_file).items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._pairs = PairTable((a, b, rank) for token, rank in ranks.items() for cut in range(1, len(token))
                                if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None)
        self._pieces = regex.compile(PIECE).findall
        self._memory = ChunkMemory(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        pieces = [self._pieces(c) for c in chunks]
        distinct = list({p for found in pieces for p in found})
        ids = dict(zip(distinct, self._pairs.merge([p.encode() for p in distinct], lambda cells, _: self._bytes[cells])))
        return [b"".join([ids[p] for p in found]) for found in pieces]

    def encode(self, texts) -> tuple:
        """The ids of an Arrow array of strings, one after another, and each text's end; a null text has none."""
        import pyarrow as pa

        split = [_CHUNK.findall(t or "") for t in texts.to_pylist()]
        return self._memory.encode(pa.array([c for chunks in split for c in chunks], pa.string()), [len(c) for c in split])


def encoded(text: Column, ranks) -> Column:
    """The token ids (array of int) of a text column under a rank file that ``share_file`` shares, without special tokens.

    A null or empty text has no ids. Texts are encoded whole, however long.
    """

    @F.arrow_udf("array<int>")
    def encode(texts):
        return _id_lists(texts, on_worker(ranks, ByteBpe))

    return encode.asNondeterministic()(text)  # so that Spark never runs it once more for each use of the ids


def decoded(ids: Column, ranks) -> Column:
    """The bytes that an array of token ids stands for; null gives no bytes, an unknown id fails."""

    @F.arrow_udf("binary")
    def decode(rows):
        return _bytes_of(rows, _tokens(ranks))

    return decode(ids)


def round_trip(text: Column, ranks) -> Column:
    """``ids`` and ``bytes``: a text's token ids as :func:`encoded` gives them, and what they decode to.

    Both come from one Python worker, which needs half the memory of two.
    """

    @F.arrow_udf("ids array<int>, bytes binary")
    def both(texts):
        import pyarrow as pa

        ids = _id_lists(texts, on_worker(ranks, ByteBpe))
        return pa.StructArray.from_arrays([ids, _bytes_of(ids, _tokens(ranks))], ["ids", "bytes"])

    return both.asNondeterministic()(text)


def _id_lists(texts, bpe: ByteBpe, rows: int = 500):
    """The ids of each text as an Arrow list array, found for ``rows`` texts at a time."""
    import numpy as np
    import pyarrow as pa

    found, ends = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for at in range(0, len(texts), rows):
        ids, stops = bpe.encode(texts.slice(at, rows))
        found.append(ids)
        ends.append(ends[-1][-1] + stops)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(found)))


def _tokens(ranks) -> dict[int, bytes]:
    held = ranks.value
    if "tokens" not in held:
        held["tokens"] = tokens_by_rank(held["content"])
    return held["tokens"]


def _bytes_of(rows, tokens: dict[int, bytes]):
    """The bytes of each row of an Arrow list array of ids."""
    import pyarrow as pa

    found = []
    for at in range(len(rows)):
        ids = rows[at].values
        found.append(b"" if ids is None else b"".join([tokens[i] for i in ids.to_numpy(zero_copy_only=False).tolist()]))
    return pa.array(found, pa.binary())
