"""Token ids of whole texts under a word-level BPE vocabulary in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os

from .merging import ChunkMemory, PairTable


class WordBpe:
    """Encodes texts word by word, as the ``tokenizers`` library does with ``add_special_tokens=False``.

    For vocabularies with marked word ends whose tokens never span white space. The library
    normalizes and splits each distinct word; the merges run on numpy matrices. Special tokens
    found in a text are ordinary text.
    """

    def __init__(self, vocabulary: bytes):
        """``vocabulary``: the content of the JSON file."""
        import numpy as np

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer, model = Tokenizer.from_str(vocabulary.decode()), json.loads(vocabulary)["model"]
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = _splitter(json.loads(vocabulary)["pre_tokenizer"])
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self._inner = np.array([ids[c] for c in letters], np.int32)
        self._last = np.array([ids[c + end] for c in letters], np.int32)
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        if any(a[2] >= b[2] for a, b in zip(pairs, pairs[1:])):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self._pairs = PairTable(pairs)
        self._memory = ChunkMemory(self._encode_words)

    def _first_ids(self, cells, sizes):
        import numpy as np

        ids = self._inner[cells]
        rows = np.arange(len(cells))
        ids[rows, sizes - 1] = self._last[cells[rows, sizes - 1]]
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        words = [word if word.isascii() else self._normalize(word) for word in words]
        pieces = [word if word.isalpha() else self._split(word) for word in words]  # letters are one piece
        distinct = list({p for found in pieces for p in ([found] if isinstance(found, str) else found)})
        ids = dict(zip(distinct, self._pairs.merge([p.encode() for p in distinct], self._first_ids)))
        return [ids[found] if isinstance(found, str) else b"".join([ids[p] for p in found]) for found in pieces]

    def encode(self, texts) -> tuple:
        """The ids of an Arrow array of strings, one after another, and each text's end; a null text has none."""
        import pyarrow.compute as pc

        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        # the split leaves empty strings at the ends of a text; they have no ids
        return self._memory.encode(words.flatten(), pc.list_value_length(words).to_numpy(zero_copy_only=False))


def _splitter(steps: dict):
    """What splits a normalized word into pieces, from the file's own pattern."""
    import regex

    return regex.compile(next(s["pattern"]["Regex"] for s in steps["pretokenizers"] if s["type"] == "Split")).findall


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]
