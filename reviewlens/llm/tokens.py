"""Token ids of whole texts, with the work for repeated words done once.

A tokenizer splits a text at white space before it looks for tokens, so a text
can be cut there and each piece encoded by itself with the same result.  The
pieces of many texts are numbered together by Arrow; only pieces that are new
to the Python worker reach the tokenizer, and the ids of the others are kept.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from itertools import chain, compress, repeat
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from reviewlens.llm.arrays import worker_cache

# Pieces whose ids a worker remembers; it starts afresh when it has more.
REMEMBERED = 1_000_000

# Words that are encoded together.
JOINED = 64

# White-space characters beyond ASCII, in UTF-8.
WIDE_SPACES = [chr(c).encode() for c in range(128, 0x3001) if chr(c).isspace()]


def _white(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space; ASCII control characters count too."""
    white = data <= 32
    for lead in {c[0] for c in WIDE_SPACES}:
        at = np.flatnonzero(data == lead)
        for space in (c for c in WIDE_SPACES if c[0] == lead and len(at)):
            found = at[at <= len(data) - len(space)]
            for k in range(1, len(space)):
                found = found[data[found + k] == space[k]]
            for k in range(len(space)):
                white[found + k] = True
    return white


def piece_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts so that the pieces give the same ids one by one as the texts do in whole.

    A cut comes before a single space, on both sides of a single newline, and
    between a plain letter and a full stop or comma before white space.
    Longer runs of white space stay with the words around them.  Every text
    ends a piece; an empty one has none.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        white = _white(data)
        single = np.ones(len(data), bool)
        single[1:] &= ~white[:-1]
        single[:-1] &= ~white[1:]
        cut[:-1] = single & (data == 32)
        newlines = np.flatnonzero(single & (data == 10))
        cut[newlines] = True
        cut[newlines + 1] = True
        stops = np.flatnonzero((data[1:-1] == 46) | (data[1:-1] == 44)) + 1
        letter = (data[stops - 1] | 32) - np.uint8(97) < 26
        cut[stops[letter & white[stops + 1]]] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes blocks of texts; ``end_id`` is appended to each text."""

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        self._forget()

    def _forget(self) -> None:
        # The end of a text has code 0.
        self.codes: dict[str, int] = {}
        self.ids, self.starts = np.array([self.end_id], np.uint32), np.array([0, 1], np.int64)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return (np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for single words with a space before; many together take half the time."""
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        ids, sizes = [], []
        for group, e in zip(groups, self.tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)):
            found, n = np.array(e.ids, np.uint32), np.bincount(np.array(e.word_ids, np.int64))
            if len(n) != len(group):  # the tokenizer sees other words
                found, n = self._encode_pieces(group)
            ids.append(found)
            sizes.append(n)
        return np.concatenate(ids), np.concatenate(sizes)

    def _learn(self, pieces: list[str], encode: Callable) -> range:
        """Keep the ids of new pieces; return their codes."""
        codes = range(len(self.codes) + 1, len(self.codes) + 1 + len(pieces))
        self.codes.update(zip(pieces, codes))
        ids, sizes = encode(pieces)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return codes

    def _codes_of(self, pieces: list[str]) -> np.ndarray:
        """Codes of different pieces."""
        if len(self.codes) > REMEMBERED:
            self._forget()
        codes = np.fromiter(map(self.codes.get, pieces, repeat(0)), np.int64, len(pieces))
        new = np.flatnonzero(codes == 0).tolist()
        is_word = [pieces[i][0] == " " and pieces[i][1:].isalpha() for i in new]
        for own, encode in ((compress(new, is_word), self._encode_words), (compress(new, map(not_, is_word)), self._encode_pieces)):
            if own := list(own):
                codes[own] = self._learn([pieces[i] for i in own], encode)
        return codes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first id.

        ``data`` are the texts' UTF-8 bytes and ``offsets`` where each begins,
        with the end of the last.
        """
        edges = piece_edges(data, offsets)
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                       [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        codes = self._codes_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        ends = np.searchsorted(edges, offsets[1:])  # pieces before each text's end
        codes = np.insert(codes, ends, 0)
        sizes = self.starts[codes + 1] - self.starts[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[codes] - total[:-1], sizes) + np.arange(total[-1])
        return self.ids[at], total[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


def encoder_factory(spark: SparkSession, tokenizer_path: str, end_id: int) -> Callable[[], Encoder]:
    """A function for Spark tasks that returns the worker's encoder.

    The tokenizer file is read here and sent along, so executors need no copy.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    name = ("encoder", hashlib.sha256(definition.encode()).hexdigest(), end_id)
    shared = spark.sparkContext.broadcast(definition)

    def encoder() -> Encoder:
        cache = worker_cache()
        if name not in cache:
            cache[name] = Encoder(shared.value, end_id)
        return cache[name]
    return encoder


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
