"""Text columns as byte arrays, for work on many documents at once.

Spark hands each Python task Arrow batches.  The functions here cut them into
blocks of a few megabytes and treat a block as one array of UTF-8 bytes plus
the offset of each document, so that words, lines and n-grams of thousands of
documents are found with a few numpy calls, in memory bounded by the block (or
by one document, where that is longer).
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks."""
    name = "_reviewlens_worker_cache"
    if name not in sys.modules:
        sys.modules[name] = types.ModuleType(name)
        sys.modules[name].values = {}
    return sys.modules[name].values


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, bytes, offsets)`` for runs of rows with about ``block_bytes`` of text.

    ``offsets`` has one entry more than there are rows; a NULL text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column)
        if not (pa.types.is_large_string(text.type) or pa.types.is_string(text.type)):
            text = text.cast(pa.string())
        text = pc.fill_null(text, "")
        wide = pa.types.is_large_string(text.type)
        _, ends, data = text.buffers()
        ends = np.frombuffer(ends, np.int64 if wide else np.int32)[text.offset:text.offset + len(text) + 1]
        ends = ends.astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(text):
            last = int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(text))
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other characters stay as they are."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive offsets."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each document's first word.

    A word is a run of bytes other than space and 0x09 to 0x0D; it ends with
    its document.
    """
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return (keys ^ (keys >> np.uint64(29))) * _MIX


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later blocks."""
    cache = worker_cache()
    if base not in cache or len(cache[base]) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        cache[base] = np.multiply.accumulate(out)
    return cache[base][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; equal bytes have equal hashes everywhere."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])


def window_hashes(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive keys."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + keys[k:k + n]
    return mix(out)


def sorted_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their counts."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))
