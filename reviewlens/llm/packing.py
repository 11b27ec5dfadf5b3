"""Pack tokenized documents into sequences of equal length with little padding.

Documents are cut into full sequences and a remainder.  Placing the remainders
is a cutting-stock problem: which combinations ("patterns") of lengths fill a
sequence, and how often is each used?  Only the histogram of lengths matters,
so the driver solves it whatever the number of documents: a linear program
over a few patterns gives a price for every length, a knapsack finds the
pattern worth most at these prices, and it joins the program until no pattern
is worth more than a sequence.  The rounded solution is a list of slots, and
the n-th document piece of each length takes the n-th slot for that length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.arrays import text_blocks
from reviewlens.llm.tables import keep, read_text_table
from reviewlens.llm.tokens import encoder_factory, tokenizer_file

SEQUENCE_TOKENS = 1024

# Lengths are rounded up to a multiple of this for the plan, which bounds the
# number of different lengths to SEQUENCE_TOKENS / GRAIN.
GRAIN = 4

# The plan may use this share of sequences more than the linear program's bound.
TOLERANCE = 0.001


def _good_patterns(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[list[np.ndarray], float]:
    """For every size, the pattern worth most that has it, if it is worth more than a sequence; and the most any is worth.

    Knapsack by dynamic programming: ``value[w]`` is the most that fits in ``w``.
    The most valuable pattern of all comes first.
    """
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        value[w] = value[w - 1]
        fits = np.searchsorted(sizes, w, "right")
        if fits:
            worth = prices[:fits] + value[w - sizes[:fits]]
            best = int(worth.argmax())
            if worth[best] > value[w] + 1e-12:
                value[w], choice[w] = worth[best], best
    worth = prices + value[room - sizes]
    found = []
    for i in np.argsort(-worth, kind="stable"):
        if worth[i] <= 1 + TOLERANCE:
            break
        counts, w = np.zeros(len(sizes), np.int64), room - int(sizes[i])
        counts[i] = 1
        while w > 0:
            if choice[w] < 0:
                w -= 1
            else:
                counts[choice[w]] += 1
                w -= int(sizes[choice[w]])
        found.append(counts)
    return found, float(worth.max())


def _first_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """A pattern for every size that together meet the demand, each filled with the largest sizes that fit.

    Each pattern is used until it has met the demand of one size, which later
    patterns leave out; so the patterns are independent of each other.
    """
    left, open_sizes, patterns = demand.copy(), list(range(len(sizes))), []
    while open_sizes:
        pattern, free = np.zeros(len(sizes), np.int64), room
        for i in reversed(open_sizes):
            pattern[i], free = divmod(free, int(sizes[i]))
        used = np.flatnonzero(pattern)
        times = left[used] / pattern[used]
        met = int(used[times.argmin()])
        left = np.maximum(left - times.min() * pattern, 0)
        patterns.append((met, pattern))
        open_sizes.remove(met)
    return patterns


class _Basis:
    """The patterns in use (columns), one for each size, and the inverse of their matrix.

    All products are element-wise: the linear algebra library behind ``@`` and
    ``numpy.linalg`` can stand still in a process that has started a JVM.
    """

    def __init__(self, n: int):
        self.patterns, self.inverse = np.eye(n, dtype=np.int64), np.eye(n)

    def times(self, column: np.ndarray) -> np.ndarray:
        return (self.inverse * column).sum(axis=1)

    def replace(self, out: int, pattern: np.ndarray, change: np.ndarray) -> None:
        step = self.inverse[out] / change[out]
        self.inverse -= change[:, None] * step
        self.inverse[out] = step
        self.patterns[:, out] = pattern


def fractional_plan(sizes: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve the linear program: patterns (columns), how often to use each, and the price of each size.

    The value of the prices divided by the worth of the best pattern is a lower
    bound of any plan; the search ends when the plan is within
    :data:`TOLERANCE` of the best bound seen.
    """
    # Slightly uneven demands keep sizes from running out together; steps that
    # change nothing, and circles of them, can't occur then.
    uneven = demand * (1 + 1e-7 * np.random.default_rng(1).random(len(demand)))
    basis, bound, best = _Basis(len(sizes)), 0.0, np.zeros(len(sizes))
    for met, pattern in _first_patterns(sizes, uneven, room):
        basis.replace(met, pattern, basis.times(pattern))
    times = np.maximum(basis.times(uneven), 0)
    while True:
        prices = basis.inverse.sum(axis=0)
        found, most = _good_patterns(sizes, prices, room)
        if (own := float((prices * demand).sum()) / max(most, 1.0)) > bound:
            bound, best = own, prices / max(most, 1.0)
        if not found or times.sum() <= (1 + TOLERANCE) * bound:
            return basis.patterns, np.maximum(basis.times(demand), 0), best
        for pattern in found:
            change = basis.times(pattern)
            if change.sum() <= 1 + TOLERANCE:  # its worth at the prices by now
                continue
            ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
            basis.replace(int(ratio.argmin()), pattern, change)
            times = np.maximum(basis.times(uneven), 0)


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and how often to use them, covering ``demand`` exactly.

    ``sizes`` ascend and are at most ``room``.
    """
    sizes, left = np.asarray(sizes, np.int64), np.asarray(demand, np.int64).copy()
    if not len(sizes):
        return []
    plan = []
    patterns, times, _ = fractional_plan(sizes, left, room)
    for pattern, n in zip(patterns.T, np.floor(times + 1e-9).astype(np.int64)):
        n = min([int(n), *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
        if n > 0:
            plan.append((pattern.copy(), n))
            left -= pattern * n
    while left.any():  # what rounding left over: largest first
        pattern, free = np.zeros_like(left), room
        for i in reversed(range(len(sizes))):
            pattern[i] = min(left[i], free // sizes[i])
            free -= int(pattern[i] * sizes[i])
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, n))
        left -= pattern * n
    return plan


def _slots(sizes: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Rows (size, first rank, first sequence, pieces per sequence, place in the sequence), sorted."""
    rank, sequence, rows = np.zeros(len(sizes), np.int64), 0, []
    for pattern, n in plan:
        place = 0
        for i in np.flatnonzero(pattern):
            rows.append((sizes[i], rank[i], sequence, pattern[i], place))
            rank[i] += pattern[i] * n
            place += pattern[i]
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _cutter(encoder, tokens: int, grain: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder().encode, TaskContext.get().partitionId()
        seen = np.zeros(tokens // grain + 2, np.int64)
        for rows, data, offsets in text_blocks(batches):
            ids, offsets = encode(data, offsets)
            length = np.diff(offsets)
            count = -(-length // tokens)
            document = np.repeat(np.arange(len(length)), count)
            start = (np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)) * tokens
            size = np.minimum(length[document] - start, tokens)
            units = -(-size // grain)
            nth = np.zeros(len(units), np.int64)
            for u in np.unique(units):
                at = np.flatnonzero(units == u)
                nth[at] = seen[u] + np.arange(len(at))
                seen[u] += len(at)
            # Pieces follow each other without gaps, so the ids are one buffer.
            ends = np.append(4 * (offsets[document] + start), 4 * len(ids))
            data = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(document)), pa.array(start), pa.array(size), pa.array(length[document]),
                 data.cast(pa.binary()), pa.array(units), pa.array(np.full(len(size), task)), pa.array(nth)],
                ["key", "start", "length", "doc_tokens", "ids", "units", "task", "nth"])
    return run


def _placer(slots: np.ndarray):
    first = (slots[:, 0] << 48) + slots[:, 1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece, units, rank = (c.to_numpy() for c in batch.columns)
            _, since, sequence, each, place = slots[np.searchsorted(first, (units << 48) + rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(sequence + (rank - since) // each), pa.array(place + (rank - since) % each)],
                ["piece", "sequence_id", "place"])
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id",
                   tokens: int = SEQUENCE_TOKENS, grain: int = GRAIN, with_ids: bool = True) -> DataFrame:
    """Assign every token of every document to a place in a sequence.

    Returns one row per piece of a document: ``key``, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``ids_crc32``, ``sequence_id`` and
    ``offset`` within the sequence.  Each document ends with ``end_id``; a NULL
    or empty text is that id alone.  Rows with equal keys are separate
    documents.  Other columns are ignored.  Without ``with_ids`` that column,
    most of the result, is left out.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = (f"key {dict(rows.dtypes)['key']}, start bigint, length bigint, doc_tokens bigint, ids binary, "
              "units bigint, task bigint, nth bigint")
    cut = rows.mapInArrow(_cutter(encoder_factory(spark, tokenizer_path, end_id), tokens, grain), schema)
    numbered = cut.select("*", F.crc32("ids").alias("ids_crc32"), F.monotonically_increasing_id().alias("piece"))
    pieces = keep(numbered if with_ids else numbered.drop("ids"), "document-pieces")

    # Pieces of one length are numbered across tasks: those of earlier tasks come first.
    counts = pieces.groupBy("units", "task").count()
    earlier = Window.partitionBy("units").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("units", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    histogram = sorted(pieces.groupBy("units").count().collect())  # at most tokens / grain rows
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots = _slots(sizes, plan_patterns(sizes, demand, tokens // grain))

    placed = (pieces.join(before, ["units", "task"])
              .select("piece", "units", (F.col("before") + F.col("nth")).alias("rank"))
              .mapInArrow(_placer(slots), "piece bigint, sequence_id bigint, place bigint"))
    sequence = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(pieces, "piece").select(
        F.col("key").alias(key), "start", "length", "doc_tokens", *(["ids"] if with_ids else []), "ids_crc32", "sequence_id",
        F.coalesce(F.sum("length").over(sequence), F.lit(0)).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_text_table(spark, data_dir, "documents"),
                          tokenizer_path or tokenizer_file("byte_bpe_50k.json"), end_id=0, with_ids=False)
