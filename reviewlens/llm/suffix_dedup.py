"""Remove every byte that lies in a long string which occurs earlier in the collection.

A string of ``length`` bytes is repeated if the same bytes start at an earlier
place (a smaller key, or earlier in the same text).  All of them are found,
down to the byte:

1. **Anchors.**  Of the 32-byte strings within any window of ``length`` bytes,
   the one with the smallest hash is an anchor, so equal windows share an
   anchor.  Anchors that occur once are done with.
2. **Contexts.**  All windows with a given anchor lie in its context, the bytes
   up to ``length - 32`` to either side.  Of equal contexts the first stands for
   all, and the others are repeated as a whole.
3. **Comparison.**  Different contexts of an anchor are compared through their
   Burrows-Wheeler transform.  Starting from the empty string, intervals of
   equal beginnings are extended backwards by one byte at a time, all intervals
   of a length together.  This gives the common prefixes of neighbouring
   suffixes in increasing order and stops at ``length``: whatever has no value
   by then belongs to a repeated string.

Anchors with very many different contexts (a common line in changing
surroundings) are compared by hashes of their windows instead, which spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reviewlens.llm.arrays import mix, span_hashes, text_blocks
from reviewlens.llm.tables import keep, read_text_table

LENGTH = 100
ANCHOR = 32

# Most contexts of one anchor that are compared in one transform, and its size.
CONTEXTS = 8192
TRANSFORM_BYTES = 1 << 21

_WHOLE, _COMPARE, _WINDOWS = 0, 1, 2


def _sliding(values: np.ndarray, n: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every n consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


def _thinned(at: np.ndarray, hashes: np.ndarray, span: int) -> np.ndarray:
    """Leave out anchors between two equal ones that every window around them has."""
    same = hashes[1:] == hashes[:-1]
    if not (same[1:] & same[:-1]).any():
        return at
    kept = [0]
    for i in range(1, len(at)):
        if i + 1 == len(at) or not (hashes[kept[-1]] == hashes[i] == hashes[i + 1] and at[i + 1] - at[kept[-1]] <= span):
            kept.append(i)
    return at[kept]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of one text's anchors."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes, span = span_hashes(data, starts, starts + ANCHOR), length - ANCHOR + 1
    least = _sliding(hashes, span, np.minimum)
    edge = np.zeros(span - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), span, np.maximum) == hashes)
    at = _thinned(at, hashes[at], span)
    return at, hashes[at]


def _first_equal(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """For each key, the place of the equal key that comes first by ``order``."""
    by = np.lexsort((*reversed(order), keys))
    new = np.append(True, keys[by][1:] != keys[by][:-1])
    first = np.empty(len(keys), np.int64)
    first[by] = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _find_anchors(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = length - ANCHOR
        for rows, data, offsets in text_blocks(batches):
            found = [anchors(data[a:b], length) for a, b in zip(offsets[:-1], offsets[1:])]
            number = np.repeat(rows.column("number").to_numpy(), [len(at) for at, _ in found])
            document = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
            at, anchor = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
            begin = np.maximum(at - reach, 0)
            end = np.minimum(at + length, np.diff(offsets)[document])
            context = span_hashes(data, offsets[document] + begin, offsets[document] + end)
            # Of equal contexts in this block, only the first competes with other blocks.
            repeated = _first_equal(context, number, at) != np.arange(len(at))
            anchor = np.where(repeated, mix(context + mix(np.arange(len(at), dtype=np.uint64))), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), pa.array(number),
                 pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(repeated)],
                ["anchor", "context", "number", "begin", "end", "repeated"])
    return run


def _cut_contexts(length: int):
    """Contexts to compare, or the hashes of their windows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            anchor, number, begin, content, windows = [], [], [], [], []
            for i, (n, contexts) in enumerate(zip(rows.column("number").to_pylist(), rows.column("contexts").to_pylist())):
                for c in contexts:
                    a, b = offsets[i] + c["begin"], offsets[i] + c["end"]
                    if c["kind"] == _COMPARE:
                        anchor.append(c["anchor"])
                        number.append(n)
                        begin.append(c["begin"])
                        content.append(data[a:b].tobytes())
                    else:
                        windows.append((n, c["begin"], a, b - length + 1))
            repeated = np.zeros(len(anchor), bool)
            if windows:
                n, first, a, b = np.array(windows, np.int64).T
                count = b - a
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start, n, place = np.repeat(a, count) + inner, np.repeat(n, count), np.repeat(first, count) + inner
                hashes = span_hashes(data, start, start + length)
                first = _first_equal(hashes, n, place)
                again = (n[first] != n) | (place[first] != place)
                hashes = np.where(again, mix(hashes + mix(start.astype(np.uint64))), hashes)
                anchor = np.concatenate([np.array(anchor, np.int64), hashes.view(np.int64)])
                number, begin = np.concatenate([np.array(number, np.int64), n]), np.concatenate([np.array(begin, np.int64), place])
                repeated, content = np.concatenate([repeated, again]), content + [None] * len(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(number, pa.int64()), pa.array(begin, pa.int64()),
                 pa.array(content, pa.binary()), pa.array(repeated)], ["anchor", "number", "begin", "content", "repeated"])
    return run


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``length + 1`` symbols.

    The text goes round: its end is followed by its beginning.  Fewer than 2**21 symbols: two ranks and a place fit into one sortable word.
    """
    n, bits = len(text), np.uint64(21)
    place, covered = np.arange(n, dtype=np.uint64), 5
    padded = np.resize(text, n + 5).astype(np.uint64)
    key = padded[:n]
    for k in range(1, 5):
        key = key << np.uint64(8) | padded[k:n + k]
    while True:
        ordered = np.sort(key << bits | place)
        suffixes = (ordered & np.uint64((1 << 21) - 1)).astype(np.int64)
        ordered >>= bits
        if covered > length:
            return suffixes
        rank = np.empty(n, np.uint64)
        rank[suffixes] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])).astype(np.uint64)
        key = rank << bits | np.roll(rank, -covered)
        covered *= 2


def bounded_prefixes(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it, as far as it is below ``length``."""
    n = len(text)
    transform = text[suffixes - 1]
    step = np.empty(n, np.int64)  # from a suffix to the one that starts a byte earlier
    step[np.argsort(transform, kind="stable")] = np.arange(n)
    prefix = np.full(n + 1, length)
    prefix[[0, n]] = 0
    low, high = np.array([0]), np.array([n])
    for value in range(length):
        if not len(low):
            break
        # Bytes before the suffixes of each interval, with their first and last places.
        width = high - low
        rows = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
        interval = np.repeat(np.arange(len(low)), width).astype(np.uint64)
        key = np.sort((interval << np.uint64(8) | transform[rows]) << np.uint64(21) | rows.astype(np.uint64))
        group = key >> np.uint64(21)
        edge = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        rows = (key & np.uint64((1 << 21) - 1)).astype(np.int64)
        low, high = step[rows[edge]], step[rows[np.append(edge[1:], len(rows)) - 1]] + 1
        new = prefix[high] == length
        low, high = low[new], high[new]
        prefix[high] = value
    return prefix[:n]


def repeated_windows(contents: list[bytes], numbers: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and place of every window in the contents that also occurs earlier in them."""
    sizes = np.array([len(c) + 1 for c in contents])
    text = np.frombuffer(b"\xff".join(contents) + b"\xff", np.uint8)  # 0xFF is never part of UTF-8
    suffixes = suffix_order(text, length)
    again = bounded_prefixes(text, suffixes, length) >= length
    member = again | np.append(again[1:], False)
    again, suffixes = again[member], suffixes[member]
    content = np.repeat(np.arange(len(sizes)), sizes)[suffixes]
    offset = suffixes - (np.cumsum(sizes) - sizes)[content]
    valid = offset + length < sizes[content]
    group, content, offset = np.cumsum(~again)[valid], content[valid], offset[valid]
    if not len(group):
        return numbers[:0], begins[:0]
    number, place = numbers[content], begins[content] + offset
    order = np.unique(number, return_inverse=True)[1].astype(np.int64) << 40 | place
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(group))))
    return number[order > earliest], place[order > earliest]


def _spans(numbers: np.ndarray, places: np.ndarray, length: int) -> pa.RecordBatch:
    """Windows as spans of bytes, overlapping ones joined."""
    by = np.lexsort((places, numbers))
    numbers, places = numbers[by], places[by]
    new = np.flatnonzero(np.append(True, (numbers[1:] != numbers[:-1]) | (places[1:] > places[:-1] + length))[:len(by)])
    last = np.append(new[1:], len(by))[:len(new)] - 1
    return pa.RecordBatch.from_arrays([pa.array(numbers[new]), pa.array(places[new].astype(np.int32)),
                                       pa.array((places[last] + length).astype(np.int32))], ["number", "begin", "end"])


def _compare(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive by anchor; the contexts of an anchor are compared together."""
        group, done, waiting, size, last = [], [], [], 0, None

        def flush(part: list[tuple]) -> Iterator[pa.RecordBatch]:
            if len(part) > 1:
                number, begin, content = zip(*part)
                yield _spans(*repeated_windows(list(content), np.array(number), np.array(begin), length), length)

        for batch in batches:
            for anchor, number, begin, content, repeated in zip(*[c.to_pylist() for c in batch.columns]):
                if anchor != last:
                    own = sum(len(c) + 1 for _, _, c in group)
                    if size + own >= TRANSFORM_BYTES:
                        yield from flush(waiting)
                        waiting, size = [], 0
                    if len(group) > 1:
                        waiting, size = waiting + group, size + own
                    group, last, first = [], anchor, (number, begin)
                if content is not None:
                    group.append((number, begin, content))
                elif repeated or (number, begin) != first:
                    done.append((number, begin))
            if done:
                yield _spans(*np.array(done, np.int64).T, length)
                done = []
        if size + sum(len(c) + 1 for _, _, c in group) >= TRANSFORM_BYTES:
            yield from flush(waiting)
            waiting = []
        yield from flush(waiting + group)
    return run


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        kept, removed, spans = [], [], []
        for i, found in enumerate(rows.column("spans").to_pylist()):
            text, runs = data[offsets[i]:offsets[i + 1]].tobytes(), []
            for span in found or []:
                if runs and span["begin"] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span["end"])
                else:
                    runs.append([span["begin"], span["end"]])
            edges = [0, *(x for r in runs for x in r), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(sum(b - a for a, b in runs))
            spans.append(len(runs))
        yield pa.RecordBatch.from_arrays(
            [rows.column("key"), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64())], ["key", "kept", "n_bytes", "n_removed", "n_spans"])


def _numbered(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key``, ``text`` and ``number``, which is unique and grows with the key."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    if isinstance(rows.schema["key"].dataType, (T.LongType, T.IntegerType)):
        if rows.groupBy("key").count().where("count > 1 or key is null").isEmpty():
            return rows.withColumn("number", F.col("key").cast("bigint"))
    number = F.monotonically_increasing_id()  # in sorted order
    return keep(rows.orderBy("key", "text").withColumn("number", number), "numbered-texts")


def remove_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``key``, ``kept`` (remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    Whether a string is repeated is judged on the input, not on what is left.
    A NULL text is empty.  NULL keys come first; rows with equal keys are
    ordered by their text.  ``kept`` may begin or end within a character.
    Other columns are ignored.
    """
    if length <= ANCHOR or length > 160:
        raise ValueError(f"length must be above {ANCHOR} and at most 160")
    rows = _numbered(docs, text, key)
    found = rows.select("number", "text").mapInArrow(
        _find_anchors(length), "anchor bigint, context bigint, number bigint, begin int, end int, repeated boolean")
    anchor, context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    place = F.struct("number", "begin")
    found = found.select(
        "*", F.count(F.lit(1)).over(anchor).alias("n"), F.min(place).over(context).alias("first"),
        (F.min("context").over(anchor) != F.max("context").over(anchor)).alias("differ")).where("n > 1 or repeated")
    kind = (F.when(F.col("repeated") | (place > F.col("first")), _WHOLE)
            .when(F.col("differ") & (F.col("n") <= CONTEXTS), _COMPARE).when(F.col("differ"), _WINDOWS))
    found = keep(found.select("anchor", "number", "begin", "end", kind.alias("kind")).where("kind is not null"), "contexts")

    to_compare = found.where(F.col("kind") != _WHOLE).groupBy("number").agg(
        F.collect_list(F.struct("anchor", "begin", "end", "kind")).alias("contexts"))
    contexts = rows.join(to_compare, "number").select("number", "text", "contexts").mapInArrow(
        _cut_contexts(length), "anchor bigint, number bigint, begin bigint, content binary, repeated boolean")
    compared = contexts.repartition("anchor").sortWithinPartitions("anchor", "number", "begin").mapInArrow(
        _compare(length), "number bigint, begin int, end int")
    spans = found.where(F.col("kind") == _WHOLE).select("number", "begin", "end").union(compared)
    spans = keep(spans.groupBy("number").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans")), "repeated-spans")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.join(spans, "number", "left").select("key", "text", "spans").mapInArrow(
        _remove, f"key {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").withColumnRenamed("key", key)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    left = remove_repeated_strings(read_text_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
