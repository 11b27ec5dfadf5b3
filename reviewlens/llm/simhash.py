"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit *i* is set if more than half of the document's
word shingles have bit *i* set in their hash, so similar texts differ in few
bits.  Two fingerprints within ``radius`` bits are linked, and linked
fingerprints form groups.

Finding the links: the bits are cut into ``radius + 2`` parts.  At most
``radius`` parts can differ, so linked fingerprints agree in at least two
parts, and only fingerprints that share a pair of parts are compared.  That
comparison is bit-sliced: bit *i* of 64 fingerprints lies in one machine word,
an exclusive or compares 64 pairs at once, carry-save counters add up the
differences, and words whose 64 pairs all exceed the radius are given up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.tables import keep, read_text_table

SHINGLE_WORDS = 4
RADIUS = 4

# Fingerprints compared with each other in one go; larger groups are split.
BLOCK = 8192


def fingerprint(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 if it has no words."""
    tokens = (text or "").encode().lower().split()  # bytes: lowers A-Z, splits at ASCII white space
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, min(words, len(tokens)) - 1)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())], np.uint64)
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``fingerprint`` (bigint) of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {dict(rows.dtypes)['key']}, fingerprint bigint").withColumnRenamed("key", key)


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows; bit j of row i's words is bit i of value j."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = np.concatenate([bits, np.zeros((-len(values) % 64, 64), np.uint8)])
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which place j holds what was at place j + by."""
    words, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    n = planes.shape[1] - words
    if n > 0:
        out[:, :n] = planes[:, words:] >> np.uint64(bits)
        if bits and n > 1:
            out[:, :n - 1] |= planes[:, words + 1:] << np.uint64(64 - bits)
    return out


def _near(planes: np.ndarray, by: int, valid: np.ndarray, radius: int) -> np.ndarray:
    """Places j, valid ones only, where values j and j + by differ in at most ``radius`` bits."""
    words = np.flatnonzero(valid)
    alive = valid[words]
    counters = [np.zeros(len(words), np.uint64) for _ in range(radius.bit_length())]
    for first in range(0, 64, 8):
        if not len(words):
            break
        lo, hi = int(words[0]), int(words[-1]) + 1
        part = planes[first:first + 8]
        differ = (part[:, lo:hi] ^ _shifted(part[:, lo:], by)[:, :hi - lo])[:, words - lo]
        for k in range(0, 8, 2):
            # Two planes and the lowest counter add up to a sum and one carry.
            one, two = differ[k], differ[k + 1]
            either = one ^ two
            carry = (one & two) | (either & counters[0])
            counters[0] = counters[0] ^ either
            for i in range(1, len(counters)):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            alive = alive & ~carry  # beyond what the counters hold
        # Compare the counters with the radius, highest bit first.
        above, equal = np.zeros_like(alive), ~np.zeros_like(alive)
        for i in reversed(range(len(counters))):
            if radius >> i & 1:
                equal &= counters[i]
            else:
                above |= equal & counters[i]
                equal &= ~counters[i]
        alive = alive & ~above
        left = np.flatnonzero(alive)
        if len(left) < len(words):
            words, alive, counters = words[left], alive[left], [c[left] for c in counters]
    bits = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def link_groups(values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, whatever is connected by distances up to ``radius``.

    ``groups`` is sorted.  Returns places ``a`` and ``b``; there are fewer
    links than values, however many pairs are near.
    """
    parent = np.arange(len(values))
    size = np.bincount(np.unique(groups, return_inverse=True)[1]) if len(groups) else np.zeros(0, int)
    size = np.repeat(size, size)
    place, by, planes, compact_at = parent, 1, None, 1
    while True:
        if by == compact_at:  # groups that are too small for this and larger steps go
            place = place[size[place] > by]
            if not len(place):
                break
            planes, own, compact_at = _planes(values[place]), groups[place], by * 2
        same = np.zeros(planes.shape[1] * 64, np.uint8)
        same[:max(0, len(own) - by)] = own[by:] == own[:-by]
        if not same.any():
            break
        at = _near(planes, by, np.packbits(same, bitorder="little").view(np.uint64), radius)
        a, b = parent[place[at]], parent[place[at + by]]
        if (new := a != b).any():
            for x, y in set(zip(a[new].tolist(), b[new].tolist())):
                while parent[x] != x:
                    x = int(parent[x])
                while parent[y] != y:
                    y = int(parent[y])
                parent[max(x, y)] = min(x, y)
            parent = _roots(parent)
        by += 1
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return linked, parent[linked]


def _link(radius: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by group; a group is held together across batches."""
        groups, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(until: int) -> pa.RecordBatch:
            a, b = link_groups(values[:until], groups[:until], radius)
            return pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))],
                                              ["a", "b"])

        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if len(groups) > 8 * BLOCK:
                until = int(np.searchsorted(groups, groups[-1]))
                yield links(until)
                groups, values = groups[until:], values[until:]
        yield links(len(groups))
    return run


def near_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints linked within ``radius`` bits.

    A group of fingerprints that share two parts can hold a large share of all
    rows.  Groups above :data:`BLOCK` are split into blocks, and every pair of
    blocks is compared by a task of its own.
    """
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]
    value = F.col("fingerprint")
    keyed = values.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("part"))
    large = keyed.groupBy("part").count().where(F.col("count") > BLOCK).select(
        "part", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    groups = (keyed.join(large, "part", "left")
              .select("fingerprint", "part", block.alias("block"),
                      F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0)))).alias("other"))
              .select(F.when(F.col("block").isNull(), F.col("part")).otherwise(
                  F.xxhash64("part", F.least("block", "other"), F.greatest("block", "other"))).alias("part"),
                      "fingerprint"))
    return (groups.repartition("part").sortWithinPartitions("part")
            .mapInArrow(_link(radius), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    The component is named by the smallest key in it.  Equal fingerprints are
    compared once, so thousands of copies cost no more than one.  A text
    without words (or NULL) has fingerprint 0 and is linked like any other;
    rows with equal keys each get a row; a component whose keys are all NULL
    has a NULL id.  Other columns are ignored.
    """
    if not 1 <= radius <= 30:
        raise ValueError("radius must be between 1 and 30")
    found = keep(fingerprints(docs, text, key, words), "fingerprints").withColumnRenamed(key, "key")
    distinct = keep(found.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    members = connected_components(near_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = grouped.join(named, "component").select("fingerprint", "component_id")
    return found.join(ids, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_text_table(spark, data_dir, "documents"))
