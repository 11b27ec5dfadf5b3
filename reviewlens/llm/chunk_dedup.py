"""Remove passages that an earlier document already has, by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash is
the largest within :data:`REACH` bytes to either side.  Whether a place is a
boundary depends on the bytes around it alone, so a passage is cut the same way
wherever it stands, and text inserted before it shifts no boundary within it.

Chunks are compared by digest; the first occurrence in key order stays.  Short
phrases repeat by chance, so a chunk goes only as part of a run of repeated
chunks of at least ``min_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.arrays import mix, span_hashes, text_blocks
from reviewlens.llm.tables import keep, read_text_table

REACH = 24
MIN_BYTES = 100


def _largest_of_next(values: np.ndarray, n: int) -> np.ndarray:
    """Largest of each value and the n - 1 after it; the end counts as 0."""
    out, width = values.copy(), 1
    while width < n:
        step = min(width, n - width)
        out[:-step] = np.maximum(out[:-step], out[step:])
        width += step
    return out


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text, its own end included; characters stay whole."""
    if len(data) <= REACH:
        return np.array([len(data)] if len(data) else [], np.int64)
    gear = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[data]
    for shift in (1, 2, 4, 8):  # after these, the hash covers 16 bytes
        gear[shift:] += gear[:-shift] << np.uint32(shift)
    score = gear << np.uint32(16) | gear >> np.uint32(16)  # bit 15 has seen all 16 bytes
    after = _largest_of_next(score, REACH + 1)
    before = _largest_of_next(score[::-1], REACH + 1)[::-1]
    at = np.flatnonzero((score[:-1] > after[1:]) & (score[:-1] >= before[:-1])) + 1
    while (inside := (data[np.minimum(at, len(data) - 1)] & 0xC0 == 0x80) & (at < len(data))).any():
        at = at + inside
    return np.unique(np.append(at, len(data)))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk; of equal chunks in a block of documents only the first competes with other blocks."""
    for rows, data, offsets in text_blocks(batches):
        ends = [chunk_ends(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        document = np.repeat(np.arange(len(ends)), [len(e) for e in ends])
        if not len(document):
            continue
        end = np.concatenate(ends)
        start = np.where(np.append(True, document[1:] != document[:-1]), 0, np.append(0, end[:-1]))
        digest = span_hashes(data, offsets[document] + start, offsets[document] + end)
        keys, texts = rows.column("key").to_pylist(), rows.column("text_hash").to_pylist()
        names = [((k is not None, k if k is not None else 0), t) for k, t in zip(keys, texts)]
        rank = {name: i for i, name in enumerate(sorted(set(names)))}
        rank = np.array([rank[name] for name in names])[document]
        order = np.lexsort((start, rank, digest))
        first = np.append(True, digest[order][1:] != digest[order][:-1])
        first = order[np.flatnonzero(first)[np.cumsum(first) - 1]]  # of each chunk in order: the first equal one
        repeated = np.zeros(len(order), bool)
        repeated[order] = (rank[first] != rank[order]) | (start[first] != start[order])
        # Repeated chunks are decided; their own number keeps them apart from all others.
        digest = np.where(repeated, mix(digest + mix(np.arange(len(digest), dtype=np.uint64))), digest)
        at = pa.array(document)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest.view(np.int64)), rows.column("key").take(at), rows.column("text_hash").take(at),
             pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(repeated)],
            ["digest", "key", "text_hash", "start", "end", "repeated"])


def _rebuild(min_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            texts, removed, spans = [], [], []
            for i, chunks in enumerate(rows.column("chunks").to_pylist()):
                text, runs = data[offsets[i]:offsets[i + 1]].tobytes(), []
                for chunk in chunks or []:
                    if runs and runs[-1][1] == chunk["start"]:
                        runs[-1][1] = chunk["end"]
                    else:
                        runs.append([chunk["start"], chunk["end"]])
                runs = [r for r in runs if r[1] - r[0] >= min_bytes]
                edges = [0, *(x for r in runs for x in r), len(text)]
                texts.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if runs else text)
                removed.append(sum(b - a for a, b in runs))
                spans.append(len(runs))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["row", "text", "n_bytes", "n_removed", "n_spans"])
    return run


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id",
                             min_bytes: int = MIN_BYTES) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``.

    Adds ``n_bytes`` (of the input text), ``n_removed`` (bytes) and ``n_spans``
    (passages cut out), replacing columns of these names.  "Earlier" means a
    smaller key, or an earlier place in the same text; NULL keys come first.
    Rows with equal key and text are the same document and are treated alike.
    A NULL text gives an empty one.
    """
    added = ["n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c != text and c not in added]
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.struct(*others).alias("row"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    kind = dict(rows.dtypes)
    chunks = rows.select("key", "text_hash", "text").mapInArrow(
        _chunks, f"digest bigint, key {kind['key']}, text_hash bigint, start int, end int, repeated boolean")
    place = F.struct("key", "text_hash", "start")
    found = chunks.select("*", (F.min(place).over(Window.partitionBy("digest")) < place).alias("later"))
    chunk = F.struct("start", "end")
    repeated = keep(found.where("repeated or later").groupBy("key", "text_hash").agg(
        F.array_sort(F.collect_set(chunk)).alias("chunks")), "repeated-chunks")
    joined = rows.alias("d").join(repeated.alias("r"), F.expr("d.text_hash = r.text_hash and d.key <=> r.key"), "left")
    built = joined.select("d.text", "d.row", "r.chunks").mapInArrow(
        _rebuild(min_bytes), f"row {kind['row']}, text string, n_bytes bigint, n_removed bigint, n_spans bigint")
    return built.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c)
                          for c in docs.columns if c not in added], *added)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier one has."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "text")
