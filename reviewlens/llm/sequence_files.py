"""Token ids in binary files for training, readable at any place without copying.

The ids of all documents, in ascending key order, form one long stream.  It is
cut into sequences of equal length and written as Arrow IPC files whose record
batches hold two fixed-size-list columns: the ids and a mask that is false for
padding (at the end of a file only).  Because every list has the same length
and every batch the same number of lists, the place of any token follows from
its number, and a memory-mapped file yields it without parsing or copying.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.arrays import text_blocks
from reviewlens.llm.tables import keep, new_folder, read_text_table
from reviewlens.llm.tokens import encoder_factory, tokenizer_file

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 1024


def _batch(ids: np.ndarray, tokens: int) -> pa.RecordBatch:
    """Record batch of whole sequences; the last one is padded with zeros."""
    padding = -len(ids) % tokens
    mask = np.ones(len(ids) + padding, bool)
    mask[len(ids):] = False
    ids = np.concatenate([ids, np.zeros(padding, ids.dtype)])
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(c), tokens) for c in (ids, mask)],
                                      ["ids", "mask"])


def _writer(folder: str, encoder, wide: bool, tokens: int):
    kind = np.uint32 if wide else np.uint16
    full = tokens * BATCH_SEQUENCES

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder().encode, TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name = f"{uuid.uuid4().hex}.arrow"
        waiting, written = np.zeros(0, kind), 0
        with files.open_output_stream(f"{root}/{name}") as out, \
                pa.ipc.new_file(out, _batch(waiting, tokens).schema) as file:
            for rows, data, offsets in text_blocks(batches):
                ids, offsets = encode(data, offsets)
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(np.full(n, shard)), pa.array([f"{folder}/{name}"] * n),
                     pa.array(written + len(waiting) + offsets[:-1]), pa.array(np.diff(offsets))],
                    ["key", "shard", "path", "offset", "n_tokens"])
                waiting = np.concatenate([waiting, ids.astype(kind)])
                while len(waiting) >= full:
                    file.write_batch(_batch(waiting[:full], tokens))
                    waiting, written = waiting[full:], written + full
            if len(waiting):
                file.write_batch(_batch(waiting, tokens))
    return run


def write_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                    text: str = "text", key: str = "doc_id", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Write the ids of all documents in ascending key order; return where each document lies.

    One row per document: ``key``, ``path``, ``offset`` (ids before it in the
    file), ``start`` (ids of all documents before it) and ``n_tokens``, its
    ``end_id`` included.  NULL keys come first; a NULL text is empty.  Ids take
    two bytes if the vocabulary allows it.  Only files named in the result are
    complete.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    folder = folder or new_folder(spark, "sequences")
    wide = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) > 1 << 16
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    index = keep(ordered.mapInArrow(
        _writer(folder, encoder_factory(spark, tokenizer_path, end_id), wide, tokens),
        f"key {dict(rows.dtypes)['key']}, shard bigint, path string, offset bigint, n_tokens bigint"), "sequence-index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return index.join(before, "shard").select(
        F.col("key").alias(key), "path", "offset", (F.col("before") + F.col("offset")).alias("start"), "n_tokens")


class SequenceFile:
    """Random access to the ids in one file."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name)
        self.file, self.number = pa.ipc.open_file(source), None
        self.full = self.file.schema.field("ids").type.list_size * BATCH_SEQUENCES

    def ids(self, offset: int, n: int) -> np.ndarray:
        """``n`` ids from ``offset`` on; a view of the file unless they cross a batch."""
        parts = []
        while n > 0:
            number, first = divmod(offset, self.full)
            if number != self.number:
                self.number, self.values = number, self.file.get_batch(number).column("ids").values.to_numpy()
            parts.append(self.values[first:first + n])
            offset, n = offset + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file, names = None, None, ["key", "start", "n_tokens", "ids"]
    for batch in batches:
        waiting, size = [], 0
        for i, (name, offset, n) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("path", "offset", "n_tokens")])):
            if name != path:
                path, file = name, SequenceFile(name)
            waiting.append(file.ids(offset, n).astype("<u4").tobytes())
            size += 4 * n
            if size > 8 << 20 or i == batch.num_rows - 1:
                rows = batch.slice(i + 1 - len(waiting), len(waiting))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names[:3]), pa.array(waiting, pa.binary())], names)
                waiting, size = [], 0


def read_sequences(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ids of every document in ``index``, read back from the files.

    Returns ``key``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit).  The documents of a file are read by one task, in file order.
    """
    rows = index.withColumnRenamed(key, "key").select("key", "path", "offset", "start", "n_tokens")
    found = rows.repartition("path").sortWithinPartitions("path", "offset").mapInArrow(
        _read, f"key {dict(rows.dtypes)['key']}, start bigint, n_tokens bigint, ids binary")
    return found.withColumnRenamed("key", key)


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token sequences and list what the files hold."""
    index = write_sequences(read_text_table(spark, data_dir, "documents"),
                            tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_sequences(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
