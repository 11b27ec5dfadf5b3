"""Quality rules judged per document and per host.

Every document is measured and tested against a few rules.  One failing page
says little about a site, and a site with three pages says little about its
pages, so hosts are judged by their shrunken failure rate: the failures of a
host are combined with a beta prior fitted to the rates of all hosts (empirical
Bayes).  A host whose shrunken rate exceeds ``max_host_rate`` is rejected, and
that verdict is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import (per_document, sorted_counts, span_hashes, text_blocks, window_hashes,
                                   word_spans)
from reviewlens.llm.tables import keep, read_text_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What a document must not exceed; each rule is SQL over the measures.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 50 * n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}


def _keys_by_document(keys: np.ndarray, document: np.ndarray, n: int) -> tuple[np.ndarray, np.uint64]:
    """Keys that are equal only within a document; the low bits under the mask name it."""
    bits = max(1, int(n - 1).bit_length())
    mask = np.uint64((1 << bits) - 1)
    return (keys & ~mask) | document.astype(np.uint64), mask


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per document, lines with a word that are equal to an earlier line."""
    n = len(offsets) - 1
    newlines = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], newlines + 1]))
    starts = starts[starts < len(data)]
    # A line ends at its newline or with its document.
    ends = np.append(starts, len(data))[1:]
    document = np.searchsorted(offsets, starts, "right") - 1
    ends = ends - (data[ends - 1] == 10)
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    starts, ends, document = starts[words > 0], ends[words > 0], document[words > 0]
    keys, mask = _keys_by_document(span_hashes(data, starts, ends), document, n)
    distinct, counts = sorted_counts(keys)
    return np.bincount((distinct & mask).astype(np.int64), counts - 1, n).astype(np.int64)


def _repeated_words(hashes: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Per document, words that lie in a window of words found at least twice in it."""
    n = len(first_word) - 1
    windows = window_hashes(hashes, WINDOW_WORDS)
    document = np.repeat(np.arange(n), np.diff(first_word))
    inside = np.flatnonzero(document[:len(windows)] == document[WINDOW_WORDS - 1:])
    keys, _ = _keys_by_document(windows[inside], document[inside], n)
    distinct, counts = sorted_counts(keys)
    repeated = distinct[counts > 1]
    if not len(repeated):
        return np.zeros(n, np.int64)
    at = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    found = inside[repeated[at] == keys]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW_WORDS, -1)
    return per_document(np.cumsum(edges)[:-1] > 0, first_word)


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = np.isin(np.arange(256), list(SYMBOLS.encode()))
    for rows, data, offsets in text_blocks(batches):
        starts, ends, first_word = word_spans(data, offsets)
        characters = ((data & 0xC0) != 0x80) & (data != 32) & ((data < 9) | (data > 13))
        measures = [np.diff(first_word), per_document(characters, offsets), per_document(symbols[data], offsets),
                    _repeated_lines(data, offsets, starts),
                    _repeated_words(span_hashes(data, starts, ends), first_word)]
        yield pa.RecordBatch.from_arrays([*rows.drop_columns(["text"]).columns,
                                          *[pa.array(m.astype(np.int64)) for m in measures]],
                                         [*rows.drop_columns(["text"]).schema.names, *MEASURES])


def measure_documents(docs: DataFrame, text: str = "text", host: str | None = "source",
                      key: str = "doc_id") -> DataFrame:
    """``key``, ``host`` and the measures of every row; a NULL text has no words."""
    rows = docs.select(F.col(key).alias("key"), (F.col(host) if host else F.lit(None)).cast("string").alias("host"),
                       F.col(text).cast("string").alias("text"))
    kind = dict(rows.dtypes)["key"]
    measured = rows.mapInArrow(_measure, f"key {kind}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES))
    return measured.withColumnRenamed("key", key)


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the shrunken failure rate.

    The beta prior has the mean of all hosts' failures and a weight estimated
    by moments from how much the hosts' rates vary beyond chance; where they
    don't vary more than chance, the prior outweighs every host.
    """
    failed = F.expr(" or ".join(f"({rule})" for rule in RULES.values()))
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("documents"),
                                         F.sum(failed.cast("bigint")).alias("failures"))
    mean = F.col("all_failures") / F.col("all_documents")
    totals = hosts.agg(F.sum("documents").alias("all_documents"), F.sum("failures").alias("all_failures"),
                       F.sum(F.col("documents") * F.col("documents")).alias("squares"), F.count(F.lit(1)).alias("hosts"),
                       F.sum(F.col("failures") * F.col("failures") / F.col("documents")).alias("spread"))
    # Weighted variance between hosts: within-host chance is mean * (1 - mean) / documents.
    chance = mean * (1 - mean)
    between = ((F.col("spread") - F.col("all_documents") * mean * mean - (F.col("hosts") - 1) * chance)
               / (F.col("all_documents") - F.col("squares") / F.col("all_documents")))
    weight = F.when(between > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.col("all_documents").cast("double"))
    prior = totals.select(mean.alias("prior_mean"), F.coalesce(weight, F.lit(1.0)).alias("prior_weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(  # the prior is a single row
        "host", "documents", "failures",
        ((F.col("failures") + F.col("prior_mean") * F.col("prior_weight"))
         / (F.col("documents") + F.col("prior_weight"))).alias("host_rate"))


def judge_documents(docs: DataFrame, text: str = "text", host: str | None = "source", key: str = "doc_id",
                    max_host_rate: float = 0.5) -> DataFrame:
    """Measures, rule failures and verdict of every document.

    Returns one row per input row: ``key``, ``host``, the measures,
    ``failed_rules`` (names), ``host_rate``, ``base_failed`` (too short or
    repetitive) and ``kept``.  A document is kept if it passes the base rules
    and its host is not rejected.  Documents without a host form one group.
    An empty table gives an empty result; other columns are ignored.
    """
    measured = keep(measure_documents(docs, text, host, key), "document-measures")
    rates = host_rates(measured).select(F.col("host").alias("rated_host"), "host_rate")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host")
    failures = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]))
    base_failed = F.expr(f"({RULES['too_short']}) or ({RULES['repetitive']})")
    return judged.select("*", failures.alias("failed_rules"), base_failed.alias("base_failed"),
                         (~base_failed & (F.col("host_rate") <= max_host_rate)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document, with its host's failure rate."""
    return judge_documents(read_text_table(spark, data_dir, "documents")).select(
        "doc_id", *MEASURES, "base_failed", "kept", "host_rate", "failed_rules")
