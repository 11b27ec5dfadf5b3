"""Score texts by how well a byte model predicts them (prediction by partial matching).

The model is a trie of byte contexts up to :data:`ORDER` bytes long with the
counts of the bytes that followed.  A byte is predicted from the longest
context; if it never followed there, the model *escapes* to the next shorter
one, where the bytes already ruled out no longer take part.  The chance to
escape is half a count for every different byte that followed a context, and the
last resort is an even chance for all bytes.  The sum of the logarithms is the
probability of the text, and its negative the length of the compressed text.

The counts come from all training documents, and every context counts, however
rare.  The bytes that are frequent after their context, a bounded number, are
sent to the tasks with their probabilities.  The others are looked up in the
trie, which is dealt by the last two bytes of the context: all longer contexts
that a byte can meet on its way down end in the same two bytes.  A
word-frequency model over the same documents gives a baseline; its frequent
words are sent to the tasks as well, and rare ones are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.llm.arrays import lower_ascii, per_document, sorted_counts, span_hashes, text_blocks, word_spans, worker_cache
from reviewlens.llm.tables import keep, read_text_table

ORDER = 5
TRIE_SHARE = 1 << 23
WORD_SHARE = 1 << 20

# Counts a task gathers before it passes them on.
GATHERED = 4 << 20

# Trie entries a task looks bytes up in at a time, unless one pair of bytes has more.
TRIE_BLOCK = 1 << 20

END = 0xFF  # ends a text and stands before its first byte; never part of UTF-8

_GRAM, _WORD, _TEXT = 0, 1, 2


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and text end with the ``ORDER`` bytes before it, and each document's first one."""
    n = len(offsets) - 1
    stream = np.full(len(data) + ORDER * (n + 1), END, np.uint8)
    stream[np.arange(len(data)) + np.repeat(ORDER * np.arange(1, n + 1), np.diff(offsets))] = lower_ascii(data)
    grams = stream[:-ORDER].astype(np.uint64)
    for k in range(1, ORDER + 1):
        grams = grams << np.uint64(8) | stream[k:len(stream) - ORDER + k]
    coded = np.ones(len(grams), bool)
    ends = offsets[1:] + ORDER * np.arange(n)
    for k in range(1, ORDER):
        coded[ends + k] = False
    coded[ends[-1] + 1:] = False
    return grams[coded], offsets + np.arange(n + 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_GRAM: [], _WORD: []}

    def merged(kind: int) -> None:
        gathered[kind] = [_summed(*(np.concatenate(c) for c in zip(*gathered[kind])))]

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts.astype(np.int64))], ["kind", "key", "n"])

    texts = 0
    for _, data, offsets in text_blocks(batches):
        texts += len(offsets) - 1
        starts, ends, _ = word_spans(data, offsets)
        for kind, keys in ((_GRAM, _grams(data, offsets)[0]), (_WORD, span_hashes(lower_ascii(data), starts, ends))):
            if len(keys):
                gathered[kind].append(sorted_counts(keys))
            if sum(len(k) for k, _ in gathered[kind]) > GATHERED:
                merged(kind)
                if len(gathered[kind][0][0]) > GATHERED // 2:
                    yield rows(kind, *gathered[kind][0])
                    gathered[kind] = []
    for kind in gathered:
        if gathered[kind]:
            merged(kind)
            yield rows(kind, *gathered[kind][0])
    yield rows(_TEXT, np.zeros(1, np.uint64), np.array([texts]))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of every wanted key in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class ByteModel:
    """The trie as sorted arrays, one set per context length.

    ``counts[k]`` holds the keys (context of k bytes, then the byte) and counts.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.keys = [k for k, _ in counts]
        self.count = [np.log(n - 0.5) for _, n in counts]
        self.contexts, self.escape, self.alone, self.entered = [], [], [], []
        texts = int(counts[0][1][counts[0][0] == END].sum())
        above = None
        for k, (keys, n) in enumerate(counts):
            contexts, own = np.unique(keys >> np.uint64(8), return_inverse=True)
            different = np.bincount(own, minlength=len(contexts))
            known = np.bincount(own, n, len(contexts))
            if k == 0:
                total = known
            else:
                start = np.uint64((1 << 8 * k) - 1)  # the context before a text
                at = _find(counts[k - 1][0], contexts)
                total = np.maximum(np.where(contexts == start, texts, np.where(at >= 0, counts[k - 1][1][at], 0)), known)
            weight = total.astype(float)
            self.contexts.append(contexts)
            self.escape.append(np.log(np.maximum(total - known + 0.5 * different, 0.5)))
            self.alone.append(np.log(np.maximum(weight, 0.5)))
            if k == 0:
                self.entered.append(None)
            else:
                # Coming from this context, the shorter one is without the bytes known here.
                shorter = np.uint64((1 << 8 * k) - 1)
                ruled_out = np.bincount(own, counts[k - 1][1][_find(counts[k - 1][0], keys & shorter)] - 0.5, len(contexts))
                parent = _find(self.contexts[k - 1], contexts & np.uint64((1 << 8 * (k - 1)) - 1))
                self.entered.append(np.log(np.maximum(above[parent] - ruled_out, 0.5)))
            above = weight
        self.unseen = np.log(max(1, 256 - len(self.keys[0])))

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each gram's last byte after the others."""
        out, waiting = np.zeros(len(grams)), np.arange(len(grams))
        longer = np.full(len(grams), -1)  # the context escaped from
        for k in reversed(range(len(self.keys))):
            if not len(waiting):
                break
            key = grams[waiting] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, found = _find(self.contexts[k], key >> np.uint64(8)), _find(self.keys[k], key)
            if len(self.contexts[k]):
                weight = self.alone[k][context]
                if k + 1 < len(self.keys) and len(self.contexts[k + 1]):
                    weight = np.where(longer >= 0, self.entered[k + 1][longer], weight)
                mass = self.escape[k][context]
                if len(self.keys[k]):
                    mass = np.where(found >= 0, self.count[k][found], mass)
                out[waiting] += np.where(context >= 0, mass - weight, 0)
            left = found < 0
            waiting, longer = waiting[left], context[left]
        out[waiting] -= self.unseen
        return out


class FrequentGrams:
    """Log-probabilities of the frequent grams, given in ascending order of their counts."""

    def __init__(self, keys: np.ndarray, value: np.ndarray):
        # Most are found in one step: a table with one place per hash, where the most frequent key wins.
        self.bits = np.uint64(64 - max(10, min(22, int(4 * len(keys)).bit_length())))
        self.table = np.full(1 << (64 - int(self.bits)), np.iinfo(np.uint64).max, np.uint64)
        self.table_value = np.zeros(len(self.table))
        place = self._place(keys)
        self.table[place], self.table_value[place] = keys, value
        order = np.argsort(keys)
        self.keys, self.value = keys[order], np.append(value[order], 0.0)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def log_probability(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithm for every gram, 0 for those not here, and the places of these."""
        place = self._place(grams)
        out = self.table_value[place]
        rest = np.flatnonzero(self.table[place] != grams)
        at = _find(self.keys, grams[rest])
        out[rest] = self.value[at]
        return out, rest[at < 0]


def _look_up(shared):
    """Log-probability of the grams without a count, by the counted ones among the rows.

    Rows arrive sorted by the last two bytes of the context; those of one pair
    are held together across batches.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def values(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            wanted, counted = keys[n == 0], n > 0
            found = np.zeros(0)
            if len(wanted):
                longer = [_summed(keys[counted] & np.uint64((1 << 8 * (k + 1)) - 1), n[counted])
                          for k in range(2, ORDER + 1)]
                found = ByteModel([*shared.value, *longer]).log_probability(wanted)
            return pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(found)], ["key", "value"])

        gathered, rows, enough = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0, TRIE_BLOCK
        for batch in batches:
            gathered.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            rows += batch.num_rows
            if rows > enough:
                keys, n = (np.concatenate(c) for c in zip(*gathered))
                pair = keys >> np.uint64(8) & np.uint64(0xFFFF)
                until = int(np.searchsorted(pair, pair[-1]))
                if until:
                    yield values(keys[:until], n[:until])
                gathered, rows = [(keys[until:], n[until:])], len(keys) - until
                enough = max(TRIE_BLOCK, 2 * rows)
        yield values(*(np.concatenate(c) for c in zip(*gathered)))
    return run


def _scorer(shared, name: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache()
        if cache.get("byte model", ("",))[0] != name:
            cache["byte model"] = name, FrequentGrams(*shared.value[0]), *shared.value[1]
        _, model, common, log_count = cache["byte model"]
        for rows, data, offsets in text_blocks(batches):
            grams, first = _grams(data, offsets)
            chance, rare_grams = model.log_probability(grams)
            score = np.add.reduceat(chance, first[:-1])
            gram_lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare_grams, first).astype(np.int32)),
                                                  pa.array(grams[rare_grams].view(np.int64)))
            starts, ends, first_word = word_spans(data, offsets)
            hashes = span_hashes(lower_ascii(data), starts, ends)
            at = _find(common, hashes)
            known = np.append(log_count, 0.0)[at] * (at >= 0)
            sums = np.concatenate([[0.0], np.cumsum(known)])
            rare = np.flatnonzero(at < 0)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first_word).astype(np.int32)),
                                             pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), rows.column("held_out"), pa.array(np.diff(first_word) + 1),
                 pa.array(per_document(at >= 0, first_word)), pa.array(sums[first_word[1:]] - sums[first_word[:-1]]),
                 lists, pa.array(score), gram_lists],
                ["key", "held_out", "n_tokens", "n_common", "common", "rare", "score", "rare_grams"])
    return run


def score_texts(docs: DataFrame, held_out, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all rows.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and the text's end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by word frequencies) and ``score`` (log10 probability by
    the byte model).  A-Z count as a-z.  A NULL text is empty: its end alone is
    scored.  A NULL ``held_out`` counts as false.  Rows with equal keys are
    scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text).cast("string").alias("text"))
    counts = keep(rows.where(~F.col("held_out")).select("text").mapInArrow(_count, "kind int, key bigint, n bigint")
                  .groupBy("kind", "key").agg(F.sum("n").alias("n")), "training-counts")
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different")).collect()}
    texts = totals[_TEXT]["n"] if _TEXT in totals else 0
    n_bytes, n_words, different = (totals[_GRAM]["n"] if _GRAM in totals else 0,
                                   *((totals[_WORD]["n"], totals[_WORD]["different"]) if _WORD in totals else (0, 0)))
    tokens = n_words + texts
    scale = float(np.log10(tokens + 0.5 * (different + (texts > 0) + 1)))

    # At most TRIE_SHARE grams and WORD_SHARE words go to all tasks.
    grams = counts.where(F.col("kind") == _GRAM).select("key", "n")
    after = F.sum("n").over(Window.partitionBy(F.shiftright("key", 8)))
    frequent = grams.select("key", "n", (F.log(F.col("n") - 0.5) - F.log(after)).alias("value")).where(
        F.col("n") * TRIE_SHARE >= n_bytes).toArrow()
    at = np.argsort(frequent.column("n").to_numpy(), kind="stable")
    frequent = frequent.column("key").to_numpy().view(np.uint64)[at], frequent.column("value").to_numpy()[at]
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    common = words.where(F.col("n") * WORD_SHARE >= tokens).toArrow()
    keys, n = common.column("key").to_numpy().view(np.uint64), common.column("n").to_numpy()
    at = np.argsort(keys)
    shared = spark.sparkContext.broadcast((frequent, (keys[at], np.log10(n[at] + 0.5))))

    kind = dict(rows.dtypes)["key"]
    scored = rows.mapInArrow(_scorer(shared, uuid.uuid4().hex), f"key {kind}, held_out boolean, n_tokens bigint, "
                             "n_common bigint, common double, rare array<bigint>, score double, "
                             "rare_grams array<bigint>")
    scored = keep(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    unseen = float(np.log10(0.5))
    known = (scored.select("row", F.explode("rare").alias("key")).join(words, "key").groupBy("row")
             .agg(F.sum(F.log10(F.col("n") + 0.5) - unseen).alias("gain"), F.count(F.lit(1)).alias("n_rare")))

    # Contexts of no or one byte are few, and every task of the look-up has them.
    pairs = grams.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    pairs = _summed(pairs.column("key").to_numpy().view(np.uint64), pairs.column("n").to_numpy())
    short = spark.sparkContext.broadcast([_summed(pairs[0] & np.uint64(0xFF), pairs[1]), pairs])
    met = scored.select("row", F.explode("rare_grams").alias("key"))
    pair = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    values = (grams.union(met.select("key").distinct().withColumn("n", F.lit(0).cast("bigint")))
              .repartition(pair).sortWithinPartitions(pair).mapInArrow(_look_up(short), "key bigint, value double"))
    by_trie = met.join(values, "key").groupBy("row").agg(F.sum("value").alias("by_trie"))

    ending = float(np.log10(texts + 0.5))
    base = (F.col("common") + ending + F.size("rare") * F.lit(unseen) + F.coalesce("gain", F.lit(0.0))
            - F.col("n_tokens") * F.lit(scale))
    score = (F.col("score") + F.coalesce("by_trie", F.lit(0.0))) / float(np.log(10))
    return scored.join(known, "row", "left").join(by_trie, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), score.alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_text_table(spark, data_dir, "documents"), held_out)
