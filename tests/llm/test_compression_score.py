import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import compression_score
from reviewlens.llm.compression_score import END, ORDER, ByteModel, document_scores, score_texts


def plain_model(texts):
    trie = defaultdict(Counter)
    for text in texts:
        stream = bytes([END] * ORDER) + text + bytes([END])
        for i in range(ORDER, len(stream)):
            for k in range(ORDER + 1):
                trie[stream[i - k:i]][stream[i]] += 1
    return trie


def plain_probability(trie, context, byte):
    """Escape from context to context, leaving out what is ruled out."""
    out, p = set(), 1.0
    for k in reversed(range(ORDER + 1)):
        counts = trie.get(context[ORDER - k:])
        if not counts:
            continue
        weight = sum(n - 0.5 for b, n in counts.items() if b not in out) + 0.5 * len(counts)
        if byte in counts:
            return p * (counts[byte] - 0.5) / weight
        p *= 0.5 * len(counts) / weight
        out |= set(counts)
    return p / (256 - len(out))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sample():
    rng = random.Random(8)
    texts = [None, "", " ", "Abc ABC", "é\n\nü x"] + ["".join(rng.choice("abC d\n") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return [(i, t) for i, t in enumerate(texts)] + [(3, "again é"), (None, "x y")]


@pytest.mark.parametrize("share, block", [(1 << 23, 1 << 20), (40, 1 << 20), (1, 100)])
def test_scores_equal_plain_ones_however_few_grams_are_frequent(spark, monkeypatch, share, block):
    monkeypatch.setattr(compression_score, "TRIE_SHARE", share)
    monkeypatch.setattr(compression_score, "TRIE_BLOCK", block)
    rows = sample()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(3)
    out = score_texts(df, F.col("doc_id") % 4 == 1).collect()
    train = [lower(t) for i, t in rows if i is None or i % 4 != 1]
    trie = plain_model([t.encode() for t in train])
    tokens = Counter(w for t in train for w in [*re.findall(r"[^\x20\x09-\x0D]+", t), None])
    total, texts = sum(tokens.values()), defaultdict(list)
    for i, t in rows:
        words = [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]
        base = sum(math.log10((tokens[w] + 0.5) / (total + 0.5 * (len(tokens) + 1))) for w in words)
        stream = bytes([END] * ORDER) + lower(t).encode() + bytes([END])
        score = sum(math.log10(plain_probability(trie, stream[k - ORDER:k], stream[k])) for k in range(ORDER, len(stream)))
        texts[i].append((len(words), sum(tokens[w] > 0 for w in words), total, base, score))
    assert len(out) == len(rows)
    for r in out:
        assert r.held_out == (r.doc_id is not None and r.doc_id % 4 == 1)
        assert any(tuple(r)[2:] == pytest.approx(x) for x in texts[r.doc_id])


def test_chances_of_all_bytes_add_up_to_one():
    rng = random.Random(9)
    trie = plain_model([bytes(rng.choice(b"abcd") for _ in range(400)) for _ in range(5)])
    counts = []
    for k in range(ORDER + 1):  # without rare contexts, as in a large collection
        table = {int.from_bytes(c + bytes([b]), "big"): n for c, m in trie.items() if len(c) == k for b, n in m.items()
                 if n >= 4 or k == 0}
        keys = np.array(sorted(table), np.uint64)
        counts.append((keys, np.array([table[int(x)] for x in keys], np.int64)))
    model = ByteModel(counts)
    for context in (b"aabcd", b"aaaaa", b"zzzab", b"zzzzz", bytes([END] * ORDER)):
        grams = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert np.exp(model.log_probability(grams)).sum() == pytest.approx(1)


def test_held_out_documents_are_predicted_better_than_by_words(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = document_scores(spark, folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    held = [r for r in out.collect() if r.held_out]
    assert {r.doc_id for r in held} == {r.doc_id for r in docs.select("doc_id").collect()
                                        if zlib.crc32(str(r.doc_id).encode()) % 5 == 1}
    assert sum(r.score for r in held) > 0.98 * sum(r.base_score for r in held)  # both are negative


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
    one = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert score_texts(one, F.lit(True)).first().score == pytest.approx(-3 * math.log10(256))
