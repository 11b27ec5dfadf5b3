import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm.fill_middle import WaveletMatrix, documents_with_moved_middle, fill_in_middle, restored

UNITS = {"word": r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", "line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def plain_cut(key, text, unit):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    one, two, chosen, order = (int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[8 * i:8 * i + 8], 16)
                               for i in range(4))
    a, b = sorted([one % (len(units) + 1), two % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return key, len(units), "plain", None, None, text
    if order % 100 < 80:
        return key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_equal_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 1000):
        codes = rng.integers(0, 4, n).astype(np.uint8)
        matrix, places = WaveletMatrix(codes, 2), np.arange(n + 1)
        for code in range(4):
            assert matrix.rank(code, places).tolist() == [int((codes[:p] == code).sum()) for p in places]
        found = np.flatnonzero((codes == 1) | (codes == 3)) + 1
        assert matrix.after((1, 3), np.arange(1, len(found) + 1)).tolist() == found.tolist()


@pytest.mark.parametrize("unit", UNITS)
def test_texts_are_cut_as_by_a_list_of_units(spark, unit):
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "a", "a ", " a", "a\n\nb\x0b", "é", "字 é x", "<P> a b c", "<P", "\x1c\x85 a"]
    texts += ["".join(rng.choice("ab é字\n\t<SP>😀") for _ in range(rng.choice([3, 30, 300]))) for _ in range(300)]
    texts.append("long wörds " * 400_000)  # more than a block
    rows = [(i // 2, t, 1) for i, t in enumerate(texts)] + [(None, "no key at all", 1), (7, "again", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(4)
    out = fill_in_middle(df, unit=unit).withColumn("text", restored()).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in out))) == sorted(repr(plain_cut(k, t, unit)) for k, t, _ in rows)
    assert sorted(r.text for r in out) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle(df.where("false"), unit=unit).count() == 0


def test_documents_are_restored(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", F.sha2("text", 256).alias("sha"))
    found = documents_with_moved_middle(spark, sf001).join(docs, "doc_id")
    assert found.where("sha = restored_sha256").count() == docs.count()
    assert 0.3 < found.where("sha != output_sha256").count() / docs.count() < 0.7
