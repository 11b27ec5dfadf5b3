import os
import random

import numpy as np
import pytest

from reviewlens.llm import suffix_dedup
from reviewlens.llm.suffix_dedup import bounded_prefixes, remove_repeated_strings, suffix_order


def plain(rows, length):
    """Remaining bytes of each row, in key order, by a dictionary of all windows."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        runs = sum(i - 1 not in gone for i in gone)
        out.append((key, bytes(c for i, c in enumerate(data) if i not in gone), len(data), len(gone), runs))
    return out


def sample(rng, n):
    def text(k):
        return "".join(rng.choice("abcé ") for _ in range(k))
    lines, rows = [text(k) for k in (30, 40, 70, 99, 100, 101, 130, 250)], []
    for i in range(n):
        parts = [text(rng.randint(0, 120))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(lines), text(rng.randint(0, 40))]
        rows.append((i, "".join(parts)))
    rows += [(n + i, rng.choice(rows)[1]) for i in range(n // 5)]
    return rows + [(2000, None), (2001, ""), (2002, "a" * 1000), (2003, "ab" * 300), (2004, "a" * 99), (2005, "x" + "a" * 400)]


def test_prefixes_of_sorted_suffixes():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab\xff") for _ in range(700)) + b"abcab" * 30 + b"\xff"
    order = suffix_order(np.frombuffer(text, np.uint8), 20)
    found = bounded_prefixes(np.frombuffer(text, np.uint8), order, 20)
    text *= 2  # the text goes round
    for i in range(1, len(order)):
        assert text[order[i - 1]:][:21] <= text[order[i]:][:21]
        assert found[i] == min(20, len(os.path.commonprefix([text[order[i - 1]:], text[order[i]:]])))


@pytest.mark.parametrize("contexts,transform", [(8192, 1 << 21), (8192, 3000), (5, 1 << 21)])
def test_removed_bytes_equal_plain_ones(spark, monkeypatch, contexts, transform):
    monkeypatch.setattr(suffix_dedup, "CONTEXTS", contexts)
    monkeypatch.setattr(suffix_dedup, "TRANSFORM_BYTES", transform)
    rows = sample(random.Random(contexts + transform), 250)
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, number int").repartition(6)
    out = [(r.doc_id, bytes(r.kept), *r[2:]) for r in remove_repeated_strings(df).collect()]
    assert sorted(out) == plain(rows, 100)


def test_repeated_and_missing_keys(spark):
    rows = sample(random.Random(5), 20)
    rows += rows[:8] + [(None, rows[3][1]), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = [(r.doc_id, bytes(r.kept), *r[2:]) for r in remove_repeated_strings(df).collect()]
    assert sorted(out, key=str) == sorted(plain(rows, 100), key=str)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
