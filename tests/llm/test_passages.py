import os
import random

import numpy as np

from reviewlens.llm.chunk_dedup import chunk_ends, remove_repeated_passages
from reviewlens.llm.decontaminate import best_match, find_items


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuéö") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_chunks_resist_insertions():
    rng = random.Random(1)
    text, extra = words(rng, 3000).encode(), words(rng, 7).encode()
    one = set(chunk_ends(np.frombuffer(text, np.uint8)).tolist())
    two = {e - len(extra) for e in chunk_ends(np.frombuffer(extra + text, np.uint8)).tolist()}
    assert len(one - two) <= 2
    assert 30 < len(text) / len(one) < 80
    assert len(chunk_ends(np.frombuffer(b"a" * 5000, np.uint8))) <= 2  # no boundary but near its start


def test_repeated_passages_go_and_other_text_stays(spark):
    rng = random.Random(2)
    passage, rows = words(rng, 55), []
    for i in range(200):
        parts = [words(rng, 60), words(rng, 40)]
        if i % 4 == 0:
            parts.insert(1, passage)
        rows.append((i, " ".join(parts)))
    rows += [(300, rows[7][1]), (301, None), (302, ""), (303, "short"), (304, "short"), (None, words(rng, 50))]
    rows += [(5, rows[5][1])] * 2
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n_bytes int, key int").repartition(5)
    out = remove_repeated_passages(df)
    assert out.columns == ["doc_id", "text", "key", "n_bytes", "n_removed", "n_spans"]
    out, texts = out.collect(), dict(rows)
    assert len(out) == len(rows)
    for r in out:
        before = (texts[r.doc_id] or "").encode()
        assert len(before) == r.n_bytes and len(r.text.encode()) == r.n_bytes - r.n_removed
        if r.doc_id == 300:
            assert r.text == ""
        elif r.doc_id and r.doc_id < 200 and r.doc_id % 4 == 0:
            assert r.n_spans == 1 and r.n_removed <= len(passage.encode())
            same = len(os.path.commonprefix([r.text, texts[r.doc_id]]))
            assert texts[r.doc_id].endswith(r.text[same:])
            assert passage not in r.text
        else:
            assert r.text.encode() == before and r.n_spans == 0


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 40)))
        distance, end = best_match(item, text)
        assert distance == edit_distance(item, text) and 0 <= end <= len(text)


def test_items_are_found_with_changes(spark):
    rng = random.Random(4)
    items = [(i, words(rng, 30)) for i in range(12)] + [(50, "too short"), (51, None), (52, "")]
    docs, expected = [], set()
    for i in range(120):
        text = words(rng, 80)
        if i % 5 == 0:
            item = list(items[i % 12][1])
            changes = len(item) // 25 if i % 2 else 0
            for at in rng.sample(range(len(item)), changes):
                item[at] = rng.choice(["", "x", item[at] + "y"])
            text = text + " " + "".join(item).upper().replace(" ", " \n") + " " + words(rng, 9)
            expected.add((i, i % 12))
        docs.append((i, text))
    docs += [(500, None), (501, ""), (502, "It is Too  short."), (503, "too shortened"), (504, "stoo short"), (505, "too shor")]
    expected.add((502, 50))
    out = find_items(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int"),
                     spark.createDataFrame(items * 2, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in out) == sorted(expected)


def test_all_matches_equal_plain_edit_distance(spark):
    """Every document is compared in whole with every item."""
    rng = random.Random(9)
    items = [(i, words(rng, n)) for i, n in enumerate([1, 2, 3, 5, 6, 7, 9, 14])] + [(20, "2+2?")]
    docs = []
    for i in range(70):
        item = list(rng.choice(items)[1])
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            item[rng.randrange(len(item))] = rng.choice(["", "x", "yz"])
        docs.append((i, rng.choice(["", "a", words(rng, 4) + " "]) + "".join(item) + rng.choice(["", "b", ". ", " " + words(rng, 4)])))
    expected = set()
    for d, text in docs:
        text = " ".join(text.lower().split())
        for i, item in items:
            if len(item) >= 40:
                distance = edit_distance(item, text)
                found = distance <= len(item) // 25
            else:
                distance = 0
                found = any(text.startswith(item, k) and not (item[0].isalnum() and text[k - 1:k].isalnum())
                            and not (item[-1].isalnum() and text[k + len(item):k + len(item) + 1].isalnum())
                            for k in range(len(text)))
            if found:
                expected.add((d, i, distance))
    out = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.distance) for r in out.collect()} == expected and len(expected) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert find_items(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0
