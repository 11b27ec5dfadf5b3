import random

import numpy as np
import xxhash

from reviewlens.llm.components import connected_components
from reviewlens.llm.simhash import fingerprint, link_groups, near_duplicates


def components(n, pairs):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(n)]


def plain_fingerprint(text, words=4):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    tokens = [t for t in low.split(" ") if t]
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_ones():
    for text in [None, "", " \n", "a", "One two", "ÀB c\x0bd e f", "a b c d", "x y z w " * 50, "a\x85b \x1c c d e"]:
        assert fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_bit_sliced_links_connect_the_same_values_as_all_pairs():
    rng = random.Random(5)
    for radius in (1, 3, 4, 7):
        values, groups = [], []
        for g in range(40):
            base = rng.getrandbits(64)
            for _ in range(rng.choice([1, 2, 5, 70, 200])):
                v = base
                for bit in rng.sample(range(64), rng.randint(0, radius + 3)):
                    v ^= 1 << bit
                values.append(v)
                groups.append(g)
        n = len(values)
        near = [(i, j) for i in range(n) for j in range(i + 1, n)
                if groups[i] == groups[j] and (values[i] ^ values[j]).bit_count() <= radius]
        a, b = link_groups(np.array(values, np.uint64), np.array(groups), radius)
        assert components(n, near) == components(n, list(zip(a.tolist(), b.tolist())))


def test_components_of_long_paths(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (200, 200)]
    random.Random(1).shuffle(pairs)
    found = dict(connected_components(spark.createDataFrame(pairs, "x long, y long")).collect())
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys((100, 101, 103), 100)}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("reviewlens.llm.simhash.BLOCK", 16)  # so that groups are split
    rng = random.Random(3)
    texts = [None, "", "a b"]
    for _ in range(12):
        base = [rng.choice("abcdefghij") * 3 + str(rng.randint(0, 99)) for _ in range(200)]
        for _ in range(rng.choice([1, 3, 30])):
            copy = list(base)
            for _ in range(rng.randint(0, 1)):
                copy[rng.randrange(200)] = "new"
            texts.append(" ".join(copy))
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(2, "a b", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long").withColumnRenamed("fingerprint", "key")
    out = near_duplicates(df).collect()
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = components(len(texts), pairs)
    assert len(out) == len(rows)
    assert len(set(expected)) < len(texts) / 2
    for r in out:
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", expected[r.doc_id])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
