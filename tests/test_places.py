"""Nearest competitors and duplicate listings against comparisons of all pairs."""

import os
import random

import pytest
from reviewlens.operators.components import connected_components
from reviewlens.operators.listings import duplicate_listings
from reviewlens.plans import feature_jobs as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql, counting_reads
from tests.test_nearby import miles_between


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_competitors_match_sql(spark, which):
    src = os.path.join(data_root(), which)
    compare_with_sql(J.nearest_competitors(spark, src), src, J.NEAREST_COMPETITORS_SQL, digits=6)


def test_components_work_out_their_pairs_once(spark):
    pairs, seen = counting_reads(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
    assert {r["component"] for r in connected_components(pairs).collect()} == {0}
    assert seen.value == 20


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = len(os.path.commonprefix([a, b]))
    return a == b or len(b) - len(a) < 2 and (a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:])


def test_duplicate_listings_equal_all_pairs(spark):
    """Made-up names with case, punctuation and up to two changed characters."""
    rng = random.Random(6)
    names = ["Café Zoë 24", "Cafe Zoe", "Joe's", "A", "AB", "", "!?", None, "The Long Lake Noodle House", "東京ラーメン"]
    rows = []
    for i in range(260):
        name = rng.choice(names)
        for _ in range(rng.choice([0, 0, 1, 2]) if name else 0):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "-", " "]) + name[at + rng.randint(0, 1):]
        rows.append((f"b{i:03}", name and rng.choice([name, name.upper()]), 36 + rng.randrange(12) * 0.001, rng.choice([-115.0, -115.001])))
    rows += [("c1", "Joe's", None, 1.0), ("c2", "Joe's", float("nan"), 1.0)]
    compared = {r[0]: "".join(c for c in (r[1] or "").lower() if c.isalpha() or c.isdecimal()) for r in rows}
    group = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            if (compared[a[0]] and compared[b[0]] and None not in (a[2], b[2]) and one_edit(compared[a[0]], compared[b[0]])
                    and miles_between(a[2:], b[2:]) <= 0.1 and group[a[0]] != group[b[0]]):
                low, high = sorted((group[a[0]], group[b[0]]))
                group = {k: low if v == high else v for k, v in group.items()}
    sizes = list(group.values())
    df = spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")
    got = {r["business_id"]: (r["listing_id"], r["listings"]) for r in duplicate_listings(df.union(df)).collect()}
    assert got == {k: (v, sizes.count(v)) for k, v in group.items()} and 30 < len(set(sizes)) < 250
    assert duplicate_listings(df.where("false")).count() == 0
