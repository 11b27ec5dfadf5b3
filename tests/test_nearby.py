"""Totals within a radius against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import nearby


def miles_between(a, b):
    (p1, l1), (p2, l2) = (np.radians(x) for x in (a, b))
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return 2 * 6371000 * np.arctan2(np.sqrt(h), np.sqrt(1 - h)) / 1609.34


def town(rng, n, lat=36.1, lon=-115.2, mile=1 / 69):
    """Made-up points: spread over two miles, some at one place, some on a line."""
    points = [(lat + rng.uniform(-1, 1) * mile, lon + rng.uniform(-1, 1) * mile) for _ in range(n)]
    return [(lat, lon) if i % 7 == 0 else (x, lon) if i % 7 == 1 else (x, y) for i, (x, y) in enumerate(points)]


@pytest.mark.parametrize("small", [4096, 20])
def test_totals_equal_all_pairs(spark, monkeypatch, small):
    monkeypatch.setattr(nearby, "SMALL", small)
    rng = np.random.default_rng(3)
    places = town(rng, 150) + town(rng, 20, 0.0, 179.999) + town(rng, 20, 0.0, -179.999) + [(None, 1.0), (float("nan"), 1.0)]
    rows = [(i, *p, "ab"[i % 2], None if i % 5 == 0 else i % 9) for i, p in enumerate(places)]
    df = spark.createDataFrame(rows, "id int, latitude double, longitude double, kind string, v int")
    measures = {"n": ("sum", F.lit(1)), "total": ("sum", F.col("v")), "least": ("min", F.col("v"))}
    for same in ([], ["kind"]):
        got = {r.id: (r.n, r.total, r.least) for r in nearby.radius_totals(df, 1.0, measures, ["id", *same], same).collect()}
        known = [r for r in rows if r[1] is not None and r[1] == r[1]]
        expected = {}
        for a in known:
            near = [b for b in known if miles_between(a[1:3], b[1:3]) <= 1 and (not same or a[3] == b[3])]
            values = [b[4] for b in near if b[4] is not None]
            expected[a[0]] = len(near), sum(values) if values else None, min(values, default=None)
        assert got == expected
    assert nearby.radius_totals(df.where("false"), 1.0, measures, ["id"]).count() == 0


def test_comparisons_grow_far_slower_than_all_pairs(spark):
    compared = {}
    for n in (4000, 16000):
        rng = np.random.default_rng(4)
        df = spark.createDataFrame([(36.1 + float(a) / 69, -115.2 + float(b) / 56) for a, b in rng.uniform(0, 1, (n, 2))],
                                   "latitude double, longitude double")
        axes = dict(zip("xyz", nearby.ecef("latitude", "longitude")))
        compared[n] = sum(single.selectExpr("coalesce(sum(a.size * b.size), 0)").first()[0]
                          for _, _, single in nearby.cube_pairs(df.withColumns(axes), 1.0, [], {}))
    assert compared[4000] < 0.5 * 4000 ** 2 and compared[16000] < 10 * compared[4000]
