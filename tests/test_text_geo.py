"""Text and map jobs against their reference SQL; tokenizer and grid edge cases."""

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.geo import haversine_miles, linspace, class_of
from reviewlens.functions.text import split_list, split_tokens
from reviewlens.operators import geo


def test_tokenizer_edge_cases(spark):
    texts = ["Good food.", "don't say 'hi' now", "'tis dogs'", "cafés", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_tokens("t")).collect()]
    assert got == [["Good", "food", ""], ["don't", "say", "hi", "now"], ["'tis", "dogs'"],
                   ["caf", "s"], [""]]


def test_list_split_edge_cases(spark):
    df = spark.createDataFrame([("A, B,C",), ("x,  y",), ("",), (None,), ("a, ",)], "c string")
    got = [r[0] for r in df.select(split_list("c")).collect()]
    assert got == [["A", "B", "C"], ["x", " y"], [""], None, ["a", ""]]


def test_haversine_and_classes(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (None, 0.0, 1.0, 0.0)],
                               "la1 double, lo1 double, la2 double, lo2 double")
    got = [r[0] for r in df.select(haversine_miles("la1", "lo1", "la2", "lo2")).collect()]
    assert abs(got[0] - 69.0935) < 1e-3 and got[1] is None
    v = spark.createDataFrame([(1,), (2,), (12,), (13,)], "count long")
    ends = linspace(1, 12, 16)
    assert [r[0] for r in v.select(class_of("count", ends)).collect()] == [0, 2, 15, 16]


def test_radius_join_matches_brute_force_at_antimeridian_and_pole(spark):
    pts = [("a", 0.0, 179.999), ("b", 0.0, -179.999), ("c", 89.9999, 10.0),
           ("d", 89.9999, -170.0), ("e", 45.0, 7.0), ("f", 45.01, 7.0), ("g", None, 1.0),
           ("h", 45.0, 7.0)]
    df = spark.createDataFrame(pts, "business_id string, latitude double, longitude double")
    got = {(r[0], r[1]) for r in geo.radius_pairs(df, 1.0).collect()}
    a = df.alias("a").crossJoin(df.alias("b"))
    brute = a.select(F.col("a.business_id"), F.col("b.business_id"),
                     haversine_miles("a.latitude", "a.longitude", "b.latitude", "b.longitude")
                     .alias("m")).where("m <= 1")
    want = {(r[0], r[1]) for r in brute.collect()}
    assert got == want
    assert ("a", "b") in got and ("c", "d") in got and ("g", "g") not in got


def test_point_in_polygon_hole_and_island(spark):
    # A 2x2 square county with a 1x1 hole in its middle, and a second county
    # made of two unit squares (an island far away).
    def ring(fips, x0, y0, x1, y1):
        x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
        return [(fips, "n", x0, y0, x1, y0), (fips, "n", x1, y0, x1, y1),
                (fips, "n", x1, y1, x0, y1), (fips, "n", x0, y1, x0, y0)]
    edges = ring("01001", 0, 0, 2, 2) + ring("01001", 0.5, 0.5, 1.5, 1.5) \
        + ring("02001", 10, 10, 11, 11) + ring("02001", 20, 20, 21, 21)
    e = spark.createDataFrame(
        edges, "fips string, county_name string, lon1 double, lat1 double, lon2 double, lat2 double")
    pts = spark.createDataFrame(
        [("in", 0.25, 0.25), ("hole", 1.0, 1.0), ("island", 20.5, 20.5), ("out", 5.0, 5.0),
         ("null", None, 1.0)], "business_id string, longitude double, latitude double")
    got = dict(geo.assign_county(pts, e).select("business_id", "fips").collect())
    assert got == {"in": "01001", "hole": "0", "island": "02001", "out": "0", "null": "0"}


def test_counties_of_any_shape_and_few_points_that_meet_edges(spark):
    """Made-up counties with slanted sides, one of them with a hole, against a plain crossing test."""
    import numpy as np
    rng = np.random.default_rng(8)
    edges = []
    for i, (x, y, r) in enumerate([(0.0, 0.0, 1.5), (2.5, 0.3, 1.2), (1.0, 2.0, 0.9), (0.0, 0.0, 0.4)]):
        angles = np.sort(rng.uniform(0, 2 * np.pi, 9))
        ring = np.stack([x + r * np.cos(angles), y + r * np.sin(angles)], axis=1)
        edges += [(f"0{i % 3}", *map(float, a), *map(float, b)) for a, b in zip(ring, np.roll(ring, -1, axis=0))]
    e = spark.createDataFrame(edges, "fips string, lon1 double, lat1 double, lon2 double, lat2 double")
    pts = [(i, *map(float, p)) for i, p in enumerate(rng.uniform(-2, 4, (3000, 2)))]
    want = {}
    for i, x, y in pts:
        inside = [f for f in ("00", "01", "02") if sum(
            (b > y) != (d > y) and x < a + (y - b) * (c - a) / (d - b) for g, a, b, c, d in edges if g == f) % 2]
        want[i] = min(inside, default="0")
    df = spark.createDataFrame(pts, "business_id int, longitude double, latitude double")
    assert dict(geo.assign_county(df, e).select("business_id", "fips").collect()) == want
    border = geo.county_cover(e).where("not inner").select("fx", "fy").distinct()
    part = 0.25 / geo.CELL_PARTS
    meet = df.join(border, (F.floor(F.col("longitude") / part) == F.col("fx")) & (F.floor(F.col("latitude") / part) == F.col("fy"))).count()
    assert meet < 0.12 * len(pts)
