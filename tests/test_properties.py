"""Properties: grid join equals brute force, symmetry, partition independence, totals."""

import math
import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.operators import geo
from reviewlens.operators import model as M
from reviewlens.plans import model_jobs
from tests.conftest import data_root
from tests.helpers import duck

CENTRES = [(0.0, 179.995), (89.995, 0.0), (-89.995, 45.0), (40.0, -75.0)]


def brute_pairs(points, miles):
    out = set()
    for i, la1, lo1 in points:
        for j, la2, lo2 in points:
            p1, p2 = math.radians(la1), math.radians(la2)
            a = (math.sin(math.radians(la2 - la1) / 2) ** 2
                 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2)
            d = 2 * 6371.0e3 * math.atan2(math.sqrt(a), math.sqrt(1 - min(a, 1.0))) / 1609.34
            if d <= miles and abs(d - miles) > 1e-6:
                out.add((i, j))
            elif abs(d - miles) <= 1e-6:
                out.add((i, j, "edge"))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 3), st.lists(st.tuples(st.floats(-0.02, 0.02), st.floats(-0.02, 0.02)),
                                   min_size=1, max_size=25),
       st.sampled_from([0.25, 1.0, 2.5]))
def test_grid_join_equals_brute_force(spark, centre, offsets, miles):
    la0, lo0 = CENTRES[centre]
    pts = []
    for k, (dla, dlo) in enumerate(offsets):
        la = max(-90.0, min(90.0, la0 + dla))
        lo = lo0 + dlo
        lo = lo - 360 if lo > 180 else lo
        pts.append((f"p{k}", la, lo))
    df = spark.createDataFrame(pts, "business_id string, latitude double, longitude double")
    got = {(r[0], r[1]) for r in geo.radius_pairs(df, miles).collect()}
    want = brute_pairs(pts, miles)
    sure = {p for p in want if len(p) == 2}
    edge = {p[:2] for p in want if len(p) == 3}
    assert sure <= got <= sure | edge
    assert all((b, a) in got for a, b in got)


def test_split_ignores_partitioning(spark):
    cases = model_jobs.model_input_frame(spark, os.path.join(data_root(), "sf0.01")).cache()
    a = {tuple(r) for r in M.stratified_split(cases, 0.2, 10)
         .select("business_id", "is_test").collect()}
    b = {tuple(r) for r in M.stratified_split(cases.repartition(7, "stars"), 0.2, 10)
         .select("business_id", "is_test").collect()}
    assert a == b


def test_histogram_counts_match_numpy(spark):
    d = os.path.join(data_root(), "sf0.1")
    h = model_jobs.star_histogram(spark, d).toPandas()
    con = duck(d)
    rows = con.execute("""SELECT is_closed, stars FROM restaurant WHERE COLUMNS(*) IS NOT NULL
        AND NOT isnan(price) AND NOT isnan(reviews_per_week)
        AND coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL""").fetchall()
    stars = np.array([s for _, s in rows])
    edges = np.linspace(stars.min(), stars.max(), 11)
    for closed in (False, True):
        want, _ = np.histogram([s for c, s in rows if c == closed], bins=edges)
        got = h[h["is_closed"] == closed].sort_values("bin")["count"].to_numpy()
        assert list(got) == list(want)
