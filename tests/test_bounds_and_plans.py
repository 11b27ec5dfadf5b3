"""Approximate results within their stated error, export round trips, and plan shape."""

import os

import numpy as np
import pytest

from reviewlens.operators import features, geo
from reviewlens.plans import reports
from reviewlens.sources.restaurants import read_restaurants
from reviewlens.sources.tables import read_table
from tests.conftest import data_root
from tests.helpers import duck

CURRENT = """WITH cur AS (SELECT * FROM review
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_ts DESC) = 1)"""


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_approx_distinct_reviewers_within_bounds(spark, which):
    d = os.path.join(data_root(), which)
    got = {r[0]: r[1] for r in reports.approx_distinct_reviewers_per_business(spark, d).collect()}
    exact = dict(duck(d).execute(CURRENT + """
        SELECT business_id, count(DISTINCT user_id) FROM cur GROUP BY business_id""").fetchall())
    assert set(got) == set(exact)
    errs = np.array([abs(got[k] - v) / v if v else abs(got[k]) for k, v in exact.items()])
    assert errs.max() <= 0.15 and (errs <= 0.05).mean() >= 0.95


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_approx_quartiles_within_one_percent_rank(spark, which):
    d = os.path.join(data_root(), which)
    got = {r["state"]: r for r in reports.approx_review_length_quartiles(spark, d).collect()}
    con = duck(d)
    rows = con.execute(CURRENT + """,
        biz AS (SELECT DISTINCT ON (business_id) business_id, state FROM business)
        SELECT b.state, length(c.text) FROM cur c JOIN biz b USING (business_id)
        WHERE c.text IS NOT NULL""").fetchall()
    by_state = {}
    for s, n in rows:
        by_state.setdefault(s, []).append(n)
    assert set(got) == set(by_state)
    for s, lengths in by_state.items():
        lengths = np.sort(np.array(lengths))
        n = len(lengths)
        assert got[s]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[s][col]
            lo = np.searchsorted(lengths, v, "left") + 1
            hi = np.searchsorted(lengths, v, "right")
            assert v in lengths and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def _plan(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_spatial_plans_use_equi_joins(spark):
    d = os.path.join(data_root(), "sf0.01")
    r = read_restaurants(spark, d)
    b = read_table(spark, d, "business")
    for df in (geo.radius_pairs(r), features.feature_table(r), features.same_category_pairs(r),
               geo.assign_county(b, read_table(spark, d, "county_edge"))):
        plan = _plan(df)
        for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
            assert bad not in plan, plan


def test_scans_are_pruned_and_filtered(spark):
    d = os.path.join(data_root(), "sf0.01")
    df = reports.nevada_reviews_per_business(spark, d)
    import io
    import contextlib
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    out = buf.getvalue()
    assert "EqualTo(state,NV)" in out
    assert "ReadSchema: struct<review_id:string,business_id:string,ingest_ts:timestamp_ntz>" in out


def test_json_lines_reader_round_trip(spark, scratch_dir):
    from reviewlens.sources.tables import read_json_table
    src = os.path.join(data_root(), "odd")
    review = read_table(spark, src, "review")
    out = os.path.join(scratch_dir, "review_json")
    review.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(out)
    back = read_json_table(spark, out, "review")
    assert back.schema == review.schema
    assert back.exceptAll(review).count() == 0 and review.exceptAll(back).count() == 0


def test_json_lines_reader_space_separated_times(spark, scratch_dir):
    from reviewlens.sources.tables import read_json_table
    path = os.path.join(scratch_dir, "feed.json")
    # Two made-up feed rows in the raw delivery format.
    with open(path, "w") as fh:
        fh.write('{"review_id": "r1", "stars": 4, "date": "2016-03-09 00:44:23",'
                 ' "ingest_ts": "2016-03-10T01:00:00"}\n')
        fh.write('{"review_id": "r2", "text": "Good, food.", "date": "2016-03-09 00:44:23.5"}\n')
    rows = {r["review_id"]: r for r in read_json_table(spark, path, "review").collect()}
    assert str(rows["r1"]["date"]) == "2016-03-09 00:44:23"
    assert str(rows["r1"]["ingest_ts"]) == "2016-03-10 01:00:00"
    assert rows["r1"]["stars"] == 4.0 and rows["r2"]["text"] == "Good, food."
    assert rows["r2"]["date"].microsecond == 500000
