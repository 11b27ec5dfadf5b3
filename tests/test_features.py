"""Neighbourhood, chain and history features against brute force and hand-worked cases."""

import math
import os

import numpy as np
import pytest

from reviewlens.operators import features
from reviewlens.plans import feature_jobs as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql

CASES = [
    (J.load_restaurants, J.LOAD_RESTAURANTS_SQL),
    (J.restaurant_density, J.RESTAURANT_DENSITY_SQL),
    (J.similar_density, J.SIMILAR_DENSITY_SQL),
    (J.relative_price, J.RELATIVE_PRICE_SQL),
    (J.relative_review_count, J.RELATIVE_REVIEW_COUNT_SQL),
    (J.relative_review_rate, J.RELATIVE_REVIEW_RATE_SQL),
    (J.relative_stars, J.RELATIVE_STARS_SQL),
    (J.same_category_pairs, J.SAME_CATEGORY_PAIRS_SQL),
    (J.chain_flag, J.CHAIN_FLAG_SQL),
    (J.category_index, J.CATEGORY_INDEX_SQL),
    (J.review_history, J.REVIEW_HISTORY_SQL),
    (J.chain_branches_within_radius, J.CHAIN_BRANCHES_WITHIN_RADIUS_SQL),
    (J.category_closure_rates, J.CATEGORY_CLOSURE_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(data_root(), which)
    compare_with_sql(job(spark, data_dir), data_dir, sql, digits=6)


FLAT = ("business_id string, name_new string, price double, review_count long, "
        "reviews_per_week double, stars double, latitude double, longitude double, "
        "aliases array<string>")


def _rows(df):
    return {r[0]: r[1] for r in df.collect()}


def test_isolated_and_missing(spark):
    df = spark.createDataFrame([
        ("iso", "A", 2.0, 10, 1.0, 4.0, 10.0, 10.0, ["x", "y", "z"]),
        ("nocoord", "A", 2.0, 10, 1.0, 4.0, None, 10.0, ["x"]),
    ], FLAT)
    f = {r["business_id"]: r for r in features.feature_table(df).collect()}
    assert f["iso"]["restaurant_density"] == 1 and f["iso"]["restaurant_similar_density"] == 3
    assert f["iso"]["zreview_count_all"] is None and f["iso"]["zstar_all"] == 0.0
    assert f["nocoord"]["restaurant_density"] == 0
    assert f["nocoord"]["restaurant_similar_density"] == 0
    assert f["nocoord"]["zstar_all"] is None


def test_neighbour_statistics(spark):
    # Three mutual neighbours a few metres apart.
    df = spark.createDataFrame([
        ("p1", None, 1.0, 10, None, 3.0, 40.0, -80.0, ["sushi", "bars"]),
        ("p2", None, 3.0, 30, 2.0, 4.0, 40.0001, -80.0, ["sushi", "bars"]),
        ("p3", None, None, 20, float("nan"), 5.0, 40.0, -80.0001, []),
    ], FLAT)
    f = {r["business_id"]: r for r in features.feature_table(df).collect()}
    assert f["p1"]["zprice_all"] == pytest.approx(-0.25)
    assert f["p2"]["zprice_all"] == pytest.approx(0.25)
    assert f["p3"]["zprice_all"] is None
    assert f["p1"]["restaurant_similar_density"] == 4 and f["p3"]["restaurant_similar_density"] == 0
    counts = np.array([10, 30, 20])
    assert f["p1"]["zreview_count_all"] == pytest.approx((10 - counts.mean()) / counts.std())
    assert f["p1"]["zstar_all"] == pytest.approx((3 - 4) / 5)


def test_repeated_alias_multiplies(spark):
    df = spark.createDataFrame([
        ("a", None, 1.0, 1, 1.0, 1.0, 0.0, 0.0, ["x", "x"]),
        ("b", None, 1.0, 1, 1.0, 1.0, 0.0, 0.0001, ["x"]),
    ], FLAT)
    got = _rows(features.similar_density(df))
    assert got == {"a": 4 + 2, "b": 1 + 2}
    pairs = {(r[0], r[1], r[2]): r[3] for r in features.same_category_pairs(df).collect()}
    assert pairs[("a", "b", "x")] == 2 and pairs[("a", "a", "x")] == 4


def test_chain_flag_example(spark):
    df = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "a"), ("4", None), ("5", None)],
                               "business_id string, name_new string")
    assert _rows(features.chain_flag(df)) == {
        "1": True, "2": True, "3": False, "4": False, "5": False}


def test_review_history_single_day_has_no_trend(spark):
    rows = [("r1", "u", "b", 4.0, 1, 0, 0, "t", "2024-12-01 10:00:00", "2024-12-01 10:00:00"),
            ("r2", "u", "b", 2.0, 0, 1, 0, "t", "2024-12-01 12:00:00", "2024-12-01 12:00:00"),
            ("r3", "u", "c", 5.0, 0, 0, 0, "t", "2024-11-01 12:00:00", "2024-11-01 12:00:00"),
            ("r4", "u", "c", 1.0, 0, 0, 0, "t", "2025-02-01 12:00:00", "2025-02-01 12:00:00")]
    df = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, "
                               "stars double, useful long, funny long, cool long, text string, "
                               "date string, ingest_ts string") \
        .selectExpr("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                    "text", "cast(date as timestamp_ntz) date",
                    "cast(ingest_ts as timestamp_ntz) ingest_ts")
    h = {r["business_id"]: r for r in features.review_history(df).collect()}
    assert h["b"]["oldest_review"] == 31 and h["b"]["stars_linear_coef"] is None
    assert h["b"]["median_of_stars"] == 3.0 and h["b"]["std_of_stars"] == 1.0
    assert math.isclose(h["b"]["reactions_per_week"], 2 / (31 / 7))
    assert h["c"]["oldest_review"] == 61


def test_chain_branches_within_radius(spark):
    df = spark.createDataFrame([
        ("a", "Chain", None, 1, None, 1.0, 40.0, -80.0, []),
        ("b", "Chain", None, 1, None, 1.0, 40.01, -80.0, []),
        ("c", "Chain", None, 1, None, 1.0, 41.0, -80.0, []),
        ("d", "chain", None, 1, None, 1.0, 40.0, -80.0, []),
        ("e", None, None, 1, None, 1.0, 40.0, -80.0, []),
        ("f", "Chain", None, 1, None, 1.0, None, -80.0, []),
    ], FLAT)
    got = [(r[0], r[1], r[2]) for r in features.chain_branches_within(df, 3.0).collect()]
    assert got == [("Chain", "a", "b")]


def test_category_closure_rates_counts_each_restaurant_once(spark):
    df = spark.createDataFrame(
        [("a", True, ["x", "x", None]), ("b", False, ["x"]), ("c", True, []), ("d", False, None)],
        "business_id string, is_closed boolean, aliases array<string>")
    got = {r[0]: tuple(r[1:]) for r in features.category_closure_rates(
        df.fillna({"business_id": ""}).selectExpr("business_id", "is_closed",
                                                  "coalesce(aliases, array()) AS aliases")).collect()}
    assert got == {"x": (2, 1, 0.5)}
