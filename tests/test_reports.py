"""Catalogue and activity jobs against their reference SQL, on clean and odd tables."""

import os

import pytest
from reviewlens.plans import reports as R
from reviewlens.plans import text_jobs as T
from tests.conftest import data_root
from tests.helpers import compare_with_sql

CASES = [
    (R.top_categories_report, R.TOP_CATEGORIES_SQL, True),
    (R.category_counts, R.CATEGORY_COUNTS_SQL, True),
    (R.explode_categories, R.EXPLODE_CATEGORIES_SQL, False),
    (R.category_by_state_all, R.CATEGORY_BY_STATE_ALL_SQL, False),
    (R.businesses_by_state, R.BUSINESSES_BY_STATE_SQL, True),
    (R.business_locations, R.BUSINESS_LOCATIONS_SQL, False),
    (R.state_business_locations, R.STATE_BUSINESS_LOCATIONS_SQL, False),
    (R.las_vegas_japanese_locations, R.LAS_VEGAS_JAPANESE_LOCATIONS_SQL, False),
    (R.bar_total, R.BAR_TOTAL_SQL, False),
    (R.bar_count_by_state, R.BAR_COUNT_BY_STATE_SQL, True),
    (R.bar_share_by_state, R.BAR_SHARE_BY_STATE_SQL, False),
    (R.bar_state_chart_data, R.BAR_STATE_CHART_DATA_SQL, True),
    (R.vegas_niche_places, R.VEGAS_NICHE_PLACES_SQL, True),
    (R.reviews_per_business, R.REVIEWS_PER_BUSINESS_SQL, True),
    (R.nevada_reviews_per_business, R.NEVADA_REVIEWS_PER_BUSINESS_SQL, False),
    (R.reviews_per_user, R.REVIEWS_PER_USER_SQL, False),
    (R.active_users, R.ACTIVE_USERS_SQL, False),
    (R.active_user_reviews, R.ACTIVE_USER_REVIEWS_SQL, False),
    (R.review_locations, R.REVIEW_LOCATIONS_SQL, False),
    (R.active_user_footprint, R.ACTIVE_USER_FOOTPRINT_SQL, False),
    (R.active_user_viewport_map, R.ACTIVE_USER_VIEWPORT_MAP_SQL, False),
    (R.checkins_per_business, R.CHECKINS_PER_BUSINESS_SQL, False),
    (R.explode_checkins, R.EXPLODE_CHECKINS_SQL, False),
    (R.business_activity_summary, R.BUSINESS_ACTIVITY_SUMMARY_SQL, False),
    (R.late_arrivals_per_day, R.LATE_ARRIVALS_PER_DAY_SQL, False),
    (R.elite_reviewers_per_year, R.ELITE_REVIEWERS_PER_YEAR_SQL, True),
    (R.checkin_hour_profile, R.CHECKIN_HOUR_PROFILE_SQL, False),
    (R.rating_gap_per_business, R.RATING_GAP_PER_BUSINESS_SQL, False),
    (R.reviewer_friend_degree, R.REVIEWER_FRIEND_DEGREE_SQL, False),
    (R.busiest_hour_per_business, R.BUSIEST_HOUR_PER_BUSINESS_SQL, False),
    (R.state_reviews_per_year, R.STATE_REVIEWS_PER_YEAR_SQL, False),
    (R.city_category_leaders, R.CITY_CATEGORY_LEADERS_SQL, False),
    (R.review_version_history, R.REVIEW_VERSION_HISTORY_SQL, False),
    (R.reviewer_tenure_activity, R.REVIEWER_TENURE_ACTIVITY_SQL, False),
    (T.review_word_ratings, T.REVIEW_WORD_RATINGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, ordered, which):
    from tests.conftest import data_root
    import os
    data_dir = os.path.join(data_root(), which)
    compare_with_sql(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_elite_years_split_2020(spark):
    from reviewlens.operators.reviewers import elite_years
    df = spark.createDataFrame(
        [("a", "2019,20,20,2021"), ("b", ""), ("c", None), ("d", "20,20"), ("e", "2020,2020")],
        "user_id string, elite string")
    got = sorted((r[0], r[1]) for r in elite_years(df).collect())
    assert got == [("a", 2019), ("a", 2020), ("a", 2021), ("d", 2020), ("e", 2020)]


def test_friend_degree_edge_cases(spark):
    from reviewlens.operators.reviewers import friend_degree
    # Made-up reviewer ids.
    df = spark.createDataFrame(
        [("a", "b, c, zz, b"), ("b", "None"), ("c", ""), ("d", None), ("e", "a,  , c, ")],
        "user_id string, friends string")
    got = {r[0]: (r[1], r[2]) for r in friend_degree(df).collect()}
    assert got == {"a": (3, 2), "b": (0, 0), "c": (0, 0), "d": (0, 0), "e": (3, 2)}


def test_busiest_hour_ties_take_earliest_slot(spark):
    from reviewlens.operators.activity import busiest_hour_per_business
    # 2024-01-01 is a Monday.
    df = spark.createDataFrame(
        [("a", "2024-01-02 10:00:00, 2024-01-01 09:00:00, 2024-01-09 10:59:00, 2024-01-08 09:10:00, "),
         ("b", ""), ("c", None)], "business_id string, date string")
    got = {r[0]: tuple(r[1:]) for r in busiest_hour_per_business(df).collect()}
    assert got == {"a": (1, 9, 2, 4)}


def test_influence_solves_the_score_equation(spark):
    import numpy as np
    from reviewlens.operators.reviewers import influence
    friends = {"a": "b, c,b", "b": "c", "c": "a,c, gone", "d": "c, a", "e": "None", "f": "", "g": None, "h": "e"}
    got = {r["user_id"]: r for r in influence(
        spark.createDataFrame(list(friends.items()), "user_id string, friends string")).collect()}
    names = list(friends)
    links = {u: {f.strip() for f in (v or "").split(",")} & set(names) - {u} for u, v in friends.items()}
    n = len(names)
    move = np.array([[1 / len(links[u]) if v in links[u] else 0 if links[u] else 1 / n for u in names] for v in names])
    exact = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    assert np.allclose([got[v]["score"] for v in names], exact, rtol=2e-4)
    assert [got[v]["listed_by"] for v in names] == [sum(v in links[u] for u in names) for v in names]


def test_influence_of_nobody(spark):
    from reviewlens.operators.reviewers import influence
    assert influence(spark.createDataFrame([], "user_id string, friends string")).count() == 0


@pytest.mark.parametrize("job", [R.bar_total, R.bar_count_by_state, R.bar_share_by_state, R.bar_state_chart_data,
                                 R.vegas_niche_places], ids=lambda f: f.__name__)
def test_businesses_are_filtered_before_they_are_shuffled(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "Relation" in line)
    above = " ".join(plan[:scan])
    assert above.rindex("Filter") > above.rindex("Aggregate")


@pytest.mark.parametrize("largest_broadcast", ["-1", "10m"])
def test_influence_sums_to_one_with_either_kind_of_join(spark, sf001, largest_broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", largest_broadcast)
    try:
        rows = R.reviewer_influence(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert abs(sum(r["score"] for r in rows) - 1) < 1e-3
    lowest = min(r["score"] for r in rows)
    assert all(abs(r["score"] - lowest) < 1e-9 for r in rows if r["listed_by"] == 0)
