"""Hand-worked edge cases of the catalogue and activity operators on tiny tables."""

import datetime as dt

from pyspark.sql import functions as F

from reviewlens.operators import activity, catalog

BIZ = ("business_id string, name string, city string, state string, latitude double, "
       "longitude double, stars double, review_count long, is_open long, categories string")
REV = ("review_id string, user_id string, business_id string, stars double, useful long, "
       "funny long, cool long, text string, date timestamp_ntz, ingest_ts timestamp_ntz")
T0 = dt.datetime(2020, 1, 1)


def _biz(spark, rows):
    full = [(r + (None,) * 10)[:10] for r in rows]
    return spark.createDataFrame(full, BIZ)


def _rev(spark, rows):
    full = [(rid, uid, bid, 3.0, 0, 0, 0, "t", T0, T0 + dt.timedelta(seconds=i))
            for i, (rid, uid, bid) in enumerate(rows)]
    return spark.createDataFrame(full, REV)


def test_category_word_is_a_case_sensitive_substring(spark):
    b = _biz(spark, [("1", "n", "X", "NV", 0.0, 0.0, 4.0, 10, 1, "Barbers"),
                     ("2", "n", "X", "NV", 0.0, 0.0, 4.0, 10, 1, "Food, Sushi Bars"),
                     ("3", "n", "X", "AZ", 0.0, 0.0, 4.0, 10, 1, "bar"),
                     ("4", "n", "X", None, 0.0, 0.0, 4.0, 10, 1, None),
                     ("2", "n", "X", "NV", 0.0, 0.0, 4.0, 10, 1, "Food, Sushi Bars")])
    assert catalog.category_total(b, "Bar").first()[0] == 2
    assert [tuple(r) for r in catalog.category_by_state(b, "Bar").collect()] == [("NV", 2)]
    empty = catalog.category_total(b, "Nothing").collect()
    assert [tuple(r) for r in empty] == [(0,)]


def test_city_is_exact(spark):
    b = _biz(spark, [("1", "n", "Las Vegas", "NV", 1.0, 2.0, 4.0, 1, 1, "Japanese"),
                     ("2", "n", "North Las Vegas", "NV", 1.0, 2.0, 4.0, 1, 1, "Japanese"),
                     ("3", "n", "las vegas", "NV", 1.0, 2.0, 4.0, 1, 1, "Japanese"),
                     ("4", "n", "Las Vegas ", "NV", 1.0, 2.0, 4.0, 1, 1, "Japanese"),
                     ("5", "n", "Las Vegas", "NV", None, None, 4.0, 1, 1, "Sushi, Japanese")])
    got = {r[0]: (r[1], r[2]) for r in catalog.category_in_city(b).collect()}
    assert got == {"1": (1.0, 2.0), "5": (None, None)}


def test_niche_bounds_are_strict(spark):
    rows = [("ok", "A", "Las Vegas", "NV", 0.0, 0.0, 4.5, 300, 1, "c"),
            ("four", "B", "Las Vegas", "NV", 0.0, 0.0, 4.0, 300, 1, "c"),
            ("low", "C", "Las Vegas", "NV", 0.0, 0.0, 4.5, 200, 1, "c"),
            ("high", "D", "Las Vegas", "NV", 0.0, 0.0, 4.5, 500, 1, "c"),
            ("closed", "E", "Las Vegas", "NV", 0.0, 0.0, 4.5, 300, 0, "c"),
            ("ok2", "F", "Las Vegas", "NV", 0.0, 0.0, 5.0, 499, 1, "c, d")]
    got = [r["name"] for r in catalog.niche_businesses(_biz(spark, rows)).collect()]
    assert got == ["F", "A"]


def test_fold_long_tail(spark):
    counts = spark.createDataFrame([("A", 100), ("B", 99), ("C", 1)], "state string, count long")
    assert [tuple(r) for r in catalog.fold_long_tail(counts).collect()] == [("A", 100), ("Other", 100)]
    big = spark.createDataFrame([("A", 150), ("B", 100)], "state string, count long")
    assert [tuple(r) for r in catalog.fold_long_tail(big).collect()] == [
        ("A", 150), ("B", 100), ("Other", 0)]


def test_active_user_threshold_is_strict(spark):
    rows = [(f"a{i}", "u1000", "b") for i in range(1000)] + \
           [(f"b{i}", "u1001", "b") for i in range(1001)] + [("n1", None, "b"), ("n2", None, "b")]
    got = {r[0]: r[1] for r in activity.active_users(_rev(spark, rows), 1000).collect()}
    assert got == {"u1001": 1001}


def test_current_version_and_unknown_businesses(spark):
    b = _biz(spark, [("b1", "n", "X", "NV", 1.0, 1.0, 4.0, 1, 1, "c"),
                     ("b2", "n", "X", "NV", 2.0, 2.0, 4.0, 1, 1, "c"),
                     ("b3", "n", "X", "NV", 1.0, 1.0, 4.0, 1, 1, "c")])
    # r1 is delivered twice and edited once; r3 names an unknown business.
    r = _rev(spark, [("r1", "u", "b1"), ("r1", "u", "b1"), ("r1", "u", "b1"),
                     ("r2", "u", "b3"), ("r3", "u", "zz")])
    per_biz = {x[0]: x[3] for x in activity.reviews_per_business(b, r).collect()}
    assert per_biz == {"b1": 1, "b3": 1}
    # b1 and b3 share a point: their active-user reviews add up there.
    pts = {(x[0], x[1]): x[2] for x in activity.active_user_footprint(b, r, 0).collect()}
    assert pts == {(1.0, 1.0): 2}


def test_checkin_items(spark):
    c = spark.createDataFrame([("a", "x, y,z"), ("b", ""), ("c", None), ("d", "x, ")],
                              "business_id string, date string")
    got = {x[0]: x[1] for x in activity.checkins_per_business(c).collect()}
    assert got == {"a": 3, "b": 1, "d": 2}
    rows = activity.explode_checkins(c).where(F.col("business_id") == "d").collect()
    assert [(x["pos"], x["new_date"]) for x in rows] == [(0, "x"), (1, "")]


def test_viewport_bounds_inclusive(spark):
    pts = spark.createDataFrame([(36.0, -116.0, 3), (37.0, -114.0, 4), (37.01, -115.0, 5)],
                                "latitude double, longitude double, count long")
    got = [tuple(r) for r in activity.viewport_points(pts).orderBy("count").collect()]
    assert got == [(36.0, -116.0, 3, 1.5, "3"), (37.0, -114.0, 4, 2.0, "4")]


def test_lateness_ignores_session_time_zone(spark):
    rows = [("r1", None, None, None, 0, 0, 0, None, dt.datetime(2021, 3, 14, 1, 30),
             dt.datetime(2021, 3, 15, 2, 30))]
    df = spark.createDataFrame(rows, REV)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = activity.late_arrivals_per_day(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["late_rows"] == 1 and abs(got["max_lateness_days"] - 25 / 24) < 1e-12
