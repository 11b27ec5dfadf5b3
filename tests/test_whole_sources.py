"""Sources are read in whole, whether a table is one file, a folder or was replaced."""

import os

from reviewlens.operators.geo import assign_county
from reviewlens.sources.tables import read_table
from reviewlens.streaming.review_stream import review_stream_business_totals
from reviewlens.streaming.upsert import current_reviews_upsert


def test_feed_in_a_folder_and_after_a_replacement(spark, sf0001, scratch_dir):
    review = read_table(spark, sf0001, "review").where("business_id is not null")
    for part in ("stars >= 3", "stars <= 4"):
        rows = review.where(part)
        rows.repartition(3).write.mode("overwrite").parquet(f"{scratch_dir}/review.parquet")
        ids = rows.select("review_id").distinct().count()
        assert current_reviews_upsert(spark, scratch_dir).count() == ids
        assert review_stream_business_totals(spark, scratch_dir).selectExpr("sum(reviews)").first()[0] == ids


def test_rings_that_share_a_start_point(spark):
    corners = [[(0, 0), (0, 2), (2, 2), (2, 0)], [(0, 0), (0, -2), (-2, -2), (-2, 0)]]
    edges = [("01001", "made up", float(x1), float(y1), float(x2), float(y2))
             for ring in corners for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1])]
    county = spark.createDataFrame(edges, "fips string, county_name string, lon1 double, lat1 double, lon2 double, lat2 double")
    points = spark.createDataFrame([("a", 1.0, 1.0), ("b", -1.0, -1.0), ("c", 1.0, -1.0)],
                                   "business_id string, latitude double, longitude double")
    out = {r.business_id: r.fips for r in assign_county(points, county).collect()}
    assert out == {"a": "01001", "b": "01001", "c": "0"}
