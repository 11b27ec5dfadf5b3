"""Review, user and check-in activity.

Every count here is over *current* reviews (the latest version of each
``review_id``) and distinct businesses.  Counts are aggregated per key before
any join, so a business or user holding a large share of the feed is reduced
map-side and never drags a hot key through a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import split_list
from reviewlens.operators.base import current_reviews, distinct_businesses, order_desc


def reviews_per_business_counts(review: DataFrame) -> DataFrame:
    """``business_id, count`` of current reviews (unknown businesses included)."""
    return current_reviews(review, ["business_id"]).groupBy("business_id").count()


def reviews_per_business(business: DataFrame, review: DataFrame) -> DataFrame:
    """Current reviews per existing business with its coordinates, largest first."""
    counts = reviews_per_business_counts(review)
    located = counts.join(
        distinct_businesses(business, ["business_id", "latitude", "longitude"]), "business_id")
    return order_desc(located.select("business_id", "latitude", "longitude", "count"),
                      "count", "business_id")


def state_reviews_per_business(business: DataFrame, review: DataFrame,
                               state: str = "NV") -> DataFrame:
    """Reviews per business for one state; the state filter reaches the scan."""
    in_state = business.where(F.col("state") == F.lit(state))
    counts = reviews_per_business_counts(review)
    return counts.join(
        distinct_businesses(in_state, ["business_id", "latitude", "longitude"]),
        "business_id").select("business_id", "latitude", "longitude", "count")


def reviews_per_user(review: DataFrame) -> DataFrame:
    """Current reviews per ``user_id``; NULL authors form one row."""
    return current_reviews(review, ["user_id"]).groupBy("user_id").count()


def _active_ids(cur: DataFrame, more_than: int) -> DataFrame:
    counts = cur.groupBy("user_id").count()
    return counts.where(F.col("user_id").isNotNull() & (F.col("count") > more_than))


def active_users(review: DataFrame, more_than: int = 1000) -> DataFrame:
    """Non-NULL authors with strictly more than ``more_than`` current reviews."""
    return _active_ids(current_reviews(review, ["user_id"]), more_than)


def active_user_reviews(review: DataFrame, more_than: int = 1000) -> DataFrame:
    """Current reviews written by active users: ``review_id, user_id, business_id``.

    The active-user list and the reviews come from one de-duplication of the
    feed.  The list is small next to the feed; adaptive execution broadcasts
    it once it has measured it, otherwise the semi join shuffles.
    """
    cur = current_reviews(review, ["user_id", "business_id"])
    active = _active_ids(cur, more_than).select("user_id")
    return cur.join(active, "user_id", "left_semi").select("review_id", "user_id", "business_id")


def review_locations(business: DataFrame, review: DataFrame) -> DataFrame:
    """Each current review of an existing business with the business's coordinates.

    The output keeps one row per review, so a business holding a large share
    of the feed is a hot join key on the review side.  The business side has
    one row per key: adaptive execution broadcasts it when measured small and
    otherwise splits the skewed review partitions across tasks.
    """
    cur = current_reviews(review, ["business_id"])
    locs = distinct_businesses(business, ["business_id", "latitude", "longitude"])
    return cur.join(locs, "business_id").select("review_id", "business_id", "latitude", "longitude")


def active_user_business_counts(review: DataFrame, more_than: int = 1000) -> DataFrame:
    """``business_id, count`` of active users' current reviews."""
    return active_user_reviews(review, more_than).groupBy("business_id").count()


def active_user_footprint(business: DataFrame, review: DataFrame,
                          more_than: int = 1000) -> DataFrame:
    """Active users' current reviews per map point; businesses at one point add up."""
    per_business = active_user_business_counts(review, more_than)
    located = per_business.join(
        distinct_businesses(business, ["business_id", "latitude", "longitude"])
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()),
        "business_id")
    return located.groupBy("latitude", "longitude").agg(F.sum("count").cast("bigint").alias("count"))


def viewport_points(points: DataFrame, lat: tuple[float, float] = (36.0, 37.0),
                    lon: tuple[float, float] = (-116.0, -114.0)) -> DataFrame:
    """Counted points inside a map window (bounds inclusive) with marker size and label."""
    inside = points.where(F.col("latitude").between(lat[0], lat[1])
                          & F.col("longitude").between(lon[0], lon[1]))
    return inside.select("latitude", "longitude", "count",
                         (F.col("count") / F.lit(2.0)).alias("size"),
                         F.col("count").cast("string").alias("label"))


def explode_checkins(checkin: DataFrame) -> DataFrame:
    """One ``(business_id, pos, new_date)`` row per visit in the packed date string."""
    return checkin.select("business_id",
                          F.posexplode(split_list("date")).alias("pos", "new_date"))


def checkins_per_business(checkin: DataFrame) -> DataFrame:
    """Visits per business: the number of items of each non-NULL date string, summed.

    The array sizes are summed directly instead of exploding one row per
    visit, so the busiest business costs one row, not thousands.
    """
    visits = checkin.where(F.col("date").isNotNull()).select(
        "business_id", F.size(split_list("date")).alias("n"))
    return visits.groupBy("business_id").agg(F.sum("n").cast("bigint").alias("count"))


def business_activity_summary(business: DataFrame, review: DataFrame,
                              checkin: DataFrame) -> DataFrame:
    """Per distinct business: reviews, mean stars, first and last review, check-ins."""
    ids = distinct_businesses(business, ["business_id"])
    rev = (current_reviews(review, ["business_id", "stars", "date"])
           .groupBy("business_id")
           .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"),
                F.min("date").alias("first_review"), F.max("date").alias("last_review")))
    visits = checkins_per_business(checkin).withColumnRenamed("count", "checkins")
    out = ids.join(rev, "business_id", "left").join(visits, "business_id", "left")
    return out.select(
        "business_id",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "avg_stars", "first_review", "last_review",
        F.coalesce("checkins", F.lit(0)).cast("bigint").alias("checkins"))


def late_arrivals_per_day(review: DataFrame, late_after_days: float = 1.0) -> DataFrame:
    """Per arrival day: distinct rows, rows later than ``late_after_days``, worst lateness.

    Only the three columns involved are de-duplicated; rows equal in
    ``review_id`` and ``ingest_ts`` are copies, so that is exact.
    """
    rows = review.select("review_id", "ingest_ts", "date").dropDuplicates(["review_id", "ingest_ts"])
    # Difference of the zone-less times themselves, independent of the session zone.
    lateness_us = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("ingest_ts"))
    lateness_days = lateness_us / F.lit(86400.0 * 1e6)
    return (rows.withColumn("_late_days", lateness_days)
            .groupBy(F.to_date("ingest_ts").alias("ingest_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_late_days") > F.lit(float(late_after_days)), 1)).alias("late_rows"),
                 F.max("_late_days").alias("max_lateness_days")))


def approx_distinct_reviewers(review: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct authors per business.

    The relative standard error is about ``1.04 / sqrt(2 ** log2_buckets)``,
    0.8 % by default.  A sketch of few authors is a short list of hashes, so
    the many small businesses shuffle little.
    """
    cur = current_reviews(review, ["business_id", "user_id"])
    sketch = F.hll_sketch_agg("user_id", log2_buckets)
    return cur.groupBy("business_id").agg(F.hll_sketch_estimate(sketch).alias("reviewers_estimate"))


def approx_review_length_quartiles(business: DataFrame, review: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 25/50/75th percentiles of review length per state.

    Length is in Unicode code points.  ``percentile_approx`` keeps a mergeable
    sketch per state, so rank error is at most ``1 / accuracy`` of n.
    """
    # The length is taken first, so that no text is shuffled.
    sized = review.select("review_id", "ingest_ts", "business_id", F.char_length("text").alias("len"))
    lengths = current_reviews(sized, ["business_id", "len"]).where(F.col("len").isNotNull())
    states = distinct_businesses(business, ["business_id", "state"])
    q = F.percentile_approx("len", [0.25, 0.5, 0.75], accuracy)
    agg = lengths.join(states, "business_id").groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("state", "n", F.col("_q")[0].cast("int").alias("p25"),
                      F.col("_q")[1].cast("int").alias("p50"),
                      F.col("_q")[2].cast("int").alias("p75"))


def visit_slots(checkin: DataFrame) -> DataFrame:
    """``business_id, weekday, hour`` per visit (ISO weekday, 1 = Monday).

    Items that are not a time (empty items of a trailing separator) are
    skipped.
    """
    visits = checkin.where(F.col("date").isNotNull()).select(
        "business_id", F.explode(split_list("date")).alias("item"))
    # Read as zone-less times, so the session zone cannot shift an hour.
    ts = F.trim("item").try_cast("timestamp_ntz")
    times = visits.select("business_id", ts.alias("ts")).where(F.col("ts").isNotNull())
    return times.select("business_id", (F.weekday("ts") + 1).alias("weekday"),
                        F.hour("ts").alias("hour"))


def checkin_hour_profile(checkin: DataFrame) -> DataFrame:
    """Visits by ISO weekday and hour of day, over all businesses.

    The 168 counters are combined map-side before the shuffle.
    """
    return (visit_slots(checkin).groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("visits")))


def busiest_hour_per_business(checkin: DataFrame) -> DataFrame:
    """Per business, the weekday and hour with the most visits (ties: earliest slot).

    Visits are first counted per (business, weekday, hour), so each business
    carries at most 168 rows into the choice of its maximum.
    """
    slots = visit_slots(checkin).groupBy("business_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("visits"))
    rank = F.struct(F.col("visits"), (-(F.col("weekday") * 24 + F.col("hour"))).alias("_early"))
    best = slots.groupBy("business_id").agg(
        F.max_by(F.struct("weekday", "hour", "visits"), rank).alias("_best"),
        F.sum("visits").alias("total_visits"))
    return best.select("business_id", F.col("_best.weekday").alias("weekday"),
                       F.col("_best.hour").alias("hour"), F.col("_best.visits").alias("visits"),
                       F.col("total_visits").cast("bigint").alias("total_visits"))


def rating_gap_per_business(business: DataFrame, review: DataFrame) -> DataFrame:
    """Listed rating against the mean of current review stars, per reviewed business.

    ``gap = review_mean - listed_stars``; businesses without a rated current
    review are absent.
    """
    means = (current_reviews(review, ["business_id", "stars"]).where(F.col("stars").isNotNull())
             .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"),
                                         F.avg("stars").alias("review_mean")))
    listed = distinct_businesses(business, ["business_id", "stars"]).withColumnRenamed(
        "stars", "listed_stars")
    return means.join(listed, "business_id").select(
        "business_id", "listed_stars", "reviews", "review_mean",
        (F.col("review_mean") - F.col("listed_stars")).alias("gap"))


def state_reviews_per_year(business: DataFrame, review: DataFrame) -> DataFrame:
    """Current reviews of existing businesses per business state and review year.

    Reviews are first summed per (business, year), so the join with the
    business table sees at most one row per business and year; ``avg_stars``
    is the mean of the non-NULL stars.  NULL state is its own group.
    """
    cur = current_reviews(review, ["business_id", "stars", "date"])
    per_business = cur.groupBy("business_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("star_sum"),
        F.count("stars").alias("star_n"))
    states = distinct_businesses(business, ["business_id", "state"])
    agg = per_business.join(states, "business_id").groupBy("state", "year").agg(
        F.sum("n").cast("bigint").alias("reviews"), F.sum("star_sum").alias("_s"),
        F.sum("star_n").alias("_k"))
    return agg.select("state", "year", "reviews",
                      F.when(F.col("_k") > 0, F.col("_s") / F.col("_k")).alias("avg_stars"))


def review_versions(review: DataFrame) -> DataFrame:
    """Every version of each review with the period in which it was current.

    ``valid_from`` is included, ``valid_to`` excluded and NULL for the current
    version.  Repeated deliveries share ``ingest_ts`` and count once.
    """
    by_arrival = Window.partitionBy("review_id").orderBy("ingest_ts")
    before = F.lag("ingest_ts").over(by_arrival)
    once = review.withColumn("_before", before).where("_before is null or _before < ingest_ts")
    return once.select(
        "review_id", F.row_number().over(by_arrival).alias("version"), "user_id", "business_id", "stars", "text",
        F.col("ingest_ts").alias("valid_from"), F.lead("ingest_ts").over(by_arrival).alias("valid_to"))
