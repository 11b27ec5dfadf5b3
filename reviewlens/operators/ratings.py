"""Fair ratings of businesses, and how long businesses last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import split_list
from reviewlens.operators.base import current_reviews, distinct_businesses
from reviewlens.session import cut_lineage


def adjusted_ratings(review: DataFrame, penalty: float = 5.0, tolerance: float = 1e-5, max_rounds: int = 300) -> DataFrame:
    """Ratings of businesses, corrected for harsh and lenient reviewers and for few ratings.

    A rating is explained as a common mean, plus the leniency of its reviewer,
    plus the quality of its business.  They minimise the squared errors plus
    ``penalty`` times the square of every leniency and quality, so a few ratings
    move little.  Returns ``business_id, ratings, mean_stars, adjusted_stars``;
    the last is the mean plus the quality.

    Leniencies and qualities are worked out in turn, each round a partial
    aggregation over distinct pairs, until no quality moves by more than
    ``tolerance``.  In the solution both sum to zero; shifting them there after
    every round saves most rounds.
    """
    rated = current_reviews(review, ["user_id", "business_id", "stars"]).where(
        "user_id is not null and business_id is not null and stars is not null and not isnan(stars)")
    pairs = cut_lineage(rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    count, stars = pairs.agg(F.sum("n"), F.sum("stars")).first()
    mean = stars / count if count else 0.0
    businesses = cut_lineage(pairs.groupBy("business_id").agg(F.sum("n").alias("ratings"), F.sum("stars").alias("total"))
                             .withColumn("quality", F.lit(0.0)))
    for _ in range(max_rounds if count else 0):
        rest = F.sum(F.col("stars") - F.col("n") * (F.lit(mean) + F.col("quality")))
        users = pairs.join(businesses.select("business_id", "quality"), "business_id").groupBy("user_id").agg(
            (rest / (F.sum("n") + penalty)).alias("leniency"))
        given = pairs.join(users, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("leniency")).alias("given"))
        quality = (F.col("total") - F.col("given") - F.col("ratings") * mean) / (F.col("ratings") + penalty)
        moved = cut_lineage(businesses.withColumnRenamed("quality", "old").join(given, "business_id").select(
            "business_id", "ratings", "total", quality.alias("quality"), "old", "given"))
        middle, errors = moved.agg(F.avg("quality"), F.sum(F.col("total") - F.col("given") - F.col("ratings") * F.col("quality"))).first()
        new_mean = errors / count + middle
        change = moved.agg(F.max(F.abs(F.col("quality") - middle - F.col("old")))).first()[0] + abs(new_mean - mean)
        businesses, mean = moved.select("business_id", "ratings", "total", (F.col("quality") - middle).alias("quality")), new_mean
        if change <= tolerance:
            break
    return businesses.select("business_id", "ratings", (F.col("total") / F.col("ratings")).alias("mean_stars"),
                             (F.col("quality") + mean).alias("adjusted_stars"))


def category_survival(business: DataFrame, review: DataFrame) -> DataFrame:
    """Share of each category's businesses that outlast every age at which one closed.

    A life begins on the day of the first current review and ends, for a closed
    business, on that of its last.  The others still run on the day of the
    latest review of all; they count as ``at_risk`` up to their age, which a mean
    life would leave out.  Returns ``category, age_days, at_risk, closed, survival``.
    """
    reviews = current_reviews(review, ["business_id", "date"]).select("business_id", F.to_date("date").alias("day"))
    today = reviews.agg(F.max("day").alias("today"))  # a single row
    lives = reviews.groupBy("business_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    known = distinct_businesses(business, ["categories", "is_open"]).join(lives, "business_id").crossJoin(F.broadcast(today))
    is_closed = F.col("is_open") == 0
    ages = known.select(F.explode(F.array_distinct(split_list("categories"))).alias("category"), is_closed.alias("is_closed"),
                        F.date_diff(F.when(is_closed, F.col("last")).otherwise(F.col("today")), "first").alias("age_days"))
    counts = ages.groupBy("category", "age_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_closed").alias("closed"))
    # One row per category and day of age from here on.
    older = Window.partitionBy("category").orderBy(F.desc("age_days"))
    younger = Window.partitionBy("category").orderBy("age_days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(older)).where("closed > 0")
    lasting = F.exp(F.sum(F.ln(1 - F.col("closed") / F.col("at_risk"))).over(younger))
    return at_risk.select("category", "age_days", "at_risk", "closed",
                          F.when(F.col("closed") == F.col("at_risk"), 0.0).otherwise(lasting).alias("survival"))
