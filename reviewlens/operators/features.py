"""Restaurant neighbourhood and chain features for the closure model.

N(i) is the set of restaurants within ``miles`` of restaurant i, i itself
included, both with known coordinates.  The features compare a restaurant
with N(i): how many there are, how many share its categories, and where its
price, review count, review rate and rating sit among them.  ``zprice_all``
and ``zstar_all`` divide by the constants 4 and 5 (the scale widths), while
the review features divide by the population deviation over N(i).

The sums behind them come from :mod:`reviewlens.operators.nearby`, which
compares points only at the edge of the radius, so a dense town centre costs
little more than a village.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.geo import cube_cell, haversine_miles, neighbour_cells
from reviewlens.operators.base import current_reviews
from reviewlens.operators.geo import located, radius_candidates
from reviewlens.operators.nearby import radius_totals

NEIGHBOURHOOD_COLUMNS = [
    "restaurant_density", "restaurant_similar_density", "zprice_all", "zreview_count_all",
    "zreview_per_week_all", "zstar_all",
]


def neighbourhood_stats(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """Per located restaurant, the size of N(i) and means and deviations over it."""
    measures = {"restaurant_density": ("sum", F.lit(1))}
    for name in ("price", "review_count", "reviews_per_week", "stars"):
        value = F.col(name).cast("double")
        measures |= {f"{name}_n": ("sum", F.when(value.isNotNull(), 1)), f"{name}_sum": ("sum", value)}
        if name.startswith("review"):
            measures |= {f"{name}_squares": ("sum", value * value), f"{name}_min": ("min", value), f"{name}_max": ("max", value)}
    totals = radius_totals(restaurants, miles, measures)

    def mean(name):
        return F.col(f"{name}_sum") / F.col(f"{name}_n")

    def deviation(name):
        # Rounding leaves a trace of deviation among equal values.
        variance = F.greatest(F.col(f"{name}_squares") / F.col(f"{name}_n") - F.pow(mean(name), 2), F.lit(0.0))
        return F.when(F.col(f"{name}_min") < F.col(f"{name}_max"), F.sqrt(variance))

    return totals.select(
        "business_id", "restaurant_density", mean("price").alias("_price_mean"),
        mean("review_count").alias("_rc_mean"), deviation("review_count").alias("_rc_sd"),
        mean("reviews_per_week").alias("_rpw_mean"), deviation("reviews_per_week").alias("_rpw_sd"),
        mean("stars").alias("_stars_mean"))


def _z(value: str, mean: str, sd: str) -> Column:
    return F.when(F.col(sd) != 0, (F.col(value) - F.col(mean)) / F.col(sd))


def relative_features(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """Density and the four comparisons with N(i) for every restaurant (one row per input row).

    Restaurants without coordinates get density 0 and NULL comparisons.
    """
    stats = neighbourhood_stats(restaurants, miles)
    base = restaurants.select("business_id", "price", "review_count", "reviews_per_week", "stars")
    j = base.join(stats, "business_id", "left")
    return j.select(
        "business_id",
        F.coalesce("restaurant_density", F.lit(0)).cast("bigint").alias("restaurant_density"),
        ((F.col("price") - F.col("_price_mean")) / F.lit(4.0)).alias("zprice_all"),
        _z("review_count", "_rc_mean", "_rc_sd").alias("zreview_count_all"),
        _z("reviews_per_week", "_rpw_mean", "_rpw_sd").alias("zreview_per_week_all"),
        ((F.col("stars") - F.col("_stars_mean")) / F.lit(5.0)).alias("zstar_all"))


def neighbourhood_features(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """The six neighbourhood features for every restaurant (one row per input row)."""
    return relative_features(restaurants, miles).join(similar_density(restaurants, miles), "business_id").select(
        "business_id", *NEIGHBOURHOOD_COLUMNS)


def restaurant_density(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """Size of N(i): 0 without coordinates, 1 when isolated."""
    counts = radius_totals(restaurants, miles, {"n": ("sum", F.lit(1))})
    return restaurants.select("business_id").join(counts, "business_id", "left").select(
        "business_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("restaurant_density"))


def _relative(restaurants: DataFrame, miles: float, name: str) -> DataFrame:
    return relative_features(restaurants, miles).select("business_id", name)


def relative_price(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """``zprice_all = (price - mean price over N(i)) / 4``."""
    return _relative(restaurants, miles, "zprice_all")


def relative_review_count(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """``zreview_count_all``: review count standardised over N(i) (population deviation)."""
    return _relative(restaurants, miles, "zreview_count_all")


def relative_review_rate(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """``zreview_per_week_all``: listed review rate standardised over N(i)."""
    return _relative(restaurants, miles, "zreview_per_week_all")


def relative_stars(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """``zstar_all = (stars - mean stars over N(i)) / 5``."""
    return _relative(restaurants, miles, "zstar_all")


def alias_occurrences(restaurants: DataFrame) -> DataFrame:
    """``business_id, alias, occurrences`` for every non-NULL alias of each list."""
    items = restaurants.select("business_id", "latitude", "longitude",
                               F.explode("aliases").alias("alias")).where(F.col("alias").isNotNull())
    return items.groupBy("business_id", "latitude", "longitude", "alias").agg(
        F.count(F.lit(1)).alias("occurrences"))


def same_category_pairs(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """Nearby ordered pairs per shared alias, ``matches = occurrences_a * occurrences_b``.

    The join key is the cube *and* the alias, so only restaurants that share
    a category are ever paired.
    """
    occ = located(alias_occurrences(restaurants)).withColumn(
        "_cell", cube_cell("latitude", "longitude", miles))
    a = occ.select(F.col("business_id").alias("business_id_a"), "alias",
                   F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
                   F.col("occurrences").alias("occ_a"),
                   F.col("_cell.cx").alias("cx"), F.col("_cell.cy").alias("cy"),
                   F.col("_cell.cz").alias("cz"))
    b = occ.select(F.col("business_id").alias("business_id_b"), "alias",
                   F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"),
                   F.col("occurrences").alias("occ_b"),
                   F.explode(neighbour_cells("_cell")).alias("_n")).select(
        "*", F.col("_n.cx").alias("cx"), F.col("_n.cy").alias("cy"),
        F.col("_n.cz").alias("cz")).drop("_n")
    pairs = a.join(b, ["cx", "cy", "cz", "alias"]).where(
        haversine_miles("lat_a", "lon_a", "lat_b", "lon_b") <= F.lit(float(miles)))
    return pairs.select("business_id_a", "business_id_b", "alias",
                        (F.col("occ_a") * F.col("occ_b")).cast("bigint").alias("matches"))


def similar_density(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """Number of :func:`same_category_pairs` matches of each restaurant, without making the pairs.

    0 without coordinates or categories.
    """
    own = alias_occurrences(restaurants)
    near = radius_totals(own, miles, {"near": ("sum", F.col("occurrences"))}, ["business_id", "alias"], ["alias"])
    sums = own.join(near, ["business_id", "alias"]).groupBy("business_id").agg(
        F.sum(F.col("occurrences") * F.col("near")).alias("n"))
    return restaurants.select("business_id").join(sums, "business_id", "left").select(
        "business_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("restaurant_similar_density"))


def chain_flag(restaurants: DataFrame, name_col: str = "name_new") -> DataFrame:
    """``is_chain``: the exact non-NULL name occurs on more than one restaurant row.

    Names are counted with a partial aggregation and joined back, so a chain
    holding a large share of the table is never gathered into one window
    partition.
    """
    counts = (restaurants.where(F.col(name_col).isNotNull())
              .groupBy(name_col).agg(F.count(F.lit(1)).alias("_n")))
    return restaurants.select("business_id", name_col).join(counts, name_col, "left").select(
        "business_id", F.coalesce(F.col("_n") > 1, F.lit(False)).alias("is_chain"))


def chain_branches_within(restaurants: DataFrame, miles: float = 3.0,
                          name_col: str = "name_new") -> DataFrame:
    """Unordered pairs of branches of one chain within ``miles`` of each other.

    Branches share an identical non-NULL name.  The chain name joins along
    with the cube, so only nearby branches of the same chain are ever paired:
    the output grows with local density, not with the square of a chain.
    """
    named = restaurants.where(F.col(name_col).isNotNull())
    pairs = radius_candidates(named, miles, "business_id", same=[name_col])
    return pairs.where(F.col("business_id_a") < F.col("business_id_b")).select(
        name_col, "business_id_a", "business_id_b", "miles")


def category_closure_rates(restaurants: DataFrame) -> DataFrame:
    """Per category alias: restaurants listing it, how many are closed, the closed share.

    A restaurant counts once per alias however often the alias repeats in its
    list; the counts are combined map-side, so a common alias is no hot spot.
    """
    items = restaurants.select(
        "business_id", "is_closed", F.explode(F.array_distinct("aliases")).alias("alias"))
    agg = items.where(F.col("alias").isNotNull()).groupBy("alias").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count_if(F.col("is_closed")).alias("closed"))
    return agg.withColumn("closed_share", F.col("closed") / F.col("restaurants"))


def category_postings(restaurants: DataFrame) -> DataFrame:
    """``alias, business_id`` per list entry: the inverted index in long form."""
    return restaurants.select("business_id", F.explode("aliases").alias("alias")).where(
        F.col("alias").isNotNull())


def category_index(restaurants: DataFrame) -> DataFrame:
    """Alias to the sorted list of restaurants listing it (once per occurrence) and its size.

    The list of one alias is built in one task; for unbounded postings use
    :func:`category_postings`, which stays distributed.
    """
    return (category_postings(restaurants).groupBy("alias")
            .agg(F.sort_array(F.collect_list("business_id")).alias("business_ids"))
            .withColumn("n", F.size("business_ids").cast("bigint")))


def feature_table(restaurants: DataFrame, miles: float = 1.0) -> DataFrame:
    """The seven neighbourhood and chain features per restaurant (one row per input row)."""
    return neighbourhood_features(restaurants, miles).join(
        chain_flag(restaurants), "business_id", "left")


def review_history(review: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Six per-business statistics of current reviews written before ``as_of``.

    ``oldest_review`` is whole days from the first review's calendar day to
    ``as_of``; rates are per week of that age (at least one day).  Star
    statistics skip NULL stars; the trend is the least-squares slope of stars
    per 365 days, NULL with under two distinct days (first day = last day, a
    test that needs no distinct aggregation).
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    cur = current_reviews(review, ["business_id", "stars", "useful", "funny", "cool", "date"])
    cur = cur.where(F.col("date") < cutoff).withColumn("_day", F.to_date("date"))
    agg = cur.groupBy("business_id").agg(
        F.min("_day").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("useful") + F.col("funny") + F.col("cool")).alias("_reactions"),
        F.stddev_pop("stars").alias("std_of_stars"),
        F.median("stars").alias("median_of_stars"),
        F.regr_slope("stars", F.unix_date("_day") / F.lit(365.0)).alias("_slope"),
        F.min(F.when(F.col("stars").isNotNull(), F.col("_day"))).alias("_d0"),
        F.max(F.when(F.col("stars").isNotNull(), F.col("_day"))).alias("_d1"))
    oldest = F.datediff(F.to_date(cutoff), F.col("_first")).cast("int")
    weeks = F.greatest(oldest, F.lit(1)) / F.lit(7.0)
    return agg.select(
        "business_id", oldest.alias("oldest_review"), "std_of_stars",
        F.col("median_of_stars").cast("double").alias("median_of_stars"),
        (F.col("_n") / weeks).alias("reviews_per_week"),
        (F.col("_reactions") / weeks).alias("reactions_per_week"),
        F.when(F.col("_d0") < F.col("_d1"), F.col("_slope")).alias("stars_linear_coef"))
