"""Business catalogue reports: categories, states and simple selections.

Categories arrive packed in one string per business ("Food, Coffee & Tea").
Items are cut at a comma plus at most one following space and never trimmed
otherwise.  Category *mentions* (``category_match``) are case-sensitive
substring tests on the packed string, so "Bar" also matches "Sushi Bars".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import split_list
from reviewlens.operators.base import category_match, distinct_businesses, order_desc, top_k


def business_locations(business: DataFrame) -> DataFrame:
    """``business_id, latitude, longitude`` of every distinct business."""
    return distinct_businesses(business, ["business_id", "latitude", "longitude"])


def state_business_locations(business: DataFrame, state: str = "NV") -> DataFrame:
    """Business locations in one state (exact match; NULL state never matches)."""
    return business_locations(business.where(F.col("state") == F.lit(state)))


def category_in_city(business: DataFrame, category: str = "Japanese",
                     city: str = "Las Vegas") -> DataFrame:
    """Locations of businesses in ``city`` (exact) whose categories mention ``category``."""
    hits = business.where((F.col("city") == F.lit(city)) & category_match("categories", category))
    return business_locations(hits)


def niche_businesses(business: DataFrame, city: str = "Las Vegas", stars_above: float = 4.0,
                     reviews: tuple[int, int] = (200, 500), limit: int = 10000) -> DataFrame:
    """Open, highly rated, moderately reviewed businesses of a city; all bounds strict.

    Sorted by ``review_count`` descending (ties by name, then categories) and
    cut at ``limit`` rows, the size of the listing.
    """
    lo, hi = reviews
    cols = ["categories", "name", "review_count", "city", "state", "stars"]
    picked = distinct_businesses(business.where(
        (F.col("city") == F.lit(city)) & (F.col("stars") > F.lit(float(stars_above)))
        & (F.col("is_open") == 1) & (F.col("review_count") > lo) & (F.col("review_count") < hi)), cols)
    ordered = picked.select(*cols).orderBy(
        F.col("review_count").desc(), F.col("name").asc_nulls_last(),
        F.col("categories").asc_nulls_last())
    return ordered.limit(limit)


def explode_categories(business: DataFrame) -> DataFrame:
    """One ``(business_id, pos, category)`` row per item of each distinct business."""
    b = distinct_businesses(business, ["business_id", "categories"])
    return b.select("business_id", F.posexplode(split_list("categories")).alias("pos", "category"))


def category_counts(business: DataFrame) -> DataFrame:
    """Occurrences of every category item, most frequent first (ties by name)."""
    counts = explode_categories(business).groupBy("category").count()
    return order_desc(counts, "count", "category")


def top_categories(business: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent categories, ties by name in byte order."""
    return top_k(explode_categories(business).groupBy("category").count(), k, "count", "category")


def category_by_state_all(business: DataFrame) -> DataFrame:
    """Businesses per ``(state, category)``; an item repeated in one business counts once."""
    b = distinct_businesses(business, ["business_id", "state", "categories"])
    items = b.select("state", F.explode(F.array_distinct(split_list("categories"))).alias("category"))
    return items.groupBy("state", "category").count()


def businesses_by_state(business: DataFrame) -> DataFrame:
    """Distinct businesses per state, largest first; NULL state is its own row."""
    counts = distinct_businesses(business, ["business_id", "state"]).groupBy("state").count()
    return order_desc(counts, "count", "state")


def _matching(business: DataFrame, category: str) -> DataFrame:
    # Repeated rows are copies, so filtering first is the same, and it happens in the scan.
    return distinct_businesses(business.where(F.col("categories").contains(category)), ["business_id", "state"])


def category_total(business: DataFrame, category: str = "Bar") -> DataFrame:
    """One row: the number of distinct businesses mentioning ``category`` (0 if none)."""
    return _matching(business, category).agg(F.count(F.lit(1)).alias("count"))


def category_by_state(business: DataFrame, category: str = "Bar", limit: int = 1000) -> DataFrame:
    """Businesses mentioning ``category`` per state, largest first, at most ``limit`` rows."""
    counts = _matching(business, category).groupBy("state").count()
    return top_k(counts, limit, "count", "state")


def category_share_by_state(business: DataFrame, category: str = "Bar") -> DataFrame:
    """Each state's count of matching businesses and its percentage of all matches.

    The total comes from a window over the per-state counts, which hold one
    row per state however large the table is.
    """
    counts = _matching(business, category).groupBy("state").count()
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percentage", F.col("count") * F.lit(100.0) / total)


def fold_long_tail(counts: DataFrame, key: str = "state", at_least: int = 100,
                   label: str = "Other", by: str = "count") -> DataFrame:
    """Keep groups with ``by >= at_least``; sum the rest into one ``label`` row, always last.

    Kept rows are ordered by ``by`` descending, then ``key``.  The folded row
    is present even when nothing is folded (its count is then 0).
    """
    kept = counts.where(F.col(by) >= at_least).select(key, by, F.lit(0).alias("_part"))
    rest = counts.where((F.col(by) < at_least) | F.col(by).isNull()).agg(
        F.coalesce(F.sum(by), F.lit(0)).cast("bigint").alias(by))
    other = rest.select(F.lit(label).alias(key), by, F.lit(1).alias("_part"))
    both = kept.unionByName(other)
    return both.orderBy("_part", F.col(by).desc(), F.col(key).asc_nulls_last()).drop("_part")


def category_state_chart(business: DataFrame, category: str = "Bar", at_least: int = 100,
                         label: str = "Other") -> DataFrame:
    """Chart data: matching businesses per state with small states folded into ``label``."""
    counts = _matching(business, category).groupBy("state").count()
    return fold_long_tail(counts, "state", at_least, label)


def clean_city(city: str = "city", state: str = "state") -> Column:
    """City name in lower case without outer spaces and without the state's code at its end."""
    name = F.lower(F.trim(F.col(city)))
    ending = F.concat(F.lit(", "), F.lower(F.col(state)))
    return F.when(name.endswith(ending), F.left(name, F.length(name) - F.length(ending))).otherwise(name)


def city_category_leaders(business: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated open businesses of every category in every city.

    Ranked by stars, then listed review count, then id.  Spark cuts each group
    to ``k`` rows before the shuffle, so a large city is no large group.
    """
    cols = ["business_id", "name", "state", "city", "stars", "review_count", "categories"]
    places = distinct_businesses(business.where("is_open = 1 and categories is not null"), cols)
    listed = places.withColumn("city", clean_city()).withColumn(
        "category", F.explode(F.array_distinct(split_list("categories"))))
    best_first = Window.partitionBy("state", "city", "category").orderBy(
        F.col("stars").desc(), F.col("review_count").desc(), "business_id")
    return listed.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "state", "city", "category", "rank", "business_id", "name", "stars", "review_count")
