"""Restaurant profiles as a flat typed table.

The raw profile nests the position in a ``coordinates`` struct and the
categories in a list of ``{alias, title}`` records, and marks missing prices
and review rates with NaN as well as NULL.  The flat form has one row per
restaurant, plain ``latitude``/``longitude`` columns, an ``aliases`` array in
the original order (repeats kept) and NULL as the only missing value, so that
averages and deviations skip missing values instead of turning into NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table

FLAT_COLUMNS = [
    "business_id", "name", "name_new", "is_claimed", "is_closed", "stars",
    "review_count", "price", "reviews_per_week", "latitude", "longitude", "aliases",
]


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def flatten_restaurants(restaurant: DataFrame) -> DataFrame:
    """Unpack coordinates and category aliases; NaN becomes NULL."""
    aliases = F.coalesce(
        F.transform(F.col("categories_new"), lambda x: x["alias"]),
        F.array().cast("array<string>"))
    return restaurant.select(
        "business_id", "name", "name_new", "is_claimed", "is_closed", "stars",
        "review_count",
        nan_to_null("price").alias("price"),
        nan_to_null("reviews_per_week").alias("reviews_per_week"),
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        aliases.alias("aliases"))


def read_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the restaurant table and return its flat form."""
    return flatten_restaurants(read_table(spark, data_dir, "restaurant"))
