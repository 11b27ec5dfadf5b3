"""Restaurant feature jobs: neighbourhood, chain, category index, review history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import competitors, features, listings
from reviewlens.plans.reports import CURRENT_REVIEWS_CTE
from reviewlens.session import output_path
from reviewlens.sources.restaurants import FLAT_COLUMNS, flatten_restaurants, read_restaurants
from reviewlens.sources.tables import read_table


def load_restaurants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten restaurant profiles and write them as Parquet; returns the written table."""
    out = out_dir or output_path(spark, "restaurants_flat", data_dir)
    flatten_restaurants(read_table(spark, data_dir, "restaurant")).select(*FLAT_COLUMNS) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LOAD_RESTAURANTS_SQL = """
SELECT business_id, name, name_new, is_claimed, is_closed, stars, review_count,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(reviews_per_week) THEN NULL ELSE reviews_per_week END AS reviews_per_week,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude,
       coalesce(list_transform(categories_new, lambda x: x.alias), []) AS aliases
FROM restaurant
"""


def restaurant_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants within one mile of each restaurant, itself included."""
    return features.restaurant_density(read_restaurants(spark, data_dir), 1.0)


def similar_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearby same-category matches per restaurant."""
    return features.similar_density(read_restaurants(spark, data_dir), 1.0)


def same_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearby ordered restaurant pairs per shared category alias."""
    return features.same_category_pairs(read_restaurants(spark, data_dir), 1.0)


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price relative to the one-mile neighbourhood, over 4."""
    return features.relative_price(read_restaurants(spark, data_dir), 1.0)


def relative_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count standardised within the one-mile neighbourhood."""
    return features.relative_review_count(read_restaurants(spark, data_dir), 1.0)


def relative_review_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed reviews per week standardised within the one-mile neighbourhood."""
    return features.relative_review_rate(read_restaurants(spark, data_dir), 1.0)


def relative_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating relative to the one-mile neighbourhood, over 5."""
    return features.relative_stars(read_restaurants(spark, data_dir), 1.0)


def chain_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose cleaned name occurs more than once."""
    return features.chain_flag(read_restaurants(spark, data_dir))


CHAIN_FLAG_SQL = """
SELECT business_id,
       name_new IS NOT NULL AND count(name_new) OVER (PARTITION BY name_new) > 1 AS is_chain
FROM restaurant
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index from category alias to the restaurants listing it."""
    return features.category_index(read_restaurants(spark, data_dir))


CATEGORY_INDEX_SQL = """
WITH e AS (SELECT business_id, unnest(categories_new).alias AS alias FROM restaurant)
SELECT alias, list_sort(list(business_id)) AS business_ids, count(*) AS n
FROM e WHERE alias IS NOT NULL GROUP BY alias
"""


def restaurant_neighbourhood_features(spark: SparkSession, data_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """The seven one-mile neighbourhood and chain features, written as a feature table."""
    out = out_dir or output_path(spark, "restaurant_features", data_dir)
    features.feature_table(read_restaurants(spark, data_dir), 1.0) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-business review age, spread, median, rates and rating trend before 2025."""
    return features.review_history(read_table(spark, data_dir, "review"), "2025-01-01 00:00:00")


REVIEW_HISTORY_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
r AS (SELECT business_id, stars, useful + funny + cool AS reactions, CAST(date AS DATE) AS day
      FROM cur WHERE date < TIMESTAMP '2025-01-01 00:00:00'),
a AS (SELECT business_id,
             CAST(date_diff('day', min(day), DATE '2025-01-01') AS INTEGER) AS oldest_review,
             count(*) AS n, sum(reactions) AS reactions,
             stddev_pop(stars) AS std_of_stars,
             quantile_cont(stars, 0.5) AS median_of_stars,
             regr_slope(stars, epoch(day) / 86400e0 / 365e0) AS slope,
             count(DISTINCT CASE WHEN stars IS NOT NULL THEN day END) AS days
      FROM r GROUP BY business_id)
SELECT business_id, oldest_review, std_of_stars, median_of_stars,
       n / (greatest(oldest_review, 1) / 7e0) AS reviews_per_week,
       reactions / (greatest(oldest_review, 1) / 7e0) AS reactions_per_week,
       CASE WHEN days >= 2 THEN slope END AS stars_linear_coef
FROM a
"""

# Neighbourhood features by brute force over all restaurant pairs.
NEIGHBOURHOOD_SQL = """
WITH r AS (
  SELECT business_id, coordinates.latitude AS lat, coordinates.longitude AS lon,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, review_count,
         CASE WHEN isnan(reviews_per_week) THEN NULL ELSE reviews_per_week END AS rpw, stars,
         coalesce(list_transform(categories_new, lambda x: x.alias), []) AS aliases
  FROM restaurant),
hv AS (
  SELECT a.business_id AS id, b.price, b.review_count, b.rpw, b.stars,
         (SELECT count(*) FROM unnest(a.aliases) s(x), unnest(b.aliases) t(y) WHERE x = y) AS m,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
  FROM r a, r b
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL),
nb AS (SELECT * FROM hv
       WHERE 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) / 1609.34e0 <= 1),
s AS (SELECT id, count(*) AS density, sum(m) AS similar, avg(price) AS pm,
             avg(review_count) AS cm, stddev_pop(review_count) AS cs,
             avg(rpw) AS wm, stddev_pop(rpw) AS ws, avg(stars) AS sm
      FROM nb GROUP BY id)
SELECT r.business_id,
       CAST(coalesce(s.density, 0) AS BIGINT) AS restaurant_density,
       CAST(coalesce(s.similar, 0) AS BIGINT) AS restaurant_similar_density,
       (r.price - s.pm) / 4e0 AS zprice_all,
       CASE WHEN s.cs <> 0 THEN (r.review_count - s.cm) / s.cs END AS zreview_count_all,
       CASE WHEN s.ws <> 0 THEN (r.rpw - s.wm) / s.ws END AS zreview_per_week_all,
       (r.stars - s.sm) / 5e0 AS zstar_all
FROM r LEFT JOIN s ON r.business_id = s.id
"""

RESTAURANT_DENSITY_SQL = f"SELECT business_id, restaurant_density FROM ({NEIGHBOURHOOD_SQL})"
SIMILAR_DENSITY_SQL = f"SELECT business_id, restaurant_similar_density FROM ({NEIGHBOURHOOD_SQL})"
RELATIVE_PRICE_SQL = f"SELECT business_id, zprice_all FROM ({NEIGHBOURHOOD_SQL})"
RELATIVE_REVIEW_COUNT_SQL = f"SELECT business_id, zreview_count_all FROM ({NEIGHBOURHOOD_SQL})"
RELATIVE_REVIEW_RATE_SQL = f"SELECT business_id, zreview_per_week_all FROM ({NEIGHBOURHOOD_SQL})"
RELATIVE_STARS_SQL = f"SELECT business_id, zstar_all FROM ({NEIGHBOURHOOD_SQL})"

SAME_CATEGORY_PAIRS_SQL = """
WITH r AS (
  SELECT business_id, coordinates.latitude AS lat, coordinates.longitude AS lon,
         unnest(categories_new).alias AS alias
  FROM restaurant
  WHERE coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL),
o AS (SELECT business_id, lat, lon, alias, count(*) AS occ FROM r WHERE alias IS NOT NULL
      GROUP BY ALL),
p AS (
  SELECT a.business_id AS business_id_a, b.business_id AS business_id_b, a.alias,
         a.occ * b.occ AS matches,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
  FROM o a JOIN o b ON a.alias = b.alias)
SELECT business_id_a, business_id_b, alias, CAST(matches AS BIGINT) AS matches FROM p
WHERE 2 * 6371000e0 * atan2(sqrt(h), sqrt(1 - h)) / 1609.34e0 <= 1
"""


def chain_branches_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of branches of the same chain within three miles, with the distance."""
    return features.chain_branches_within(read_restaurants(spark, data_dir), 3.0)


CHAIN_BRANCHES_WITHIN_RADIUS_SQL = """
WITH r AS (SELECT business_id, name_new, coordinates.latitude AS lat,
                  coordinates.longitude AS lon
           FROM restaurant
           WHERE name_new IS NOT NULL AND coordinates.latitude IS NOT NULL
             AND coordinates.longitude IS NOT NULL),
p AS (SELECT a.name_new, a.business_id AS business_id_a, b.business_id AS business_id_b,
             pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
             AS h
      FROM r a JOIN r b ON a.name_new = b.name_new AND a.business_id < b.business_id),
d AS (SELECT name_new, business_id_a, business_id_b,
             2 * 6371000e0 * atan2(sqrt(least(h, 1e0)), sqrt(1 - least(h, 1e0))) / 1609.34e0 AS miles
      FROM p)
SELECT * FROM d WHERE miles <= 3
"""


def category_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed share of restaurants per category alias."""
    return features.category_closure_rates(read_restaurants(spark, data_dir))


CATEGORY_CLOSURE_RATES_SQL = """
WITH e AS (SELECT DISTINCT business_id, is_closed, unnest(categories_new).alias AS alias
           FROM restaurant)
SELECT alias, count(*) AS restaurants, count(*) FILTER (WHERE is_closed) AS closed,
       count(*) FILTER (WHERE is_closed) / count(*) AS closed_share
FROM e WHERE alias IS NOT NULL GROUP BY alias
"""


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest open restaurants that share a category with each open restaurant."""
    return competitors.nearest_competitors(read_restaurants(spark, data_dir))


NEAREST_COMPETITORS_SQL = """
WITH r AS (
  SELECT DISTINCT business_id, coordinates.latitude AS lat, coordinates.longitude AS lon,
         unnest(list_transform(categories_new, lambda x: x.alias)) AS alias
  FROM restaurant WHERE NOT is_closed),
p AS (SELECT * FROM r WHERE alias IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
h AS (
  SELECT a.business_id, b.business_id AS competitor_id,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
  FROM p a JOIN p b ON a.alias = b.alias AND a.business_id <> b.business_id),
d AS (
  SELECT business_id, competitor_id,
         min(round(2 * 6371000e0 * atan2(sqrt(least(h, 1e0)), sqrt(1 - least(h, 1e0))) / 1609.34e0, 6)) AS miles
  FROM h GROUP BY 1, 2)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY miles, competitor_id) AS INTEGER) AS rank,
       competitor_id, miles
FROM d QUALIFY rank <= 5
"""


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of listings of one place that every business belongs to."""
    return listings.duplicate_listings(read_table(spark, data_dir, "business"))
