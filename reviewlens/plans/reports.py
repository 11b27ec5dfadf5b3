"""Catalogue and activity reports over the business and review tables.

Each job reads the tables it needs with declared schemas and calls the
operators; the SQL constants beside them state the same results in plain
SQL over the raw tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import activity, catalog, reviewers
from reviewlens.session import output_path
from reviewlens.sources.exports import export_csv, read_exported_csv
from reviewlens.sources.tables import read_table

# Shared SQL fragments: the current version of each review, one row per business.
CURRENT_REVIEWS_CTE = """cur AS (
  SELECT * FROM review
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_ts DESC) = 1
)"""
DISTINCT_BUSINESS_CTE = """biz AS (
  SELECT * FROM business
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY business_id) = 1
)"""
CATEGORY_ITEMS_CTE = """items AS (
  SELECT business_id, state,
         unnest(regexp_split_to_array(categories, ',[ ]|,')) AS category
  FROM biz WHERE categories IS NOT NULL
)"""


def top_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent business categories."""
    return catalog.top_categories(read_table(spark, data_dir, "business"), 10)


TOP_CATEGORIES_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}, {CATEGORY_ITEMS_CTE}
SELECT category, count(*) AS count FROM items GROUP BY category
ORDER BY count DESC, category LIMIT 10
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every category, most frequent first."""
    return catalog.category_counts(read_table(spark, data_dir, "business"))


CATEGORY_COUNTS_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}, {CATEGORY_ITEMS_CTE}
SELECT category, count(*) AS count FROM items GROUP BY category
ORDER BY count DESC, category
"""


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category item of each business."""
    return catalog.explode_categories(read_table(spark, data_dir, "business"))


EXPLODE_CATEGORIES_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE},
arr AS (SELECT business_id, regexp_split_to_array(categories, ',[ ]|,') AS a
        FROM biz WHERE categories IS NOT NULL)
SELECT business_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos,
       unnest(a) AS category FROM arr
"""


def category_by_state_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per state and category, for every category."""
    return catalog.category_by_state_all(read_table(spark, data_dir, "business"))


CATEGORY_BY_STATE_ALL_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}, {CATEGORY_ITEMS_CTE},
once AS (SELECT DISTINCT business_id, state, category FROM items)
SELECT state, category, count(*) AS count FROM once GROUP BY state, category
"""


def businesses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses per state, largest first."""
    return catalog.businesses_by_state(read_table(spark, data_dir, "business"))


BUSINESSES_BY_STATE_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT state, count(*) AS count FROM biz GROUP BY state
ORDER BY count DESC, state NULLS LAST
"""


def business_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business with its coordinates."""
    return catalog.business_locations(read_table(spark, data_dir, "business"))


BUSINESS_LOCATIONS_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT business_id, latitude, longitude FROM biz
"""


def state_business_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of the businesses in Nevada."""
    return catalog.state_business_locations(read_table(spark, data_dir, "business"), "NV")


STATE_BUSINESS_LOCATIONS_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT business_id, latitude, longitude FROM biz WHERE state = 'NV'
"""


def las_vegas_japanese_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of Las Vegas businesses whose categories mention Japanese."""
    return catalog.category_in_city(read_table(spark, data_dir, "business"),
                                    "Japanese", "Las Vegas")


LAS_VEGAS_JAPANESE_LOCATIONS_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT business_id, latitude, longitude FROM biz
WHERE city = 'Las Vegas' AND contains(categories, 'Japanese')
"""


def bar_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of businesses whose categories mention Bar."""
    return catalog.category_total(read_table(spark, data_dir, "business"), "Bar")


BAR_TOTAL_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT CAST(count(*) AS BIGINT) AS count FROM biz WHERE contains(categories, 'Bar')
"""


def bar_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses mentioning Bar per state, largest first."""
    return catalog.category_by_state(read_table(spark, data_dir, "business"), "Bar", 1000)


BAR_COUNT_BY_STATE_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT state, count(*) AS count FROM biz WHERE contains(categories, 'Bar')
GROUP BY state ORDER BY count DESC, state NULLS LAST LIMIT 1000
"""


def bar_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's percentage of all businesses mentioning Bar."""
    return catalog.category_share_by_state(read_table(spark, data_dir, "business"), "Bar")


BAR_SHARE_BY_STATE_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE},
c AS (SELECT state, count(*) AS count FROM biz WHERE contains(categories, 'Bar') GROUP BY state)
SELECT state, count, count * 100e0 / (SELECT sum(count) FROM c) AS percentage FROM c
"""


def bar_state_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar counts per state with states under 100 folded into one Other row."""
    return catalog.category_state_chart(read_table(spark, data_dir, "business"), "Bar", 100, "Other")


BAR_STATE_CHART_DATA_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE},
c AS (SELECT state, count(*) AS count FROM biz WHERE contains(categories, 'Bar') GROUP BY state)
SELECT state, count FROM (
  SELECT state, count, 0 AS part FROM c WHERE count >= 100
  UNION ALL
  SELECT 'Other', CAST(coalesce(sum(count), 0) AS BIGINT), 1 FROM c WHERE count < 100
) ORDER BY part, count DESC, state NULLS LAST
"""


def vegas_niche_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, highly rated, moderately reviewed Las Vegas businesses (not exported)."""
    return catalog.niche_businesses(read_table(spark, data_dir, "business"))


VEGAS_NICHE_PLACES_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE}
SELECT categories, name, review_count, city, state, stars FROM biz
WHERE city = 'Las Vegas' AND stars > 4 AND is_open = 1
  AND review_count > 200 AND review_count < 500
ORDER BY review_count DESC, name NULLS LAST, categories NULLS LAST LIMIT 10000
"""


def reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews per business with coordinates, largest first."""
    return activity.reviews_per_business(read_table(spark, data_dir, "business"),
                                         read_table(spark, data_dir, "review"))


REVIEWS_PER_BUSINESS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE}
SELECT b.business_id, b.latitude, b.longitude, count(*) AS count
FROM cur JOIN biz b USING (business_id)
GROUP BY b.business_id, b.latitude, b.longitude
ORDER BY count DESC, b.business_id
"""


def nevada_reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews per Nevada business with coordinates."""
    return activity.state_reviews_per_business(read_table(spark, data_dir, "business"),
                                               read_table(spark, data_dir, "review"), "NV")


NEVADA_REVIEWS_PER_BUSINESS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE}
SELECT b.business_id, b.latitude, b.longitude, count(*) AS count
FROM cur JOIN biz b USING (business_id) WHERE b.state = 'NV'
GROUP BY b.business_id, b.latitude, b.longitude
"""


def reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews per user."""
    return activity.reviews_per_user(read_table(spark, data_dir, "review"))


REVIEWS_PER_USER_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT user_id, count(*) AS count FROM cur GROUP BY user_id
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 1000 current reviews."""
    return activity.active_users(read_table(spark, data_dir, "review"), 1000)


ACTIVE_USERS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT user_id, count(*) AS count FROM cur WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 1000
"""


def active_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current review by a user with more than 1000 of them."""
    return activity.active_user_reviews(read_table(spark, data_dir, "review"), 1000)


ACTIVE_USER_REVIEWS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
act AS (SELECT user_id FROM cur WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1000)
SELECT review_id, user_id, business_id FROM cur WHERE user_id IN (SELECT user_id FROM act)
"""


def review_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current review with its business's coordinates."""
    return activity.review_locations(read_table(spark, data_dir, "business"),
                                     read_table(spark, data_dir, "review"))


REVIEW_LOCATIONS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE}
SELECT cur.review_id, cur.business_id, b.latitude, b.longitude
FROM cur JOIN biz b USING (business_id)
"""


def active_user_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users' current reviews per map point."""
    return activity.active_user_footprint(read_table(spark, data_dir, "business"),
                                          read_table(spark, data_dir, "review"), 1000)


_ACTIVE_POINTS = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE},
act AS (SELECT user_id FROM cur WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1000),
pts AS (
  SELECT b.latitude, b.longitude, count(*) AS count
  FROM cur JOIN biz b USING (business_id)
  WHERE cur.user_id IN (SELECT user_id FROM act)
    AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL
  GROUP BY b.latitude, b.longitude)
"""

ACTIVE_USER_FOOTPRINT_SQL = _ACTIVE_POINTS + "SELECT latitude, longitude, count FROM pts"


def active_user_viewport_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users' review points inside the Las Vegas map window, with size and label."""
    points = activity.active_user_footprint(read_table(spark, data_dir, "business"),
                                            read_table(spark, data_dir, "review"), 1000)
    return activity.viewport_points(points, (36.0, 37.0), (-116.0, -114.0))


ACTIVE_USER_VIEWPORT_MAP_SQL = _ACTIVE_POINTS + """
SELECT latitude, longitude, count, count / 2e0 AS size, CAST(count AS VARCHAR) AS label
FROM pts WHERE latitude BETWEEN 36 AND 37 AND longitude BETWEEN -116 AND -114
"""


def checkins_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in visits per business."""
    return activity.checkins_per_business(read_table(spark, data_dir, "checkin"))


CHECKINS_PER_BUSINESS_SQL = """
SELECT business_id, CAST(sum(len(regexp_split_to_array(date, ',[ ]|,'))) AS BIGINT) AS count
FROM checkin WHERE date IS NOT NULL GROUP BY business_id
"""


def explode_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check-in visit."""
    return activity.explode_checkins(read_table(spark, data_dir, "checkin"))


EXPLODE_CHECKINS_SQL = """
WITH arr AS (SELECT business_id, regexp_split_to_array(date, ',[ ]|,') AS a
             FROM checkin WHERE date IS NOT NULL)
SELECT business_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos,
       unnest(a) AS new_date FROM arr
"""


def business_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity row per business: reviews, mean stars, first/last review, check-ins."""
    return activity.business_activity_summary(
        read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"),
        read_table(spark, data_dir, "checkin"))


BUSINESS_ACTIVITY_SUMMARY_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE},
r AS (SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars,
             min(date) AS first_review, max(date) AS last_review
      FROM cur GROUP BY business_id),
c AS (SELECT business_id, sum(len(regexp_split_to_array(date, ',[ ]|,'))) AS checkins
      FROM checkin WHERE date IS NOT NULL GROUP BY business_id)
SELECT b.business_id, CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews, r.avg_stars,
       r.first_review, r.last_review, CAST(coalesce(c.checkins, 0) AS BIGINT) AS checkins
FROM biz b LEFT JOIN r USING (business_id) LEFT JOIN c USING (business_id)
"""


def late_arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, rows and rows that arrived more than a day late."""
    return activity.late_arrivals_per_day(read_table(spark, data_dir, "review"), 1.0)


LATE_ARRIVALS_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT review_id, ingest_ts, date FROM review),
l AS (SELECT ingest_ts, (epoch_us(ingest_ts) - epoch_us(date)) / 86400e6 AS late FROM d)
SELECT CAST(ingest_ts AS DATE) AS ingest_day, count(*) AS rows,
       count(*) FILTER (WHERE late > 1) AS late_rows, max(late) AS max_lateness_days
FROM l GROUP BY 1
"""


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return activity.approx_distinct_reviewers(read_table(spark, data_dir, "review"))


def approx_review_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate quartiles of review length per state."""
    return activity.approx_review_length_quartiles(read_table(spark, data_dir, "business"),
                                                   read_table(spark, data_dir, "review"))


def vegas_niche_places_export(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Niche Las Vegas businesses, written as one CSV data set with a header.

    Returns the exported rows read back from the CSV, in the report's order.
    """
    out = out_dir or output_path(spark, "vegas_niche_places", data_dir)
    rows = catalog.niche_businesses(read_table(spark, data_dir, "business"))
    export_csv(rows.coalesce(1), out)
    schema = T.StructType([
        T.StructField("categories", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()), T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()), T.StructField("stars", T.DoubleType())])
    back = read_exported_csv(spark, out, schema)
    return back.orderBy(F.col("review_count").desc(), F.col("name").asc_nulls_last(),
                        F.col("categories").asc_nulls_last())


def elite_reviewers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers holding elite status in each year."""
    return reviewers.elite_reviewers_per_year(read_table(spark, data_dir, "reviewer"))


ELITE_REVIEWERS_PER_YEAR_SQL = """
WITH fixed AS (
  SELECT user_id, replace(replace(',' || elite || ',', ',20,20,', ',2020,'),
                          ',20,20,', ',2020,') AS e
  FROM reviewer WHERE elite IS NOT NULL),
items AS (SELECT DISTINCT user_id, TRY_CAST(unnest(string_split(e, ',')) AS INTEGER) AS year
          FROM fixed)
SELECT year, count(*) AS reviewers FROM items WHERE year IS NOT NULL GROUP BY year ORDER BY year
"""


def checkin_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in visits by weekday and hour of day."""
    return activity.checkin_hour_profile(read_table(spark, data_dir, "checkin"))


CHECKIN_HOUR_PROFILE_SQL = """
WITH items AS (
  SELECT TRY_CAST(trim(unnest(regexp_split_to_array(date, ',[ ]|,'))) AS TIMESTAMP) AS ts
  FROM checkin WHERE date IS NOT NULL)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS visits
FROM items WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def rating_gap_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed rating against the mean of current review stars per business."""
    return activity.rating_gap_per_business(read_table(spark, data_dir, "business"),
                                            read_table(spark, data_dir, "review"))


RATING_GAP_PER_BUSINESS_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE},
m AS (SELECT business_id, count(*) AS reviews, avg(stars) AS review_mean
      FROM cur WHERE stars IS NOT NULL GROUP BY business_id)
SELECT m.business_id, b.stars AS listed_stars, m.reviews, m.review_mean,
       m.review_mean - b.stars AS gap
FROM m JOIN biz b USING (business_id)
"""


def reviewer_friend_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friends per reviewer and how many of them are known reviewers."""
    return reviewers.friend_degree(read_table(spark, data_dir, "reviewer"))


REVIEWER_FRIEND_DEGREE_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, unnest(regexp_split_to_array(friends, ',[ ]|,')) AS friend_id
  FROM reviewer WHERE friends IS NOT NULL AND friends <> 'None'),
edges AS (SELECT * FROM e WHERE friend_id <> ''),
f AS (SELECT user_id, count(*) AS friends,
             count(*) FILTER (WHERE friend_id IN (SELECT user_id FROM reviewer)) AS known_friends
      FROM edges GROUP BY user_id)
SELECT r.user_id, coalesce(f.friends, 0) AS friends, coalesce(f.known_friends, 0) AS known_friends
FROM (SELECT DISTINCT user_id FROM reviewer) r LEFT JOIN f USING (user_id)
"""


def busiest_hour_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business, its busiest weekday and hour by check-in visits."""
    return activity.busiest_hour_per_business(read_table(spark, data_dir, "checkin"))


BUSIEST_HOUR_PER_BUSINESS_SQL = """
WITH items AS (
  SELECT business_id,
         TRY_CAST(trim(unnest(regexp_split_to_array(date, ',[ ]|,'))) AS TIMESTAMP) AS ts
  FROM checkin WHERE date IS NOT NULL),
slots AS (SELECT business_id, CAST(isodow(ts) AS INTEGER) AS weekday,
                 CAST(hour(ts) AS INTEGER) AS hour, count(*) AS visits
          FROM items WHERE ts IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id
                                        ORDER BY visits DESC, weekday, hour) AS rk,
                  sum(visits) OVER (PARTITION BY business_id) AS total_visits
           FROM slots)
SELECT business_id, weekday, hour, visits, CAST(total_visits AS BIGINT) AS total_visits
FROM ranked WHERE rk = 1
"""


def state_reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews and mean stars per business state and review year."""
    return activity.state_reviews_per_year(read_table(spark, data_dir, "business"),
                                           read_table(spark, data_dir, "review"))


STATE_REVIEWS_PER_YEAR_SQL = f"""
WITH {CURRENT_REVIEWS_CTE}, {DISTINCT_BUSINESS_CTE}
SELECT b.state, CAST(year(cur.date) AS INTEGER) AS year, count(*) AS reviews,
       avg(cur.stars) AS avg_stars
FROM cur JOIN biz b USING (business_id)
GROUP BY b.state, year(cur.date)
"""


def city_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """City guide: the ten best-rated open businesses of every category in every city."""
    return catalog.city_category_leaders(read_table(spark, data_dir, "business"), 10)


CITY_CATEGORY_LEADERS_SQL = f"""
WITH {DISTINCT_BUSINESS_CTE},
named AS (SELECT *, lower(trim(city)) AS low, ', ' || lower(state) AS ending FROM biz
          WHERE is_open = 1 AND categories IS NOT NULL),
listed AS (SELECT DISTINCT business_id, name, state, stars, review_count,
                  CASE WHEN ends_with(low, ending) THEN left(low, length(low) - length(ending)) ELSE low END AS city,
                  unnest(regexp_split_to_array(categories, ',[ ]|,')) AS category FROM named)
SELECT state, city, category,
       CAST(row_number() OVER (PARTITION BY state, city, category
                               ORDER BY stars DESC, review_count DESC, business_id) AS INTEGER) AS rank,
       business_id, name, stars, review_count
FROM listed QUALIFY rank <= 10
"""


def review_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each review with the period in which it was current."""
    out = out_dir or output_path(spark, "review_versions", data_dir)
    history = activity.review_versions(read_table(spark, data_dir, "review"))
    history.write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)


REVIEW_VERSION_HISTORY_SQL = """
WITH once AS (SELECT * FROM review
              QUALIFY row_number() OVER (PARTITION BY review_id, ingest_ts ORDER BY ingest_ts) = 1)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, business_id, stars, text,
       ingest_ts AS valid_from, lead(ingest_ts) OVER w AS valid_to
FROM once WINDOW w AS (PARTITION BY review_id ORDER BY ingest_ts)
"""


def reviewer_tenure_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of membership against reviews written, to tell long-standing from new active accounts."""
    return reviewers.tenure_activity(read_table(spark, data_dir, "reviewer"), read_table(spark, data_dir, "review"))


REVIEWER_TENURE_ACTIVITY_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
w AS (SELECT user_id, count(*) AS n FROM cur WHERE date < TIMESTAMP '2025-01-01' GROUP BY user_id),
t AS (SELECT user_id, date_diff('microsecond', member_since, TIMESTAMP '2025-01-01') / (365 * 86400e6) AS years
      FROM reviewer)
SELECT t.user_id, years AS tenure_years, coalesce(n, 0) AS reviews,
       CASE WHEN years > 0 THEN coalesce(n, 0) / years END AS reviews_per_year
FROM t LEFT JOIN w USING (user_id)
"""


def reviewer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential each reviewer is in the friendship network, by PageRank."""
    return reviewers.influence(read_table(spark, data_dir, "reviewer"))
