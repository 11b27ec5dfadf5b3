"""Curate the raw feeds into clean tables.

Reads business, review, reviewer and check-in sources with declared schemas
(no inference), drops repeated business rows, keeps the current version of
every review, sets aside current reviews that fail validation with a reason,
and writes the curated tables with overwrite so that a re-run produces the
same tables.  Returns one row of counts per source, which satisfy
``rows_read = rows_written + rows_superseded + rows_quarantined``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.base import current_reviews
from reviewlens.session import output_path
from reviewlens.sources.tables import SCHEMAS, parse_json_lines, read_table

STATS_SCHEMA = ("table_name string, rows_read bigint, rows_written bigint, "
                "rows_superseded bigint, rows_quarantined bigint")


def review_reject_reason(stars: str = "stars", user_id: str = "user_id") -> Column:
    """Why a current review cannot be published, or NULL when it is fine."""
    s = F.col(stars)
    return (F.when(F.col(user_id).isNull(), F.lit("missing user_id"))
            .when(s.isNull(), F.lit("missing stars"))
            .when(F.isnan(s) | (s < 1) | (s > 5), F.lit("stars outside 1 to 5")))


def curate_reviews(review: DataFrame) -> DataFrame:
    """Current reviews with a ``reason`` column (NULL for publishable rows)."""
    cols = [c for c in review.columns if c != "review_id"]
    cur = current_reviews(review, cols).select("review_id", *cols)
    return cur.withColumn("reason", review_reject_reason())


def ingest_source_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write curated business, review, reviewer and check-in tables; return the counts.

    The review table is written once, with its publishable rows under
    ``status=published`` and the others, with a reason, under ``status=quarantine``.
    """
    out = out_dir or output_path(spark, "curated", data_dir)
    stats = []

    business = read_table(spark, data_dir, "business")
    b_read = business.count()
    business.dropDuplicates(["business_id"]).write.mode("overwrite").parquet(f"{out}/business")
    b_written = spark.read.parquet(f"{out}/business").count()
    stats.append(("business", b_read, b_written, b_read - b_written, 0))

    review = read_table(spark, data_dir, "review")
    r_read = review.count()
    status = F.when(F.col("reason").isNull(), "published").otherwise("quarantine")
    curate_reviews(review).withColumn("status", status) \
        .write.mode("overwrite").partitionBy("status").parquet(f"{out}/review")
    stored = spark.read.schema("reason string, status string").parquet(f"{out}/review")
    r_written, r_quarantined = stored.agg(F.count_if(F.col("status") == "published"),
                                          F.count_if(F.col("status") == "quarantine")).first()
    stats.append(("review", r_read, r_written, r_read - r_written - r_quarantined, r_quarantined))

    for name in ("reviewer", "checkin"):
        df = read_table(spark, data_dir, name)
        n = df.count()
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}").count()
        stats.append((name, n, written, n - written, 0))

    return spark.createDataFrame(stats, STATS_SCHEMA)


JSON_FEEDS = ("business", "review", "reviewer", "checkin")


def load_json_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the JSON Lines feeds ``<data_dir>/<table>.json`` into typed tables; return the reviews.

    Each feed is read and parsed once, into one table folder with a part for
    intact rows and a quarantine for broken lines, which keeps their text
    unchanged; :func:`loaded_rows` and :func:`broken_lines` read the two.
    """
    out = out_dir or output_path(spark, "json_feeds", data_dir)
    for name in JSON_FEEDS:
        lines = spark.read.option("lineSep", "\n").text(f"{data_dir.rstrip('/')}/{name}.json")
        rows = parse_json_lines(lines, SCHEMAS[name])
        status = F.when(F.col("broken_line").isNull(), "loaded").otherwise("quarantine")
        rows.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/{name}")
    return loaded_rows(spark, out, "review")


def _with_status(spark: SparkSession, out_dir: str, name: str, status: str) -> DataFrame:
    extra = [T.StructField(c, T.StringType()) for c in ("broken_line", "status")]
    table = spark.read.schema(T.StructType([*SCHEMAS[name].fields, *extra])).parquet(f"{out_dir}/{name}")
    return table.where(F.col("status") == status)


def loaded_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The intact rows that :func:`load_json_feeds` wrote for a feed."""
    return _with_status(spark, out_dir, name, "loaded").select(*SCHEMAS[name].names)


def broken_lines(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The lines of a feed that :func:`load_json_feeds` set aside."""
    return _with_status(spark, out_dir, name, "quarantine").select("broken_line")


INGEST_SOURCE_TABLES_SQL = """
WITH cur AS (SELECT * FROM review
             QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_ts DESC) = 1),
bad AS (SELECT count(*) AS n FROM cur
        WHERE user_id IS NULL OR stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5),
b AS (SELECT count(*) AS r, count(DISTINCT business_id) AS w FROM business)
SELECT 'business' AS table_name, r AS rows_read, w AS rows_written, r - w AS rows_superseded,
       0 AS rows_quarantined FROM b
UNION ALL
SELECT 'review', (SELECT count(*) FROM review), (SELECT count(*) FROM cur) - bad.n,
       (SELECT count(*) FROM review) - (SELECT count(*) FROM cur), bad.n FROM bad
UNION ALL
SELECT 'reviewer', count(*), count(*), 0, 0 FROM reviewer
UNION ALL
SELECT 'checkin', count(*), count(*), 0, 0 FROM checkin
"""
