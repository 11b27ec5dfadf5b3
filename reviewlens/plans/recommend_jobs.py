"""Jobs on ratings and lives of businesses: recommendations, fair ratings, survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import ratings
from reviewlens.operators.recommend import recommend
from reviewlens.plans.reports import CURRENT_REVIEWS_CTE
from reviewlens.session import output_path
from reviewlens.sources.tables import read_table


def business_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten open businesses for every reviewer that they haven't rated yet, best first; written as a table.

    The folder ``errors`` beside it holds the model's error and that of always
    predicting the mean rating.
    """
    out = out_dir or output_path(spark, "business_recommendations", data_dir)
    found, errors = recommend(read_table(spark, data_dir, "review"), read_table(spark, data_dir, "business"))
    found.write.mode("overwrite").parquet(f"{out}/recommendations")
    spark.createDataFrame([tuple(errors.values())], ", ".join(f"{name} double" for name in errors)) \
        .write.mode("overwrite").parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/recommendations")


def adjusted_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated business with its mean stars and a rating corrected for its reviewers and for few ratings."""
    return ratings.adjusted_ratings(read_table(spark, data_dir, "review"))


def category_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long businesses of each category last, those still open included."""
    return ratings.category_survival(read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"))


CATEGORY_SURVIVAL_SQL = f"""
WITH {CURRENT_REVIEWS_CTE},
life AS (SELECT business_id, min(CAST(date AS DATE)) AS first, max(CAST(date AS DATE)) AS last FROM cur GROUP BY 1),
b AS (SELECT DISTINCT business_id, categories, is_open FROM business),
a AS (SELECT unnest(list_distinct(regexp_split_to_array(categories, ',[ ]|,'))) AS category, is_open = 0 AS closed,
             CAST(date_diff('day', first, CASE WHEN is_open = 0 THEN last
                  ELSE (SELECT max(CAST(date AS DATE)) FROM cur) END) AS INTEGER) AS age
      FROM b JOIN life USING (business_id)),
t AS (SELECT category, age AS age_days, count(*) AS closed,
             (SELECT count(*) FROM a o WHERE o.category = a.category AND o.age >= a.age) AS at_risk
      FROM a WHERE closed GROUP BY category, age)
SELECT category, age_days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY category ORDER BY age_days) AS survival FROM t
"""
