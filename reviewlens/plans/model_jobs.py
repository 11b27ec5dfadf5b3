"""Closure-model jobs: input table, split, scaling, fit, scoring, evaluation, tuning.

The model input needs a radius join and a pass over the review feed, so jobs
that use it several times cut its lineage once with a reliable checkpoint in
the shared checkpoint folder and reuse the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import model as M
from reviewlens.operators.tuning import tune_logistic
from reviewlens.plans.feature_jobs import NEIGHBOURHOOD_SQL, REVIEW_HISTORY_SQL
from reviewlens.session import cut_lineage, output_path
from reviewlens.sources.restaurants import read_restaurants
from reviewlens.sources.tables import read_table


def model_input_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-case model input (not written)."""
    return M.closure_model_input(read_restaurants(spark, data_dir),
                                 read_table(spark, data_dir, "review"))


def closure_model_input(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Build the model input and write it as Parquet; returns the written table."""
    out = out_dir or output_path(spark, "closure_model_input", data_dir)
    model_input_frame(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


CLOSURE_MODEL_INPUT_SQL = f"""
WITH nb AS ({NEIGHBOURHOOD_SQL}),
hist AS ({REVIEW_HISTORY_SQL}),
chain AS (SELECT business_id,
                 name_new IS NOT NULL AND count(name_new) OVER (PARTITION BY name_new) > 1
                 AS is_chain FROM restaurant),
m AS (
  SELECT r.business_id, r.review_count, r.stars,
         CASE WHEN isnan(r.price) THEN NULL ELSE r.price END AS price,
         h.oldest_review, h.std_of_stars,
         CASE WHEN isnan(r.reviews_per_week) THEN NULL ELSE r.reviews_per_week END
           AS reviews_per_week,
         h.median_of_stars, h.reactions_per_week, h.stars_linear_coef,
         nb.restaurant_density, nb.restaurant_similar_density, nb.zreview_count_all,
         nb.zstar_all, nb.zprice_all, nb.zreview_per_week_all, r.is_claimed, c.is_chain,
         r.is_closed
  FROM restaurant r LEFT JOIN hist h USING (business_id) LEFT JOIN nb USING (business_id)
  LEFT JOIN chain c USING (business_id))
SELECT * FROM m WHERE COLUMNS(*) IS NOT NULL
"""


def _checkpointed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(M.stratified_split(model_input_frame(spark, data_dir), 0.2, 10))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the model input that keeps the share of closed restaurants."""
    split = M.stratified_split(model_input_frame(spark, data_dir), 0.2, 10)
    return split.select("business_id", "is_closed", "is_test")


STRATIFIED_SPLIT_SQL = f"""
WITH cases AS ({CLOSURE_MODEL_INPUT_SQL}),
r AS (SELECT business_id, is_closed,
             row_number() OVER (PARTITION BY is_closed
                                ORDER BY md5('10:' || business_id), business_id) AS rk,
             count(*) OVER (PARTITION BY is_closed) AS n
      FROM cases)
SELECT business_id, is_closed, rk <= round(0.2 * n) AS is_test FROM r
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 features scaled with training-set mean and sample deviation."""
    scaled = M.standardize(_checkpointed_split(spark, data_dir))
    return scaled.select("business_id", "is_test", "is_closed", *M.FEATURES)


_SCALED_COLS = ",\n".join(
    f"CASE WHEN coalesce((SELECT stddev_samp(CAST({c} AS DOUBLE)) FROM s WHERE NOT is_test), 0) = 0"
    f" THEN 0e0 ELSE (CAST({c} AS DOUBLE) - (SELECT avg(CAST({c} AS DOUBLE)) FROM s WHERE NOT is_test))"
    f" / (SELECT stddev_samp(CAST({c} AS DOUBLE)) FROM s WHERE NOT is_test) END AS {c}"
    for c in M.FEATURES)

STANDARDIZE_FEATURES_SQL = f"""
WITH cases AS ({CLOSURE_MODEL_INPUT_SQL}),
split AS ({STRATIFIED_SPLIT_SQL}),
s AS (SELECT c.*, split.is_test FROM cases c JOIN split USING (business_id, is_closed))
SELECT business_id, is_test, is_closed,
{_SCALED_COLS}
FROM s
"""


def _fitted(spark: SparkSession, data_dir: str):
    split = _checkpointed_split(spark, data_dir)
    coefs = M.fit_logistic(split.where(~F.col("is_test")), 1.0, "l2")
    return split, coefs


def fit_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 (C = 1) logistic closure model on unscaled training rows."""
    _, coefs = _fitted(spark, data_dir)
    return M.coefficient_table(spark, coefs)


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    split, coefs = _fitted(spark, data_dir)
    return M.score(split.where(F.col("is_test")), coefs)


def predict_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure probability and predicted label for each held-out restaurant."""
    return _test_predictions(spark, data_dir).select(
        "business_id", "is_closed", "probability", "prediction")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy, and precision, recall and F1 of the closed class."""
    return M.classification_metrics(_test_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out restaurants by actual and predicted closure (four rows)."""
    return M.confusion_matrix(_test_predictions(spark, data_dir))


def open_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the open class on held-out restaurants."""
    return M.open_precision(_test_predictions(spark, data_dir))


def closure_risk_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every complete-case restaurant (train and test) and write the scores."""
    split, coefs = _fitted(spark, data_dir)
    scores = M.score(split, coefs).select("business_id", "is_test", "probability", "prediction")
    out = out_dir or output_path(spark, "closure_risk_scores", data_dir)
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _tuned(spark: SparkSession, data_dir: str):
    scaled = cut_lineage(M.standardize(_checkpointed_split(spark, data_dir)))
    candidates, coefs, best = tune_logistic(scaled, folds=3)
    return scaled, candidates, coefs, best


def tune_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over penalty, C and intercept scaling by 3-fold open-class precision on scaled features."""
    _, candidates, _, _ = _tuned(spark, data_dir)
    return candidates


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned coefficient times each feature's deviation on the scaled test set."""
    scaled, _, coefs, _ = _tuned(spark, data_dir)
    return M.feature_importance(scaled, coefs)


def closure_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole closure workflow; one row of held-out metrics per model.

    Builds and writes the model input, splits it, fits the baseline on
    unscaled features, scales, tunes, refits the best candidate and reports
    accuracy, precision, recall, F1 and open precision of both models, and
    the importance of their features, weightiest first.
    """
    cases = closure_model_input(spark, data_dir)
    split = cut_lineage(M.stratified_split(cases, 0.2, 10))
    base = M.fit_logistic(split.where(~F.col("is_test")), 1.0, "l2")
    base_pred = M.score(split.where(F.col("is_test")), base)
    scaled = cut_lineage(M.standardize(split))
    _, tuned, best = tune_logistic(scaled, folds=3)
    tuned_pred = M.score(scaled.where(F.col("is_test")), tuned)

    rows = []
    for name, pred, pen, cval, data, coefs in (("baseline", base_pred, "l2", 1.0, split, base),
                                               ("tuned", tuned_pred, best.penalty, best.C, scaled, tuned)):
        metrics = M.classification_metrics(pred).first()
        op = M.open_precision(pred).first()["open_precision"]
        weights = M.feature_importance(data, coefs).orderBy(F.col("abs_importance").desc_nulls_last(), "feature")
        importance = [(r["feature"], r["importance"]) for r in weights.collect()]  # one row per feature
        rows.append((name, pen, float(cval), metrics["accuracy"], metrics["precision"],
                     metrics["recall"], metrics["f1"], op, importance))
    return spark.createDataFrame(
        rows, "model string, penalty string, C double, accuracy double, precision double, "
              "recall double, f1 double, open_precision double, "
              "importance array<struct<feature string, importance double>>")


def closure_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five kinds of closure classifier compared on the same held-out restaurants."""
    return M.compare_classifiers(_checkpointed_split(spark, data_dir))


def star_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rating histogram of open and closed restaurants over complete rows."""
    return M.star_histogram(read_table(spark, data_dir, "restaurant"), 10)
