"""Restaurant-closure classifier: model input, split, scaling, fit, evaluation.

The model input has one row per restaurant with 17 features and the
``is_closed`` label, complete cases only.  The split ranks rows by an MD5
hash of the seed and id within each class, so it is exact, seeded and
independent of partitioning.  The classifier is MLlib's binary logistic
regression; with ``regParam = 1 / (C * n)`` and no internal standardisation
of the penalty its objective is the usual C-weighted one,
``sum(log-loss) + ||w||^2 / (2C)``, with the intercept unpenalised.

Only scalars (class sizes, feature means and deviations, coefficients) are
brought to the driver; every per-row step runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LogisticRegression, NaiveBayes, RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.features import feature_table, review_history

FEATURES = [
    "review_count", "stars", "price", "oldest_review", "std_of_stars", "reviews_per_week",
    "median_of_stars", "reactions_per_week", "stars_linear_coef", "restaurant_density",
    "restaurant_similar_density", "zreview_count_all", "zstar_all", "zprice_all",
    "zreview_per_week_all", "is_claimed", "is_chain",
]
LABEL = "is_closed"
HASH_BUCKET_CHARS = 3   # 16^3 = 4096 rank buckets per class


def closure_model_input(restaurants: DataFrame, review: DataFrame, miles: float = 1.0,
                        as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Complete-case table of the 17 features and the label, one row per restaurant.

    ``restaurants`` is the flat restaurant table; its ``reviews_per_week`` is
    the listed rate.  The review-history columns come from the review feed.
    """
    hist = review_history(review, as_of).select(
        "business_id", "oldest_review", "std_of_stars", "median_of_stars",
        "reactions_per_week", "stars_linear_coef")
    feats = feature_table(restaurants, miles)
    base = restaurants.select("business_id", "review_count", "stars", "price",
                              "reviews_per_week", "is_claimed", LABEL)
    joined = base.join(hist, "business_id", "left").join(feats, "business_id", "left")
    return complete_cases(joined)


def complete_cases(features: DataFrame, columns: Sequence[str] = FEATURES,
                   label: str = LABEL, id_col: str = "business_id") -> DataFrame:
    """Keep the id, the model columns and the label; drop rows missing any of them."""
    return features.select(id_col, *columns, label).na.drop("any")


def _hash(seed: int, id_col: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col)))


def ranked_by_hash(cases: DataFrame, seed: int = 10, id_col: str = "business_id",
                   label: str = LABEL) -> DataFrame:
    """Add ``_rank`` (1-based, by hash within the class) and ``_class_n``.

    A window over the label alone would run as one task per class; instead
    rows are ranked inside ``(label, hash prefix)`` buckets and shifted by
    the sizes of the buckets before them, which gives the same ranks.
    """
    h = cases.withColumn("_h", _hash(seed, id_col)).withColumn(
        "_bucket", F.substring("_h", 1, HASH_BUCKET_CHARS))
    sizes = h.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label, "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(label)).alias("_class_n"))
    # At most 2 * 16^3 rows: a bounded broadcast.
    within = Window.partitionBy(label, "_bucket").orderBy("_h", id_col)
    ranked = h.join(F.broadcast(offsets), [label, "_bucket"]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within))
    return ranked.drop("_bucket", "_offset")


def stratified_split(cases: DataFrame, test_size: float = 0.2, seed: int = 10,
                     id_col: str = "business_id", label: str = LABEL) -> DataFrame:
    """Add ``is_test``: per class the first ``round(test_size * n)`` rows by hash.

    Halves round up.  Also adds ``fold_rank`` (0-based position among the
    class's training rows) for building stratified cross-validation folds.
    """
    r = ranked_by_hash(cases, seed, id_col, label)
    n_test = F.round(F.col("_class_n") * F.lit(float(test_size))).cast("long")
    return (r.withColumn("is_test", F.col("_rank") <= n_test)
            .withColumn("fold_rank", F.when(~F.col("is_test"), F.col("_rank") - n_test - 1))
            .drop("_h", "_rank", "_class_n"))


def as_double(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Cast features (booleans become 1.0 / 0.0) and the label to double."""
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])


def standardize(split: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Scale features with the training rows' mean and sample deviation (0.0 if it is 0).

    The statistics are one aggregation over training rows; the scaling is a
    projection of every row.
    """
    d = as_double(split, columns)
    stats = d.where(~F.col("is_test")).agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if s is None or s == 0 or m is None:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    keep = [c for c in d.columns if c not in columns]
    return d.select(*keep, *out)


def _estimator(C: float, penalty: str, n: int, max_iter: int = 1000,
               tol: float = 1e-12) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (C * n),
        elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")


def assemble_features(cases: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Add the ``features`` vector (booleans as 1.0 / 0.0) and the double ``label``."""
    d = as_double(cases, columns).withColumn("label", F.col(LABEL).cast("double"))
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(d)


ROWS_PER_TASK = 100_000


def sized_for_iterations(data: DataFrame, n: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Merge partitions so each task of an iterative fit holds about ``rows_per_task`` rows.

    Every optimiser iteration is a job over all partitions; hundreds of tiny
    partitions would make scheduling, not arithmetic, the cost.  Large inputs
    keep their partitioning.
    """
    wanted = max(1, -(-n // rows_per_task))
    return data.coalesce(wanted) if data.rdd.getNumPartitions() > wanted else data


def fit_logistic(train: DataFrame, C: float = 1.0, penalty: str = "l2",
                 columns: Sequence[str] = FEATURES) -> dict[str, float]:
    """Fit the C-weighted logistic regression; returns ``{feature: coef, 'intercept': b}``."""
    data = assemble_features(train, columns).select("features", "label")
    n = data.count()
    model = _estimator(C, penalty, n).fit(sized_for_iterations(data, n))
    coefs = dict(zip(columns, model.coefficients.toArray().tolist()))
    coefs["intercept"] = float(model.intercept)
    return coefs


def coefficient_table(spark: SparkSession, coefs: dict[str, float]) -> DataFrame:
    """``feature, coefficient`` rows (the features, then ``intercept``)."""
    return spark.createDataFrame([(k, float(v)) for k, v in coefs.items()],
                                 "feature string, coefficient double")


def score(df: DataFrame, coefs: dict[str, float], columns: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``probability`` (logistic of w.x + b) and ``prediction`` (> 0.5) per row."""
    z = F.lit(coefs["intercept"])
    for c in columns:
        z = z + F.lit(coefs[c]) * F.col(c).cast("double")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return df.withColumn("probability", p).withColumn("prediction", F.col("probability") > 0.5)


def outcome_metrics(predictions: DataFrame, actual: str = LABEL,
                    predicted: str = "prediction") -> DataFrame:
    """The four outcome counts and the :func:`classification_metrics` that follow from them."""
    a, p = F.col(actual), F.col(predicted)
    c = predictions.agg(
        F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))

    def ratio(num, den):
        return F.when(den != 0, num / den).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return c.select(
        "tp", "fp", "fn", "tn", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"))


def classification_metrics(predictions: DataFrame, actual: str = LABEL,
                           predicted: str = "prediction") -> DataFrame:
    """Accuracy, and precision, recall and F1 of the positive (closed) class; 0 on 0/0."""
    return outcome_metrics(predictions, actual, predicted).select("accuracy", "precision", "recall", "f1")


def ranking_quality(predictions: DataFrame, actual: str = LABEL) -> float | None:
    """Share of (closed, open) pairs in which the closed row has the higher ``probability``.

    Equal probabilities count half; None when there is no such pair.  This is
    the area under the ROC curve with every distinct probability as a threshold.
    """
    if predictions.select(actual).distinct().count() < 2:
        return None
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    return area.evaluate(predictions.select("probability", F.col(actual).cast("double").alias("label")))


def compare_classifiers(split: DataFrame, seed: int = 10) -> DataFrame:
    """Fit five kinds of classifier on the training rows; their results on the test rows.

    One row per classifier with :func:`outcome_metrics` and ``auc``
    (:func:`ranking_quality`).  If all training rows are of one class, every
    classifier predicts that class; without training rows there is no result.
    """
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    classes = [r[0] for r in train.select(LABEL).distinct().collect()]
    trees = {"featuresCol": "features", "labelCol": "label", "seed": seed}
    others = {
        "naive_bayes": NaiveBayes(modelType="gaussian"),
        "decision_tree": DecisionTreeClassifier(**trees),
        "random_forest": RandomForestClassifier(numTrees=100, **trees),
        "gradient_boosting": GBTClassifier(maxIter=20, **trees),
    }
    scored = {}
    if len(classes) == 1:
        constant = test.withColumn("probability", F.lit(float(classes[0]))).withColumn("prediction", F.lit(classes[0]))
        scored = dict.fromkeys(["logistic_regression", *others], constant)
    elif classes:
        scored["logistic_regression"] = score(test, fit_logistic(train, 1.0, "l2"))
        rows, unseen = assemble_features(train).select("features", "label"), assemble_features(test)
        rows = sized_for_iterations(rows, rows.count())
        for name, estimator in others.items():
            closed = vector_to_array("probability")[1]
            scored[name] = estimator.fit(rows).transform(unseen).select(
                LABEL, closed.alias("probability"), (closed > 0.5).alias("prediction"))
    results = [(name, *outcome_metrics(rows).first(), ranking_quality(rows)) for name, rows in scored.items()]
    return split.sparkSession.createDataFrame(
        results, "model string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
                 "precision double, recall double, f1 double, auc double")


def open_precision(predictions: DataFrame, actual: str = LABEL,
                   predicted: str = "prediction") -> DataFrame:
    """Precision of the negative (open) class; 0 when nothing is predicted open."""
    a, p = F.col(actual), F.col(predicted)
    c = predictions.agg(F.count_if(~a & ~p).alias("tn"), F.count_if(~p).alias("pn"))
    return c.select(F.when(F.col("pn") != 0, F.col("tn") / F.col("pn"))
                    .otherwise(F.lit(0.0)).alias("open_precision"))


def confusion_matrix(predictions: DataFrame, actual: str = LABEL,
                     predicted: str = "prediction") -> DataFrame:
    """Counts per (actual, predicted) pair; all four pairs present, 0 when empty."""
    counts = predictions.groupBy(F.col(actual).alias("actual"),
                                 F.col(predicted).alias("predicted")).count()
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (False, True) for p in (False, True)],
                                 "actual boolean, predicted boolean")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def cross_validation_folds(split: DataFrame, folds: int = 3) -> DataFrame:
    """Training rows with a stratified ``fold`` in ``[0, folds)``."""
    return split.where(~F.col("is_test")).withColumn(
        "fold", (F.col("fold_rank") % folds).cast("int"))


def feature_importance(scaled_split: DataFrame, coefs: dict[str, float],
                       columns: Sequence[str] = FEATURES) -> DataFrame:
    """Coefficient times the population deviation of the scaled test feature."""
    test = scaled_split.where(F.col("is_test"))
    sd = test.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in columns]).first()
    rows = []
    for c in columns:
        dev = float(sd[c]) if sd[c] is not None else None
        imp = coefs[c] * dev if dev is not None else None
        rows.append((c, float(coefs[c]), dev, imp, abs(imp) if imp is not None else None))
    return scaled_split.sparkSession.createDataFrame(
        rows, "feature string, coefficient double, test_deviation double, "
              "importance double, abs_importance double")


def complete_restaurants(restaurant: DataFrame) -> DataFrame:
    """Raw restaurant rows with no missing value anywhere (NaN counts as missing)."""
    cond = F.lit(True)
    for c in restaurant.columns:
        cond = cond & F.col(c).isNotNull()
    cond = cond & ~F.isnan("price") & ~F.isnan("reviews_per_week") \
        & F.col("coordinates.latitude").isNotNull() & F.col("coordinates.longitude").isNotNull()
    return restaurant.where(cond)


def star_histogram(restaurant: DataFrame, bins: int = 10) -> DataFrame:
    """Star histogram of open and closed restaurants over complete rows, empty bins as 0.

    Both classes share ``bins`` equal-width bins over the pooled range; each
    bin is closed on the left, the last one also on the right.
    """
    rows = complete_restaurants(restaurant).select(LABEL, "stars")
    lo_hi = rows.agg(F.min("stars").alias("lo"), F.max("stars").alias("hi")).first()
    spark = restaurant.sparkSession
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [float(hi)]
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    binned = rows.withColumn(
        "bin", (F.size(F.filter(inner, lambda e: e <= F.col("stars"))) + 1).cast("int"))
    counts = binned.groupBy(LABEL, "bin").count()
    grid = spark.createDataFrame(
        [(c, b + 1, float(edges[b]), float(edges[b + 1])) for c in (False, True) for b in range(bins)],
        f"{LABEL} boolean, bin int, lo double, hi double")
    return grid.join(counts, [LABEL, "bin"], "left").select(
        LABEL, "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
