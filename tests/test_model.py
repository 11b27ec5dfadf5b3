"""Closure model: input and split against SQL, fit against a Newton solve, metric laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import model as M
from reviewlens.operators import tuning as T
from reviewlens.plans import model_jobs as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql, duck


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.1")


@pytest.mark.parametrize("job,sql", [
    (J.closure_model_input, J.CLOSURE_MODEL_INPUT_SQL),
    (J.stratified_split, J.STRATIFIED_SPLIT_SQL),
    (J.standardize_features, J.STANDARDIZE_FEATURES_SQL),
], ids=["closure_model_input", "stratified_split", "standardize_features"])
@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_job_matches_sql(spark, job, sql, which):
    data_dir = os.path.join(data_root(), which)
    compare_with_sql(job(spark, data_dir), data_dir, sql, digits=6)


def newton_logistic(X, y, C):
    """Exact minimiser of sum(log(1 + exp(-y'(Xw + b)))) + |w|^2 / (2C), by Newton steps."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.full(d + 1, 1.0 / C)
    reg[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(A @ w)))
        g = A.T @ (p - y) + reg * w
        H = A.T @ (A * (p * (1 - p))[:, None]) + np.diag(reg)
        step = np.linalg.solve(H, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_fit_matches_newton_solve(spark, sf):
    split = M.stratified_split(J.model_input_frame(spark, sf), 0.2, 10)
    train = M.as_double(split.where(~F.col("is_test"))).toPandas()
    coefs = M.fit_logistic(split.where(~F.col("is_test")), 1.0, "l2")
    X = train[M.FEATURES].to_numpy(float)
    y = train["is_closed"].to_numpy(float)
    w = newton_logistic(X, y, 1.0)
    got = np.array([coefs[c] for c in M.FEATURES] + [coefs["intercept"]])
    assert np.all((np.abs(got - w) <= 1e-3 * np.abs(w)) | (np.abs(got - w) <= 1e-6)), (got, w)


def test_split_law_and_predictions(spark, sf):
    split = M.stratified_split(J.model_input_frame(spark, sf), 0.2, 10)
    per_class = {r[0]: (r[1], r[2]) for r in split.groupBy("is_closed").agg(
        F.count("*"), F.count_if("is_test")).collect()}
    for n, t in per_class.values():
        assert t == int(np.floor(0.2 * n + 0.5))
    pred = J.predict_closure(spark, sf).toPandas().set_index("business_id")
    assert len(pred) == sum(t for _, t in per_class.values())
    rows = M.as_double(split).toPandas().set_index("business_id")
    train = rows[~rows["is_test"]]
    w = newton_logistic(train[M.FEATURES].to_numpy(float), train["is_closed"].to_numpy(float), 1.0)
    exact = 1 / (1 + np.exp(-(rows.loc[pred.index, M.FEATURES].to_numpy(float) @ w[:-1] + w[-1])))
    assert np.allclose(pred["probability"], exact, atol=1e-4)
    assert ((exact > 0.5) == pred["prediction"]).all()
    cm = {(r[0], r[1]): r[2] for r in J.confusion_matrix(spark, sf).collect()}
    assert len(cm) == 4 and sum(cm.values()) == len(pred)


def test_risk_scores_match_the_exact_minimiser(spark, sf, scratch_dir):
    scores = J.closure_risk_scores(spark, sf, scratch_dir + "/scores").toPandas().set_index("business_id")
    rows = M.as_double(J.stratified_split(spark, sf).select("business_id", "is_test").join(
        J.model_input_frame(spark, sf), "business_id")).toPandas().set_index("business_id")
    assert sorted(scores.index) == sorted(rows.index)
    train = rows[~rows["is_test"]]
    w = newton_logistic(train[M.FEATURES].to_numpy(float), train["is_closed"].to_numpy(float), 1.0)
    exact = 1 / (1 + np.exp(-(rows.loc[scores.index, M.FEATURES].to_numpy(float) @ w[:-1] + w[-1])))
    assert np.allclose(scores["probability"], exact, rtol=1e-3)
    assert (scores["prediction"] == (scores["probability"] > 0.5)).all() and (scores["is_test"] == rows.loc[scores.index, "is_test"]).all()
    assert scores.loc[train.index, "probability"].mean() == pytest.approx(train["is_closed"].mean(), rel=1e-3)


def test_all_candidates_reach_their_minimum(spark):
    """Where the penalised cost is least, its slope is zero, or within the penalty for weights of zero."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4))
    y = (x @ [1.0, -1, 0, 0.3] + rng.normal(size=300) * 2 + 1 > 0).astype(float)
    rows = [(v.tolist(), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y))]
    data = spark.createDataFrame(rows, "features array<double>, label double, fold bigint").repartition(3)
    models = [(c, fold) for c in T.GRID for fold in (-1, 2)]
    weights = T.fit_candidates(data, 4, models)
    used = {-1: np.ones(300, bool), 2: np.arange(300) % 3 != 2}
    for (candidate, fold), w in zip(models, weights):
        a = np.hstack([x, np.full((300, 1), candidate.scaling)])[used[fold]]
        w = np.append(w[:-1], w[-1] / candidate.scaling)  # of the constant feature
        slope = candidate.C * ((1 / (1 + np.exp(-(a * w).sum(axis=1))) - y[used[fold]])[:, None] * a).sum(axis=0)
        if candidate.penalty == "l2":
            assert np.allclose(slope, -w, atol=1e-4)
        else:
            zero = np.abs(w) < 1e-9
            assert (np.abs(slope[zero]) <= 1 + 1e-4).all() and np.allclose(slope[~zero], -np.sign(w[~zero]), atol=1e-4)
    free = T.fit_candidates(data, 4, [(T.Candidate("l2", 2.0, 1e4), -1)])[0]
    assert np.allclose(free, newton_logistic(x, y, 2.0), atol=1e-4)


def test_metrics_example(spark):
    rows = [(True, True)] * 2 + [(False, True)] + [(True, False)] * 2 + [(False, False)] * 5
    pred = spark.createDataFrame(rows, "is_closed boolean, prediction boolean")
    m = M.classification_metrics(pred).first()
    assert m["accuracy"] == pytest.approx(0.7) and m["precision"] == pytest.approx(2 / 3)
    assert m["recall"] == pytest.approx(0.5) and m["f1"] == pytest.approx(4 / 7)
    assert M.open_precision(pred).first()[0] == pytest.approx(5 / 7)
    empty = spark.createDataFrame([(True, True)], "is_closed boolean, prediction boolean")
    assert M.open_precision(empty).first()[0] == 0.0
    cm = {(r[0], r[1]): r[2] for r in M.confusion_matrix(empty).collect()}
    assert cm == {(False, False): 0, (False, True): 0, (True, False): 0, (True, True): 1}


def test_standardize_law(spark, sf):
    scaled = J.standardize_features(spark, sf)
    train = scaled.where(~F.col("is_test")).toPandas()
    for c in M.FEATURES:
        col = train[c]
        assert abs(col.mean()) < 1e-9 and (abs(col.std(ddof=1) - 1) < 1e-9 or (col == 0).all())


def test_star_histogram(spark, sf):
    h = J.star_histogram(spark, sf).toPandas()
    assert len(h) == 20
    con = duck(sf)
    n = con.execute("""SELECT count(*) FROM restaurant WHERE COLUMNS(*) IS NOT NULL
        AND NOT isnan(price) AND NOT isnan(reviews_per_week)
        AND coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL""").fetchone()[0]
    assert h["count"].sum() == n


def test_tuning_and_importance(spark):
    sf = os.path.join(data_root(), "sf0.01")
    t = J.tune_closure_model(spark, sf).toPandas()
    assert len(t) == 56 and t["is_best"].sum() == 1
    imp = J.feature_importance(spark, sf).toPandas()
    assert list(imp["feature"]) == M.FEATURES
    summary = J.closure_model_training(spark, sf).toPandas()
    assert set(summary["model"]) == {"baseline", "tuned"}
    scaled = J.standardize_features(spark, sf).where("is_test").toPandas()
    expected = imp["coefficient"].to_numpy() * scaled[M.FEATURES].std(ddof=0).to_numpy()
    assert np.allclose(imp["importance"], expected)
    reported = {w["feature"]: w["importance"] for w in summary.set_index("model").loc["tuned", "importance"]}
    assert np.allclose([reported[f] for f in M.FEATURES], expected, rtol=1e-4, atol=1e-8)
    weights = [abs(w) for w in reported.values()]
    assert weights == sorted(weights, reverse=True)


def test_classifier_comparison(spark, sf):
    found = J.closure_model_comparison(spark, sf).toPandas().set_index("model")
    assert list(found.index) == ["logistic_regression", "naive_bayes", "decision_tree", "random_forest",
                                 "gradient_boosting"]
    assert (found["tp"] + found["fn"]).nunique() == 1 and (found["fp"] + found["tn"]).nunique() == 1
    pred = J.predict_closure(spark, sf)
    logistic, metrics = found.loc["logistic_regression"], M.classification_metrics(pred).first()
    assert all(logistic[m] == pytest.approx(metrics[m]) for m in ("accuracy", "precision", "recall", "f1"))
    rows = pred.toPandas()
    closed, open_ = (rows.loc[rows["is_closed"] == c, "probability"].to_numpy() for c in (True, False))
    higher = np.sign(closed[:, None] - open_[None, :])
    assert logistic["auc"] == pytest.approx((higher + 1).mean() / 2)


def test_comparison_of_ties_and_single_classes(spark):
    tied = spark.createDataFrame([(True, 0.5), (False, 0.5), (True, 0.9), (False, 0.7)],
                                 "is_closed boolean, probability double")
    assert M.ranking_quality(tied) == pytest.approx(2.5 / 4)
    assert M.ranking_quality(tied.where("is_closed")) is None
    features = [F.lit(1.0).alias(c) for c in M.FEATURES]
    split = spark.createDataFrame([(True, False), (True, True), (False, True)], "is_closed boolean, is_test boolean")
    one_class = M.compare_classifiers(split.select("*", *features)).collect()
    assert len(one_class) == 5 and all((r.tp, r.fp, r.fn, r.tn, r.auc) == (1, 1, 0, 0, 0.5) for r in one_class)
    assert M.compare_classifiers(split.where("is_test").select("*", *features)).isEmpty()
