import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators.recommend import best_businesses, best_of_block, recommend, user_ratings
from reviewlens.plans.recommend_jobs import business_recommendations


def test_search_finds_the_best_without_scoring_all():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 6)) * rng.exponential(size=(5000, 1))
    order = np.argsort(-(vectors ** 2).sum(axis=1))
    numbers = rng.permutation(9000)[:5000]
    own = rng.normal(size=(40, 6))
    rated = [rng.choice(9000, n) for n in rng.integers(0, 3000, 40)]
    best, scores = np.full((40, 10), -1), np.full((40, 10), -np.inf)
    pairs = best_of_block((own, rated), numbers[order], vectors[order], best, scores)
    assert pairs < 0.6 * 40 * 5000
    exact = np.einsum("uf,bf->ub", own, vectors)
    for u in range(40):
        exact[u, np.isin(numbers, rated[u])] = -np.inf
    assert np.allclose(scores, -np.sort(-exact, axis=1)[:, :10])
    assert (best == numbers[np.argsort(-exact, axis=1)[:, :10]]).all()


@pytest.mark.parametrize("block", [1000, 9])
def test_blocks_of_businesses_give_the_same_best(spark, block):
    rng = np.random.default_rng(2)
    items = [(i, f"b{i}", rng.normal(size=3).tolist()) for i in range(40)]
    users = [(f"u{i}", rng.normal(size=3).tolist(), rng.choice(40, 35 if i % 4 == 0 else 5, replace=False).tolist()) for i in range(30)]
    got = best_businesses(spark.createDataFrame(users, "user_id string, factors array<float>, rated array<int>"),
                          spark.createDataFrame(items, "business int, business_id string, factors array<float>"), 10, block)
    expected = {}
    for u, own, rated in users:
        scores = sorted(((np.float32(own) @ np.float32(v), i) for i, _, v in items if i not in rated), reverse=True)[:10]
        expected |= {(u, rank): i for rank, (_, i) in enumerate(scores, 1)}
    assert {(r.user_id, r["rank"]): r.business for r in got.collect()} == expected


def test_recommendations_follow_the_own_ratings(spark):
    """Made-up reviewers of two tastes: each gets the businesses that their own kind likes."""
    rows = []
    for u in range(40):
        for b in range(30):
            if (u * 7 + b * 3) % 5 < 3:
                rows.append((f"r{u}-{b}", f"u{u}", f"b{b}", 5.0 if u % 2 == b % 2 else 1.0, b))
    rows += [("r0-0", "u0", "b0", 1.0, -1), ("x", None, "b1", 5.0, 1), ("y", "u1", "b1", None, 1), ("z", "u1", "b1", float("nan"), 1)]
    review = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, ingest_ts int")
    business = spark.createDataFrame([(f"b{b}", int(b != 4)) for b in range(35)] * 2, "business_id string, is_open int")
    found, errors = recommend(review, business)
    found = found.collect()
    assert errors["model_error"] < 0.5 * errors["mean_error"]
    rated = {(r[1], r[2]) for r in rows}
    assert not rated & {(r.user_id, r.business_id) for r in found} and not any(r.business_id in ("b4", "b34") for r in found)
    assert all(int(r.business_id[1:]) % 2 == int(r.user_id[1:]) % 2 for r in found if r["rank"] <= 3)
    assert recommend(review.where("false"), business)[0].count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_laws_of_the_written_table(spark, request, scratch_dir, which):
    src = request.getfixturevalue(which)
    found = business_recommendations(spark, src, scratch_dir).cache()
    assert found.dtypes == [("user_id", "string"), ("rank", "int"), ("business_id", "string"), ("predicted_stars", "double")]
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert errors["model_error"] < errors["mean_error"]
    ratings = user_ratings(spark.read.parquet(f"{src}/review.parquet")).cache()
    is_open = spark.read.parquet(f"{src}/business.parquet").where("is_open = 1").select("business_id").distinct()
    candidates = ratings.select("business_id").distinct().join(is_open, "business_id").count()
    own = ratings.join(is_open, "business_id").groupBy("user_id").count()
    wanted = ratings.select("user_id").distinct().join(own, "user_id", "left").select(
        "user_id", F.least(F.lit(10), candidates - F.coalesce("count", F.lit(0))).alias("n")).where("n > 0")
    rows = found.groupBy("user_id").agg(
        F.count("*").alias("n"), F.countDistinct("business_id").alias("different"), F.max("rank").alias("last"),
        F.sort_array(F.collect_list(F.struct("rank", "predicted_stars"))).alias("rows")).cache()
    assert rows.where("n != different or n != last").isEmpty()
    assert rows.where("exists(sequence(1, n - 1), i -> i < n and rows[i - 1].predicted_stars < rows[i].predicted_stars)").isEmpty()
    assert sorted(map(tuple, rows.select("user_id", "n").collect())) == sorted(map(tuple, wanted.collect()))
    assert found.join(ratings, ["user_id", "business_id"]).isEmpty() and found.join(is_open, "business_id", "left_anti").isEmpty()
