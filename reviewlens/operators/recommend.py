"""Businesses that a reviewer will probably like, by a factor model of all ratings.

A rating is explained as the mean of all ratings plus the product of a
reviewer's and a business's factors, learnt by alternating least squares.  The
best businesses of a reviewer are found without scoring every pair: a product
is never larger than the lengths of both vectors multiplied, so businesses are
tried in descending order of length, and a reviewer is done when the next
length can't beat their tenth score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.base import current_reviews
from reviewlens.session import checkpoint_root, cut_lineage

FACTORS = 8

# Penalty of the factors, times the number of ratings behind each.
PENALTY = 0.1

# Businesses whose factors are sent to the tasks at once (about 80 MB).
BLOCK_BUSINESSES = 1_000_000

# Businesses that a task scores between two looks at the bound.
_STEP = 256

_BUCKETS = 4096


def user_ratings(review: DataFrame) -> DataFrame:
    """``user_id, business_id, stars``: the mean of a reviewer's current ratings of a business."""
    rated = current_reviews(review, ["user_id", "business_id", "stars"]).where(
        "user_id is not null and business_id is not null and stars is not null and not isnan(stars)")
    return rated.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))


def _numbered(ids: DataFrame, key: str, number: str) -> DataFrame:
    """Number distinct ids from 0 without gaps, within hash buckets that are shifted by the buckets before."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS))
    rows = ids.select(key).distinct().withColumn("_bucket", bucket)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_bucket").count().select(  # at most _BUCKETS rows
        "_bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return rows.withColumn("_place", place).join(F.broadcast(before), "_bucket").select(
        key, (F.col("_before") + F.col("_place")).cast("int").alias(number))


def fit_ratings(ratings: DataFrame, factors: int = FACTORS, penalty: float = PENALTY, rounds: int = 10,
                seed: int = 1) -> tuple[DataFrame, DataFrame, dict[str, float]]:
    """Learn the factors; returns reviewers, businesses and the errors.

    Reviewers: ``user_id``, ``factors`` and ``rated``, the numbers of the
    businesses they rated (four bytes each).  Businesses: ``business``, a number,
    ``business_id`` and ``factors``.  Errors: ``mean`` of all ratings,
    ``model_error`` and ``mean_error``, the root mean squared errors of the model
    and of always predicting the mean.
    """
    checkpoint_root(ratings.sparkSession)  # the fit cuts its lineage there
    users = cut_lineage(_numbered(ratings, "user_id", "user"))
    businesses = cut_lineage(_numbered(ratings, "business_id", "business"))
    rows = cut_lineage(ratings.join(users, "user_id").join(businesses, "business_id").select("user", "business", "stars"))
    mean, mean_error = rows.agg(F.avg("stars"), F.stddev_pop("stars")).first()
    model = ALS(rank=factors, regParam=penalty, maxIter=rounds, seed=seed, userCol="user", itemCol="business", ratingCol="rest",
                checkpointInterval=5).fit(rows.withColumn("rest", F.col("stars") - F.lit(mean)))
    error = F.sqrt(F.avg(F.pow(F.col("stars") - F.lit(mean) - F.col("prediction"), 2)))
    model_error = model.transform(rows).agg(error).first()[0]
    rated = rows.groupBy("user").agg(F.collect_list("business").alias("rated"))
    found = cut_lineage(users.join(model.userFactors.toDF("user", "factors"), "user").join(rated, "user"))
    return (found.select("user_id", "factors", "rated"),
            cut_lineage(businesses.join(model.itemFactors.toDF("business", "factors"), "business")),
            {"mean": mean, "model_error": model_error, "mean_error": mean_error})


def best_of_block(users: tuple[np.ndarray, list[np.ndarray]], numbers: np.ndarray, vectors: np.ndarray,
                  best: np.ndarray, scores: np.ndarray) -> int:
    """Bring ``best`` and ``scores`` (a row per user, highest first) up to date; return how many pairs were scored.

    ``users`` are their vectors and the businesses they rated; ``vectors`` of
    the businesses ``numbers`` descend by length.
    """
    own, rated = users
    k, pairs = scores.shape[1], 0
    lengths, reach = np.sqrt((vectors ** 2).sum(axis=1)), np.sqrt((own ** 2).sum(axis=1))
    order = np.argsort(numbers)
    who = np.repeat(np.arange(len(own)), [len(r) for r in rated])
    what = np.concatenate([np.zeros(0, np.int64), *rated]).astype(np.int64)
    at = np.minimum(np.searchsorted(numbers, what, sorter=order), len(numbers) - 1)
    place = order[at]
    here = np.flatnonzero(numbers[place] == what)  # rated businesses in this block, by place
    here = here[np.argsort(place[here], kind="stable")]
    who, place = who[here], place[here]
    for first in range(0, len(numbers), _STEP):
        # A hair of room, as the products are rounded.
        active = np.flatnonzero(reach * lengths[first] * (1 + 1e-9) + 1e-12 > scores[:, -1])
        if not len(active):
            break
        part = vectors[first:first + _STEP]
        found = np.einsum("uf,bf->ub", own[active], part)
        pairs += found.size
        a, b = np.searchsorted(place, [first, first + _STEP])
        row = np.searchsorted(active, who[a:b])
        known = np.flatnonzero(active[np.minimum(row, len(active) - 1)] == who[a:b])
        found[row[known], place[a:b][known] - first] = -np.inf
        every = np.concatenate([scores[active], found], axis=1)
        names = np.concatenate([best[active], np.broadcast_to(numbers[first:first + _STEP], found.shape)], axis=1)
        top = np.argsort(-every, axis=1, kind="stable")[:, :k]
        scores[active], best[active] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
    return pairs


def _search(block, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, vectors = block.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                rows = whole.slice(start, 1000)
                n = rows.num_rows
                own = np.array(rows.column("factors").to_pylist(), np.float64)
                rated = [np.array(r, np.int64) for r in rows.column("rated").to_pylist()]
                best, scores = (np.array(rows.column(c).to_pylist()).reshape(n, k) for c in ("best", "scores"))
                pairs = best_of_block((own, rated), numbers, vectors, best, scores)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("user_id", "factors", "rated")), pa.array(best.tolist(), pa.list_(pa.int64())),
                     pa.array(scores.tolist(), pa.list_(pa.float64())), pa.array([pairs] + [0] * (n - 1), pa.int64())],
                    ["user_id", "factors", "rated", "best", "scores", "pairs"])
    return run


def best_businesses(users: DataFrame, businesses: DataFrame, k: int = 10, block: int = BLOCK_BUSINESSES) -> DataFrame:
    """The ``k`` businesses with the highest product of factors for every user, without those they rated.

    Takes the tables of :func:`fit_ratings`; returns ``user_id, rank, business, score``.
    All users meet one block of businesses after the other, longest vectors
    first, so what is sent to the tasks doesn't grow with the table.
    """
    spark = users.sparkSession
    length = F.aggregate("factors", F.lit(0.0), lambda a, x: a + x * x)
    ordered = businesses.select("business", "factors", length.alias("length"))
    state = users.select("user_id", "factors", "rated", F.array_repeat(F.lit(-1).cast("bigint"), k).alias("best"),
                         F.array_repeat(F.lit(float("-inf")), k).alias("scores"), F.lit(0).cast("bigint").alias("pairs"))
    blocks = -(-businesses.count() // block)
    edges = [float("inf")]
    if blocks > 1:
        edges += sorted(ordered.approxQuantile("length", [i / blocks for i in range(1, blocks)], 0.1 / blocks), reverse=True)
    for i, top in enumerate(edges):
        own = ordered.where(F.col("length") < top) if i else ordered
        own = own.where(F.col("length") >= edges[i + 1]) if i + 1 < len(edges) else own
        rows = own.select("business", "factors", "length").toArrow()  # about ``block`` rows
        if not rows.num_rows:
            continue
        numbers, lengths = rows["business"].to_numpy().astype(np.int64), rows["length"].to_numpy()
        vectors = np.array(rows["factors"].to_pylist(), np.float64)
        order = np.argsort(-lengths, kind="stable")
        shared = spark.sparkContext.broadcast((numbers[order], vectors[order]))
        state = cut_lineage(state.mapInArrow(_search(shared, k), state.schema))
    found = state.select("user_id", F.posexplode(F.arrays_zip("best", "scores")).alias("place", "found"))
    return found.where("found.best >= 0 and found.scores > double('-infinity')").select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("found.best").alias("business"), F.col("found.scores").alias("score"))


def recommend(review: DataFrame, business: DataFrame, k: int = 10) -> tuple[DataFrame, dict[str, float]]:
    """``user_id, rank, business_id, predicted_stars`` of the ``k`` best open businesses for every reviewer, and the errors.

    Businesses without a rating and those that the reviewer rated are no
    candidates.  Without ratings there are no recommendations.
    """
    ratings = user_ratings(review)
    if ratings.isEmpty():
        nobody = ratings.select("user_id", F.lit(0).alias("rank"), "business_id", F.col("stars").alias("predicted_stars"))
        return nobody, {"mean": None, "model_error": None, "mean_error": None}
    users, businesses, errors = fit_ratings(ratings)
    is_open = business.where("is_open = 1").select("business_id").distinct()
    candidates = businesses.join(is_open, "business_id", "left_semi")
    best = best_businesses(users, candidates, k).join(businesses.select("business", "business_id"), "business")
    return best.select("user_id", "rank", "business_id", (F.col("score") + F.lit(errors["mean"])).alias("predicted_stars")), errors
