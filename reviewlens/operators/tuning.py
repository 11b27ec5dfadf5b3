"""Grid search over penalised logistic regressions that share every pass over the data.

All candidates, on all folds, are fitted together: a task sums loss, gradient
and second derivatives of every model over its rows, and one Newton step for
each follows from the totals, whose size depends on the grid alone.  So a grid
of 56 candidates takes about as many passes as a single fit.

The intercept is the weight of a constant feature.  That weight is penalised
like the others, so the constant (``scaling``) says how freely the intercept may
move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.model import FEATURES, LABEL, as_double, cross_validation_folds, sized_for_iterations
from reviewlens.session import cut_lineage


class Candidate(NamedTuple):
    penalty: str
    C: float
    scaling: float


GRID = [Candidate(p, c, s) for p in ("l1", "l2") for c in (0.01, 0.1, 1.0, 10.0)
        for s in (0.0005, 0.001, 0.005, 0.01, 0.1, 1.0, 10.0)]

_ROWS = 2000  # rows that a task handles at once

# A fit ends when no weight moves by more than this.
_TOLERANCE = 1e-8


def _features(batch: pa.RecordBatch, first: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = batch.slice(first, _ROWS)
    x = np.ones((rows.num_rows, width + 1))
    x[:, :width] = np.array(rows.column("features").to_pylist(), float).reshape(-1, width)
    return x, rows.column("label").to_numpy(), rows.column("fold").to_numpy()


def _sums(weights: np.ndarray, left_out: np.ndarray):
    """Loss, gradient and upper triangle of the second derivatives of every model."""
    width = weights.shape[1]
    upper = np.triu_indices(width)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights), 1 + width + len(upper[0])))
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                x, label, fold = _features(batch, first, width - 1)
                used = fold[:, None] != left_out
                z = np.einsum("bj,kj->bk", x, weights)
                chance = 1 / (1 + np.exp(-z))
                total[:, 0] += ((np.logaddexp(0, z) - label[:, None] * z) * used).sum(axis=0)
                total[:, 1:width + 1] += np.einsum("bk,bj->kj", (chance - label[:, None]) * used, x)
                total[:, width + 1:] += np.einsum("bk,bj->kj", chance * (1 - chance) * used, x[:, upper[0]] * x[:, upper[1]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])
    return run


def _totals(data: DataFrame, weights: np.ndarray, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    models, width = weights.shape
    upper = np.triu_indices(width)
    found = np.zeros((models, 1 + width + len(upper[0])))
    rows = data.mapInArrow(_sums(weights, left_out), "place bigint, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow()
    found.ravel()[rows["place"].to_numpy()] = rows["value"].to_numpy()
    second = np.zeros((models, width, width))
    second[:, upper[0], upper[1]] = second[:, upper[1], upper[0]] = found[:, width + 1:]
    return found[:, 0], found[:, 1:width + 1], second


def _step(weights: np.ndarray, gradient: np.ndarray, second: np.ndarray, lasso: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Weights that minimise the quadratic model of every loss plus its penalty, one coordinate after the other."""
    new = weights.copy()
    curve = np.maximum(np.einsum("kjj->kj", second), 1e-12)
    for _ in range(3000):
        before = new.copy()
        for j in range(weights.shape[1]):
            slope = gradient[:, j] + (second[:, j] * (new - weights)).sum(axis=1) - curve[:, j] * new[:, j]
            shrunk = np.sign(slope) * np.maximum(np.abs(slope) - penalty[:, j], 0)
            new[:, j] = np.where(lasso, -shrunk / curve[:, j], -slope / (curve[:, j] + penalty[:, j]))
        if np.abs(new - before).max() < _TOLERANCE / 100:
            break
    return new


def fit_candidates(data: DataFrame, width: int, models: Sequence[tuple[Candidate, int]], max_passes: int = 100) -> np.ndarray:
    """Weights of every model (a row each), the intercept last.

    ``data`` has ``features`` (``width`` numbers), ``label`` and ``fold``; a
    model is a candidate and the fold that it leaves out, -1 for none.  It
    minimises C times the log loss plus half the sum of squared weights (l2) or
    the sum of absolute weights (l1), the constant feature's included.
    """
    left_out = np.array([fold for _, fold in models])
    lasso = np.array([c.penalty == "l1" for c, _ in models])
    c, scaling = (np.array([getattr(m, name) for m, _ in models], float) for name in ("C", "scaling"))
    penalty = np.ones((len(models), width + 1))
    penalty[:, -1] = np.where(lasso, 1 / scaling, 1 / scaling ** 2)  # of the intercept, not of the constant's weight

    def cost(loss, w):
        return c * loss + np.where(lasso[:, None], penalty * np.abs(w), penalty * w * w / 2).sum(axis=1)

    current, tried = np.zeros((len(models), width + 1)), np.zeros((len(models), width + 1))
    least = gradient = second = None
    for _ in range(max_passes):
        loss, g, h = _totals(data, tried, left_out)
        now = cost(loss, tried)
        if least is None:
            better = np.ones(len(models), bool)
            least, gradient, second = now, g, h
        else:
            better = now <= least + 1e-10 * np.abs(least)
        least = np.where(better, now, least)
        current = np.where(better[:, None], tried, current)
        gradient = np.where(better[:, None], g, gradient)
        second = np.where(better[:, None, None], h, second)
        aim = _step(current, c[:, None] * gradient, c[:, None, None] * second, lasso, penalty)
        tried = np.where(better[:, None], aim, (current + tried) / 2)  # too far: half the way
        if np.abs(tried - current).max() < _TOLERANCE:
            break
    return current


def _outcomes(weights: np.ndarray, left_out: np.ndarray):
    """How many left-out rows each model takes for 0, and how many of these are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(weights)), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                x, label, fold = _features(batch, first, weights.shape[1] - 1)
                zero = (np.einsum("bj,kj->bk", x, weights) <= 0) & (fold[:, None] == left_out)
                total += np.array([zero.sum(axis=0), (zero & (label[:, None] == 0)).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), *map(pa.array, total)], ["model", "n", "right"])
    return run


def tune_logistic(scaled_split: DataFrame, folds: int = 3, grid: Sequence[Candidate] = GRID, columns: Sequence[str] = FEATURES):
    """Cross-validated grid search maximising open-class precision; the best is fitted to all training rows.

    Returns ``(candidates, coefficients, best)``; ``candidates`` has one row per
    candidate with its mean precision over the folds (0 where it takes nothing
    for open) and ``is_best``.  The first candidate wins a tie.
    """
    train = as_double(cross_validation_folds(scaled_split, folds), columns)
    rows = train.select(F.array(*columns).alias("features"), F.col(LABEL).cast("double").alias("label"), F.col("fold").cast("bigint"))
    data = cut_lineage(sized_for_iterations(rows, rows.count()))
    models = [(c, fold) for fold in (*range(folds), -1) for c in grid]
    weights = fit_candidates(data, len(columns), models)
    left_out = np.array([fold for _, fold in models[:folds * len(grid)]])
    right = np.zeros(len(left_out))
    for r in data.mapInArrow(_outcomes(weights[:len(left_out)], left_out), "model bigint, n bigint, right bigint") \
            .groupBy("model").agg(F.try_divide(F.sum("right"), F.sum("n")).alias("precision")).collect():
        right[r["model"]] = r["precision"] or 0.0
    metrics = right.reshape(folds, len(grid)).mean(axis=0)
    best = int(metrics.argmax())
    final = weights[folds * len(grid) + best]
    candidates = scaled_split.sparkSession.createDataFrame(
        [(*c, float(m), i == best) for i, (c, m) in enumerate(zip(grid, metrics))],
        "penalty string, C double, intercept_scaling double, mean_open_precision double, is_best boolean")
    return candidates, dict(zip([*columns, "intercept"], final.tolist())), grid[best]
