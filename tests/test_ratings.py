import os

import numpy as np
import pytest

from reviewlens.operators.ratings import adjusted_ratings
from reviewlens.operators.recommend import user_ratings
from reviewlens.plans import recommend_jobs as J
from tests.conftest import data_root
from tests.helpers import compare_with_sql


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, which):
    src = os.path.join(data_root(), which)
    compare_with_sql(J.category_survival(spark, src), src, J.CATEGORY_SURVIVAL_SQL, digits=6)


def test_adjusted_ratings_solve_the_equations(spark, sf0001):
    review = spark.read.parquet(f"{sf0001}/review.parquet")
    rows = [(r["user_id"], r["business_id"], r["stars"]) for r in user_ratings(review).collect()]
    rows += [rows[0], (rows[1][0], rows[2][1], 1.0)]
    made = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "review_id int, user_id string, business_id string, stars double, ingest_ts int")
    got = {r["business_id"]: r for r in adjusted_ratings(made).collect()}
    users, businesses = (sorted({r[i] for r in rows}) for i in (0, 1))
    a = np.zeros((len(rows), 1 + len(users) + len(businesses)))
    for i, (u, b, _) in enumerate(rows):
        a[i, [0, 1 + users.index(u), 1 + len(users) + businesses.index(b)]] = 1
    y = np.array([r[2] for r in rows])
    penalty = np.full(a.shape[1], 5.0)
    penalty[0] = 0
    w = np.zeros(a.shape[1])
    for _ in range(3000):  # one unknown after the other
        before = w.copy()
        fit = (a * w).sum(axis=1)
        for j in range(len(w)):
            at = np.flatnonzero(a[:, j])
            new = (y[at] - fit[at] + w[j]).sum() / (len(at) + penalty[j])
            fit[at] += new - w[j]
            w[j] = new
        if np.abs(w - before).max() < 1e-9:
            break
    exact = dict(zip(businesses, w[0] + w[1 + len(users):]))
    assert set(got) == set(exact) and all(abs(got[b]["adjusted_stars"] - exact[b]) < 1e-3 * abs(exact[b]) for b in exact)
    assert sum(r["ratings"] for r in got.values()) == len(rows)
    assert adjusted_ratings(made.where("false")).count() == 0
