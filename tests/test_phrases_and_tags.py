import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.operators import text
from reviewlens.operators.tagging import GapTagger, contextual_tags
from reviewlens.plans import text_jobs
from tests.conftest import data_root
from tests.helpers import compare_with_sql, counting_reads


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_phrases_match_sql(spark, which):
    src = os.path.join(data_root(), which)
    found = text_jobs.review_phrases(spark, src)
    assert which == "odd" or not found.isEmpty()
    compare_with_sql(found, src, text_jobs.REVIEW_PHRASES_SQL, digits=6)


def test_phrases_split_texts_once(spark):
    pairs, seen = counting_reads(spark.createDataFrame(
        [("ice", "cream", 40), ("hot", "dog", 40), ("hot", "cream", 1)], "first_word string, second_word string, count long"))
    assert {r["first_word"] for r in text.phrases(pairs).collect()} == {"ice", "hot"}
    assert seen.value == 3

    review = spark.createDataFrame([("r1", "Ice cream, the ICE cream", 1), ("r2", "ice", 1), ("r3", "the", 1), ("r4", "", 1), ("r5", None, 1)],
                                   "review_id string, text string, ingest_ts int")
    lexicon = spark.createDataFrame([("the", "DT", True)], "word string, tag string, is_stop boolean")
    found = text.content_word_pairs(review, lexicon)
    assert {tuple(r) for r in found.collect()} == {("ice", "cream", 2), ("cream", "ice", 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_gaps_get_the_most_likely_tags():
    rng = np.random.default_rng(1)
    chance = np.log(rng.dirichlet(np.ones(5), 5))
    gaps = GapTagger(chance, [0, 2, 3])
    for before, n, after in itertools.product([None, 0, 1, 4], [1, 2, 4], [None, 1, 3]):
        def value(tags):
            whole = [t for t in (before, *tags, after) if t is not None]
            return sum(chance[a, b] for a, b in zip(whole, whole[1:]))
        best = max(map(value, itertools.product([0, 2, 3], repeat=n)))
        for _ in range(2):  # worked out, then remembered
            assert value(gaps.tags(before, n, after)) == pytest.approx(best)


def test_one_word_has_two_tags_by_its_context(spark):
    lexicon = spark.createDataFrame([("the", "DT", True), ("we", "PRP", True), ("dog", "NN", False), ("run", "VB", False)],
                                    "word string, tag string, is_stop boolean")
    texts = ["the dog the dog we run we run"] * 3 + ["the cook. We COOK", "don't", "", None]
    review = spark.createDataFrame([(f"r{i}", t, 1) for i, t in enumerate(texts)] + [("r0", "old", 0)],
                                   "review_id string, text string, ingest_ts int")
    rows = contextual_tags(review, lexicon).collect()
    assert [(r.position, r.word, r.tag) for r in sorted(rows) if r.review_id == "r3"] == [
        (1, "the", "DT"), (2, "cook", "NN"), (3, "We", "PRP"), (4, "COOK", "VB")]
    assert Counter(r.review_id for r in rows) == {"r0": 8, "r1": 8, "r2": 8, "r3": 4, "r4": 1}
    assert {r.tag for r in contextual_tags(review, lexicon.where("false")).collect()} == {"NN"}


def test_every_word_of_the_reviews_is_tagged(spark, odd):
    rows = text_jobs.contextual_word_tags(spark, odd).collect()
    known = {r.word: r.tag for r in spark.read.parquet(f"{odd}/lexicon.parquet").collect()}
    places = defaultdict(list)
    for r in rows:
        places[r.review_id].append(r.position)
        assert known.get(r.word.lower(), r.tag) == r.tag
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())
    assert len(rows) == text_jobs.tokenize_reviews(spark, odd).where("word != ''").count()
