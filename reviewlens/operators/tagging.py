"""Part-of-speech tags that depend on a word's neighbours.

A word of the lexicon has its tag there.  The others are tagged by their
context: how often each tag follows another is counted over all neighbouring
lexicon words, and in every review the unknown words get the tags that make the
whole sequence most likely.  So one word can have different tags in different
places.

Unknown words differ only by the known words around them.  The best tags of a
gap therefore depend on three things alone (the tag before it, its length and
the tag behind it), and each task works them out once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import split_tokens
from reviewlens.operators.base import current_reviews

# A lexicon is sent to all tasks; it belongs to a language, not to the data.
LARGEST_LEXICON = 5_000_000

# Gaps up to this length keep their tags for later use.
_REMEMBERED = 32


def review_words(review: DataFrame) -> DataFrame:
    """``review_id`` and its non-empty ``words`` in order, for current reviews with text."""
    texts = current_reviews(review, ["text"]).where("text is not null")
    return texts.select("review_id", F.filter(split_tokens("text"), lambda w: w != "").alias("words"))


def _lexicon(lexicon: DataFrame) -> tuple[dict[str, int], list[str], list[int]]:
    """Number of each word's tag, the tags, and the numbers of those that unknown words can have."""
    rows = lexicon.select("word", "tag", "is_stop").where("word is not null and tag is not null").limit(LARGEST_LEXICON + 1).collect()
    if len(rows) > LARGEST_LEXICON:
        raise ValueError(f"the lexicon has more than {LARGEST_LEXICON} words")
    open_tags = {r["tag"] for r in rows if not r["is_stop"]} or {"NN"}
    tags = sorted({r["tag"] for r in rows} | open_tags)
    number = {tag: i for i, tag in enumerate(tags)}
    return {r["word"]: number[r["tag"]] for r in rows}, tags, sorted(number[t] for t in open_tags)


def _count_neighbours(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = shared.value, Counter()
        for batch in batches:
            for words in batch.column("words").to_pylist():
                tags = [known.get(w.lower(), -1) for w in words]
                found.update(zip(tags, tags[1:]))
        rows = [(a, b, n) for (a, b), n in found.items() if a >= 0 and b >= 0]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["before", "tag", "n"])
    return run


class GapTagger:
    """The most likely tags of a run of unknown words between two tags (None: the text's start or end).

    ``chance[s, t]`` is the logarithm of the chance of tag t after tag s.
    """

    def __init__(self, chance: np.ndarray, allowed: list[int]):
        self.chance, self.allowed = chance, np.array(allowed)
        self.steps = chance[np.ix_(allowed, allowed)]
        self.found: dict[tuple, list[int]] = {}

    def tags(self, before: int | None, n: int, after: int | None) -> list[int]:
        key = before, n, after
        if key in self.found:
            return self.found[key]
        best = np.zeros(len(self.allowed)) if before is None else self.chance[before, self.allowed]
        came_from = np.zeros((n, len(self.allowed)), np.int16)
        for i in range(1, n):
            ways = best[:, None] + self.steps
            came_from[i] = ways.argmax(axis=0)
            best = ways.max(axis=0)
        if after is not None:
            best = best + self.chance[self.allowed, after]
        at = int(best.argmax())
        path = [at]
        for i in range(n - 1, 0, -1):
            at = int(came_from[i, at])
            path.append(at)
        tags = self.allowed[path[::-1]].tolist()
        if n <= _REMEMBERED:
            self.found[key] = tags
        return tags


def _tag(shared, names: list[str], chance: np.ndarray, allowed: list[int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gaps = shared.value, GapTagger(chance, allowed)
        for batch in batches:
            out = []
            for words in batch.column("words").to_pylist():
                tags, i = [known.get(w.lower(), -1) for w in words], 0
                while i < len(tags):
                    if tags[i] >= 0:
                        i += 1
                        continue
                    end = i
                    while end < len(tags) and tags[end] < 0:
                        end += 1
                    tags[i:end] = gaps.tags(tags[i - 1] if i else None, end - i, tags[end] if end < len(tags) else None)
                    i = end
                out.append([names[t] for t in tags])
            yield pa.RecordBatch.from_arrays([batch.column("review_id"), batch.column("words"), pa.array(out, pa.list_(pa.string()))],
                                             ["review_id", "words", "tags"])
    return run


def contextual_tags(review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``review_id, position, word, tag`` of every word of the current reviews.

    Unknown words can have any tag that the lexicon gives to a word that is no
    stop word, NN if there is none.  With n(s, t) neighbouring lexicon words
    tagged s and t, and T tags, t follows s with chance
    (n(s, t) + 1) / (n(s, any) + T).  Case doesn't matter.
    """
    known, names, allowed = _lexicon(lexicon)
    shared = review.sparkSession.sparkContext.broadcast(known)
    words = review_words(review)
    counts = np.zeros((len(names), len(names)))
    for r in words.mapInArrow(_count_neighbours(shared), "before bigint, tag bigint, n bigint") \
            .groupBy("before", "tag").agg(F.sum("n").alias("n")).collect():  # one row per pair of tags
        counts[r["before"], r["tag"]] = r["n"]
    distinct = len(set(known.values())) or 1
    chance = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + distinct))
    tagged = words.mapInArrow(_tag(shared, names, chance, allowed), "review_id string, words array<string>, tags array<string>")
    return tagged.select("review_id", F.posexplode(F.arrays_zip("words", "tags")).alias("place", "one")).select(
        "review_id", (F.col("place") + 1).alias("position"), F.col("one.words").alias("word"), F.col("one.tags").alias("tag"))
