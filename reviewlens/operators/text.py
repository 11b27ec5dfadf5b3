"""Review-text tokens, word frequencies and word-cloud terms.

Tokens come from splitting review text on :data:`TOKEN_SEPARATOR`; case is
kept, and text ending in punctuation yields an empty last token.  Word
frequencies are aggregated per distinct token *before* the lexicon lookup, so
the lookup joins the vocabulary, not the token stream.

The part-of-speech tag of a word is the lexicon's most frequent tag for its
lower-cased form, ``NN`` when the word is unknown.  That is a stand-in for a
contextual tagger: ambiguous words and proper nouns can differ from one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.text import split_tokens
from reviewlens.operators.base import current_reviews, order_desc, top_k
from reviewlens.session import cut_lineage

CONTENT_TAGS = ("JJ", "NN", "NNS")   # adjectives and common nouns

# Words that an expression may hold; a lexicon belongs to a language, not to the data.
LARGEST_LEXICON = 200_000


def tokenize(reviews: DataFrame, id_col: str = "review_id", text_col: str = "text") -> DataFrame:
    """One ``(review_id, pos, word)`` row per token of each non-NULL text."""
    return reviews.where(F.col(text_col).isNotNull()).select(
        id_col, F.posexplode(split_tokens(text_col)).alias("pos", "word"))


def tokenize_reviews(review: DataFrame) -> DataFrame:
    """Tokens of the current version of every review."""
    return tokenize(current_reviews(review, ["text"]))


def token_counts(review: DataFrame) -> DataFrame:
    """``word, count`` over current reviews, empty tokens included (unordered)."""
    texts = current_reviews(review, ["text"]).where(F.col("text").isNotNull())
    words = texts.select(F.explode(split_tokens("text")).alias("word"))
    return words.groupBy("word").count()


def review_word_counts(review: DataFrame) -> DataFrame:
    """Every raw token's frequency, most frequent first, ties by word."""
    return order_desc(token_counts(review), "count", "word")


def top_review_words(review: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw tokens, ties by word."""
    return top_k(token_counts(review), k, "count", "word")


def tag_words(counts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``tag`` and ``is_stop`` to rows with a ``word`` from the lexicon.

    Lookup is on the lower-cased word; unknown words are tagged ``NN`` and are
    not stop words.
    """
    lex = lexicon.select(
        F.col("word").alias("_lex_word"), F.col("tag").alias("_lex_tag"),
        F.col("is_stop").alias("_lex_stop")).dropDuplicates(["_lex_word"])
    tagged = counts.join(lex, F.lower(counts["word"]) == lex["_lex_word"], "left")
    return tagged.select(
        *[counts[c] for c in counts.columns],
        F.coalesce(F.col("_lex_tag"), F.lit("NN")).alias("tag"),
        F.coalesce(F.col("_lex_stop"), F.lit(False)).alias("is_stop"))


def content_word_counts(review: DataFrame, lexicon: DataFrame,
                        tags: Sequence[str] = CONTENT_TAGS) -> DataFrame:
    """Frequency of non-empty tokens whose tag is in ``tags``: ``word, tag, count``."""
    counts = token_counts(review).where(F.col("word") != "")
    tagged = tag_words(counts, lexicon)
    return tagged.where(F.col("tag").isin(list(tags))).select("word", "tag", "count")


def review_word_cloud(review: DataFrame, lexicon: DataFrame, max_words: int = 200,
                      tags: Sequence[str] = CONTENT_TAGS) -> DataFrame:
    """Word-cloud terms: lower-cased content words without stop words, top ``max_words``.

    ``weight`` is the count divided by the largest count.
    """
    counts = token_counts(review).where(F.col("word") != "")
    tagged = tag_words(counts, lexicon).where(F.col("tag").isin(list(tags)) & ~F.col("is_stop"))
    merged = tagged.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").cast("bigint").alias("count"))
    return cloud_weights(merged, max_words)


def cloud_weights(word_counts: DataFrame, max_words: int = 200) -> DataFrame:
    """The ``max_words`` most frequent words (ties by word) with ``weight = count / max``."""
    top = top_k(word_counts, max_words, "count", "word")
    # At most ``max_words`` rows reach this window.
    return top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))


def word_ratings(review: DataFrame, lexicon: DataFrame, tags: Sequence[str] = CONTENT_TAGS) -> DataFrame:
    """Per lower-cased content word, the current reviews that mention it and their mean stars."""
    rated = current_reviews(review, ["text", "stars"]).where("text is not null and stars is not null")
    mentioned = F.array_distinct(F.transform(split_tokens("text"), F.lower))  # once per review
    words = rated.select("stars", F.explode(mentioned).alias("word")).where(F.col("word") != "")
    ratings = words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))
    tagged = tag_words(ratings, lexicon).where(F.col("tag").isin(list(tags)) & ~F.col("is_stop"))
    return tagged.select("word", "reviews", "avg_stars")


def content_word_pairs(review: DataFrame, lexicon: DataFrame, tags: Sequence[str] = CONTENT_TAGS) -> DataFrame:
    """``first_word, second_word, count`` of content words that follow each other in a current review.

    Other words between them don't part them.  The words to leave out are sent
    along as a set, so a review's words never leave their row.
    """
    left_out = lexicon.where(~F.col("tag").isin(list(tags)) | F.col("is_stop")).select("word").distinct().limit(LARGEST_LEXICON + 1)
    left_out = [r["word"] for r in left_out.collect()]
    if len(left_out) > LARGEST_LEXICON:
        raise ValueError(f"more than {LARGEST_LEXICON} words of the lexicon are to be left out")
    texts = current_reviews(review, ["text"]).where("text is not null")
    words = F.filter(F.transform(split_tokens("text"), F.lower), lambda w: ~w.isin(["", *left_out]))
    # No filter on the words: it would split every text a second time.
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = texts.select(words.alias("words")).select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), n).alias("first_word"), F.slice("words", F.lit(2), n).alias("second_word"))).alias("pair"))
    return pairs.select("pair.first_word", "pair.second_word").groupBy("first_word", "second_word").count()


def phrases(pairs: DataFrame, least_score: float = 30.0) -> DataFrame:
    """Pairs that follow each other more often than chance explains, by the log-likelihood ratio.

    Takes counted pairs of words; adds ``score``.  With n pairs in all, r with
    this first and c with this second word, chance would give r * c / n.  The pairs
    are read four times, so they are stored first.
    """
    pairs = cut_lineage(pairs)
    totals = [pairs.groupBy(word).agg(F.sum("count").alias(name)) for word, name in (("first_word", "r"), ("second_word", "c"))]
    n = pairs.agg(F.sum("count").cast("double").alias("n"))  # a single row
    known = pairs.join(totals[0], "first_word").join(totals[1], "second_word").crossJoin(F.broadcast(n))
    k, r, c, n = (F.col(x).cast("double") for x in ("count", "r", "c", "n"))
    score = F.lit(0.0)
    for seen, chance in ((k, r * c / n), (r - k, r * (n - c) / n), (c - k, (n - r) * c / n), (n - r - c + k, (n - r) * (n - c) / n)):
        score += F.when(seen > 0, 2 * seen * F.ln(seen / chance)).otherwise(0.0)
    return known.withColumn("score", score).where((k * n > r * c) & (F.col("score") > least_score)).select(
        "first_word", "second_word", "count", "score")


def review_phrases(review: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Phrases for a word cloud: :func:`phrases` of the content words of all current reviews."""
    return phrases(content_word_pairs(review, lexicon))
