"""Review-text jobs: tokens, word frequencies, lexicon-tagged words, word cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import tagging, text
from reviewlens.plans.reports import CURRENT_REVIEWS_CTE
from reviewlens.sources.tables import read_table

_TOKENS = f"""
WITH {CURRENT_REVIEWS_CTE},
arr AS (SELECT review_id,
               regexp_split_to_array(text, '(([^a-zA-Z]+'')|(''[^a-zA-Z]+))|([^a-zA-Z'']+)') AS a
        FROM cur WHERE text IS NOT NULL),
tok AS (SELECT review_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos,
               unnest(a) AS word FROM arr)
"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens with positions for the current version of every review."""
    return text.tokenize_reviews(read_table(spark, data_dir, "review"))


TOKENIZE_REVIEWS_SQL = _TOKENS + "SELECT review_id, pos, word FROM tok"


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every raw token, most frequent first."""
    return text.review_word_counts(read_table(spark, data_dir, "review"))


REVIEW_WORD_COUNTS_SQL = _TOKENS + """
SELECT word, count(*) AS count FROM tok GROUP BY word ORDER BY count DESC, word
"""


def top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent raw tokens."""
    return text.top_review_words(read_table(spark, data_dir, "review"), 10)


TOP_REVIEW_WORDS_SQL = _TOKENS + """
SELECT word, count(*) AS count FROM tok GROUP BY word ORDER BY count DESC, word LIMIT 10
"""


def content_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of adjectives and common nouns, tagged with the lexicon."""
    return text.content_word_counts(read_table(spark, data_dir, "review"),
                                    read_table(spark, data_dir, "lexicon"))


CONTENT_WORD_COUNTS_SQL = _TOKENS + """,
tagged AS (SELECT t.word, coalesce(l.tag, 'NN') AS tag
           FROM tok t LEFT JOIN lexicon l ON lower(t.word) = l.word WHERE t.word <> '')
SELECT word, tag, count(*) AS count FROM tagged WHERE tag IN ('JJ', 'NN', 'NNS')
GROUP BY word, tag
"""


def review_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 weighted terms behind a review word cloud."""
    return text.review_word_cloud(read_table(spark, data_dir, "review"),
                                  read_table(spark, data_dir, "lexicon"), 200)


REVIEW_WORD_CLOUD_SQL = _TOKENS + """,
tagged AS (SELECT lower(t.word) AS word
           FROM tok t LEFT JOIN lexicon l ON lower(t.word) = l.word
           WHERE t.word <> '' AND coalesce(l.tag, 'NN') IN ('JJ', 'NN', 'NNS')
             AND NOT coalesce(l.is_stop, false)),
c AS (SELECT word, count(*) AS count FROM tagged GROUP BY word
      ORDER BY count DESC, word LIMIT 200)
SELECT word, count, count / (SELECT max(count) FROM c) AS weight FROM c
"""


def review_word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happy and unhappy customers write about: mean stars of the reviews that mention each word."""
    return text.word_ratings(read_table(spark, data_dir, "review"), read_table(spark, data_dir, "lexicon"))


REVIEW_WORD_RATINGS_SQL = _TOKENS + """,
once AS (SELECT DISTINCT review_id, lower(word) AS word FROM tok WHERE word <> '')
SELECT o.word, count(*) AS reviews, avg(c.stars) AS avg_stars
FROM once o JOIN cur c USING (review_id) LEFT JOIN lexicon l ON o.word = l.word
WHERE c.stars IS NOT NULL AND coalesce(l.tag, 'NN') IN ('JJ', 'NN', 'NNS') AND NOT coalesce(l.is_stop, false)
GROUP BY o.word
"""


def contextual_word_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the current reviews with its tag, by context where the lexicon doesn't know it."""
    return tagging.contextual_tags(read_table(spark, data_dir, "review"), read_table(spark, data_dir, "lexicon"))


def review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of content words that follow each other more often than chance explains."""
    return text.review_phrases(read_table(spark, data_dir, "review"), read_table(spark, data_dir, "lexicon"))


REVIEW_PHRASES_SQL = _TOKENS + """,
w AS (SELECT review_id, pos, lower(t.word) AS word
      FROM tok t LEFT JOIN lexicon l ON lower(t.word) = l.word
      WHERE t.word <> '' AND coalesce(l.tag, 'NN') IN ('JJ', 'NN', 'NNS') AND NOT coalesce(l.is_stop, false)),
p AS (SELECT word AS first_word, lead(word) OVER (PARTITION BY review_id ORDER BY pos) AS second_word FROM w),
k AS (SELECT first_word, second_word, CAST(count(*) AS DOUBLE) AS k FROM p WHERE second_word IS NOT NULL GROUP BY ALL),
m AS (SELECT *, sum(k) OVER (PARTITION BY first_word) AS r, sum(k) OVER (PARTITION BY second_word) AS c,
             sum(k) OVER () AS n FROM k),
s AS (SELECT *, 2 * (k * ln(k * n / (r * c))
             + CASE WHEN r > k THEN (r - k) * ln((r - k) * n / (r * (n - c))) ELSE 0 END
             + CASE WHEN c > k THEN (c - k) * ln((c - k) * n / ((n - r) * c)) ELSE 0 END
             + CASE WHEN n - r - c + k > 0 THEN (n - r - c + k) * ln((n - r - c + k) * n / ((n - r) * (n - c))) ELSE 0 END)
             AS score FROM m)
SELECT first_word, second_word, CAST(k AS BIGINT) AS count, score FROM s WHERE k > r * c / n AND score > 30
"""
