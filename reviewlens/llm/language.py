"""Language of texts and web pages by Bayesian fusion of several kinds of evidence.

1. **Text**: a naive Bayes model over byte trigrams, learnt from labelled rows.
2. **Declaration**: the language that a page's markup or address names, which
   is right most of the time.
3. **Host**: what the other documents of the same host look like.  The share
   of each language is summed per host and smoothed towards the shares of the
   host's address suffix, and those towards the whole collection's, so a host
   with three pages follows its surroundings and a large one speaks for itself.

The posterior is the product of the three, scaled to one.  It only compares the
learnt languages, so a text must also fit the chosen one: its trigrams must be
about as likely as those of the language's own texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import BLOCK_BYTES, lower_ascii, sorted_counts, text_blocks
from reviewlens.llm.tables import keep, read_text_table

FEATURES = 1 << 13

# About how many labelled rows of each language the text model is learnt from.
TRAINING_ROWS = 5000

# A declaration names the true language this often.
DECLARED_RIGHT = 0.9

# Weight of the smoothing prior, in documents.
PRIOR_DOCUMENTS = 20.0

# Least posterior of an accepted language.
CONFIDENCE = 0.5

# Where a text stops to fit a language, by its mean log-likelihood per trigram:
# 0 is the mean of the language's own texts, 1 that of evenly drawn trigrams.
MISFIT = 0.4


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every byte trigram within a document, and each document's first trigram."""
    low = lower_ascii(data).astype(np.uint32)
    keys = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) if len(low) > 2 else np.zeros(0, np.uint32)
    features = ((keys * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int64)
    inside = np.ones(len(keys), bool)
    for back in (1, 2):  # trigrams that would cross into the next document
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(keys))]] = False
    kept = np.flatnonzero(inside)
    return features[kept], np.searchsorted(kept, offsets)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for rows, data, offsets in text_blocks(batches):
        features, first = _trigrams(data, offsets)
        for i, language in enumerate(rows.column("language").to_pylist()):
            found, n = sorted_counts(features[first[i]:first[i + 1]])
            counts.setdefault(language, np.zeros(FEATURES, np.int64))[found] += n
    for language, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"language": [language] * len(at), "feature": at, "n": n[at]})


def train_text_model(labelled: DataFrame, text: str = "text", label: str = "lang",
                     rows_per_language: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of every trigram feature in each (FEATURES x languages).

    Learns from about ``rows_per_language`` labelled rows of each language,
    chosen by a hash of the text.  Rows without label or text don't count;
    without any labelled row the only language is ``und``.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.lower(F.col(label)).alias("language")).where(
        "text != '' and language != ''")
    share = rows.groupBy("language").agg((F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("share"))
    sample = rows.join(F.broadcast(share), "language").where(  # one row per language
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("text", "language")
    counts = (sample.mapInArrow(_count_features, "language string, feature bigint, n bigint")
              .groupBy("language", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique()) or ["und"]
    table = np.zeros((FEATURES, len(languages)))
    table[counts["feature"].astype(int), np.searchsorted(languages, counts["language"].astype(str))] = counts["n"]
    return [str(x) for x in languages], np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * FEATURES))


def _score(languages: list[str], weights: np.ndarray):
    chance = np.exp(weights)
    usual = (chance * weights).sum(axis=0)
    spread = np.sqrt((chance * (weights - usual) ** 2).sum(axis=0))
    least = usual + MISFIT * (weights.mean(axis=0) - usual)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages)
        for rows, data, offsets in text_blocks(batches, block_bytes=BLOCK_BYTES // 4):  # wide rows per byte
            features, first = _trigrams(data, offsets)
            sums = np.zeros((len(features) + 1, len(names)))
            np.cumsum(weights[features], axis=0, out=sums[1:])
            # Neighbouring trigrams share two of three bytes, so each counts for a third.
            score = (sums[first[1:]] - sums[first[:-1]]) / 3
            # Short texts vary more: one standard error is allowed.
            independent = np.diff(first)[:, None] / 3
            fits = score >= independent * least - np.sqrt(independent) * spread - 1e-6
            fits &= rows.column("letters").to_numpy(zero_copy_only=False).astype(bool)[:, None]
            declared = np.array([d or "" for d in rows.column("declared").to_pylist()], dtype=object)
            named = declared[:, None] == names[None, :]
            if len(names) > 1:
                known = named.any(axis=1)[:, None]
                score += np.where(named, np.log(DECLARED_RIGHT),
                                  np.where(known, np.log((1 - DECLARED_RIGHT) / (len(names) - 1)), 0))
            share = np.exp(score - score.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), rows.column("host"), pa.array(list(share), pa.list_(pa.float64())),
                 pa.array(np.diff(first)), pa.array(list(fits), pa.list_(pa.bool_()))],
                ["key", "host", "evidence", "trigrams", "fits"])
    return run


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", key: str = "doc_id",
                       host: Column | None = None, declared: Column | None = None) -> DataFrame:
    """``key``, ``host``, ``language``, ``probability`` and ``accepted`` of every row.

    ``host`` and ``declared`` are optional columns; rows without them are judged
    by the other evidence.  A text without letters or too short for a trigram is
    not accepted, whatever its host; nor is one whose best language stays below
    :data:`CONFIDENCE`, or that doesn't fit this language (see :data:`MISFIT`).
    """
    languages, weights = model
    none = F.lit(None).cast("string")
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                       F.coalesce(none if host is None else host, F.lit("")).alias("host"),
                       F.lower(none if declared is None else declared).alias("declared"),
                       F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    evidence = keep(rows.mapInArrow(
        _score(languages, weights),
        f"key {dict(rows.dtypes)['key']}, host string, evidence array<double>, trigrams bigint, "
        "fits array<boolean>"), "language-evidence")

    def shares(frame: DataFrame, *by: str) -> DataFrame:
        return frame.groupBy(*by).agg(*[F.sum(f"l{i}").alias(f"l{i}") for i in range(len(languages))],
                                      F.sum("n").alias("n"))

    def smoothed(own: str, above: str) -> str:
        return (f"transform({own}, (x, i) -> (x + {PRIOR_DOCUMENTS} * {above}[i]) / ({own}_n + {PRIOR_DOCUMENTS}))")

    as_array = F.array(*[F.col(f"l{i}") for i in range(len(languages))])
    hosts = shares(evidence.where("trigrams > 0").select(
        "host", F.lit(1.0).alias("n"), *[F.col("evidence")[i].alias(f"l{i}") for i in range(len(languages))]), "host")
    hosts = hosts.withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    suffixes = shares(hosts, "suffix").select("suffix", as_array.alias("s"), F.col("n").alias("s_n"))
    overall = shares(hosts).select(F.transform(as_array, lambda x: (x + 1) / (F.col("n") + len(languages))).alias("o"))
    priors = (suffixes.crossJoin(F.broadcast(overall))  # a single row
              .select("suffix", F.expr(smoothed("s", "o")).alias("prior"))
              .join(hosts, "suffix").select("host", "prior", as_array.alias("h"), F.col("n").alias("h_n")))
    # A document's own evidence doesn't count again through its host.
    joint = F.expr(f"""transform(evidence, (e, i) -> e * (greatest(h[i] - e, 0) + {PRIOR_DOCUMENTS} * prior[i])
                       / (greatest(h_n - 1, 0) + {PRIOR_DOCUMENTS}))""")
    best = evidence.join(priors, "host", "left").select(
        "key", "host", "trigrams", "fits", F.when(F.col("h").isNull(), F.col("evidence")).otherwise(joint).alias("joint"))
    best = best.select("*", F.array_max("joint").alias("top"),
                       F.aggregate("joint", F.lit(0.0), lambda a, x: a + x).alias("total"))
    probability = F.col("top") / F.col("total")
    place = F.array_position("joint", F.col("top")).cast("int") - 1
    return best.select(
        F.col("key").alias(key), F.nullif("host", F.lit("")).alias("host"),
        F.array(*map(F.lit, languages))[place].alias("language"), probability.alias("probability"),
        ((F.col("trigrams") > 0) & (probability >= CONFIDENCE) & F.col("fits")[place]).alias("accepted"))


def _page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id``, visible ``text``, ``host`` and ``declared`` language of web pages."""
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    in_markup = F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang=["']?([a-z]{2})""", 1)
    in_address = F.regexp_extract("url", r"(?i)://[^/]+/([a-z]{2})(?:/|$)", 1)
    return pages.select("page_id", visible.alias("text"), F.regexp_extract("url", r"://([^/:?#]+)", 1).alias("host"),
                        F.coalesce(F.nullif(in_markup, F.lit("")), in_address).alias("declared"))


def collection_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document and every web page, from all evidence that each has.

    A document has its text and its source; a page has its visible text, markup,
    address and host.  Each row names either a ``doc_id`` or a ``page_id``.
    """
    docs = read_text_table(spark, data_dir, "documents")
    pages = _page_evidence(read_text_table(spark, data_dir, "pages"))
    rows = docs.select("doc_id", "text", F.col("source").alias("host")).unionByName(pages, allowMissingColumns=True)
    found = identify_languages(rows.withColumn("of", F.struct("doc_id", "page_id")), train_text_model(docs), key="of",
                               host=F.col("host"), declared=F.col("declared"))
    return found.select("of.doc_id", "of.page_id", "host", "language", "probability", "accepted")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    return identify_languages(_page_evidence(read_text_table(spark, data_dir, "pages")),
                              train_text_model(read_text_table(spark, data_dir, "documents")), key="page_id",
                              host=F.col("host"), declared=F.col("declared"))
