"""Clean views of the raw feeds: one row per business, the current review.

The business snapshot repeats some rows exactly, and the review feed carries
re-deliveries and edits (a later row with the same ``review_id``).  Every
report starts from these two views.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_businesses(business: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``business_id``; repeated rows are copies, so any one will do.

    Project first, so the de-duplicating shuffle carries only needed columns.
    """
    cols = list(columns) if columns else business.columns
    if "business_id" not in cols:
        cols = ["business_id", *cols]
    return business.select(*cols).dropDuplicates(["business_id"])


def latest_by_key(df: DataFrame, key: str, order_by: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``key``, the row with the largest ``order_by`` (ties must be copies).

    Runs as a partial aggregation before the shuffle, so a key repeated many
    times is reduced on the map side first.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    if order_by not in cols:
        cols.append(order_by)
    latest = F.max_by(F.struct(*cols), F.col(order_by)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col("_latest")[c].alias(c) for c in cols])


def current_reviews(review: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of every review: per ``review_id`` the latest ``ingest_ts``.

    ``columns`` limits the output (``review_id`` and ``ingest_ts`` are always
    kept); narrowing it keeps the shuffle small.
    """
    cols = list(columns) if columns else [c for c in review.columns if c != "review_id"]
    cur = latest_by_key(review.where(F.col("review_id").isNotNull()), "review_id",
                        "ingest_ts", cols)
    return cur


def category_match(categories: Column | str, category: str) -> Column:
    """Case-sensitive substring test on a packed category list; NULL never matches."""
    c = F.col(categories) if isinstance(categories, str) else categories
    return F.coalesce(c.contains(category), F.lit(False))


def order_desc(df: DataFrame, by: str = "count", *ties: str) -> DataFrame:
    """Sort by ``by`` descending, ties broken by the given columns ascending, NULL last."""
    return df.orderBy(F.col(by).desc(), *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, k: int, by: str = "count", *ties: str) -> DataFrame:
    """The first ``k`` rows of :func:`order_desc` (a per-partition top-k, then a merge)."""
    return order_desc(df, by, *ties).limit(k)
