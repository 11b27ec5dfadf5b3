"""Catalogue of the library's jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import feature_jobs, geo_jobs, ingest_jobs, model_jobs, recommend_jobs, reports, text_jobs
from reviewlens.streaming import review_stream, upsert

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [reports, text_jobs, geo_jobs, feature_jobs, model_jobs, ingest_jobs, recommend_jobs]
_EXTRA = {
    "current_reviews_upsert": upsert.current_reviews_upsert,
    "review_stream_business_totals": review_stream.review_stream_business_totals,
    "review_stream_daily_counts": review_stream.review_stream_daily_counts,
    "review_stream_word_counts": review_stream.review_stream_word_counts,
}


def all_jobs() -> dict[str, Job]:
    """Every public job function ``(spark, data_dir) -> DataFrame`` by name."""
    jobs: dict[str, Job] = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                jobs[name] = fn
    jobs.update(_EXTRA)
    return dict(sorted(jobs.items()))
