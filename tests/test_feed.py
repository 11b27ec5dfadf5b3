"""Review-feed jobs: streams with a stop and restart, keyed upsert, curation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import ingest_jobs
from reviewlens.sources.tables import read_table
from reviewlens.streaming import review_stream as S
from reviewlens.streaming import upsert as U
from tests.conftest import data_root
from tests.helpers import compare_with_sql

BUSINESS_TOTALS_SQL = S.REVIEW_STREAM_BUSINESS_TOTALS_SQL
DAILY_SQL = S.REVIEW_STREAM_DAILY_COUNTS_SQL
WORDS_SQL = S.REVIEW_STREAM_WORD_COUNTS_SQL


@pytest.fixture(scope="module")
def feed(spark):
    """The sf0.01 review table cut into eight files in ingest order, two folders.

    ``first`` holds the first half of the files, ``all`` every file: a job run
    on ``first`` and then restarted on ``all`` must equal one run on ``all``.
    """
    src = os.path.join(data_root(), "sf0.01")
    root = tempfile.mkdtemp(prefix="feed-")
    review = read_table(spark, src, "review")
    review.repartitionByRange(8, "ingest_ts").write.parquet(f"{root}/parts")
    files = sorted(f for f in os.listdir(f"{root}/parts") if f.endswith(".parquet"))
    os.makedirs(f"{root}/live")
    return src, root, files


def _restart_run(spark, job, feed, name):
    src, root, files = feed
    live = f"{root}/live-{name}"
    os.makedirs(live)
    for f in files[:4]:
        os.link(f"{root}/parts/{f}", f"{live}/{f}")
    loc = f"{root}/state-{name}"
    job(spark, live, location=loc, max_files_per_trigger=1).count()
    for f in files[4:]:
        os.link(f"{root}/parts/{f}", f"{live}/{f}")
    return job(spark, live, location=loc, max_files_per_trigger=2)


@pytest.mark.parametrize("job,sql", [
    (S.stream_business_totals, BUSINESS_TOTALS_SQL),
    (S.stream_daily_counts, DAILY_SQL),
    (S.stream_word_counts, WORDS_SQL),
], ids=["business_totals", "daily_counts", "word_counts"])
def test_stream_restart_equals_batch(spark, feed, job, sql):
    src = feed[0]
    result = _restart_run(spark, job, feed, job.__name__)
    compare_with_sql(result, src, sql, digits=9)


def test_stream_jobs_on_table(spark):
    src = os.path.join(data_root(), "odd")
    compare_with_sql(S.review_stream_daily_counts(spark, src), src, DAILY_SQL)
    compare_with_sql(S.review_stream_business_totals(spark, src), src, BUSINESS_TOTALS_SQL)


def test_daily_counts_plan_has_no_python(spark):
    plan = S.review_stream_daily_counts(spark, os.path.join(data_root(), "odd"))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_a_small_batch_reads_few_versions_and_a_replay_changes_nothing(spark, scratch_dir):
    def batch(*rows):
        return spark.createDataFrame(rows, "review_id string, stars double, date string, ingest_ts string").withColumns(
            {c: F.col(c).cast("timestamp_ntz") for c in ("date", "ingest_ts")})

    def counts():
        return {str(r["day"]): (r["reviews"], r["stars"]) for r in spark.read.schema(S.CHANGES).parquet(f"{scratch_dir}/changes")
                .groupBy("day").agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars")).collect() if r["reviews"]}

    S.count_batch(batch(*[(f"r{i}", 3.0, "2020-01-01", "2020-01-02") for i in range(200)]), 0, scratch_dir)
    edit = batch(("r7", 5.0, "2020-02-01", "2020-02-02"), ("r7", 4.0, "2020-02-01", "2020-02-01"), ("r8", 1.0, "2020-03-01", "2019-01-01"))
    bucket = edit.select(F.pmod(F.hash("review_id"), F.lit(S.VERSION_BUCKETS))).distinct().collect()
    looked_at = S.stored_versions(spark, f"{scratch_dir}/versions", [r[0] for r in bucket], 1)
    assert len(looked_at.inputFiles()) <= 2 and looked_at.count() < 40
    for _ in range(2):
        S.count_batch(edit, 1, scratch_dir)
        assert counts() == {"2020-01-01": (199, 597.0), "2020-02-01": (1, 5.0)}
    S.count_batch(batch(("r7", None, "2020-01-01", "2020-03-01")), 2, scratch_dir)
    assert counts() == {"2020-01-01": (200, 597.0)}


def test_upsert_batches_idempotent(spark, feed):
    src, root, files = feed
    live = f"{root}/live-upsert"
    os.makedirs(live)
    for f in files[:3]:
        os.link(f"{root}/parts/{f}", f"{live}/{f}")
    table_root, ck = f"{root}/upsert-table", f"{root}/upsert-ck"
    U.upsert_review_feed(spark, live, table_root, max_files_per_trigger=1, checkpoint=ck)
    for f in files[3:]:
        os.link(f"{root}/parts/{f}", f"{live}/{f}")
    final = U.upsert_review_feed(spark, live, table_root, max_files_per_trigger=3, checkpoint=ck)
    compare_with_sql(final, src, U.CURRENT_REVIEWS_UPSERT_SQL)
    table = U.CurrentReviewTable(spark, table_root)
    last = table.last_batch()
    # Re-merging an already merged batch is skipped.
    assert table.merge(read_table(spark, src, "review"), last) is False
    # Merging the whole feed again as a new batch changes nothing.
    assert table.merge(read_table(spark, src, "review"), last + 1) is True
    compare_with_sql(table.current(), src, U.CURRENT_REVIEWS_UPSERT_SQL)


def test_small_batch_rewrites_only_its_bucket(spark, tmp_path):
    review = read_table(spark, os.path.join(data_root(), "sf0.001"), "review")
    table = U.CurrentReviewTable(spark, str(tmp_path / "table"), buckets=8)
    assert table.current().isEmpty() and table.last_batch() is None
    assert table.merge(review, 0)
    before = table.bucket_folders()
    assert len(before) == 8
    newest = review.orderBy(F.col("ingest_ts").desc()).limit(1)
    edit = newest.withColumn("stars", F.lit(0.5)).withColumn("ingest_ts", F.expr("ingest_ts + interval 1 day"))
    assert table.merge(edit, 1) and table.merge(review.limit(0), 2)
    after = table.bucket_folders()
    assert sum(before[b] != after[b] for b in before) == 1
    assert table.current().where("stars = 0.5").count() == 1
    assert table.current().count() == review.select("review_id").distinct().count()
    assert table.last_batch() == 2 and table.merge(edit, 2) is False


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_counts_and_rerun(spark, which):
    src = os.path.join(data_root(), which)
    out = tempfile.mkdtemp(prefix="curated-")
    first = ingest_jobs.ingest_source_tables(spark, src, out)
    compare_with_sql(first, src, ingest_jobs.INGEST_SOURCE_TABLES_SQL)
    for r in first.collect():
        assert r.rows_read == r.rows_written + r.rows_superseded + r.rows_quarantined
    again = ingest_jobs.ingest_source_tables(spark, src, out)
    assert sorted(first.collect()) == sorted(again.collect())
    reviews = spark.read.parquet(f"{out}/review")
    assert reviews.where((F.col("status") == "quarantine") != F.col("reason").isNotNull()).isEmpty()
    assert reviews.count() == sum(r.rows_written + r.rows_quarantined for r in first.collect() if r[0] == "review")


def test_json_feeds_keep_values_and_set_broken_lines_aside(spark, tmp_path):
    # Made-up feed lines, some broken on purpose.
    good = ['{"business_id":"b1","date":" 2020-01-01 \\n \\"x\\" \U0001f600"}', '{"business_id":"b2","date":""}',
            '{"business_id":"b3","date":null}', '{"business_id":"b4"}', '{"business_id":"b4"}']
    bad = ['{"business_id":"b5","da', 'null', '[{"business_id":"b6"}]', 'text ']
    (tmp_path / "checkin.json").write_text("\n".join(good + ["", *bad]) + "\n", encoding="utf-8")
    reviews = ['{"review_id":"r1","stars":4.5,"useful":1,"date":"2020-01-01 10:00:00.123456"}',
               '{"review_id":"r2","stars":"many","useful":1}']
    (tmp_path / "review.json").write_text("\n".join(reviews), encoding="utf-8")
    for empty in ("business", "reviewer"):
        (tmp_path / f"{empty}.json").write_text("")
    out = str(tmp_path / "out")
    loaded = ingest_jobs.load_json_feeds(spark, str(tmp_path), out).collect()
    assert [(r.review_id, r.stars, r.user_id, r.date.microsecond) for r in loaded] == [("r1", 4.5, None, 123456)]
    assert [r[0] for r in ingest_jobs.broken_lines(spark, out, "review").collect()] == reviews[1:]
    rows = sorted(map(tuple, ingest_jobs.loaded_rows(spark, out, "checkin").collect()), key=str)
    assert rows == [("b1", ' 2020-01-01 \n "x" \U0001f600'), ("b2", ""), ("b3", None), ("b4", None), ("b4", None)]
    assert sorted(r[0] for r in ingest_jobs.broken_lines(spark, out, "checkin").collect()) == sorted(bad)
    assert ingest_jobs.loaded_rows(spark, out, "business").isEmpty()
