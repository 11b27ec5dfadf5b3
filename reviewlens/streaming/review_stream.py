"""Running review statistics maintained from the review feed read as a stream.

The feed is a folder of Parquet files that keeps receiving new files in
``ingest_ts`` order.  Each job is a Structured Streaming query whose progress
and state live in a checkpoint below the shared work folder, so a stopped job
restarts where it left off without losing or double counting rows.  Totals
and word counts are written to a result table after every micro-batch (the
whole, bounded aggregate each time, so a re-run batch simply rewrites it).

Their state is kept per ``review_id`` without a watermark, because edits and
re-deliveries may arrive arbitrarily late; the session's state store should
be RocksDB so that this state lives on local disk, not on the heap.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import split_tokens
from reviewlens.operators.base import latest_by_key
from reviewlens.session import work_path
from reviewlens.sources.tables import REVIEW


def read_review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review feed as a stream: the Parquet files in the folder or pattern ``source``.

    Files are taken oldest first; ``max_files_per_trigger`` (default
    :data:`MAX_FILES_PER_TRIGGER`) bounds the size of one micro-batch.
    """
    reader = (spark.readStream.schema(REVIEW)
              .option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER))
    return reader.parquet(source)


# Bound on new files per micro-batch, so that a large backlog is worked off
# in several batches instead of one.
MAX_FILES_PER_TRIGGER = 1000

# Part of every checkpoint path; raise it when the layout of a job's state
# changes, so that a new version never resumes an incompatible checkpoint.
STATE_VERSION = 3


FILE_LOG = "run string, started timestamp, path string, length long, modificationTime timestamp"


def review_table(data_dir: str) -> str:
    """The review table as a stream source; the pattern fits a single file and a folder of part files."""
    return f"{data_dir.rstrip('/')}/{{review.parquet}}"


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and result folder for one job reading one source.

    It stays the same while files are only added.  If a file seen before has
    changed or gone, the source was replaced, and the job starts afresh in a
    new folder.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = work_path(spark, "streams", f"{job}-v{STATE_VERSION}", tag)
    now = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    run, seen = None, None
    try:
        log = spark.read.schema(FILE_LOG).parquet(f"{root}/files")
        last = log.orderBy(F.col("started").desc()).select("run").first()
        if last:
            seen = log.where(F.col("run") == last["run"]).select("path", "length", "modificationTime")
            run = last["run"] if seen.exceptAll(now).isEmpty() else None
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    added = now if run is None else now.exceptAll(seen)
    run = run or uuid.uuid4().hex[:12]
    added = added.select(F.lit(run).alias("run"), F.current_timestamp().alias("started"), "*")
    added.coalesce(1).write.mode("append").parquet(f"{root}/files")
    return f"{root}/{run}"


def run_to_completion(aggregate: DataFrame, location: str, query_name: str,
                      state_partitions: int | None = None) -> str:
    """Run a complete-mode aggregate over everything available; return the result path.

    Each micro-batch overwrites the result table with the whole aggregate,
    which makes a replayed batch harmless.  The number of state partitions is
    fixed when a checkpoint is first created; it defaults to the cluster's
    parallelism, so state spreads over all cores and grows with the cluster.
    """
    result = f"{location}/result"
    spark = aggregate.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        query = (aggregate.writeStream.outputMode("complete")
                 .queryName(query_name)
                 .option("checkpointLocation", f"{location}/checkpoint")
                 .foreachBatch(write)
                 .trigger(availableNow=True)
                 .start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    return result


def business_totals_aggregate(reviews: DataFrame) -> DataFrame:
    """Distinct ``review_id`` per business: the first delivery of each id counts once."""
    first = reviews.select("review_id", "business_id").dropDuplicates(["review_id"])
    return (first.where(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews")))


def stream_business_totals(spark: SparkSession, source: str, location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running review count per business from the feed folder ``source``."""
    loc = location or stream_location(spark, "business_totals", source)
    agg = business_totals_aggregate(read_review_stream(spark, source, max_files_per_trigger))
    result = run_to_completion(agg, loc, "review_business_totals")
    return spark.read.schema("business_id string, reviews bigint").parquet(result)


# --- reviews per day of the event time, with the current version's stars ---

VERSIONS = "review_id string, ingest_ts timestamp_ntz, day date, stars double, bucket int, batch bigint"
CHANGES = "day date, reviews bigint, rated bigint, stars double, batch bigint"

# Stored versions are dealt to so many folders by a hash of their review's id.
VERSION_BUCKETS = 32


def stored_versions(spark: SparkSession, folder: str, buckets: list[int], before: int) -> DataFrame:
    """Versions of earlier batches in some buckets; no other bucket is read."""
    rows = spark.createDataFrame([], VERSIONS)
    for bucket in buckets:
        path = f"{folder}/bucket={bucket}"
        if _exists(spark, path):
            rows = rows.unionByName(spark.read.schema(VERSIONS).option("basePath", folder).parquet(path))
    return rows.where(F.col("batch") < before)


def _exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def day_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What ``new`` versions change in the days' counts: each comes in, and the version it replaces goes out."""
    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select("day", F.lit(sign).alias("reviews"), F.when(F.col("stars").isNotNull(), sign).alias("rated"),
                           (F.col("stars") * sign).alias("stars"))

    return counted(new, 1).unionByName(counted(old, -1)).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "rated", "stars")])


def count_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store the versions that a batch brings, and what they change in the days' counts.

    Both go below ``folder`` under the batch's number.  Only earlier batches are
    looked at, so a replayed batch stores the same again.
    """
    versions, changes = f"{folder}/versions", f"{folder}/changes"
    session = batch.sparkSession
    rows = batch.where(F.col("review_id").isNotNull()).select(
        "review_id", "ingest_ts", F.to_date("date").alias("day"), "stars")
    own = latest_by_key(rows, "review_id", "ingest_ts").withColumn(
        "bucket", F.pmod(F.hash("review_id"), F.lit(VERSION_BUCKETS)).cast("int")).persist()
    buckets = [r["bucket"] for r in own.select("bucket").distinct().collect()]
    stored = stored_versions(session, versions, buckets, batch_id).join(own.select("review_id"), "review_id", "left_semi")
    old = latest_by_key(stored, "review_id", "ingest_ts", ["day", "stars"])
    known = old.select("review_id", F.struct("ingest_ts", "day", "stars").alias("old"))
    news = own.join(known, "review_id", "left").where("old is null or ingest_ts > old.ingest_ts").persist()
    day_changes(news, news.where("old is not null").select("old.*")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
    news.drop("old").withColumn("batch", F.lit(batch_id).cast("bigint")).repartition("bucket").write \
        .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(versions)
    news.unpersist()
    own.unpersist()


def stream_daily_counts(spark: SparkSession, source: str, location: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews written per calendar day (event time), late arrivals included.

    A later version of a review replaces its day and stars, however late it
    comes.  Every micro-batch looks up the versions that it replaces, in the
    buckets of its own reviews only, and stores its versions and the changes
    they make to the days (:func:`count_batch`).  The counts are the sums of all
    changes.
    """
    loc = location or stream_location(spark, "daily_counts", source)
    query = (read_review_stream(spark, source, max_files_per_trigger).writeStream
             .queryName("review_daily_counts")
             .option("checkpointLocation", f"{loc}/checkpoint")
             .foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, loc))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    totals = spark.read.schema(CHANGES).parquet(f"{loc}/changes").groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("reviews", "rated", "stars")])
    return totals.where("reviews > 0").select("day", "reviews", F.try_divide("stars", "rated").alias("avg_stars"))


def word_counts_aggregate(reviews: DataFrame) -> DataFrame:
    """Token counts over distinct delivered rows (re-deliveries once, each edit once)."""
    rows = reviews.select("review_id", "ingest_ts", "text").dropDuplicates(["review_id", "ingest_ts"])
    words = rows.where(F.col("text").isNotNull()).select(
        F.explode(split_tokens("text")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stream_word_counts(spark: SparkSession, source: str, location: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running token frequencies of the review text stream."""
    loc = location or stream_location(spark, "word_counts", source)
    agg = word_counts_aggregate(read_review_stream(spark, source, max_files_per_trigger))
    result = run_to_completion(agg, loc, "review_word_counts")
    return spark.read.schema("word string, count bigint").parquet(result)


def review_stream_business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reviews per business over the review table read as a stream."""
    return stream_business_totals(spark, review_table(data_dir))


def review_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per event-time day over the review table read as a stream."""
    return stream_daily_counts(spark, review_table(data_dir))


def review_stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over the review table read as a stream."""
    return stream_word_counts(spark, review_table(data_dir))


REVIEW_STREAM_BUSINESS_TOTALS_SQL = """
SELECT business_id, count(DISTINCT review_id) AS reviews FROM review
WHERE business_id IS NOT NULL GROUP BY business_id
"""

REVIEW_STREAM_DAILY_COUNTS_SQL = """
WITH cur AS (SELECT * FROM review
             QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_ts DESC) = 1)
SELECT CAST(date AS DATE) AS day, count(*) AS reviews, avg(stars) AS avg_stars
FROM cur GROUP BY 1
"""

REVIEW_STREAM_WORD_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT review_id, ingest_ts, text FROM review WHERE text IS NOT NULL),
t AS (SELECT unnest(regexp_split_to_array(text,
        '(([^a-zA-Z]+'')|(''[^a-zA-Z]+))|([^a-zA-Z'']+)')) AS word FROM d)
SELECT word, count(*) AS count FROM t WHERE word <> '' GROUP BY word
"""
