"""Keep a current-review table up to date by merging the review feed batch by batch.

The table is keyed by ``review_id`` and holds, per key, the row with the
largest ``ingest_ts``.  Its rows are dealt into buckets by a hash of the key.
A merge writes a new version of the buckets that the batch touches,
``latest(previous version + batch)``, into a fresh folder of its own, and
then records the batch and the new bucket folders in a small commit log; a
version becomes visible only through the log, and the other buckets stay as
they are.  Because the merge keeps the maximum per key, it is idempotent and
order-insensitive: merging a batch twice, or in different batch sizes, gives
the same table.  A batch already in the log is skipped, and a batch that
failed half-way is merged again into a new folder (the unlogged attempt is
never read), so a stopped feed resumes at the first unlogged batch.

Driven by Structured Streaming (``foreachBatch``), the streaming checkpoint
supplies the batch numbers and the resume point.

Older versions are left in place for readers that still use them; removing
them is an operations decision outside the job.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.base import latest_by_key
from reviewlens.sources.tables import REVIEW
from reviewlens.streaming.review_stream import read_review_stream, review_table, stream_location

LOG_SCHEMA = "batch_id long, buckets int, bucket int, path string"
REVIEW_COLUMNS = [f.name for f in REVIEW.fields]


class CurrentReviewTable:
    """A versioned Parquet table of current reviews under ``root``.

    ``buckets`` is fixed by the first merge; it defaults to four per core, so
    that one bucket is a fair piece of work for one task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or 4 * spark.sparkContext.defaultParallelism

    def _log(self) -> DataFrame:
        """One row per merged batch and bucket it rewrote; a batch without rows has no bucket."""
        try:
            return (self.spark.read.schema(LOG_SCHEMA).option("pathGlobFilter", "*.json")
                    .option("recursiveFileLookup", "true").json(f"{self.root}/_log"))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def last_batch(self) -> int | None:
        """Number of the newest merged batch."""
        return self._log().agg(F.max("batch_id")).first()[0]

    def bucket_folders(self) -> dict[int, str]:
        """Folder with the newest version of every bucket that has rows."""
        newest = self._log().where(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.max_by("path", "batch_id"))
        return dict(map(tuple, newest.collect()))  # at most one row per bucket

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], REVIEW)
        return self.spark.read.schema(REVIEW).parquet(*folders)

    def current(self) -> DataFrame:
        """The table as of the last merged batch (empty before the first)."""
        return self._read(list(self.bucket_folders().values()))

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Upsert one batch; returns False when the batch had been merged already."""
        log = self._log()
        if not log.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        first = log.select("buckets").first()
        buckets = first["buckets"] if first else self.buckets
        bucket = F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int").alias("bucket")
        rows = batch.select(*REVIEW_COLUMNS).where(F.col("review_id").isNotNull())
        touched = [r["bucket"] for r in rows.select(bucket).distinct().collect()]
        path = f"{self.root}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if touched:
            folders = self.bucket_folders()
            known = self._read([folders[b] for b in touched if b in folders])
            merged = latest_by_key(known.unionByName(rows), "review_id", "ingest_ts", REVIEW_COLUMNS)
            # One task per bucket writes one file, not a piece from every task.
            merged.select(*REVIEW_COLUMNS, bucket).repartition(len(touched), "bucket") \
                .write.mode("errorifexists").partitionBy("bucket").parquet(path)
        entries = [(batch_id, buckets, b, f"{path}/bucket={b}") for b in touched] or [(batch_id, buckets, None, None)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1) \
            .write.mode("errorifexists").json(f"{self.root}/_log/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
        return True


def upsert_review_feed(spark: SparkSession, source: str, table_root: str | None = None,
                       max_files_per_trigger: int | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Merge everything available in the feed folder into the current-review table."""
    loc = stream_location(spark, "current_reviews", source)
    table = CurrentReviewTable(spark, table_root or f"{loc}/table")
    stream = read_review_stream(spark, source, max_files_per_trigger)
    query = (stream.writeStream.queryName("current_reviews_upsert")
             .option("checkpointLocation", checkpoint or f"{loc}/checkpoint")
             .foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current()


def current_reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-review table after merging the review table as a feed."""
    return upsert_review_feed(spark, review_table(data_dir))


CURRENT_REVIEWS_UPSERT_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, ingest_ts
FROM review
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingest_ts DESC) = 1
"""

