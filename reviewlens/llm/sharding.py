"""Deal records to weighted shards so that few of them move when a shard is added or taken away.

Rendezvous hashing: every shard bids for a record with a hash of the record's
key and the shard's number, and the highest bid wins.  Bids don't depend on the
other shards, so a new shard only takes the records for which it bids most, and
those of a removed one go to their second-best.  Nothing has to be stored to
find a record again.  Everything here runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import keep, new_folder, read_text_table


def _bid(key: str, shard: int, weight: float) -> Column:
    """A number whose chance to be the highest is in proportion to ``weight``, with the shard's number."""
    even = (F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return F.struct((F.lit(-float(weight)) / F.ln(even)).alias("bid"), F.lit(shard).alias("shard"))


def shard_of(key: str, weights: Sequence[float]) -> Column:
    """The shard of every record, from 0; shard ``i`` gets records in proportion to ``weights[i]``.

    Only the key, as text, and the weights decide.  Records with a NULL key stay
    together, as do those of any other key.  A shard of weight 0 gets none.
    """
    bids = [_bid(key, i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(records: DataFrame, shard: str = "shard") -> DataFrame:
    """Number the records of each shard from 0 without gaps (``slot``), in the order of the input.

    The records are written once, so that the numbers hold if a task is
    repeated.  They are counted by input partition, and only the counts of a
    shard meet in one task, however many records it has.
    """
    names = records.columns
    kept = keep(records.select(F.struct(*names).alias("record"), F.col(shard).alias("shard"),
                               F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "dealt-records")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = kept.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("part", "shard").orderBy("row")) - 1
    numbered = kept.withColumn("here", here).join(before.withColumnRenamed("shard", "in_shard").withColumnRenamed("part", "in_part"),
                                                  F.expr("part = in_part and shard <=> in_shard"))
    return numbered.select(*[F.col("record")[c].alias(c) for c in names], (F.col("before") + F.col("here")).alias("slot"))


def write_shards(records: DataFrame, key: str, weights: Sequence[float], folder: str | None = None,
                 files: int = 8) -> str:
    """Write the records as Parquet, one folder ``shard=<i>`` each with about ``files`` files; return the path.

    A column ``shard`` of the input is replaced.
    """
    folder = folder or new_folder(records.sparkSession, "shards")
    dealt = records.withColumn("shard", shard_of(key, weights))
    # By row, not by key, so that a key with very many records is spread too.
    spread = dealt.withColumn("_file", F.monotonically_increasing_id() % files)
    spread.repartition(files * len(weights), "shard", "_file").drop("_file").write.partitionBy("shard").parquet(folder)
    return folder


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place of every document by its id, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_text_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of("doc_id", [1] * shards).alias("shard"),
        shard_of("doc_id", [1] * (shards + 1)).alias("grown_shard"))
    return with_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
