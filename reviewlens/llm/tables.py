"""Reading the text tables and keeping intermediate results.

Intermediate tables are written below the work folder that all executors
share, so a lost executor costs only its running tasks: later steps read the
files again instead of repeating the work that made them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import work_path


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new, not yet existing folder in the shared work folder."""
    return work_path(spark, "llm", f"{name}-{uuid.uuid4().hex[:12]}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return a frame that reads it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
