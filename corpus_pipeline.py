"""Turn the ``documents`` table into packed training sequences.

The stages run in order; each works on what the one before kept, written as
Parquet.  All but the last return the columns of ``documents``:

1. drop documents without an identifiable language,
2. keep one document of every group of near duplicates,
3. cut out passages that an earlier document has,
4. drop documents that contain items of a benchmark,
5. pack the token ids of the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.chunk_dedup import remove_repeated_passages
from reviewlens.llm.decontaminate import find_items
from reviewlens.llm.language import identify_languages, train_text_model
from reviewlens.llm.packing import pack_documents
from reviewlens.llm.simhash import near_duplicates
from reviewlens.llm.tables import keep, read_text_table
from reviewlens.llm.tokens import tokenizer_file


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number ``row``, as a ``doc_id`` may be NULL or repeated.

    They are written, since numbers given anew could differ.
    """
    return keep(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def _without(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number isn't in ``unwanted``."""
    return rows.join(unwanted.select("row").distinct(), "row", "left_anti").drop("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; a text without letters has none."""
    rows = _numbered(docs)
    found = identify_languages(rows, train_text_model(rows), key="row", host=F.col("source"))
    return _without(rows, found.where(~F.col("accepted")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group, that with the smallest ``doc_id``; NULL comes last."""
    rows = _numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = near_duplicates(rows.select("text", place.alias("place")), key="place")
    return _without(rows, groups.where("place != component_id").select("place.row"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_bytes")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    rows = _numbered(docs)
    return _without(rows, find_items(rows, read_text_table(spark, data_dir, "benchmark"), key="row"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, with_ids=False)


STAGES = [
    ("identify languages", keep_known_languages),
    ("remove near duplicates", keep_one_of_near_duplicates),
    ("remove repeated passages", cut_repeated_passages),
    ("remove benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
