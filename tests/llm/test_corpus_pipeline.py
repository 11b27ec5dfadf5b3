import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewlens.llm.tables import keep


def test_every_stage_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), keep(stage(spark, kept, sf001), "stage")
        assert kept.columns == columns and 0.8 * before < kept.count() <= before, name
    items = [r.text for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    assert not [r.doc_id for r in kept.collect() if any(item in r.text for item in items)]
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_documents_with_the_same_or_no_id_are_judged_each(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    unnamed = docs.withColumn("doc_id", F.expr("if(doc_id % 3 = 0, null, doc_id % 2)").cast(docs.schema["doc_id"].dataType))
    for name, stage in [corpus_pipeline.STAGES[i] for i in (0, 1, 3)]:
        kept = stage(spark, docs, sf001).count()
        assert 0 < kept < docs.count() and stage(spark, unnamed, sf001).count() == kept, name


@pytest.mark.parametrize("part", ["doc_id = -1", "true"])
def test_empty_and_odd_tables(spark, odd, part):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).where(part)
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, odd), "stage")
    assert (docs.count() > 0) == (part == "true")
