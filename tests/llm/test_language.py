import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm.language import (
    DECLARED_RIGHT, PRIOR_DOCUMENTS, collection_languages, identify_languages, page_languages, train_text_model)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    part = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(3))
    model = train_text_model(docs.where(part != 0))
    assert model[0] == ["de", "en", "es", "fr"]
    out = identify_languages(docs.where(part == 0).withColumn("key", F.lit(1)), model, host=F.col("source"))
    right = out.join(docs, "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("int")),
                                         F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.98 and right[1] > 0.99


def test_host_and_declaration_decide_unclear_texts(spark, sf001):
    model = train_text_model(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    clear = "Ou et de enier pour les dans une que la réaution des eaux"
    rows = [(i, clear, "a.example.fr", None) for i in range(50)]
    rows += [(200 + i, "Zu der die ein nicht und mit auf schöner Heit", "b.example.de", None) for i in range(50)]
    rows += [(100, "123", "a.example.fr", None), (101, "123", "new.example.fr", None), (102, "123", None, "de"),
             (103, None, "a.example.fr", "fr"), (104, "", None, None), (104, "", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, host string, declared string")
    out = {r.doc_id: r for r in identify_languages(df, model, host=F.col("host"), declared=F.col("declared")).collect()}
    assert [out[i].language for i in (0, 100, 101, 102)] == ["fr", "fr", "fr", "de"]
    assert out[0].accepted and not any(out[i].accepted for i in (100, 101, 102, 103, 104))  # no letters


def test_texts_in_no_learnt_language_are_not_accepted(spark, sf001):
    model = train_text_model(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    # Sentences made up for this test.
    known = ["The weather is nice today and we are going for a walk in the park.",
             "Heute ist das Wetter schön und wir gehen im Park spazieren."]
    other = ["Сегодня хорошая погода, и мы идём гулять в парк.", "今日は天気がいいので公園へ散歩に行きます。",
             "Dzisiaj jest ładna pogoda i idziemy na spacer do parku z dziećmi.",
             "Tänään on kaunis ilma ja menemme kävelylle puistoon.",
             "12 345 -- 67,8 %% 99 ## 2024-01-02 +++ 55/77", "x1 == y2 && (z3 || w4) ;; {} [] <> 0x1f"]
    df = spark.createDataFrame(list(enumerate(known + other)), "doc_id long, text string")
    out = {r.doc_id: r.accepted for r in identify_languages(df, model).collect()}
    assert [out[i] for i in range(len(out))] == [True] * len(known) + [False] * len(other)


def test_pages_by_all_evidence(spark, sf001):
    out = page_languages(spark, sf001)
    path = F.regexp_extract("url", "example.(?:com|net|org)/(..)/", 1)
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", path.alias("named"))
    assert out.count() == pages.count()
    assert out.join(pages, "page_id").where("named != ''").agg(F.avg(F.expr("int(language = named)"))).first()[0] > 0.95


def test_without_rows_or_labels(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(df, train_text_model(df)).count() == 0
    some = spark.createDataFrame([(1, "some text", None)], df.schema)
    assert [r.language for r in identify_languages(some, train_text_model(some)).collect()] == ["und"]


def test_documents_and_pages_together(spark, sf001):
    found = collection_languages(spark, sf001)
    assert found.columns == ["doc_id", "page_id", "host", "language", "probability", "accepted"]
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        rows = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
        assert found.where(f"{key} is not null").select(key).exceptAll(rows.select(key)).isEmpty()
        assert found.where(f"{key} is not null").count() == rows.count()


def test_posterior_equals_a_plain_fusion(spark, sf001):
    """The fusion of all evidence, worked out row by row from the learnt weights."""
    languages, weights = train_text_model(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    texts = ["the house", "das Haus und", "la maison", "de la", "en", "sol", "ab"]  # made up for this test
    hosts = ["a.example.fr", "b.example.fr", "c.example.de", "example", None]
    rows = [(i, texts[i % 7], hosts[i % 5], [None, "de", "fr", "xx"][i % 4]) for i in range(90)]
    df = spark.createDataFrame(rows, "doc_id int, text string, host string, declared string")

    def scaled(x):
        return np.array(x) / np.sum(x)

    evidence, by_host, by_suffix = {}, defaultdict(list), defaultdict(list)
    for i, text, host, declared in rows:
        data, score = text.lower().encode(), np.zeros(len(languages))
        for k in range(len(data) - 2):
            score += weights[int.from_bytes(data[k:k + 3], "big") * 2654435761 % 2 ** 32 >> 19] / 3
        if declared in languages:
            score += [np.log(DECLARED_RIGHT if name == declared else (1 - DECLARED_RIGHT) / (len(languages) - 1)) for name in languages]
        evidence[i] = scaled(np.exp(score))
        if len(data) > 2:
            by_host[host or ""].append(evidence[i])
            by_suffix[(host or "").rpartition(".")[2] if "." in (host or "") else ""].append(evidence[i])
    everything = [e for group in by_host.values() for e in group]
    overall = (np.sum(everything, axis=0) + 1) / (len(everything) + len(languages))
    out = {r.doc_id: r for r in identify_languages(df, (languages, weights), host=F.col("host"), declared=F.col("declared")).collect()}
    for i, _, host, _ in rows:
        near = by_suffix[host.rpartition(".")[2] if host and "." in host else ""]
        prior = (np.sum(near, axis=0) + PRIOR_DOCUMENTS * overall) / (len(near) + PRIOR_DOCUMENTS)
        others = np.maximum(np.sum(by_host[host or ""], axis=0) - evidence[i], 0)
        joint = scaled(evidence[i] * (others + PRIOR_DOCUMENTS * prior))
        assert out[i].language == languages[joint.argmax()] and abs(out[i].probability - joint.max()) < 1e-9
