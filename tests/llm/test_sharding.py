import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reviewlens.llm.sharding import shard_of, sharded_documents, with_slots, write_shards


def test_a_new_shard_only_takes_and_a_removed_one_only_gives(spark):
    weights = [1, 2, 0.5, 4]
    df = spark.range(20_000).select(
        "id", shard_of("id", weights).alias("before"), shard_of("id", [*weights, 2.5]).alias("more"),
        shard_of("id", [1, 0, 0.5, 4]).alias("less"), shard_of("id", [7]).alias("single"))
    rows = df.collect()
    for i, n in Counter(r.before for r in rows).items():
        assert abs(n / 20_000 - weights[i] / 7.5) < 0.015
    assert all(r.more in (r.before, 4) for r in rows)
    assert abs(sum(r.more == 4 for r in rows) / 20_000 - 0.25) < 0.015
    assert all(r.less == r.before or r.before == 1 for r in rows) and all(r.less != 1 and r.single == 0 for r in rows)


def test_keys_of_any_type_decide_alone(spark):
    df = spark.createDataFrame([(5, "5", 1), (5, "5", 2), (None, None, 3), (None, None, 4), (6, "", 5)], "a int, b string, shard int")
    rows = df.select(shard_of("a", [1] * 9).alias("a"), shard_of("b", [1] * 9).alias("b")).collect()
    assert rows[0] == rows[1] and rows[0].a == rows[0].b and rows[2] == rows[3] and None not in rows[2]


def test_slots_have_no_gaps(spark):
    df = spark.range(0, 5000, 1, 7).select(F.expr("if(id % 3 = 0, null, id div 2000)").alias("shard"), (F.col("id") % 2).alias("slots"),
                                           F.lit(1).alias("part"))
    out = with_slots(df)
    assert out.columns == ["shard", "slots", "part", "slot"]
    found = defaultdict(list)
    for r in out.collect():
        found[r.shard].append(r.slot)
    assert len(found) == 4 and all(sorted(s) == list(range(len(s))) for s in found.values())
    assert sum(map(len, found.values())) == 5000 and with_slots(df.where("false")).count() == 0


def test_written_shards_hold_every_record_once(spark, scratch_dir):
    df = spark.range(3000).select(F.expr("if(id % 3 = 0, null, id)").alias("k"), F.col("id").alias("n"), F.lit("old").alias("shard"))
    path = write_shards(df, "k", [1, 1, 3], f"{scratch_dir}/shards")
    back = spark.read.parquet(path)
    assert sorted(r.n for r in back.collect()) == list(range(3000))
    assert back.where(F.col("shard") != shard_of("k", [1, 1, 3])).count() == 0


def test_documents_run_without_python_and_match_their_texts(spark, odd):
    found = sharded_documents(spark, odd)
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    texts = Counter((d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in docs)
    rows = found.collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    assert {r.shard for r in rows} == set(range(16)) and all(r.grown_shard in (r.shard, 16) for r in rows)
