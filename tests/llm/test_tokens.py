import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlens.llm import sequence_files
from reviewlens.llm.packing import TOLERANCE, fractional_plan, pack_documents, plan_patterns
from reviewlens.llm.sequence_files import read_sequences, write_sequences
from reviewlens.llm.tokens import Encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS = {}

ODD = [None, "", " ", "  a", "a  ", "a\n\nb c", "a\n b\n\n\nc  d e", "\n", "\r\n x\r\ny", "a\tb\t\tc", "!\x1c! \x1fa",
       "a\0b c", "<|endoftext|> a<|endoftext|>", "e ́a 　b c  d", "it's  I'll 12 345  ", "ΑΣ ΑΣ. ß İ"]


def same_ids(name, texts):
    if name not in ENCODERS:
        with open(tokenizer_file(name), encoding="utf-8") as f:
            ENCODERS[name] = Encoder(f.read(), 7), Tokenizer.from_file(tokenizer_file(name))
    encoder, whole = ENCODERS[name]
    parts = [(text or "").encode() for text in texts]
    ids, offsets = encoder.encode(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids + [7]


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(name):
    same_ids(name, ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB.,'s1é \n\t\r\x0b\x1c\x85\xa0 ́字!?"), max_size=25), max_size=4))
def test_pieces_give_the_ids_of_whole_random_texts(texts):
    for name in FILES:
        same_ids(name, texts)


def all_patterns(sizes, room):
    if not len(sizes):
        return [()]
    return [(n, *rest) for n in range(room // sizes[0] + 1) for rest in all_patterns(sizes[1:], room - n * sizes[0])]


def test_no_pattern_is_worth_more_than_a_sequence_at_the_final_prices():
    """By duality no plan needs less than the prices of the demand, which this one meets but for the tolerance."""
    rng = random.Random(6)
    for _ in range(20):
        sizes = np.array(sorted(rng.sample(range(2, 25), 7)))
        demand = np.array([rng.randint(1, 5000) for _ in sizes])
        _, times, prices = fractional_plan(sizes, demand, 24)
        assert (np.array(all_patterns(sizes, 24)) @ prices).max() <= 1 + 1e-9
        assert times.sum() <= (1 + TOLERANCE + 1e-6) * (prices @ demand)


def test_patterns_cover_the_demand_near_the_bound():
    rng = random.Random(2)
    for room, n in ((64, 40), (256, 200), (16, 3)):
        sizes = np.array(sorted(rng.sample(range(1, room + 1), min(n, room))))
        demand = np.array([rng.randint(1, 5000) for _ in sizes])
        plan = plan_patterns(sizes, demand, room)
        assert (sum(p * k for p, k in plan) == demand).all()
        assert all((p * sizes).sum() <= room for p, _ in plan)
        assert sum(k for _, k in plan) <= fractional_plan(sizes, demand, room)[1].sum() + len(sizes)


def documents(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["the", "ing", "x", "ö"]) for _ in range(rng.choice([5, 90, 700]))) for _ in range(60)]
    rows = [(3 * i, t, i) for i, t in enumerate(texts)] + [(0, "again", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4)


def test_packing_places_every_id_once(spark):
    rows, df = documents(spark)
    path = tokenizer_file(FILES[0])
    pieces = pack_documents(df, path, end_id=0, tokens=128).collect()
    whole = Tokenizer.from_file(path)
    expected = sorted((k, whole.encode(t or "", add_special_tokens=False).ids + [0]) for k, t, _ in rows)
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        parts[p.doc_id, p.doc_tokens].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sorted((k, sum((ids for _, ids in sorted(v)), [])) for (k, _), v in parts.items()) == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) * 128 < 1.15 * sum(len(ids) for _, ids in expected)


def test_packing_documents_of_many_lengths(spark):
    """The plan has a row for each of over 240 lengths, in a process that loaded numpy before Spark."""
    rows = [(i, " b" * (4 * i + i % 3)) for i in range(1, 255)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    total = df.selectExpr("sum(char_length(text) div 2 + 1)").first()[0]
    packed = pack_documents(df, tokenizer_file(FILES[0]), end_id=0, with_ids=False)
    assert "ids" not in packed.columns
    used = packed.selectExpr("sum(length)", "count(distinct sequence_id)", "max(offset + length)").first()
    assert used[0] == total and used[2] <= 1024 and used[1] * 1024 < 1.03 * total


def test_files_give_back_every_document(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(sequence_files, "BATCH_SEQUENCES", 4)  # so that documents cross batches
    rows, df = documents(spark)
    path = tokenizer_file(FILES[1])
    index = write_sequences(df, path, end_id=1, folder=f"{scratch_dir}/ids", tokens=32)
    whole, start = Tokenizer.from_file(path), 0
    out = sorted(read_sequences(index).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == sorted(r[0] for r in rows)
    texts = defaultdict(list)
    for k, t, _ in rows:
        texts[k].append(whole.encode(t or "", add_special_tokens=False).ids + [1])
    for r in out:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        texts[r.doc_id].remove(ids)
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(df, tokenizer_file(FILES[0]), 0).count() == 0
    assert read_sequences(write_sequences(df, tokenizer_file(FILES[1]), 1)).count() == 0
