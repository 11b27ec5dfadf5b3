import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlens.llm.host_quality import MEASURES, _measure, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The measures of one text, written out directly."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def measured(texts):
    import pyarrow as pa
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["key", "text"])
    return [tuple(r[m] for m in MEASURES) for b in _measure([batch]) for r in b.to_pylist()]


ODD = [None, "", " ", "\n\n", "a", "a\n", "\na", "a\nb\na\r\na", "é ü\x0bß", "x " * 40, "\x1c\x85 a\xa0b", "##|<> a",
       "one two three four five six seven eight\n" * 2, "a b c d e f g h i a b c d e f g h"]


def test_measures_of_odd_texts():
    assert measured(ODD) == [plain(t) for t in ODD]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab \n\té#", max_size=60)), min_size=1, max_size=8))
def test_measures_equal_plain_ones(texts):
    assert measured(texts) == [plain(t) for t in texts]


def test_bad_host_is_rejected_and_clean_documents_stay(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good, f"host{i % 4}") for i in range(80)]
    rows += [(100 + i, "| ".join("#" * 30) + f" {i}", "junk") for i in range(60)] + [(200, good, "junk")]
    rows += [(300, None, None), (300, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as host", "2 as key")
    out = {r["doc_id"]: r for r in judge_documents(df).collect()}
    assert judge_documents(df).count() == len(rows)
    assert all(out[i]["kept"] for i in range(80))
    assert not out[200]["kept"] and not out[200]["base_failed"] and out[200]["host_rate"] > 0.5
    assert out[300]["base_failed"] and not out[300]["kept"]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_documents(df).count() == 0
