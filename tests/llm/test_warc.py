import gzip
import hashlib
import io

import pytest

from reviewlens.llm.warc import RecordReader, encode_record, read_archives, write_archives


def test_round_trip(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    rows = [(5, "http://a.b/ü x\r\ny", long), (3, None, long), (9, "u", long), (3, None, long), (1, "u", "short"),
            (2, "u", "short"), (4, "u", None), (6, "u", ""), (7, "u", "x" * 300_000), (None, "u", "y" * 100)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    files = write_archives(df.repartition(3), f"{scratch_dir}/archives")
    out = read_archives(files).collect()
    assert sum(r.records for r in files.collect()) == len(out) == len(rows)
    html = dict((k, h or "") for k, _, h in rows)
    for r in out:
        payload = html[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        refers_to = 3 if r.page_id in (5, 9) else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert r.payload == (None if refers_to else payload)


def test_records_are_gzip_members_and_damage_is_found():
    one = encode_record("1", "http://a", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert gzip.decompress(one).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert [p for _, _, p in RecordReader(io.BytesIO(one * 3))] == [b"payload"] * 3
    wrong = encode_record("1", "http://a", b"payload", "0" * 64, None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        list(RecordReader(io.BytesIO(one + wrong)))
    with pytest.raises(ValueError, match="ends within"):
        list(RecordReader(io.BytesIO(one[:-20])))


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
