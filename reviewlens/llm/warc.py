"""Web archives: pages written as WARC files and read back record by record.

Every record is a gzip member of its own, so a reader can start at any record
and a damaged one doesn't spoil the rest.  Of pages with equal payloads the
first is stored in full and the others as *revisit* records that refer to it.

Tasks write to the shared folder under new names and report the names when
they are done; files of attempts that failed are never reported and so never
read.
"""

from __future__ import annotations

import hashlib
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.tables import keep, new_folder, read_text_table

# Shorter payloads are always stored: a revisit record would not be smaller.
REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 16

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE = ":/?#[]@!$&'()*+,;=%-._~"


def _page_uri(page_id: str | None) -> str:
    return "<urn:page:" + ("" if page_id is None else "=" + quote(page_id, safe="")) + ">"


def _page_of(uri: str | None) -> str | None:
    name = (uri or "")[len("<urn:page:"):-1]
    return unquote(name[1:]) if name else None


def encode_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                  date: str) -> bytes:
    """One record as a gzip member; ``refers_to`` makes it a revisit without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_page_uri(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URI_SAFE)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_page_uri(refers_to)}", f"WARC-Profile: {PROFILE}"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


class RecordReader:
    """Reads the records of one archive in order, a small piece of the file at a time."""

    def __init__(self, stream):
        self.stream, self.raw, self.text = stream, b"", bytearray()

    def _inflate(self) -> None:
        """Add decompressed bytes of the current member to ``text``."""
        if not self.raw:
            self.raw = self.stream.read(READ_BYTES)
            if not self.raw:
                raise ValueError("the archive ends within a record")
        self.text += self.member.decompress(self.raw)
        self.raw = self.member.unused_data

    def _head(self) -> dict[str, str]:
        while (end := self.text.find(b"\r\n\r\n")) < 0:
            self._inflate()
        lines = self.text[:end].decode().split("\r\n")
        del self.text[:end + 4]
        return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines[1:])}

    def _take(self, n: int) -> bytes:
        while len(self.text) < n:
            self._inflate()
        out = bytes(self.text[:n])
        del self.text[:n]
        return out

    def __iter__(self) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
        """Yield record headers, payload length and payload (None for revisits)."""
        while self.raw or (raw := self.stream.read(READ_BYTES)):
            self.raw = self.raw or raw
            self.member, self.text = zlib.decompressobj(31), bytearray()
            head = self._head()
            block = self._take(int(head["content-length"]))
            if self._take(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than its header says")
            while not self.member.eof:
                self._inflate()
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(next(x for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))[16:])
            if head["warc-type"] == "revisit":
                yield head, length, None
                continue
            if len(payload) != length or "sha256:" + hashlib.sha256(payload).hexdigest() != head["warc-payload-digest"]:
                raise ValueError(f"damaged payload in record {head['warc-record-id']}")
            yield head, length, payload


def _writer(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        out = None
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size, records = files.open_output_stream(f"{root}/{name}"), 0, 0
                page_id, url, payload, digest, refers_to = row
                record = encode_record(page_id, url, payload.encode(), digest, refers_to, date)
                out.write(record)
                size, records = size + len(record), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
    return run


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one record per row to WARC files in ``folder``; return their ``path`` and ``records``.

    Of rows with equal payloads of at least :data:`REVISIT_BYTES` bytes, the
    one with the smallest key is stored in full; a repeated row with that same
    key is stored in full as well.  A NULL payload is empty.
    """
    folder = folder or new_folder(pages.sparkSession, "archives")
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    records = rows.join(first, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    return keep(records.mapInArrow(_writer(folder, date), "path string, records bigint"), "archive-files")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    rows, size = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            files, name = fs.FileSystem.from_uri(path)
            with files.open_input_stream(name) as stream:
                for head, length, payload in RecordReader(stream):
                    uri = head.get("warc-target-uri")
                    rows.append((_page_of(head["warc-record-id"]), uri, length, head["warc-payload-digest"][7:],
                                 head["warc-type"], _page_of(head.get("warc-refers-to")), payload))
                    size += 200 + len(payload or b"")
                    if size > 8 << 20:
                        yield _rows(rows, names)
                        rows, size = [], 0
    if rows:
        yield _rows(rows, names)


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(files: DataFrame, key: str = "page_id", key_type: str = "bigint") -> DataFrame:
    """Every record of the archives in ``files.path``, one task per file.

    Returns the page's key and url, length and SHA-256 of the payload,
    ``record_type``, ``refers_to`` and the ``payload`` (NULL for revisits).
    A record whose digest or length doesn't match fails the job.
    """
    tasks = max(1, files.count())
    records = files.select("path").repartitionByRange(tasks, "path").mapInArrow(
        _read, "id string, url string, payload_bytes bigint, payload_digest string, record_type string, "
               "refers_to string, payload binary")
    return records.select(F.col("id").cast(key_type).alias(key), "url", "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(key_type).alias("refers_to"), "payload")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records."""
    return read_archives(write_archives(read_text_table(spark, data_dir, "pages"))).drop("url", "payload")
