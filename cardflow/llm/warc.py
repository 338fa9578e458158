"""Web archives (WARC 1.1): one gzip member per record, repeated payloads kept once.

A page whose payload another page holds too becomes a ``revisit`` record, which carries the
HTTP head and the payload's digest and refers to the one ``response`` record with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import stored, text_batches
from cardflow.llm.files import new_file, open_file
from cardflow.session import work_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"  # pages carry no time of capture
END = b"\r\n\r\n"


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + END


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    body = _head("HTTP/1.1 200 OK", {
        "Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if refers_to is None:
        body += payload
    # Control characters and spaces would break the header line.
    uri = url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{_digest(hashlib.sha1(payload).digest())}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    })
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + body + END) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


class _Inflated:
    """The text of consecutive gzip members, inflated as it is asked for."""

    def __init__(self, source, chunk: int = 1 << 18):
        self.source, self.chunk = source, chunk
        self.raw, self.text = b"", bytearray()
        self.member = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        """Inflate another piece of this member; False at its end."""
        if self.member.eof:
            return False
        self.raw = self.raw or self.source.read(self.chunk)
        found = self.member.decompress(self.raw, self.chunk)
        if not (self.raw or found or self.member.eof):
            raise EOFError("the archive ends inside a record")
        self.text += found
        self.raw = self.member.unconsumed_tail or self.member.unused_data
        return True

    def next_member(self) -> bool:
        """Go to the next record; False at the end of the archive."""
        if self.text:
            raise ValueError("bytes after the end of a record")
        self.raw = self.raw or self.source.read(self.chunk)
        self.member = zlib.decompressobj(wbits=31)
        return bool(self.raw)

    def until(self, end: bytes) -> bytes:
        while (at := self.text.find(end)) < 0:
            if not self.more():
                raise ValueError("a record without a complete header")
        found = bytes(self.text[:at])
        del self.text[: at + len(end)]
        return found

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.text and not self.more():
                raise ValueError("a record shorter than its content length")
            part = bytes(self.text[:n])
            del self.text[: len(part)]
            n -= len(part)
            yield part


def read_records(source, with_payload: bool = False) -> Iterator[dict]:
    """The records of an open archive, in order.

    Lengths frame the records, and the digest of every stored payload is verified. Memory
    holds one inflated piece, with ``with_payload`` one payload.
    """
    text = _Inflated(source)
    while text.next_member():
        head = _fields(text.until(END))
        left = int(head["content-length"])
        http_head = text.until(END)
        http, left = _fields(http_head), left - len(http_head) - len(END)
        sha1, parts, stored_bytes = hashlib.sha1(), [], 0
        for part in text.take(left):
            sha1.update(part)
            stored_bytes += len(part)
            if with_payload:
                parts.append(part)
        if b"".join(text.take(len(END))) != END:
            raise ValueError("a record longer than its content length")
        while text.more():  # to the end of the member, where its checksum is verified
            pass
        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
        size = int(http["content-length"])
        if kind == "response" and (_digest(sha1.digest()), stored_bytes) != (digest, size):
            raise ValueError(f"damaged payload in record {head['warc-record-id']}")
        number = lambda urn: int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
        yield {
            "page_id": number(head["warc-record-id"]),
            "payload_bytes": size,
            "payload_digest": digest,
            "record_type": kind,
            "refers_to": number(head.get("warc-refers-to")),
            "url": head.get("warc-target-uri"),
        } | ({"payload": b"".join(parts)} if with_payload else {})


def write_archives(
    pages: DataFrame, min_revisit_bytes: int = 0, folder: str | None = None,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id, url, html``) and return the archives' paths.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the largest id
    keeps the payload. Rows that repeat that id are responses too. A null html is an empty
    payload. A null id counts as smallest; when all ids of a payload are null, each row is a
    response.
    """
    folder = folder or work_dir(pages.sparkSession, "llm", "warc", unique=True)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"))
    # Only payloads that occur more than once are joined back. They lie in a table of their own,
    # so adaptive execution can broadcast a small one or split a payload that very many share.
    repeated = stored(
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy(F.sha1(F.col("html").cast("binary")).alias("sha1"))
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1 AND first_id IS NOT NULL").drop("n"), "repeated_payloads")
    linked = (
        rows.withColumn("sha1", F.sha1(F.col("html").cast("binary"))).join(repeated, "sha1", "left")
        .select("page_id", "url", "html", F.expr(
            "if(page_id <=> first_id, null, first_id)").alias("refers_to"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in text_batches(batches) for r in zip(
            *(c.to_pylist() for c in b.columns), strict=True))
        row, paths, counts = next(rows, None), [], []
        while row is not None:
            with new_file(folder, ".warc.gz") as (path, out):
                size = n = 0
                while row is not None and size < max_file_bytes:
                    page_id, url, html, refers_to = row
                    size += out.write(record(page_id, url, html.encode(), refers_to))
                    n, row = n + 1, next(rows, None)
            paths.append(path)
            counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "n_records"])

    return stored(linked.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives sequentially, about one file to a task; one row per record.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                waiting = []
                with open_file(path) as source:
                    for found in read_records(source):
                        waiting.append(found)
                        if len(waiting) == 10_000:
                            yield pa.RecordBatch.from_pylist(waiting, schema)
                            waiting = []
                yield pa.RecordBatch.from_pylist(waiting, schema)

    # Paths are so short that adaptive execution would merge them into one task. A number given
    # outright is kept, whatever the size of the rows.
    tasks = max(1, archives.count())
    return archives.select("path").repartitionByRange(tasks, "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, url string")
