"""Token ids in binary files of compressed byte planes.

A file holds ids in blocks of fixed size. A block is transposed into four planes (all lowest
bytes, then all second bytes, ...), so that the nearly constant high bytes lie together, and
each plane is compressed with zstandard. Layout:

    magic | planes of block 0 | planes of block 1 | ... | index | index length (8 bytes) | magic

The index lists the length of every plane and the number of ids of every block, so a reader
can fetch any range of ids alone. Which documents a file holds is kept in a table beside it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import stored, text_batches
from cardflow.llm.files import new_file, open_file
from cardflow.llm.tokens import encoder
from cardflow.session import work_dir

MAGIC = b"IDPLANE1"


class PlaneWriter:
    """Writes ids to an open file, a block at a time."""

    def __init__(self, out, block_ids: int = 1 << 18, level: int = 3):
        self.out, self.block_ids = out, block_ids
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.waiting: list[bytes] = []
        self.n_waiting = self.n_ids = 0
        self.index: list[list[int]] = []
        out.write(MAGIC)

    def add(self, ids: bytes) -> None:
        """Append ids, given as little-endian unsigned 32-bit integers."""
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.n_waiting >= self.block_ids:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), np.uint8).reshape(-1, 4)
        stop = len(ids) if last else len(ids) // self.block_ids * self.block_ids
        for at in range(0, stop, self.block_ids):
            block = ids[at : min(at + self.block_ids, stop)]
            planes = [self.compress(np.ascontiguousarray(block[:, k])) for k in range(4)]
            for plane in planes:
                self.out.write(plane)
            self.index.append([len(block), *map(len, planes)])
        self.waiting, self.n_waiting = [ids[stop:].tobytes()], len(ids) - stop

    def close(self) -> None:
        self._flush(True)
        index = json.dumps(self.index).encode()
        self.out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_ids(source, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
    """The ids from ``start`` to ``stop`` of an open file, a block at a time."""
    size = source.size()
    tail = source.read_at(16, size - 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete token file")
    length = int.from_bytes(tail[:8], "little")
    place, first = len(MAGIC), 0
    for n, *planes in json.loads(source.read_at(length, size - 16 - length)):
        if first + n > start and (stop is None or first < stop):
            raw, block, at = source.read_at(sum(planes), place), np.empty((n, 4), np.uint8), 0
            for k, plane in enumerate(planes):
                got = zstandard.ZstdDecompressor().decompress(raw[at : at + plane], n)
                block[:, k] = np.frombuffer(got, np.uint8)
                at += plane
            ids = block.reshape(-1).view("<u4")
            yield ids[max(0, start - first) : n if stop is None else min(n, stop - first)]
        place, first = place + sum(planes), first + n


def write_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, folder: str | None = None
) -> DataFrame:
    """Encode documents and write their ids in ascending order of ``doc_id``.

    Each document is closed with ``end_id``; a null text is empty and a null id comes first.
    Rows equal in ``doc_id`` stand in the order of their texts. Returns one row per document:
    ``doc_id, file_no, path, row_no, file_start, n_tokens``. Rows are dealt out by ranges of
    ids, so a task holds one range and streams it to its own file.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "llm", "token_files", unique=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        enc, end = encoder(tokenizer_path), end_id.to_bytes(4, "little")
        file_no, row_no, index = TaskContext.get().partitionId(), 0, []
        with new_file(folder, ".ids") as (path, out):
            writer = PlaneWriter(out)
            for batch in text_batches(batches):
                rows = []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc_id, ids in zip(
                    batch.column(0).to_pylist(), enc.encode_all(texts), strict=True
                ):
                    start = writer.n_ids
                    writer.add(ids + end)
                    rows.append((doc_id, file_no, path, row_no, start, writer.n_ids - start))
                    row_no += 1
                columns = zip(zip(*rows, strict=True), _TYPES, strict=True)
                index.append(
                    pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], _NAMES))
            writer.close()
        yield from index  # only once the file is complete

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(
        ordered.mapInArrow(
            write,
            "doc_id long, file_no int, path string, row_no long, file_start long, n_tokens long",
        ),
        "token_index",
    )


_NAMES = ["doc_id", "file_no", "path", "row_no", "file_start", "n_tokens"]
_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]


def read_tokens(index: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read token files back, one row per document of ``write_tokens``' table.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``,
    with ``with_ids`` also ``ids``. A file is read by one task, a block at a time; the running
    total over files works on one row per file.
    """
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(
        "file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )

    def read(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("row_no")
        sums, texts = [], []
        with open_file(docs["path"].iloc[0]) as source:
            blocks, left = read_ids(source), np.empty(0, "<u4")
            for n in docs["n_tokens"].tolist():
                crc, parts = 0, []
                while n:
                    if not len(left):
                        left = next(blocks)
                    part, left = left[:n], left[n:]
                    n -= len(part)
                    crc = zlib.crc32(part.tobytes(), crc)
                    if with_ids:
                        parts.append(part.astype(np.int64))
                sums.append(crc)
                if with_ids:
                    texts.append(np.concatenate(parts) if parts else np.empty(0, np.int64))
        out = pd.DataFrame({
            "doc_id": docs["doc_id"].astype("Int64"),
            "start": docs["file_start"] + docs["before"],
            "n_tokens": docs["n_tokens"],
            "ids_crc32": sums,
        })
        return out.assign(ids=texts) if with_ids else out

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return (
        index.join(F.broadcast(starts), "file_no")  # one short row per file
        .groupBy("file_no").applyInPandas(read, schema + ", ids array<long>" * with_ids)
    )
