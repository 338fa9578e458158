"""Packing documents into sequences of fixed length by minimum bin slack.

A sequence is filled by the combination of available lengths that leaves the least room, found
by subset-sum dynamic programming on bitsets. Pieces of one length are alike, so the search
works on the number of pieces of each length (at most ``capacity`` numbers, however large the
input), and a combination is used for as many sequences as the counts allow. Each use exhausts
a length, so there are at most ``capacity`` combinations.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import stored, text_batches
from cardflow.llm.tokens import encoder


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths of the fullest sequence: the longest available one and what fits it best.

    Bit ``s`` of a row says that some pieces of the lengths so far add up to ``s``. A length
    with several pieces is added in bundles of 1, 2, 4, ... pieces.
    """
    first = max(counts)
    room = capacity - first
    bundles, reach = [], [1]
    mask = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == first), room // length)
        size = 1
        while left > 0 and not reach[-1] >> room & 1:
            size = min(size, left)
            bundles.append((length, size))
            reach.append((reach[-1] | reach[-1] << (length * size)) & mask)
            left, size = left - size, size * 2
    total, chosen = reach[-1].bit_length() - 1, Counter({first: 1})
    for (length, size), before in zip(reversed(bundles), reversed(reach[:-1]), strict=True):
        if not before >> total & 1:
            chosen[length] += size
            total -= length * size
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Rows are ``(length, first_rank, end_rank, per_sequence, first_sequence, offset)``: the
    pieces of that length ranked from ``first_rank`` up to ``end_rank`` fill sequences from
    ``first_sequence`` on, ``per_sequence`` side by side in each, the first at ``offset``.
    """
    counts = {n: k for n, k in counts.items() if k}
    used, rows, sequence = Counter(), [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            rows.append((n, used[n], used[n] + k * times, k, sequence, offset))
            used[n] += k * times
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
            offset += n * k
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row is placed, equal rows too. Ranks within a length come from two levels of counts
    (a group of rows, then the groups before it), so no task gathers a frequent length.
    ``pieces`` must give the same rows each time it is read, so pass a written table.
    """
    if {"sequence_id", "offset"} & {c.lower() for c in pieces.columns}:
        raise ValueError("rename the columns sequence_id and offset first")
    spark = pieces.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
    rows = pieces.select("length", F.pmod(F.xxhash64(*[
        F.col(f"`{c}`") for c in pieces.columns]), F.lit(4096)).alias("part"), row)
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r[0]: r[1] for r in rows.groupBy("length").count().collect()}
    where = spark.createDataFrame(
        plan(totals, capacity) or [(0, 0, 0, 1, 0, 0)],
        "of long, first_rank long, end_rank long, per_sequence long, first_sequence long, at long",
    )
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ).join(starts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    nth = F.col("rank") - F.col("first_rank")
    place = (
        (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank"))
    )
    return ranked.join(F.broadcast(where), place).select(  # a few rows for each length
        "row.*",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Encode documents, close each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``. The first piece takes what the full
    ones leave over. A null text is empty and so is one piece that holds the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end, full = encoder(tokenizer_path), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in text_batches(batches):
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(
                batch.column(0).to_pylist(), enc.encode_all(texts), strict=True
            ):
                ids += end
                at = 0
                for piece in range(-(-len(ids) // full)):
                    stop = at + full if piece else (len(ids) - 1) % full + 1
                    rows.append(
                        (doc_id, piece, at // 4, (stop - at) // 4, zlib.crc32(ids[at:stop])))
                    at = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """Encode, cut and pack documents: one row per piece with its place."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)
