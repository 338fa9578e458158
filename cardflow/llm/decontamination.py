"""Benchmark decontamination by suffix arrays.

Each block of training text is a shard with its own suffix array: the places in its words where
benchmark text could start, sorted by the words that follow. Every benchmark suffix is looked
up in it by binary search, and neighbouring hits join into the longest verbatim matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import WORDS_ASCII, stored, text_batches


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS_ASCII).split()


class Suffixes:
    """The windows at which benchmark suffixes begin, numbered by content.

    An item shorter than ``window`` words is one window; an item without words has none.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.ids: dict[bytes, int] = {}
        found: dict[int, dict[bytes, dict[str, int]]] = defaultdict(lambda: defaultdict(dict))
        for item, text in items:
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in _words(text)]
            size = min(window, len(ids))
            packed = np.array(ids, ">u4").tobytes()
            for at in range(len(ids) - size + 1) if ids else ():
                found[size][packed[4 * at : 4 * (at + size)]].setdefault(item, at)
        # For each window size: the windows in order, as fixed-width keys, and who has them where.
        self.sizes = {
            n: (np.array(sorted(w), f"S{4 * n}"), [tuple(w[k].items()) for k in sorted(w)])
            for n, w in found.items()
        }

    def matches(self, texts: list[str | None]) -> tuple[list[int], list[list[tuple]]]:
        """Word counts and matches ``(item_id, item_start, start, length)`` of a shard's texts."""
        counts, ids = [], []
        for text in texts:
            words = _words(text)
            counts.append(len(words))
            ids += [self.ids.get(w, 0) for w in words]
            ids.append(0)  # no match reaches into the next text
        ids = np.array(ids, ">u4")
        starts = np.cumsum([0, *(n + 1 for n in counts)])
        # How many words from each place on are benchmark words.
        gaps = np.flatnonzero(ids == 0)
        run = gaps[np.searchsorted(gaps, np.arange(len(ids)))] - np.arange(len(ids))
        hits: list[list[tuple]] = [[] for _ in texts]
        for size, (windows, holders) in self.sizes.items():
            places = np.flatnonzero(run >= size)
            if not len(places):
                continue
            rows = np.lib.stride_tricks.sliding_window_view(ids, size)[places]
            suffixes = np.ascontiguousarray(rows).view(f"S{4 * size}").ravel()
            order = np.argsort(suffixes, kind="stable")
            suffixes, places = suffixes[order], places[order]
            low = np.searchsorted(suffixes, windows, "left")
            high = np.searchsorted(suffixes, windows, "right")
            for k in np.flatnonzero(high > low).tolist():
                for place in places[low[k] : high[k]].tolist():
                    doc = int(np.searchsorted(starts, place, "right")) - 1
                    for item, at in holders[k]:
                        hits[doc].append((item, place - int(starts[doc]), at, size))
        return counts, [_joined(h) for h in hits]


def _joined(hits: list[tuple]) -> list[tuple]:
    """Windows that follow each other in both texts, as one longest match."""
    out: list[list] = []
    open_: dict[tuple, list] = {}
    for item, start, at, size in sorted(hits):
        line = (item, start - at)
        match = open_.get(line)
        if match and start <= match[2] + match[3]:
            match[3] = start + size - match[2]
        else:
            open_[line] = match = [item, at, start, size]
            out.append(match)
    return [tuple(m) for m in out]


MATCHES = "array<struct<item_id:string,item_start:long,start:long,length:long>>"


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = 4_000_000
) -> DataFrame:
    """``doc_id, version, n_words, matches`` of every row: all verbatim matches of at least
    ``window`` words (or a whole shorter item) with their places.

    Words are runs of letters and digits, A-Z in lower case. The benchmark is looked up in
    blocks of about ``block_words`` words, so memory does not grow with it. ``version`` tells
    rows apart that share an id; a null text has no words.
    """
    sizes = benchmark.select((F.size(F.split("text", " ")) + 1).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // block_words) or 1
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "item_id IS NOT NULL")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        F.coalesce("text", F.lit(""))).alias("version"), "text")

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        suffixes = rows.sparkSession.sparkContext.broadcast(
            Suffixes([tuple(r) for r in part.collect()], window))  # about block_words words
        match = pa.struct([("item_id", pa.string()), ("item_start", pa.int64()),
                           ("start", pa.int64()), ("length", pa.int64())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches):
                counts, matches = suffixes.value.matches(batch.column(2).to_pylist())
                names = [f.name for f in match]
                found = [[dict(zip(names, m, strict=True)) for m in ms] for ms in matches]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                     pa.array(found, pa.list_(match))], ["doc_id", "version", "n_words", "matches"])

        return rows.mapInArrow(
            run, f"doc_id long, version long, n_words long, matches {MATCHES}")

    if blocks == 1:
        return search(0)
    parts = reduce(DataFrame.unionAll, [
        search(b).withColumn("copy", F.monotonically_increasing_id()).withColumn(
            "block", F.lit(b)) for b in range(blocks)])
    # Rows equal in id and text have equal matches: one of each block is enough, counted apart.
    merged = parts.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set("matches"))).alias("matches"),
        F.expr("cast(count(*) / count(DISTINCT block) AS int)").alias("copies"))
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "version", "n_words", "matches")


def covered_words(matches: str) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(spans, zero, lambda done, s: F.struct(
        (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["end"]), F.lit(0).cast("long"))
         ).alias("n"), F.greatest(done["end"], s["end"]).alias("end")))["n"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row its matches, the words they cover, the items met and the verdict.

    A document is contaminated when matches cover at least one word in twenty.
    """
    found = longest_matches(docs, benchmark, window).withColumn("n_hit", covered_words("matches"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "version", "n_words", "n_hit", items.alias("items"), "matches",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without contaminated rows; rows with a null id are judged by their text too."""
    bad = stored(contamination(docs, benchmark, window).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("version").alias("bad_version")).distinct(),
        "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col("bad_id")) & (
        F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("bad_version"))
    return docs.join(bad, same, "left_anti")
