"""Periodic runs: stretches of words that repeat themselves at once, such as looped boilerplate.

An enhanced suffix array finds them: suffix order, its inverse, and the lengths of common
prefixes (LCP) of neighbours. Two suffixes that stand ``d`` words apart and share exactly ``d``
words are the last square of a run with period ``d``. Each LCP interval of depth ``d`` looks for
them among the suffixes of its smaller side, by the places that the inverse gives to their
partners. Squares are then rotated to the left as far as the period holds. One array serves many
documents: words of different documents never count as equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import text_batches


def _suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and ranks by their first 1, 2, 4, ... symbols, the last all unique.

    Only suffixes that still tie are sorted again. The symbols must end each text with one that
    occurs nowhere else.
    """
    order = np.argsort(symbols, kind="stable")
    slots, keys = np.arange(len(order)), symbols[order]
    rank, levels, step = np.empty(len(order), np.int64), [], 1
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = first
        levels.append(rank.astype(np.int32))
        tied = ~new | np.append(~new[1:], False)
        slots = slots[tied]
        if not len(slots):
            return order, levels
        places = order[slots]
        keys = rank[places] * len(order) + rank[places + step]
        by = np.argsort(keys, kind="stable")
        order[slots], keys = places[by], keys[by]
        step *= 2


def _common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in order."""
    out = np.zeros(len(order) + 1, np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b, shared = order[at - 1], order[at], np.zeros(len(at), np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    out[at] = shared
    return out


def _reach(lcp: np.ndarray, at: np.ndarray, strict: bool) -> np.ndarray:
    """How many values right after each place in ``at`` are no smaller (or larger) than its own."""
    least, tables = lcp, []
    while least.any():  # least[i] is the smallest of 1, 2, 4, ... values from i on
        tables.append(least)
        width = 1 << (len(tables) - 1)
        least = np.minimum(least, np.append(least[width:], np.zeros(width, least.dtype))[: len(lcp)])
    own, end = lcp[at] + strict, at + 1
    for k in reversed(range(len(tables))):
        fits = tables[k][np.minimum(end, len(lcp) - 1)] >= own
        end = end + (fits.astype(np.int64) << k)
    return end - at - 1


def _last_squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)`` of every square that the next symbol does not continue."""
    inverse, lcp = levels[-1], _common_prefixes(order, levels)
    cut = np.flatnonzero(lcp)  # where an interval of depth lcp falls into two sides
    depth = lcp[cut]
    # Among equal depths the first cut has the others on its right, so each pair has one cut.
    right = _reach(lcp, cut, strict=False) + 1
    left = _reach(lcp[::-1], len(lcp) - 1 - cut, strict=True) + 1
    small_left = left <= right
    size = np.where(small_left, left, right)
    begin = np.where(small_left, cut - left, cut)
    low, high = np.where(small_left, cut, cut - left), np.where(small_left, cut + right, cut)
    which = np.repeat(np.arange(len(cut)), size)
    slot = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + begin[which]
    place, depth, low, high = order[slot], depth[which], low[which], high[which]
    found = []
    for shift in (depth, -depth):
        other = place + shift
        there = inverse[np.maximum(other, 0)]
        hit = (other >= 0) & (there >= low) & (there < high)
        found.append((np.minimum(place, other)[hit], depth[hit]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _start(symbols: np.ndarray, place: int, period: int) -> int:
    """How far to the left the period of the square at ``place`` holds."""
    width = 16
    while place:
        width = min(width, place)
        differ = np.flatnonzero(symbols[place - width : place]
                                != symbols[place - width + period : place + period])
        if len(differ):
            return place - width + int(differ[-1]) + 1
        place, width = place - width, 4 * width
    return place


def find_runs(texts: list[list], least: int = 12) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs ``(start, length, period)``, by start and then period.

    A run is as long as its smallest period holds, at least twice that period and ``least`` words.
    """
    ids: defaultdict = defaultdict(count(1).__next__)
    lengths = np.array([len(words) for words in texts])
    flat = [i for words in texts for i in (*map(ids.__getitem__, words), 0)]
    if not len(flat) > len(texts):
        return [[] for _ in texts]
    doc = np.repeat(np.arange(len(texts)), lengths + 1)
    symbols = np.array(flat, np.int64) + doc * (len(ids) + 1)
    starts = np.cumsum(lengths + 1) - lengths - 1
    places, periods = _last_squares(*_suffix_order(symbols))
    ends = places + 2 * periods
    by = np.lexsort((periods, ends))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    end, here = -1, []
    for place, period, e in zip(places[by].tolist(), periods[by].tolist(), ends[by].tolist(),
                                strict=True):
        if e != end:
            end, here = e, []
        # A square of a whole number of shorter periods belongs to the run of the shorter one.
        if any(period % p == 0 and s <= place for s, p in here):
            continue
        start = _start(symbols, place, period)
        here.append((start, period))
        if end - start >= least:
            k = int(doc[place])
            out[k].append((start - int(starts[k]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat: of each run its first period stays."""
    if not runs:
        return words
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(drop).tolist(), strict=False) if not n]


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row: its runs and the text that is left without them.

    Words are separated by ASCII white space and compared as they are. ``runs`` has the first
    word, length and period of each run; ``collapsed`` joins the kept words by single spaces. A
    null text has no words.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    names = [f.name for f in run]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, 1 << 20):
            texts = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            found = find_runs(texts, least)
            kept = [b" ".join(collapse(w, r)) for w, r in zip(texts, found, strict=True)]
            rows = [[dict(zip(names, r, strict=True)) for r in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(run)),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, "
        "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the longest one, and digests of all runs and of the text left.

    Among runs of the same length the first counts, then that with the smaller period.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return periodic_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        "top.length", (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length DIV -top.period").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
