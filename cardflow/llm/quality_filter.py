"""Quality filter: n-gram likelihood ratio of trusted text against the raw corpus.

Text is read as whole words, single and in pairs, hashed into buckets whose number grows with the
corpus. Two multinomials over the buckets, one of trusted documents and one of all documents, give
each bucket a log ratio. A document's mean log ratio decides, always in the same way. Every task
counts per bucket before anything is shuffled, and the ratios go to the texts, not the words to the
ratios. Everything runs as built-in expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import labelled_sample, stored

SPACE = r"[\x20\x09-\x0D]"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""
    windows = F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"),
                     F.slice(words, 3, F.size(words)).alias("c")),
        lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i")))
    # Sorted by hash and place, equal windows are neighbours. Two last places are no windows.
    ordered = F.array_sort(F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0))))

    def places(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(
            F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    once = F.transform(F.array(ordered), places)
    return F.when(F.size(words) < 4, 0).otherwise(F.transform(once, covered)[0]).cast("long")


def _grams(docs: DataFrame, buckets: int, *columns: str) -> DataFrame:
    """The bucket ``gram`` of every word and every pair of neighbours, next to ``columns``.

    With 0 buckets it is the whole 64-bit hash.
    """
    words = F.col("words")
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))
    a, b = F.col("pair.a"), F.col("pair.b")  # b is null after the last word
    place = lambda h: F.pmod(h, F.lit(buckets)) if buckets else h
    return (
        docs.select(*columns, _words(F.col("text")).alias("words"))
        .select(*columns, F.explode(pairs).alias("pair"))
        .select(*columns, F.explode(F.array(
            place(F.xxhash64(a)), F.when(b.isNotNull(), place(F.xxhash64(a, b))))).alias("gram"))
        .where("gram IS NOT NULL")
    )


@dataclass(frozen=True)
class LogRatios:
    """``table`` has the columns ``gram, ratio``; every n-gram that is not in it has ``other``."""

    table: DataFrame
    other: float
    buckets: int = 0


def bucket_count(documents: int, least: int = 1 << 16, most: int = 1 << 20) -> int:
    """A power of two near 512 times the root of the number of documents, within fixed bounds.

    The words of a corpus grow about as the root of its length. ``most`` bounds the ratio table that every executor gets: 16 bytes a row, about 50 MB in memory.
    """
    return min(max(1 << (512 * math.isqrt(documents)).bit_length(), least), most)


def log_ratios(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 20_000, smoothing: float = 5.0,
    buckets: int | None = None,
) -> LogRatios:
    """The log ratio of each n-gram bucket, trusted against raw.

    The raw counts cover every document; trusted are at most ``max_trusted`` documents marked
    good in ``labels.quality``. Without any, every ratio is 0. ``buckets`` is by default that of
    ``bucket_count``; 0 keeps every n-gram apart, in a table that grows with the corpus and takes
    a shuffle of all n-grams to join.
    """
    buckets = bucket_count(docs.count()) if buckets is None else buckets
    sample = labelled_sample(labels.where("quality = 1"), "quality", max_trusted)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(sample.select(F.col("doc_id").alias("trusted"))),  # at most max_trusted ids
        F.col("doc_id") == F.col("trusted"), "left",
    ).select(F.col("trusted").isNotNull().alias("trusted"), "text")
    counts = stored(_grams(marked, buckets, "trusted").groupBy("gram").agg(
        F.count("*").alias("raw"), F.count_if("trusted").alias("good")), "ngram_counts")
    raw, good = counts.agg(F.sum("raw"), F.sum("good")).first()
    if not good:
        return LogRatios(counts.select("gram", F.lit(0.0).alias("ratio")).limit(0), 0.0, buckets)
    # The fewer trusted occurrences are to be expected, the nearer a ratio is to 0.
    share = good / raw
    ratio = F.log((F.col("good") + smoothing) / (F.col("raw") * share + smoothing))
    # Most n-grams occur once, outside trusted text. They share one ratio and need no row.
    return LogRatios(
        counts.where("raw > 1 OR good > 0").select("gram", ratio.alias("ratio")),
        math.log(smoothing / (share + smoothing)), buckets)


def judge(docs: DataFrame, ratios: LogRatios, threshold: float = -0.15) -> DataFrame:
    """Base numbers, mean log ratio and verdict of every row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    log_ratio, kept``. A document fails the base rules with fewer than 50 words or with more
    than half of them in repeated three-word windows. Of the others those are kept whose mean
    log ratio is at least ``threshold``. A null text has no words. Rows equal in id and text
    are answered once each.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    base = texts.select("doc_id", "text", _words(F.col("text")).alias("words"), lines.alias("lines"))
    numbers = base.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.xxhash64("text").alias("text_hash"))
    # Equal texts are scored together: the mean over their n-grams is that of each.
    grams = _grams(texts.select("text", F.xxhash64("text").alias("scored")), ratios.buckets, "scored")
    table = F.broadcast(ratios.table) if ratios.buckets else ratios.table  # a row per bucket at most
    scores = grams.join(table, "gram", "left").groupBy("scored").agg(
        F.avg(F.coalesce("ratio", F.lit(ratios.other))).alias("ratio"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ratio = F.coalesce("ratio", F.lit(0.0))
    return numbers.join(scores, F.col("text_hash") == F.col("scored"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), ratio.alias("log_ratio"),
        (~failed & (ratio >= threshold)).alias("kept"))
