"""Dropping lines that many documents share.

Only hashes of lines travel. They are dealt out by ranges and sorted by document and position,
and one pass over each sorted range picks the first row of every document. A document's kept
lines come back as a run-length compressed bitmap, which is then applied to the text in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.common import SPACES, lower_ascii, stored

LAST = 2**31 - 1


def _version(text):
    """Tells rows apart that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, docs_per_group: int = 4096
) -> DataFrame:
    """Which lines each document keeps, for documents that lose some.

    A line's key is the line without white space at its ends, A-Z in lower case. Keys of at
    least ``min_chars`` characters that at least ``min_docs`` documents hold stay only in the
    document with the largest id. Returns ``doc_id, version, n_dropped, keep``; ``keep`` lists
    the runs of kept lines as ``start`` and ``length``, the last one open-ended. Rows that share
    a ``doc_id`` count as one document; a null id counts as one document, the smallest.

    A key that very many documents hold is dealt out in groups of ``docs_per_group`` ids.
    """
    key = lower_ascii(F.btrim(F.col("line"), F.lit(SPACES)))
    lines = stored(
        docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
            _version(F.col("text")).alias("version"),
            F.posexplode(F.split(F.col("text"), "\n")).alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc", "version", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"),
                "doc", "version", "position"), "line_hashes")
    grouped = lines.withColumn("part", F.floor(F.col("doc") / docs_per_group))
    in_order = Window.partitionBy("h1", "h2", "part").orderBy(F.desc("doc"), "position")
    firsts = (
        grouped.repartitionByRange("h1", "h2", "part")
        .select("h1", "h2", "doc", F.lag("doc").over(in_order).alias("previous"))
        .where("previous IS NULL OR previous != doc")
    )
    shared = stored(
        firsts.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n") >= min_docs).drop("n"), "shared_lines")
    positions = F.col("positions")
    starts = F.concat(F.array(F.lit(0)), F.transform(positions, lambda p: p + 1))
    runs = F.zip_with(starts, F.concat(positions, F.array(F.lit(LAST))),
                      lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")))
    return (
        lines.join(shared, ["h1", "h2"]).where("doc != keeper").groupBy("doc", "version")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        .select(F.when(F.col("doc") != -(2**63), F.col("doc")).alias("doc_id"), "version",
                F.size("positions").alias("n_dropped"),
                F.filter(runs, lambda r: r["length"] > 0).alias("keep"))
    )


def drop_shared_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """``docs`` with the kept text of each document, and ``n_lines`` and ``n_dropped`` beside it.

    Takes the limits of ``keep_bitmaps``. All columns and rows stay; a null text stays null. The
    new columns are in a struct ``lines``, so they clash with no other names but that one.
    """
    if "lines" in [c.lower() for c in docs.columns]:
        raise ValueError("rename the column lines first")
    bitmaps = keep_bitmaps(docs, **limits).select(
        F.struct("doc_id", "version", "n_dropped", "keep").alias("bitmap"))
    split = F.split("text", "\n")
    kept = F.when(F.col("bitmap").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(
        F.transform("bitmap.keep", lambda r: F.slice(split, r["start"] + 1, r["length"]))), "\n"))
    lines = F.struct(
        F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce("bitmap.n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    same = F.col("doc_id").eqNullSafe(F.col("bitmap.doc_id")) & (
        _version(F.col("text")) == F.col("bitmap.version"))
    # The bitmaps are small beside the texts: each task keeps its share in a hash table, so the
    # texts need no sort.
    joined = docs.join(bitmaps.hint("shuffle_hash"), same, "left")
    return joined.select(*[
        (kept.alias("text") if c.lower() == "text" else F.col(f"`{c}`")) for c in docs.columns
    ], lines.alias("lines"))
