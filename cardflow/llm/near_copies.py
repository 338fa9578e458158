"""N-gram Jaccard join: documents whose sets of word n-grams nearly agree.

Equal sets are one class, so copies are handled once. Each class is listed under its rarest
n-grams only: two sets that reach the threshold must share one of those. Within a list, every
member is first compared with the most typical one. Members that this links need no further
comparison with each other; only the rest are paired, past length, positional and suffix filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import LOWER_ASCII, Scratch, stored, text_batches
from cardflow.llm.components import components

PARTS = 256  # ranges of n-gram hashes whose counts the suffix filter compares


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a whole text, words split at white space
    and A-Z in lower case. A text of fewer words is one n-gram, one without words has none."""
    words = (text or "").encode().translate(LOWER_ASCII).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    if not n:
        return np.empty(0, np.int64)
    found = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        found += hashes[k : len(words) - n + 1 + k]
    return np.unique((found ^ (found >> np.uint64(32))).view(np.int64))


def _frequent(texts: DataFrame, n: int, limit: int) -> np.ndarray:
    """The ``limit`` n-grams that most documents share, rarest first.

    A task reports what several documents of a block hold. That undercounts, but the order only
    has to be the same everywhere: a rare n-gram taken for a frequent one costs speed, no link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = [ngram_set(t, n) for t in batch.column(0).to_pylist()]
            found, counts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[counts > 1]), pa.array(counts[counts > 1])], ["ngram", "n"])

    rows = (
        texts.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram")
        .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram").limit(limit).toArrow()
    )
    return rows.column("ngram").to_numpy()[::-1]


def _sets(texts: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``doc_id, n_ngrams, digest, parts, prefix`` of every row; the prefix is rarest first."""
    order = np.argsort(frequent)
    shared = texts.sparkSession.sparkContext.broadcast((frequent[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rank = shared.value
        cuts = np.linspace(-(2.0**63), 2.0**63, PARTS + 1)[1:-1].astype(np.int64)
        for batch in text_batches(batches):
            sizes, digests, parts, prefixes = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = ngram_set(text, n)
                size = len(found)
                sizes.append(size)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if size else None)
                parts.append(np.diff([0, *np.searchsorted(found, cuts), size]).tolist())
                order = np.zeros(size, np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, found), len(common) - 1)
                    order = np.where(common[at] == found, rank[at] + 1, 0)
                keep = size - -(-size * percent // 100) + 1 if size else 0
                prefixes.append(found[np.argsort(order, kind="stable")[:keep]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(parts, pa.list_(pa.int32())), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_ngrams", "digest", "parts", "prefix"])

    return texts.mapInArrow(run, "doc_id long, n_ngrams long, digest binary, parts array<int>, "
                            "prefix array<long>")


def _needed(a: str, b: str, percent: int) -> Column:
    """The least overlap at which sets of these sizes reach the threshold."""
    return F.ceil(percent * (F.col(a) + F.col(b)) / (100 + percent))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two entries of one n-gram's list."""
    size, place = (lambda x: F.col(f"{x}.size")), (lambda x: F.col(f"{x}.place"))
    most = F.least(place(a), place(b)) + F.least(size(a) - place(a), size(b) - place(b))
    return (
        (100 * F.least(size(a), size(b)) >= percent * F.greatest(size(a), size(b)))
        & (most >= _needed(f"{a}.size", f"{b}.size", percent))
    )


def _apart(a: str, b: str) -> Column:
    """Suffix filter: how far two sets differ at least, from their counts by range of hashes."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y).cast("int")), F.lit(0),
                       lambda total, x: total + x)


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int):
    """The pairs ``(a, b)`` that reach the threshold, from their whole sets, as a stored table."""
    scratch = Scratch(texts.sparkSession, "verified_pairs")
    about = lambda x: classes.select(
        F.col("doc").alias(x), F.col("size").alias(f"{x}_size"), F.col("parts").alias(f"{x}_parts"))
    sizes = F.col("a_size") + F.col("b_size")
    left = scratch.store(
        pairs.join(about("a"), "a").join(about("b"), "b")
        .where(_apart("a_parts", "b_parts") <= sizes - 2 * _needed("a_size", "b_size", percent)).select("a", "b"), "pairs")
    # Stored, so that its size is known before texts move: a small one is broadcast.
    asked = scratch.store(
        left.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().coalesce(8), "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = [ngram_set(t, n) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc", "found"])

    sets = scratch.store(texts.join(asked, "doc_id", "left_semi").mapInArrow(
        run, "doc long, found array<long>"), "pair_sets")
    of = lambda x: sets.select(F.col("doc").alias(x), F.col("found").alias(f"{x}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    links = stored(left.join(of("a"), "a").join(of("b"), "b").where(
        (100 + percent) * both >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b"),
        "verified_links")
    scratch.drop("pairs", "asked", "pair_sets")
    return links


def near_copies(
    docs: DataFrame, n: int = 5, percent: int = 80, max_frequent: int = 1_000_000
) -> DataFrame:
    """``doc_id, n_ngrams, component_id`` of every row.

    Two documents link when their n-gram sets share at least ``percent`` of their union; a
    component is named by its smallest id. Texts without words link with nothing. A row with a
    null id has a null component. Rows that repeat an id are answered each. ``max_frequent``
    bounds the table of frequent n-grams that every task gets.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scratch = Scratch(docs.sparkSession, "near_copies")
    rows = scratch.store(_sets(texts, n, percent, _frequent(texts, n, max_frequent)), "ngram_sets")
    classes = scratch.store(
        rows.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
            F.min("doc_id").alias("doc"), F.count("*").alias("copies"),
            F.first("n_ngrams").alias("size"), F.first("parts").alias("parts"),
            F.first("prefix").alias("prefix")), "ngram_classes")
    digests = stored(rows.select("doc_id", "n_ngrams", "digest"), "set_digests")
    scratch.drop("ngram_sets")
    entries = classes.select("doc", "size", F.posexplode("prefix").alias("place", "ngram")).select(
        "ngram", F.struct("place", "size", "doc").alias("entry"))
    # The member that lists an n-gram earliest has the fewest rarer ones: the most typical.
    lists = entries.groupBy("ngram").agg(
        F.min("entry").alias("lead"), F.max("entry").alias("last")
    ).where("lead.doc != last.doc").drop("last")
    members = scratch.store(entries.join(lists, "ngram").where("entry.doc != lead.doc"), "shared_ngrams")
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    first = scratch.store(
        members.where(_may_link("entry", "lead", percent))
        .select(*pair("entry.doc", "lead.doc")).distinct(), "first_pairs")
    links = _verified(first, classes, texts, n, percent)
    # What is not in its list's main component is compared with the rest of the list.
    found = components(links)
    of = lambda x: found.select(F.col("node").alias(f"{x}_node"), F.col("component").alias(f"{x}_in"))
    # Coarser counts go with each entry, so that the join below only returns likely pairs.
    coarse = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 4), F.lit(4)), lambda i: F.least(
        sum((F.get("parts", i + k) for k in range(1, 4)), F.get("parts", i)), F.lit(127)
    ).cast("tinyint"))
    placed = (
        members.join(of("entry"), F.col("entry.doc") == F.col("entry_node"), "left")
        .join(of("lead"), F.col("lead.doc") == F.col("lead_node"), "left")
        .join(classes.select(F.col("doc").alias("of"), coarse.alias("coarse")),
              F.col("entry.doc") == F.col("of"))
        .select("ngram", F.struct("entry.*", "coarse").alias("entry"),
                F.coalesce("entry_in", "entry.doc").alias("group"),
                F.coalesce("lead_in", "lead.doc").alias("main")))
    placed = scratch.store(placed, "placed_ngrams")
    scratch.drop("shared_ngrams")
    apart = placed.where("group != main").select(
        "ngram", F.col("entry").alias("x"), F.col("group").alias("x_group"))
    rest = placed.select("ngram", F.col("entry").alias("y"), F.col("group").alias("y_group"),
                         (F.col("group") == F.col("main")).alias("y_main"))
    second = scratch.store(
        apart.join(rest, "ngram")
        .where((F.col("x_group") != F.col("y_group")) & (F.col("y_main") | F.expr("x.doc < y.doc"))
               & _may_link("x", "y", percent)
               & (_apart("x.coarse", "y.coarse") <= F.col("x.size") + F.col("y.size")
                  - 2 * _needed("x.size", "y.size", percent)))
        .select(*pair("x.doc", "y.doc")).distinct().join(first, ["a", "b"], "left_anti"), "second_pairs")
    scratch.drop("placed_ngrams", "first_pairs")
    found = stored(components(
        links.unionAll(_verified(second, classes, texts, n, percent))), "components")
    # Copies find their class by digest; only classes with copies are joined.
    repeated = stored(classes.where("copies > 1").select("digest", F.col("doc").alias("first_id")),
                      "repeated_sets")
    scratch.drop("ngram_classes", "second_pairs")
    return (
        digests.join(repeated, "digest", "left")
        .withColumn("node", F.expr("if(doc_id IS NULL, null, coalesce(first_id, doc_id))"))
        .join(found, "node", "left")
        .select("doc_id", "n_ngrams", F.coalesce("component", "node").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Rows with a null id stay.
    """
    copies = near_copies(docs, n, percent).where("component_id != doc_id").select(
        F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == F.col("copy_id"), "left_anti")
