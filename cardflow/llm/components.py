"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.common import Scratch


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links(a, b)``, the smallest node naming it.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. The number of rounds grows with the logarithm of
    the longest chain. Minima are taken before rows are shuffled, and joins on a node with very
    many links can be split, so no task gathers a component.
    """
    scratch, done = Scratch(links.sparkSession, "components"), 0
    edges = scratch.store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "round_0")
    mark = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
    before = mark(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(
            F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.store(
            smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct(),
            f"round_{done + 1}")
        scratch.drop(f"round_{done}")
        done += 1
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
