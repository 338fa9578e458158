"""Aggregation operators: first-seen tables, split counts, exact percentiles, top-k and pivots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import since

# Percentiles as exact fractions (numerator, denominator) so ranks need no floating point.
MEDIAN = (1, 2)
P90 = (9, 10)
P99 = (99, 100)


def first_seen(
    df: DataFrame, keys: Sequence[str], ts: str, floor: date, count_col: str | None = None
) -> DataFrame:
    """Earliest ``ts`` on or after ``floor`` per key, and its month start.

    History before the floor is invisible; null keys form their own groups. Planned as a
    partial (map-side) plus final hash aggregate, so even a hot null key is combined
    before the shuffle.
    """
    aggs = [F.min(ts).alias("first_at")]
    if count_col:
        aggs.append(F.count("*").alias(count_col))
    out = df.where(since(ts, floor)).groupBy(*keys).agg(*aggs)
    return out.withColumn("first_month", F.trunc(F.to_date("first_at"), "month"))


def split_count(condition: Column, total: str, matching: str, remaining: str) -> list[Column]:
    """Total, matching and remaining row counts; a null condition counts as remaining."""
    return [
        F.count("*").alias(total),
        F.count_if(F.coalesce(condition, F.lit(False))).alias(matching),
        (F.count("*") - F.count_if(F.coalesce(condition, F.lit(False)))).alias(remaining),
    ]


def ceil_fraction(n: Column, fraction: tuple[int, int]) -> Column:
    """ceil(n * a / b) in exact integer arithmetic."""
    a, b = fraction
    x = n * F.lit(a) + F.lit(b - 1)
    return ((x - F.pmod(x, F.lit(b))) / F.lit(b)).cast("bigint")


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: dict[str, tuple[int, int]],
    count_col: str = "n",
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value v with count(<= v) >= q * n.

    The rows are first collapsed to a histogram of (group, value) counts with a map-side
    combine, so a hot group reaches the window as its distinct values, not its rows. A
    running count over the sorted histogram then locates each rank.
    """
    g = list(group_cols)
    hist = df.where(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(
        F.count("*").alias("_c")
    )
    running = Window.partitionBy(*g).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*g)
    hist = hist.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(whole)
    )
    aggs = [F.first("_n").alias(count_col)]
    for name, frac in fractions.items():
        rank = ceil_fraction(F.col("_n"), frac)
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value_col))).alias(name))
    return hist.groupBy(*g).agg(*aggs)


def top_k_with_ties(
    df: DataFrame, group_cols: Sequence[str], order_col: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked at most ``k`` by ``order_col`` descending within each group, ties all kept.

    rank = 1 + number of rows in the group with a strictly larger value. Spark plans the
    ``rank <= k`` filter with a partial group limit before the shuffle, so a hot group
    ships at most k rows (plus ties) per map partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    ranked = df.withColumn(rank_col, F.rank().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def exact_sum(c: Column | str) -> Column:
    """Exact DECIMAL(28,2) sum of money; 0 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(28,2)")
