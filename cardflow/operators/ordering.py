"""Ordering of small report results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_small(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Order a bounded result (a mart, a series, a top-k list) in one partition.

    A global ``orderBy`` samples its input in an extra job to pick range boundaries; for a
    result whose size is bounded by months x sites x a small dimension, one partition sorted
    in place gives the same order without that pass. Aggregation upstream stays parallel.
    Keys sort ascending with nulls first, as ``orderBy`` does.
    """
    return df.repartition(1).sortWithinPartitions(*keys)


def distinct_sorted(df: DataFrame, group: str, value: str) -> DataFrame:
    """Each distinct non-null ``value`` per ``group`` with its ``position`` from 1.

    Text is ordered by code point. For values of report dimensions: months, products, sites.
    """
    order = Window.partitionBy(group).orderBy(value)
    return df.where(F.col(value).isNotNull()).select(group, value).distinct().select(
        group, F.row_number().over(order).alias("position"), value)
