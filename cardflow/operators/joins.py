"""Join operators for the funnel: first-seen lookups, day windows, aligned totals and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spread_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join where rows with a null key skip the shuffle.

    Such rows match nothing, and a shuffle join would send them all to one task. They are taken
    out before the join and added again with nulls in the columns of ``right``.
    """
    keys = list(keys)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    joined = left.where(complete).join(right, keys, "left")
    return joined.unionByName(left.where(~complete), allowMissingColumns=True)


def join_dealt(
    rows: DataFrame, lookup: DataFrame, key: str, deal_by: str, how: str = "inner", pieces: int = 16
) -> DataFrame:
    """Join ``rows`` with a smaller ``lookup`` on ``key`` when one key may hold very many rows.

    The rows of each key are dealt over ``pieces`` groups by the hash of ``deal_by``, and every row
    of ``lookup`` is copied to each group.
    """
    copies = lookup.withColumnRenamed(key, "_lookup_key").withColumn(
        "_lookup_piece", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
    piece = F.pmod(F.xxhash64(deal_by), F.lit(pieces)).cast("int")
    match = (F.col(key) == F.col("_lookup_key")) & (piece == F.col("_lookup_piece"))
    return rows.join(copies, match, how).drop("_lookup_key", "_lookup_piece")


def join_within_days(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_day: str,
    event_day: str,
    days: int,
) -> DataFrame:
    """Left join of events whose day lies from the anchor's day through ``days`` days later.

    Equal ``key`` plus a date range: planned as an equi-join with a residual condition,
    never a nested loop. Event filters belong on ``events`` before the call (an outer join
    must not drop anchors without events). Anchors with a null key match nothing and skip the
    shuffle. Pre-aggregate events to one row per key and day first when a key can be hot.
    """
    events = events.withColumnRenamed(key, "_ev_key")
    cond = (
        (F.col(key) == F.col("_ev_key"))
        & (F.col(event_day) >= F.col(anchor_day))
        & (F.col(event_day) <= F.date_add(F.col(anchor_day), days))
    )
    joined = anchors.where(F.col(key).isNotNull()).join(events, cond, "left").drop("_ev_key")
    return joined.unionByName(anchors.where(F.col(key).isNull()), allowMissingColumns=True)


def align_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Full outer join of two aggregates on ``keys``; missing counts become 0.

    Null keys never match, so a null key on both sides gives two rows.
    """
    l_alias, r_alias = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}") == F.col(f"_r.{k}")
        cond = c if cond is None else cond & c
    joined = l_alias.join(r_alias, cond, "full")
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    left_cols = [c for c in left.columns if c not in keys]
    right_cols = [c for c in right.columns if c not in keys]
    value_cols = []
    for c in left_cols:
        col = F.col(f"_l.{c}")
        value_cols.append((F.coalesce(col, F.lit(0)) if c in counts else col).alias(c))
    for c in right_cols:
        col = F.col(f"_r.{c}")
        value_cols.append((F.coalesce(col, F.lit(0)) if c in counts else col).alias(c))
    return joined.select(*key_cols, *value_cols)


def with_label(
    df: DataFrame, products: DataFrame, id_col: str = "product_id", label_col: str = "product_name"
) -> DataFrame:
    """Add the product's display name, falling back to the id's digits; null for a null id.

    Done after aggregation, so the join sees a few rows per month. The products side is a
    dimension of a dozen rows, unique by id, and goes out as a broadcast when Spark's size
    estimate allows.
    Does nothing when ``df`` has no ``id_col``.
    """
    if id_col not in df.columns:
        return df
    names = products.select(
        F.col("product_id").alias("_label_id"), F.col("product_name").alias("_label_name")
    )
    joined = df.join(names, F.col(id_col) == F.col("_label_id"), "left")
    label = F.when(
        F.col(id_col).isNotNull(),
        F.coalesce(F.col("_label_name"), F.col(id_col).cast("string")),
    )
    return joined.withColumn(label_col, label).drop("_label_id", "_label_name")


def densify(
    df: DataFrame,
    index: DataFrame,
    series_col: str,
    series: Sequence[str],
    values: Sequence[str],
    fill=None,
) -> DataFrame:
    """Complete ``index`` rows x ``series`` values in long form, filling gaps with ``fill``.

    ``series`` is a short caller-given list (the sites of a slice, the months of a period),
    so it travels as a literal and the grid needs no join of its own.
    """
    grid = index.withColumn(series_col, F.explode(F.array(*[F.lit(s) for s in series])))
    keys = [*index.columns, series_col]
    out = grid.join(df.select(*keys, *values), keys, "left")
    if fill is not None:
        out = out.fillna(fill, subset=list(values))
    return out


def in_values(col: Column, values: Sequence) -> Column:
    """Membership; an empty list or a null value matches nothing."""
    if not values:
        return F.lit(False)
    return F.coalesce(col.isin(list(values)), F.lit(False))
