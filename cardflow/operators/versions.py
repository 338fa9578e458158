"""Current state of versioned tables.

Purchases arrive as versions: a purchase id may have a pending row and a later final row,
and any version may be re-delivered as an exact copy. Every report counts each operation
once, at its latest version. Accounts may be loaded twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``key``: the first by ``order``.

    Planned as a hash shuffle on the key plus a per-partition sort. The first row is found as the
    one without a row before it: for a limit on a rank, Spark would also sort each part of the
    input before the shuffle, which takes memory and drops hardly any row, as the few versions of
    an operation or account seldom lie in one part.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_newer", F.lag(F.lit(True)).over(w)).where(
        F.col("_newer").isNull()).drop("_newer")


def current_purchases(purchases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per purchase_id at its greatest updated_at.

    Rows equal in (purchase_id, updated_at) are copies, so the pick is unique. Pass
    ``columns`` to shuffle only what the caller needs.
    """
    if columns is not None:
        wanted = list(dict.fromkeys(["purchase_id", "updated_at", *columns]))
        purchases = purchases.select(*wanted)
    return latest_version(purchases, "purchase_id", [F.col("updated_at").desc()])


def is_approved_purchase() -> Column:
    """op_type exactly 'purchase' and status exactly 'approved' (case matters)."""
    return (F.col("op_type") == F.lit("purchase")) & (F.col("status") == F.lit("approved"))


def approved_purchases(purchases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current versions that are approved purchases; refunds, reversals and other statuses drop."""
    cols = None if columns is None else [*columns, "op_type", "status"]
    return current_purchases(purchases, cols).where(is_approved_purchase())


def dedup_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account_id: the latest loaded_at, ties broken by the remaining columns."""
    order = [
        F.col("loaded_at").desc(),
        F.col("created_at").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("site").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
    ]
    return latest_version(accounts, "account_id", order)


def account_issue_dates(accounts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Per non-null account_id, its earliest non-null created_at (``issued_at``) and date.

    ``extra`` columns are taken from that earliest row (the smallest values on a tie).
    """
    rows = accounts.where(F.col("account_id").isNotNull() & F.col("created_at").isNotNull())
    if extra:
        first = F.min(F.struct("created_at", *extra)).alias("_first")
        out = rows.groupBy("account_id").agg(first)
        out = out.select(
            "account_id",
            F.col("_first.created_at").alias("issued_at"),
            *[F.col(f"_first.{c}").alias(c) for c in extra],
        )
    else:
        out = rows.groupBy("account_id").agg(F.min("created_at").alias("issued_at"))
    return out.withColumn("issued_on", F.to_date("issued_at"))
