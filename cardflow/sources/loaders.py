"""Loading raw fact files into clean tables, with a quarantine for rows that cannot be used.

Files are read under the declared schema and refused when their columns or types differ.
Each row gets the first reason that applies, or none; rows without a reason go unchanged to
the clean table and the others to the quarantine table, so every input row lands in
exactly one of the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.model import (
    ACCOUNT_STATUSES,
    ACCOUNTS_SCHEMA,
    PROPOSALS_SCHEMA,
    PURCHASE_OP_TYPES,
    PURCHASE_STATUSES,
    PURCHASES_SCHEMA,
)
from cardflow.sources.tables import scan_table


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    reason = None
    for cond, name in rules:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def _not_in(col: str, values) -> Column:
    return F.col(col).isNull() | ~F.col(col).isin(list(values))


def load_with_quarantine(
    raw: DataFrame,
    rules: list[tuple[Column, str]],
    clean_path: str,
    quarantine_path: str,
    quarantine_cols: list[str],
) -> DataFrame:
    """Split ``raw`` by ``rules`` into a clean table and a quarantine table; return the latter."""
    tagged = raw.withColumn("_reason", _first_reason(rules))  # cheap, so worked out twice
    tagged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
        clean_path
    )
    tagged.where(F.col("_reason").isNotNull()).select(
        *quarantine_cols, F.col("_reason").alias("reason")
    ).write.mode("overwrite").parquet(quarantine_path)
    return raw.sparkSession.read.parquet(quarantine_path)


def load_proposals(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Clean proposals: only rows without created_at are quarantined ('no_created_at')."""
    raw = scan_table(spark, raw_path, PROPOSALS_SCHEMA)
    rules = [(F.col("created_at").isNull(), "no_created_at")]
    return load_with_quarantine(
        raw, rules, os.path.join(out_dir, "card_proposals"),
        os.path.join(out_dir, "card_proposals_quarantine"), ["proposal_id", "loaded_at"],
    )


def load_accounts(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Clean accounts: no created_at, or a status other than the known codes, is quarantined."""
    raw = scan_table(spark, raw_path, ACCOUNTS_SCHEMA)
    rules = [
        (F.col("created_at").isNull(), "no_created_at"),
        (_not_in("status", ACCOUNT_STATUSES), "unknown_status"),
    ]
    return load_with_quarantine(
        raw, rules, os.path.join(out_dir, "card_accounts"),
        os.path.join(out_dir, "card_accounts_quarantine"), ["account_id", "loaded_at"],
    )


def load_purchases(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Clean purchases: no purchased_at, an unknown op_type or an unknown status is quarantined.

    Codes are compared exactly, so 'APPROVED' is quarantined.
    """
    raw = scan_table(spark, raw_path, PURCHASES_SCHEMA)
    rules = [
        (F.col("purchased_at").isNull(), "no_purchased_at"),
        (_not_in("op_type", PURCHASE_OP_TYPES), "unknown_op_type"),
        (_not_in("status", PURCHASE_STATUSES), "unknown_status"),
    ]
    return load_with_quarantine(
        raw, rules, os.path.join(out_dir, "card_purchases"),
        os.path.join(out_dir, "card_purchases_quarantine"), ["purchase_id", "updated_at"],
    )
