"""Removing customers from all card tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import join_dealt
from cardflow.sources.tables import CardTables


def _without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not among ``ids``; rows without a key stay and skip the shuffle."""
    known = join_dealt(rows.where(F.col(key).isNotNull()), ids, key, "loaded_at", "left_anti")
    return known.unionAll(rows.where(F.col(key).isNull()))


def erase_customers(tables: CardTables, requests: DataFrame, out: str) -> DataFrame:
    """Write every card table anew under ``out`` without the customers in ``requests(customer_id)``.

    Their proposals and accounts go by customer, and purchases and status changes by the accounts
    that go. Rows without that id and all repeated rows stay as they are. Returns the rows of each
    table before, erased and left. The given tables are not touched; to erase from them, replace
    them by the new ones once all five are written.
    """
    spark = requests.sparkSession
    people = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    held = [t.join(people, "customer_id", "left_semi").select("account_id")
            for t in (tables.accounts, tables.abroad)]
    accounts = reduce(DataFrame.unionAll, held).where("account_id IS NOT NULL").distinct()
    counts = []
    for name, ids, key in (
        ("proposals", people, "customer_id"), ("accounts", people, "customer_id"),
        ("abroad", people, "customer_id"), ("changes", accounts, "account_id"),
        ("purchases", accounts, "account_id"),
    ):
        table, stored = getattr(tables, name), CardTables.STORED[name]
        path = os.path.join(out, f"{stored}.parquet")
        _without(table, ids, key).write.parquet(path)
        before, left = table.count(), spark.read.schema(table.schema).parquet(path).count()
        counts.append((stored, before, before - left, left))
    return spark.createDataFrame(
        counts, "table_name string, rows_before long, rows_erased long, rows_left long")
