"""Reading the card tables.

Each table is one Parquet dataset named after the table inside a folder. Reads are lazy;
Catalyst prunes columns and pushes the date filters of each report into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardflow.model import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Refuse (raise) rather than coerce a table whose columns or types differ."""
    if not _same_fields(df.schema, declared):
        raise SchemaMismatch(
            f"{what}: expected {declared.simpleString()}, found {df.schema.simpleString()}"
        )
    return df


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema`` the stored columns and types must match it exactly."""
    df = spark.read.parquet(path)
    if schema is not None:
        check_schema(df, schema, path)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read a card table under its declared schema.

    By default the declared schema is handed to the reader, which skips inferring it from
    the file footers; a stored column of another type then fails when read. ``strict``
    instead compares the stored schema first and refuses any difference up front.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if strict:
        return scan_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class CardTables:
    """The input tables of the card funnel.

    Each is opened when it is first used, so a missing table only fails what needs it.
    """

    NAMES = ("proposals", "accounts", "purchases", "products", "changes", "abroad")
    STORED = {n: f"card_{n}" for n in NAMES} | {
        "changes": "card_account_changes", "abroad": "card_accounts_abroad"}

    def __init__(self, *tables: DataFrame, open_: Callable[[str], DataFrame] | None = None,
                 **named: DataFrame):
        self._tables = dict(zip(self.NAMES, tables, strict=False)) | named
        self._open = open_

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> CardTables:
        return cls(open_=lambda name: read_table(spark, tables_dir, cls.STORED[name]))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            if not self._open:
                raise AttributeError(f"the table {name} was not given")
            self._tables[name] = self._open(name)
        return self._tables[name]

    def with_(self, **tables: DataFrame) -> CardTables:
        return CardTables(open_=self._open, **(self._tables | tables))

    def register_views(self) -> None:
        """Expose the tables to ``spark.sql`` under their stored names."""
        self.proposals.createOrReplaceTempView("card_proposals")
        self.accounts.createOrReplaceTempView("card_accounts")
        self.purchases.createOrReplaceTempView("card_purchases")
        self.products.createOrReplaceTempView("card_products")
