"""The nightly run, which publishes all marts together or none.

Each run writes to a folder of its own and publishes by adding one record::

    out/runs/<run>/tables/      clean tables, and quarantined rows with a reason
    out/runs/<run>/marts/       one table per mart
    out/runs/<run>/checks/      the result of every check
    out/published/              a record per publication; the one with the greatest number counts

Adding a record is one file that appears whole or not at all. So readers see the marts of one run,
and a failed check or a run that stops leaves the earlier ones as they are. Folders of earlier
runs are kept.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cardflow.functions.dates import date_lit
from cardflow.model import MART_NAMES, MART_SCHEMAS, TABLE_SCHEMAS, Period
from cardflow.plans import analytics
from cardflow.plans.refresh import materialize_marts
from cardflow.sources import loaders
from cardflow.sources.tables import CardTables, read_table, table_path

RECORD_SCHEMA = "number long, run string, as_of date"


def load_clean_tables(spark: SparkSession, tables_dir: str, out: str) -> CardTables:
    """Load the raw tables into clean ones under ``out`` and return those."""
    for name, load in (("card_proposals", loaders.load_proposals),
                       ("card_accounts", loaders.load_accounts),
                       ("card_purchases", loaders.load_purchases)):
        load(spark, table_path(tables_dir, name), out)

    def open_(name: str) -> DataFrame:
        if name == "products":
            return read_table(spark, tables_dir, "card_products")
        stored = CardTables.STORED[name]
        return spark.read.schema(TABLE_SCHEMAS[stored]).parquet(os.path.join(out, stored))

    return CardTables(open_=open_)


def _newest(spark: SparkSession, out: str) -> T.Row | None:
    try:
        records = spark.read.schema(RECORD_SCHEMA).json(os.path.join(out, "published"))
    except AnalysisException:  # nothing was published yet
        return None
    return records.orderBy(F.desc("number"), F.desc("run")).first()


def published_marts(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The marts that were published last; empty ones if there are none yet."""
    newest = _newest(spark, out)
    if newest is None:
        return {m: spark.createDataFrame([], MART_SCHEMAS[m]) for m in MART_NAMES}
    marts = os.path.join(out, "runs", newest.run, "marts")
    return {m: spark.read.schema(MART_SCHEMAS[m]).parquet(os.path.join(marts, m)) for m in MART_NAMES}


def mart_measures(df: DataFrame) -> list[str]:
    """The numeric columns of a mart other than the product id."""
    return [f.name for f in df.schema if isinstance(f.dataType, T.NumericType)
            and f.name != "product_id"]


def stacked(marts: dict[str, DataFrame]) -> DataFrame:
    """All marts as ``mart, month, site, part, measure, value``; part is the card type or product."""
    out = None
    for name, df in marts.items():
        part = next((c for c in ("card_type", "product_id") if c in df.columns), None)
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                           for m in mart_measures(df)])
        rows = df.select(
            F.lit(name).alias("mart"), "month", "site",
            (F.col(part) if part else F.lit(None)).cast("string").alias("part"), F.inline(values))
        out = rows if out is None else out.unionByName(rows)
    return out


def nightly_run(
    spark: SparkSession, tables_dir: str, out: str, as_of: date | None = None,
    check: Callable[[dict[str, DataFrame], DataFrame], DataFrame] = analytics.mart_reconciliation,
) -> DataFrame:
    """Load the raw tables, build and check the marts, publish them if every check holds.

    Returns the marts that are published afterwards, stacked: after a failed check these are the
    earlier ones.
    """
    as_of = as_of or date.today()
    period, run = Period.trailing(as_of), f"{as_of.isoformat()}-{uuid.uuid4().hex}"
    root = os.path.join(out, "runs", run)
    tables = load_clean_tables(spark, tables_dir, os.path.join(root, "tables"))
    marts = materialize_marts(spark, tables, period, os.path.join(root, "marts"))
    checks = check(marts, analytics.volume_by_product(tables, period))
    checks.write.parquet(os.path.join(root, "checks"))
    results = spark.read.schema(checks.schema).parquet(os.path.join(root, "checks"))
    if results.where("ok IS NOT true").isEmpty():
        newest = _newest(spark, out)
        record = spark.range(1).select(
            F.lit(newest.number + 1 if newest else 1).cast("long").alias("number"),
            F.lit(run).alias("run"), date_lit(as_of).alias("as_of"))
        record.coalesce(1).write.mode("append").json(os.path.join(out, "published"))
    return stacked(published_marts(spark, out))
