"""Refreshing the marts: one table per mart, snapshot metadata, status rows and restarts.

Output layout under a location ``out``::

    out/<mart>/                 one Parquet (or JSON) table per mart
    out/snapshot_metadata/      one row: period, as_of and refresh time
    out/_complete/<mart>/       completion record written after the mart's table

A mart counts as finished only when its completion record says so for the same as_of;
the record is reset before a mart is rewritten, so a run that stops during a write leaves
that mart unfinished and a restart rewrites it whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardflow.functions.dates import date_lit, on_dates
from cardflow.model import DEFAULT_FLOOR, EARLY_SPEND_DAYS, MART_NAMES, MART_SCHEMAS, Period
from cardflow.operators.versions import approved_purchases
from cardflow.plans import marts as M
from cardflow.sources.sinks import export_json, write_table
from cardflow.sources.tables import CardTables

STATUS_SCHEMA = "mart string, ok boolean, rows bigint, error string"
RESUME_SCHEMA = "mart string, action string, rows bigint, ok boolean"
EXPORT_SCHEMA = "mart string, rows bigint"


@dataclass
class MartPlan:
    """The five marts of one period as lazy DataFrames, sharing one purchases dedup."""

    frames: dict[str, Callable[[], DataFrame]]
    shared: list[DataFrame]

    def release(self) -> None:
        for df in self.shared:
            df.unpersist()


def plan_marts(
    tables: CardTables,
    period: Period,
    floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
    share_purchases: bool = True,
) -> MartPlan:
    """Build the marts; with ``share_purchases`` the current approved purchases of the period and the
    ``days`` after it are deduplicated once and kept (memory, spilling to disk) for
    purchase_volume and early_spend."""
    shared: list[DataFrame] = []
    approved = None
    if share_purchases:
        with suppress(AnalysisException):  # marts that need purchases then fail on their own
            approved = approved_purchases(
                tables.purchases, ["account_id", "site", "card_type", "amount_usd", "purchased_at"]
            ).where(on_dates("purchased_at", period.start, period.end + timedelta(days=days))).persist()
            shared.append(approved)
    frames = {
        "proposal_activity": lambda: M.proposal_activity(tables, period, floor),
        "monthly_issuances": lambda: M.monthly_issuances(tables, period),
        "purchase_volume": lambda: M.purchase_volume(tables, period, approved),
        "early_spend": lambda: M.early_spend(tables, period, days, approved),
        "adoption_rate": lambda: M.adoption_rate(tables, period, floor),
    }
    return MartPlan(frames, shared)


def snapshot_metadata(
    spark: SparkSession, period: Period, as_of: date, now: datetime | None = None
) -> DataFrame:
    """One row describing a snapshot: first and last month, as_of and the refresh time (UTC)."""
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    stamp = F.expr(f"TIMESTAMP_NTZ '{now.isoformat(sep=' ')}'")
    return spark.range(1).select(
        F.lit(period.first_month).alias("first_month"),
        F.lit(period.last_month).alias("last_month"),
        date_lit(as_of).alias("as_of"),
        stamp.alias("refreshed_at"),
        F.date_format(stamp, "dd/MM/yyyy HH:mm").alias("refreshed_label"),
    )


def _mark(spark: SparkSession, out: str, mart: str, state: str, as_of: date, rows: int) -> None:
    rec = spark.range(1).select(
        F.lit(mart).alias("mart"), F.lit(state).alias("state"),
        date_lit(as_of).alias("as_of"), F.lit(rows).cast("bigint").alias("rows"),
    )
    rec.coalesce(1).write.mode("overwrite").json(os.path.join(out, "_complete", mart))


def completed_marts(spark: SparkSession, out: str, as_of: date) -> dict[str, int]:
    """Marts whose completion record says complete for ``as_of``, with their row counts."""
    done: dict[str, int] = {}
    for mart in MART_NAMES:
        try:
            recs = spark.read.schema("mart string, state string, as_of date, rows bigint").json(
                os.path.join(out, "_complete", mart)
            ).collect()
        except AnalysisException:
            continue
        for r in recs:
            if r["state"] == "complete" and r["as_of"] == as_of:
                done[mart] = int(r["rows"])
    return done


def _readable(spark: SparkSession, out: str, name: str, fmt: str) -> bool:
    try:
        return bool(spark.read.format(fmt).load(os.path.join(out, name)).take(1))
    except AnalysisException:
        return False


def _write_mart(
    spark: SparkSession, plan: MartPlan, mart: str, out: str, as_of: date, fmt: str
) -> tuple[bool, int, str | None]:
    path = os.path.join(out, mart)
    _mark(spark, out, mart, "started", as_of, 0)
    try:
        rows = write_table(plan.frames[mart](), path, fmt)
        _mark(spark, out, mart, "complete", as_of, rows)
        return True, rows, None
    except Exception as exc:  # one failed mart must not stop the others
        empty = spark.createDataFrame([], MART_SCHEMAS[mart])
        empty.write.mode("overwrite").format(fmt).save(path)
        return False, 0, f"{type(exc).__name__}: {exc}"


def materialize_marts(
    spark: SparkSession,
    tables: CardTables,
    period: Period,
    out: str,
    floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
    names: tuple[str, ...] = MART_NAMES,
) -> dict[str, DataFrame]:
    """Write the marts ``names`` of one period under ``out`` and return them read back.

    Views that read a mart more than once then use one snapshot instead of recomputing the
    mart (and the purchases de-duplication under it) in every branch. The writes are
    submitted together from threads so independent stages run side by side.
    """
    both = {"purchase_volume", "early_spend"} <= set(names)
    plan = plan_marts(tables, period, floor, days, share_purchases=both)

    def write(m: str) -> None:
        plan.frames[m]().write.mode("overwrite").parquet(os.path.join(out, m))

    try:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for f in [pool.submit(write, m) for m in names]:
                f.result()
    finally:
        plan.release()
    return {m: spark.read.schema(MART_SCHEMAS[m]).parquet(os.path.join(out, m)) for m in names}


def dashboard_refresh(
    spark: SparkSession,
    tables: CardTables,
    out: str,
    as_of: date | None = None,
    floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
    fmt: str = "parquet",
    marts: tuple[str, ...] = MART_NAMES,
) -> DataFrame:
    """Compute and write the five marts and the snapshot metadata; one status row per mart.

    A failed mart is written as an empty table with its schema and reported with ok false;
    the other marts still run.
    """
    as_of = as_of or date.today()
    period = Period.trailing(as_of)
    plan = plan_marts(tables, period, floor, days)
    try:
        with ThreadPoolExecutor(max_workers=max(1, len(marts))) as pool:
            results = [pool.submit(_write_mart, spark, plan, m, out, as_of, fmt) for m in marts]
            status = [(m, *f.result()) for m, f in zip(marts, results)]
    finally:
        plan.release()
    meta = snapshot_metadata(spark, period, as_of)
    meta.coalesce(1).write.mode("overwrite").format(fmt).save(os.path.join(out, "snapshot_metadata"))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def dashboard_refresh_resume(
    spark: SparkSession,
    tables: CardTables,
    out: str,
    as_of: date | None = None,
    floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
    fmt: str = "parquet",
) -> DataFrame:
    """Finish a refresh that stopped part-way: keep completed marts, rewrite all others.

    Afterwards every mart table equals an uninterrupted refresh for ``as_of``; the snapshot
    metadata is written once all five are complete. Running it again keeps everything.
    """
    as_of = as_of or date.today()
    period = Period.trailing(as_of)
    done = completed_marts(spark, out, as_of)
    todo = [m for m in MART_NAMES if m not in done]
    plan = plan_marts(tables, period, floor, days, share_purchases=bool(
        {"purchase_volume", "early_spend"} & set(todo)
    ))
    status = []
    try:
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            written = {m: pool.submit(_write_mart, spark, plan, m, out, as_of, fmt) for m in todo}
            for mart in MART_NAMES:
                if mart in done:
                    status.append((mart, "kept", done[mart], True))
                else:
                    ok, rows, _ = written[mart].result()
                    status.append((mart, "written", rows, ok))
    finally:
        plan.release()
    if all(s[3] for s in status) and (todo or not _readable(spark, out, "snapshot_metadata", fmt)):
        meta = snapshot_metadata(spark, period, as_of)
        meta.coalesce(1).write.mode("overwrite").format(fmt).save(
            os.path.join(out, "snapshot_metadata")
        )
    return spark.createDataFrame(status, RESUME_SCHEMA)


def snapshot_export(
    spark: SparkSession,
    tables: CardTables,
    out: str,
    as_of: date | None = None,
    floor: date = DEFAULT_FLOOR,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Export the five marts as line-delimited JSON, one folder per mart, for the chart page.

    Null fields are written as JSON null and text keeps its characters (UTF-8, accents
    unescaped). Returns the number of records written per mart.
    """
    as_of = as_of or date.today()
    period = Period.trailing(as_of)
    plan = plan_marts(tables, period, floor, days)
    try:
        with ThreadPoolExecutor(max_workers=len(MART_NAMES)) as pool:
            written = {
                m: pool.submit(export_json, plan.frames[m](), os.path.join(out, m))
                for m in MART_NAMES
            }
            counts = [(m, written[m].result()) for m in MART_NAMES]
    finally:
        plan.release()
    snapshot_metadata(spark, period, as_of).coalesce(1).write.mode("overwrite").option(
        "ignoreNullFields", "false"
    ).json(os.path.join(out, "snapshot_metadata"))
    return spark.createDataFrame(counts, EXPORT_SCHEMA)


DEFAULT_PERIOD_SQL = """
SELECT date_format(created_at, 'yyyy-MM') AS month, site, count(*) AS issuances
FROM card_accounts
WHERE to_date(created_at) BETWEEN :start AND :end
GROUP BY 1, 2
ORDER BY 1, 2
"""


def period_bound_sql(
    spark: SparkSession, tables: CardTables, period: Period, sql: str = DEFAULT_PERIOD_SQL
) -> DataFrame:
    """Run caller SQL over the card tables with ``:start`` and ``:end`` bound to the period.

    The dates are bound as typed parameters, never spliced into the text.
    """
    tables.register_views()
    return spark.sql(sql, args={"start": period.start, "end": period.end})
