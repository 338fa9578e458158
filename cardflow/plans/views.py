"""Dashboard views: slices of the marts, KPI totals and chart series.

Views read only the marts of one snapshot. A site and month range narrow every mart; a
product name narrows proposal_activity, monthly_issuances and early_spend; a card type
narrows purchase_volume; adoption_rate takes neither. Chart grids (month x series) are
built with ``pivot`` over the requested series and turned back into long form with
``unpivot``, so no grid needs a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.numbers import (
    compact_number,
    mean_half_up,
    percent_label,
    round_whole,
)
from cardflow.model import Slice
from cardflow.operators.joins import in_values
from cardflow.operators.ordering import distinct_sorted, sort_small


def slice_condition(s: Slice, product: bool = False, card_type: bool = False) -> Column:
    """Row predicate of a slice for one mart (see the module docstring)."""
    cond = in_values(F.col("site"), s.sites)
    if s.first_month is not None:
        cond = cond & (F.col("month") >= F.lit(s.first_month))
    if s.last_month is not None:
        cond = cond & (F.col("month") <= F.lit(s.last_month))
    if product and s.product_name is not None:
        cond = cond & (F.col("product_name") == F.lit(s.product_name))
    if card_type and s.card_type is not None:
        cond = cond & (F.col("card_type") == F.lit(s.card_type))
    return F.coalesce(cond, F.lit(False))


def slice_mart(mart: DataFrame, s: Slice) -> DataFrame:
    """Mart rows inside the slice, unchanged; the filters that fit the mart's columns apply."""
    product = "product_name" in mart.columns
    card = "card_type" in mart.columns
    return mart.where(slice_condition(s, product=product, card_type=card))


def _pivot_long(
    cells: DataFrame, series_col: str, value_col: str, series: Sequence[str], fill
) -> DataFrame:
    """Complete observed months x ``series`` from (month, series, value) cells, in long form."""
    if not series:
        return cells.select("month", series_col, value_col).where(F.lit(False))
    wide = cells.groupBy("month").pivot(series_col, list(series)).agg(F.first(value_col))
    names = [c for c in wide.columns if c != "month"]
    if fill is not None:
        wide = wide.fillna(fill, subset=names)
    return wide.unpivot(["month"], [wide[n] for n in names], series_col, value_col)


def proposal_series(m1: DataFrame, s: Slice) -> DataFrame:
    """First and repeat proposals per month with at least one sliced row."""
    rows = slice_mart(m1, s)
    out = rows.groupBy("month").agg(
        F.sum("first_proposals").cast("bigint").alias("first_proposals"),
        F.sum("repeat_proposals").cast("bigint").alias("repeat_proposals"),
    )
    return out.transform(sort_small, "month")


def issuance_series(m2: DataFrame, s: Slice) -> DataFrame:
    """Issuances per observed month and every selected site, 0 where a site has none."""
    cells = slice_mart(m2, s).groupBy("month", "site").agg(
        F.sum("issuances").cast("bigint").alias("issuances")
    )
    out = _pivot_long(cells, "site", "issuances", list(s.sites), 0)
    return out.select("month", "site", F.col("issuances").cast("bigint")).transform(sort_small, "month", "site")


def volume_series(m3: DataFrame, s: Slice) -> DataFrame:
    """Approved volume per observed month and selected site, whole dollars (halves up)."""
    cells = slice_mart(m3, s).groupBy("month", "site").agg(
        round_whole(F.sum(F.coalesce(F.col("volume_usd").cast("decimal(38,2)"), F.lit(0))))
        .alias("volume_usd")
    )
    out = _pivot_long(cells, "site", "volume_usd", list(s.sites), 0)
    return out.select("month", "site", F.col("volume_usd").cast("bigint")).transform(sort_small, "month", "site")


def early_spend_series(m4: DataFrame, s: Slice) -> DataFrame:
    """Unweighted mean of per-site average early spend, per month and product name.

    Each site row counts once whatever its cohort size, so this cannot be recomputed from
    raw totals. Gaps (a name with no row in a month) stay null.
    """
    rows = slice_mart(m4, s)
    spend = F.coalesce(F.col("avg_spend_usd").cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
    cells = rows.groupBy("month", "product_name").agg(
        mean_half_up(F.sum(spend), F.count("*")).alias("avg_spend_usd")
    )
    # Names stay values, whatever they are called. The cells are one mart's: a few per name.
    months = F.array_sort(F.collect_set("month").over(Window.partitionBy(F.lit(1))))
    out = cells.withColumn("months", months).groupBy("product_name").agg(
        F.first("months").alias("months"),
        F.map_from_entries(F.collect_list(F.struct("month", "avg_spend_usd"))).alias("spend"),
    ).select("product_name", "spend", F.explode("months").alias("month")).select(
        "month", "product_name", F.try_element_at("spend", F.col("month")).alias("avg_spend_usd"))
    return out.select(
        "month", "product_name", F.col("avg_spend_usd").cast("double")
    ).transform(sort_small, "month", F.col("product_name").asc_nulls_first())


def adoption_series(m5: DataFrame, s: Slice) -> DataFrame:
    """Adoption per observed month and selected site; null where the mart has no value."""
    rows = slice_mart(m5, Slice(s.sites, s.first_month, s.last_month))
    cells = rows.groupBy("month", "site").agg(F.max("adoption_pct").alias("adoption_pct"))
    out = _pivot_long(cells, "site", "adoption_pct", list(s.sites), None)
    return out.select("month", "site", F.col("adoption_pct").cast("double")).transform(sort_small, 
        "month", "site"
    )


KPI_COLUMNS = [
    "proposals",
    "first_proposals",
    "repeat_proposals",
    "issuances",
    "volume_usd",
    "mean_adoption_pct",
]


def kpi_summary(marts: dict[str, DataFrame], s: Slice) -> DataFrame:
    """One row of slice totals with display labels.

    The four sliced marts are stacked into one frame and summed in a single aggregate, so
    the row needs no join. Mean adoption averages only values above 0 (0 when none).
    """
    m1 = slice_mart(marts["proposal_activity"], s).select(
        "proposals", "first_proposals", "repeat_proposals"
    )
    m2 = slice_mart(marts["monthly_issuances"], s).select("issuances")
    m3 = slice_mart(marts["purchase_volume"], s).select(
        F.col("volume_usd").cast("decimal(38,2)").alias("volume_usd")
    )
    m5 = slice_mart(marts["adoption_rate"], Slice(s.sites, s.first_month, s.last_month)).select(
        F.col("adoption_pct").cast("decimal(38,2)").alias("adoption")
    )
    stacked = m1.unionByName(m2, allowMissingColumns=True).unionByName(
        m3, allowMissingColumns=True
    ).unionByName(m5, allowMissingColumns=True)
    positive = F.when(F.col("adoption") > 0, F.col("adoption"))
    totals = stacked.agg(
        F.coalesce(F.sum("proposals"), F.lit(0)).cast("bigint").alias("proposals"),
        F.coalesce(F.sum("first_proposals"), F.lit(0)).cast("bigint").alias("first_proposals"),
        F.coalesce(F.sum("repeat_proposals"), F.lit(0)).cast("bigint").alias("repeat_proposals"),
        F.coalesce(F.sum("issuances"), F.lit(0)).cast("bigint").alias("issuances"),
        F.coalesce(F.sum("volume_usd"), F.lit(0)).alias("_volume"),
        F.coalesce(F.avg(positive), F.lit(0)).alias("_adoption"),
        F.coalesce(F.sum(positive).cast("double") / F.nullif(F.count(positive), F.lit(0)), F.lit(0.0))
        .alias("mean_adoption_pct"),
    )
    return totals.select(
        *KPI_COLUMNS[:4],
        F.col("_volume").cast("double").alias("volume_usd"),
        "mean_adoption_pct",
        compact_number("proposals").alias("proposals_label"),
        compact_number("first_proposals").alias("first_label"),
        compact_number("repeat_proposals").alias("repeat_label"),
        compact_number("issuances").alias("issuances_label"),
        compact_number("_volume", money=True).alias("volume_label"),
        percent_label(F.col("_adoption")).alias("adoption_label"),
    )


def dashboard_views(marts: dict[str, DataFrame], s: Slice) -> DataFrame:
    """Every number of the dashboard for one slice, stacked as (view, month, series, value)."""
    kpi = kpi_summary(marts, s)
    kpi_long = kpi.select(
        F.lit("kpi").alias("view"),
        F.lit(None).cast("string").alias("month"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value"))
                    for c in KPI_COLUMNS
                ]
            )
        ).alias("_kv"),
    ).select("view", "month", "_kv.series", "_kv.value")

    props = proposal_series(marts["proposal_activity"], s)
    props_long = props.select(
        F.lit("proposals").alias("view"),
        "month",
        F.explode(
            F.array(
                F.struct(F.lit("first").alias("series"),
                         F.col("first_proposals").cast("double").alias("value")),
                F.struct(F.lit("repeat").alias("series"),
                         F.col("repeat_proposals").cast("double").alias("value")),
            )
        ).alias("_kv"),
    ).select("view", "month", "_kv.series", "_kv.value")

    def by_site(df: DataFrame, view: str, value: str) -> DataFrame:
        return df.select(
            F.lit(view).alias("view"), "month", F.col("site").alias("series"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        kpi_long,
        props_long,
        by_site(issuance_series(marts["monthly_issuances"], s), "issuances", "issuances"),
        by_site(volume_series(marts["purchase_volume"], s), "volume", "volume_usd"),
        by_site(adoption_series(marts["adoption_rate"], s), "adoption", "adoption_pct"),
        early_spend_series(marts["early_spend"], s).select(
            F.lit("early_spend").alias("view"), "month",
            F.col("product_name").alias("series"),
            F.col("avg_spend_usd").cast("double").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_labels(proposals: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Every product id seen on proposals or accounts with its display name and a known flag."""
    ids = proposals.select("product_id").union(accounts.select("product_id")).distinct()
    names = products.select(
        F.col("product_id").alias("_pid"), F.col("product_name").alias("_pname")
    )
    joined = ids.join(names, F.col("product_id") == F.col("_pid"), "left")
    return joined.select(
        "product_id",
        F.when(
            F.col("product_id").isNotNull(),
            F.coalesce(F.col("_pname"), F.col("product_id").cast("string")),
        ).alias("product_name"),
        F.when(F.col("product_id").isNotNull(), F.col("_pid").isNotNull()).alias("known"),
    ).transform(sort_small, "product_id")


def dashboard_filters(marts: dict[str, DataFrame], sites: Sequence[str]) -> DataFrame:
    """The choices of each dashboard filter: what the marts hold for ``sites``, in order."""
    filters = {"month": "month", "product_name": "product", "card_type": "card_type"}
    rows = [
        df.where(in_values(F.col("site"), sites)).select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("filter"), F.col(c).alias("value"))
            for c, name in filters.items() if c in df.columns])))
        for df in marts.values()
    ]
    return distinct_sorted(reduce(DataFrame.unionByName, rows), "filter", "value")
