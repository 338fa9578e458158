"""Physical plans: filters reach the scan, no nested loops, no Python rows, no cartesian joins."""

import contextlib
import io

import pytest

from cardflow import jobs
from tests.conftest import data_dir

PY_EXEC = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
LOOPS = ("BroadcastNestedLoopJoin", "CartesianProduct")

CHECKED = [
    "proposal_activity", "monthly_issuances", "purchase_volume", "early_spend", "adoption_rate",
    "kpi_summary", "dashboard_views", "volume_by_product", "duplicate_charge_detection",
    "cohort_retention", "ticket_percentiles", "top_accounts_by_volume", "issuance_grid_densify",
    "volume_year_over_year", "rolling_volume_3m", "daily_volume_anomalies", "funnel_summary",
    "mart_reconciliation", "customer_funnel_stage", "purchases_before_issuance",
    "proposal_to_account_conversion", "account_early_spend", "data_quality_report",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_and_no_loops(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(op in text for op in PY_EXEC), name
    assert not any(op in text for op in LOOPS), name


def test_period_filters_reach_the_scan(spark):
    text = plan(jobs.monthly_issuances(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(created_at" in p and "LessThan(created_at" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.monthly_issuances(spark, data_dir("sf0.001")))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "loaded_at" not in schema and "status" not in schema


def test_early_spend_interval_join_is_an_equi_join(spark):
    text = plan(jobs.early_spend(spark, data_dir("sf0.001")))
    assert ("SortMergeJoin" in text) or ("BroadcastHashJoin" in text) or ("ShuffledHashJoin" in text)


@pytest.mark.parametrize("name", [
    "merchant_directory", "purchases_before_issuance", "volume_year_over_year", "rolling_volume_3m",
    "daily_volume_anomalies", "mart_restatement_diff", "purchases_while_blocked",
    "cross_site_card_use", "installment_receivables", "account_month_panel"])
def test_purchases_are_shuffled_by_id_once(spark, name):
    if name == "account_month_panel":
        from cardflow.model import Period
        from cardflow.plans import profiles
        from cardflow.sources.tables import CardTables

        df = profiles.account_month_panel(
            CardTables.load(spark, data_dir("sf0.001")), Period.trailing())
    else:
        df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert plan(df).count("hashpartitioning(purchase_id") == 1


def panel(spark):
    from cardflow.model import Period
    from cardflow.plans import profiles
    from cardflow.sources.tables import CardTables

    return profiles.account_month_panel(
        CardTables.load(spark, data_dir("sf0.001")), Period.trailing())


def test_months_of_the_panel_are_laid_out_last(spark):
    tree = plan(panel(spark)).split("\n\n")[0]
    assert 0 < tree.index("Generate") < tree.index("Exchange")


def test_versions_are_not_sorted_before_the_shuffle(spark):
    assert "WindowGroupLimit" not in plan(panel(spark))


def test_distinct_values_are_counted_column_by_column(spark):
    text = plan(jobs.data_quality_report(spark, data_dir("sf0.001")))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all(line.count(":") == 2 for line in read)  # one column and its type


@pytest.mark.parametrize("name", [
    "decline_risk", "activation_propensity", "early_spend_regression"])
def test_models_read_stored_rows(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "hashpartitioning(purchase_id" not in text and "Window" not in text


def test_copied_states_are_not_sent_to_every_executor(spark):
    text = plan(jobs.purchases_while_blocked(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_double_charges_take_one_sort(spark):
    assert "Join" not in plan(jobs.duplicate_charge_detection(spark, data_dir("sf0.001")))
