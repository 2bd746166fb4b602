"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, partial aggregation,
no Python in the row path, and no window over the whole data."""

import pytest

from riskframe.plans import accounts, feed, model
from riskframe.operators import ordering


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, sf001):
    plan = _plan(accounts.payment_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(ID), LessThanOrEqual(ID,5)]" in plan
    assert "ReadSchema: struct<ID:bigint,PAY_AMT1:int>" in plan


def test_projection_reads_only_its_columns(spark, sf001):
    plan = _plan(accounts.limit_category(spark, sf001))
    assert "ReadSchema: struct<ID:bigint,LIMIT_BAL:int>" in plan


@pytest.mark.parametrize("name", ["default_rate_by_education", "payment_totals", "duplicate_accounts", "avg_bill_by_category"])
def test_reports_aggregate_before_shuffling(spark, sf001, name):
    plan = _plan(getattr(accounts, name)(spark, sf001))
    assert "partial_" in plan


@pytest.mark.parametrize(
    "job", [feed.cast_fields_to_int, feed.strict_clean_accounts, feed.null_profile, model.logreg_score, accounts.monthly_long_form]
)
def test_no_python_in_the_row_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_running_totals_never_window_over_all_rows(spark):
    df = spark.range(1000).selectExpr("id AS t", "id % 7 AS v")
    plan = _plan(ordering.running_totals(df, ["t"], ["v"]))
    # The only un-keyed window runs over the per-partition totals, which are broadcast.
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Window [sum(v" in plan and "windowspecdefinition(_range_part" in plan
