"""Account-table jobs against the SQL statements that define their results."""

import pytest

from riskframe.plans import accounts, stated_sql
from tests.oracle import assert_same_rows

JOBS = [
    "impute_column_means",
    "drop_incomplete_rows",
    "dedup_accounts",
    "limit_category",
    "limit_category_cut",
    "six_month_totals",
    "avg_payment_status",
    "payment_lookup",
    "preview_rows",
    "duplicate_accounts",
    "monthly_long_form",
    "avg_bill_trend",
    "default_rate_by_education",
    "default_rate_by_limit_category",
    "payment_totals",
    "avg_bill_by_category",
    "row_count",
    "portfolio_kpis",
    "limit_histogram",
    "age_limit_points",
    "default_share_by_education",
    "pay_status_trend",
    "default_rate_by_age_band",
    "default_rate_by_utilization",
    "repayment_status_transitions",
    "default_rate_by_pay_status",
    "scorecard_bins",
    "default_rate_cube",
]
ORDERED = {"default_rate_by_education", "default_rate_by_limit_category", "avg_bill_by_category",
           "default_share_by_education", "pay_status_trend", "preview_rows",
           "default_rate_by_age_band", "default_rate_by_utilization", "default_rate_by_pay_status"}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    df = getattr(accounts, name)(spark, sf001)
    assert_same_rows(df, sf001, stated_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(accounts, name)(spark, odd)
    assert_same_rows(df, odd, stated_sql(name), ordered=name in ORDERED)
