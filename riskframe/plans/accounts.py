"""Jobs over the typed account table ``card_accounts``: cleansing, features and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.bands import limit_category as limit_band
from riskframe.functions.bands import limit_category_cut as limit_interval
from riskframe.functions.rowwise import row_mean
from riskframe.operators import cleaning, losses, outlook, patterns, reports, scorecard, similarity
from riskframe.schema import ID, LIMIT, STATUS_COLUMNS
from riskframe.sources.tables import card_accounts


def impute_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with each null replaced by its column's truncated mean."""
    return cleaning.impute_mean(card_accounts(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a value in every column."""
    return cleaning.drop_incomplete(card_accounts(spark, data_dir))


def dedup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per distinct row, ID included."""
    return cleaning.deduplicate(card_accounts(spark, data_dir))


def limit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID, limit and the warehouse band (null limit is High)."""
    df = card_accounts(spark, data_dir)
    return df.select(ID, LIMIT, limit_band(LIMIT).alias("credit_limit_category"))


def limit_category_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID, limit and the interval band (null outside the intervals)."""
    df = card_accounts(spark, data_dir)
    return df.select(ID, LIMIT, limit_interval(LIMIT).alias("credit_limit_category"))


def six_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the 64-bit totals of its six bills and six payments."""
    return reports.six_month_totals(card_accounts(spark, data_dir))


def avg_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the mean of its six repayment status codes (null if any is missing)."""
    df = card_accounts(spark, data_dir)
    return df.select(ID, row_mean(STATUS_COLUMNS).alias("avg_payment_status"))


def payment_lookup(spark: SparkSession, data_dir: str, max_id: int = 5) -> DataFrame:
    """Newest payment of the accounts numbered up to ``max_id`` (pushed down to the scan)."""
    df = card_accounts(spark, data_dir)
    return df.where(F.col(ID) <= F.lit(max_id)).select(ID, "PAY_AMT1")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records in account-number order."""
    return reports.preview(card_accounts(spark, data_dir), n)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account numbers held by several records, with record and version counts."""
    return reports.duplicate_accounts(card_accounts(spark, data_dir))


def monthly_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record and month."""
    return reports.monthly_long_form(card_accounts(spark, data_dir))


def approx_limit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the credit limit and the newest bill."""
    return reports.approx_quantiles(card_accounts(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct account numbers."""
    return reports.approx_distinct(card_accounts(spark, data_dir))


def avg_bill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean September, August and July bill across all records."""
    return reports.avg_bill_trend(card_accounts(spark, data_dir))


def default_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per education code as a two-place percentage, highest first."""
    return reports.default_rate_by_education(card_accounts(spark, data_dir))


def default_rate_by_limit_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per credit-limit band as a two-place percentage, highest first."""
    return reports.default_rate_by_limit_category(card_accounts(spark, data_dir))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total six-month payments and total defaults over all records."""
    return reports.payment_totals(card_accounts(spark, data_dir))


def avg_bill_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean six-month total bill per credit-limit band, highest first."""
    return reports.avg_bill_by_category(card_accounts(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of account records."""
    return reports.row_count(card_accounts(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, mean credit limit and default percentage for the dashboard headline."""
    return reports.portfolio_kpis(card_accounts(spark, data_dir))


def limit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit limits in 50 equal-width bins, empty bins left out."""
    return reports.histogram(card_accounts(spark, data_dir), LIMIT, 50)


def age_limit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (age, limit, label) points with their record counts."""
    return reports.point_counts(card_accounts(spark, data_dir))


def default_share_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded default share per non-null education code, in code order."""
    return reports.default_share_by_education(card_accounts(spark, data_dir))


def pay_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean repayment status of each of the six months, newest first."""
    return reports.period_means(card_accounts(spark, data_dir))


def default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per ten-year age band (null age is its own group), highest first."""
    return reports.default_rate_by_age_band(card_accounts(spark, data_dir))


def default_rate_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per band of newest bill against credit limit, highest first."""
    return reports.default_rate_by_utilization(card_accounts(spark, data_dir))


def repayment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month repayment status moves, counted per default label."""
    return reports.status_transitions(card_accounts(spark, data_dir))


def default_rate_by_pay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per newest repayment status code (PAY_0), highest first."""
    return reports.default_rate_by(card_accounts(spark, data_dir), "PAY_0", "PAY_0")


def default_rate_by_bill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by whether the six monthly bills rise, fall or stay flat."""
    return reports.default_rate_by_bill_trend(card_accounts(spark, data_dir))


def scorecard_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad accounts, weight of evidence and information value per attribute and decile bin."""
    return scorecard.scorecard_bins(card_accounts(spark, data_dir))


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rates by education, marriage, sex and limit band, with all subtotals and the grand total."""
    return reports.default_rate_cube(card_accounts(spark, data_dir))


def repayment_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected share of accounts in each repayment status, and in default, for the next 12 months."""
    return outlook.repayment_outlook(card_accounts(spark, data_dir))


def default_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of attributes that go with default at least twice as often as in the whole portfolio."""
    return patterns.default_patterns(card_accounts(spark, data_dir))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with nearly the same bills and payments as one under another number, a sign of double booking."""
    return similarity.similar_accounts(card_accounts(spark, data_dir))


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the portfolio could lose to defaults next month: on average, and in one month of 20, 100 and 1,000."""
    return losses.loss_distribution(card_accounts(spark, data_dir))
