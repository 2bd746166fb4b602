"""Jobs over the landed text feed ``account_lines`` and its delivery log ``file_arrivals``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.casting import typed_fields
from riskframe.operators import cleaning, deliveries, preprocess, reports, scorecard, sketches, validation
from riskframe.schema import ACCOUNT_COLUMNS, ID, STATUS_COLUMNS
from riskframe.sources.csv import read_csv_text, write_parquet
from riskframe.sources.feed import DASHBOARD_GLOB, chunk_lines, file_name_matches, glob_regex, typed_lines
from riskframe.sources.tables import account_lines, card_accounts, file_arrivals
from riskframe.sources.workspace import fresh_path, stored
from riskframe.streaming.monitor import ALERT_THRESHOLD


def cast_fields_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line keyed by (file_name, line_no) with its 25 fields typed."""
    return typed_lines(account_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each typed feed field, in header order, zeros included."""
    typed = typed_lines(account_lines(spark, data_dir), keep=[])
    return cleaning.null_profile(typed, ACCOUNT_COLUMNS)


def cast_failures(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine every field whose text does not type; returns the written quarantine table."""
    failures = validation.cast_failures(account_lines(spark, data_dir))
    path = write_parquet(failures, quarantine_path or fresh_path(spark, "quarantine"))
    return spark.read.parquet(path)


def feed_file_quality(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Publish the per-file validation report: lines, bad lines and repeated headers."""
    report = validation.feed_file_quality(account_lines(spark, data_dir))
    path = write_parquet(report, report_path or fresh_path(spark, "feed-quality"))
    return spark.read.parquet(path)


def file_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: first and last arrival, deliveries and lines held."""
    return validation.file_arrival_audit(file_arrivals(spark, data_dir), account_lines(spark, data_dir))


def batch_preprocess(
    spark: SparkSession, feed_dir: str, output_path: str | None = None, null_report_path: str | None = None
) -> DataFrame:
    """Type, fill, de-duplicate, rename and derive a feed of header CSV; write it as Parquet and return it.

    ``feed_dir`` is one CSV file, a folder of them or a glob. The null count of each typed field is logged and written to ``null_report_path``, by default a
    new folder beside the job's others.
    """
    typed = stored(typed_lines(read_csv_text(spark, feed_dir), keep=[]), "typed-feed")
    result, nulls = preprocess.preprocess_with_profile(typed)
    write_parquet(preprocess.null_count_table(spark, nulls), null_report_path or fresh_path(spark, "null-report"))
    path = write_parquet(result, output_path or fresh_path(spark, "preprocessed"))
    return spark.read.parquet(path)


def strict_clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, distinct feed records with the interval band and the six-month bill total."""
    typed = typed_lines(account_lines(spark, data_dir), keep=[])
    return preprocess.strict_clean(typed)


def union_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of the regular chunk files stacked by column name, text unchanged."""
    return chunk_lines(account_lines(spark, data_dir))


# Fields read by the dashboard's figures and charts.
DASHBOARD_FIELDS = ["LIMIT_BAL", "EDUCATION", "AGE", *STATUS_COLUMNS, "default_payment_next_month"]


def dashboard_charts(typed: DataFrame) -> dict[str, DataFrame]:
    """The data behind the dashboard's four charts."""
    return {
        "limit_histogram": reports.histogram(typed),
        "age_limit_points": reports.point_counts(typed),
        "default_share_by_education": reports.default_share_by_education(typed),
        "pay_status_trend": reports.period_means(typed),
    }


def dashboard_refresh(
    spark: SparkSession, data_dir: str, glob: str = DASHBOARD_GLOB, charts_path: str | None = None
) -> DataFrame:
    """Headline figures over every delivered chunk file; the four chart tables are written beside.

    Returns one row: ``total_customers, avg_credit_limit, default_rate``. Only the fields the
    figures and charts use are typed, once, and materialised for the five readers.
    """
    lines = account_lines(spark, data_dir).where(file_name_matches(glob_regex(glob)))
    typed = stored(lines.select(*typed_fields(DASHBOARD_FIELDS)), "dashboard-fields")
    root = charts_path or fresh_path(spark, "dashboard")
    for name, chart in dashboard_charts(typed).items():
        write_parquet(chart, f"{root}/{name}")
    return reports.portfolio_kpis(typed)


def feed_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed line contents delivered on more than one line, with copies, files and first location."""
    return validation.repeated_lines(account_lines(spark, data_dir))


def feed_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk files first delivered after a higher-numbered chunk file, with that number."""
    return validation.late_files(file_arrivals(spark, data_dir))


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feeder host, the longest pause between consecutive deliveries."""
    return validation.delivery_gaps(file_arrivals(spark, data_dir))


def feed_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account's record in the delivered feed, with the period it was current."""
    delivered = deliveries.delivered_lines(account_lines(spark, data_dir), file_arrivals(spark, data_dir))
    return deliveries.account_versions(deliveries.typed_deliveries(delivered))


def feed_population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each attribute of the landed feed has moved from the warehouse accounts."""
    return scorecard.population_drift(card_accounts(spark, data_dir), typed_lines(account_lines(spark, data_dir), keep=[]))


#: What a record before a payment is asked for.
RECORD_FIELDS = {
    "file_name": "record_file",
    "line_no": "record_line",
    "LIMIT_BAL": "record_limit",
    "BILL_AMT1": "record_bill",
    "PAY_0": "record_status",
}


def records_as_of(spark: SparkSession, data_dir: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Each high payment in the delivered feed, with the account's record as it stood just before."""
    delivered = deliveries.delivered_lines(account_lines(spark, data_dir), file_arrivals(spark, data_dir))
    typed = delivered.select(*deliveries.DELIVERY_ORDER, *typed_fields([ID, "PAY_AMT1", "LIMIT_BAL", "BILL_AMT1", "PAY_0"]))
    typed = stored(typed.where(F.col(ID).isNotNull()), "typed-deliveries")
    payments = typed.where(F.col("PAY_AMT1") > threshold).select("file_name", "line_no", ID, "PAY_AMT1", "first_arrived_at")
    return deliveries.records_before(payments, typed, RECORD_FIELDS).withColumnRenamed("first_arrived_at", "arrived_at")


def feed_sketches(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Accounts and bill quantiles of all files up to each day, from one stored summary a file.

    With ``summary_path``, files that have a summary there aren't read again.
    """
    lines, log = account_lines(spark, data_dir), file_arrivals(spark, data_dir)
    path = summary_path or fresh_path(spark, "file-summaries")
    spark.createDataFrame([], sketches.SUMMARY_SCHEMA).write.mode("append").parquet(path)
    sketches.add_summaries(lines, path, sketches.read_summaries(spark, path))
    return sketches.totals_by_day(sketches.read_summaries(spark, path), validation.first_arrivals(log))
