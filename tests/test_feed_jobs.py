"""Feed jobs against the SQL statements that define their results."""

import os

import pytest

from riskframe.plans import feed, stated_sql
from riskframe.schema import ACCOUNT_COLUMNS
from riskframe.sources.csv import stage
from riskframe.sources.tables import account_lines
from tests.oracle import assert_same_rows

JOBS = [
    "cast_fields_to_int",
    "null_profile",
    "cast_failures",
    "feed_file_quality",
    "file_arrival_audit",
    "strict_clean_accounts",
    "union_chunk_files",
    "dashboard_refresh",
    "feed_repeated_lines",
    "feed_late_files",
    "feed_population_drift",
    "feed_account_history",
    "records_as_of",
]


def test_preprocess_reads_csv_and_publishes_null_counts(spark, sf001, scratch):
    lines = account_lines(spark, sf001).select(*ACCOUNT_COLUMNS)
    files, report, output = (os.path.join(scratch, name) for name in ("feed", "nulls", "out"))
    stage(lines, files)
    result = feed.batch_preprocess(spark, files, output_path=output, null_report_path=report)
    assert_same_rows(spark.read.parquet(report), sf001, stated_sql("null_profile"))
    assert result.count() == spark.read.parquet(output).count() > 0
    assert result.where("credit_limit IS NULL OR total_bill_amount IS NULL").isEmpty()
