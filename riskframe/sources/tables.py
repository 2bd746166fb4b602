"""Reading the account tables from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_ACCOUNTS = "card_accounts"
ACCOUNT_LINES = "account_lines"
FILE_ARRIVALS = "file_arrivals"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def card_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account records (25 nullable integer fields, 64-bit account number)."""
    return read_table(spark, data_dir, CARD_ACCOUNTS)


def account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed: file_name, line_no and the 25 fields as text."""
    return read_table(spark, data_dir, ACCOUNT_LINES)


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery log of the feed directory: delivery_id, file_name, arrived_at, feeder_host."""
    return read_table(spark, data_dir, FILE_ARRIVALS)
