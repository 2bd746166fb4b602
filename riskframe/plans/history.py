"""Time-travel jobs: a 10% payment update as a new table version and reads of earlier versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.rates import round_half_away
from riskframe.operators import history
from riskframe.sources.tables import card_accounts
from riskframe.sources.workspace import fresh_path

# Logical clock of the audit: version 0 at T, the update 60 s later, the read at T + 65 s
# looking 10 s back (so it lands between the two commits).
HISTORY_START = dt.datetime(2025, 1, 1, 0, 0, 0)
UPDATE_DELAY = dt.timedelta(seconds=60)
READ_DELAY = dt.timedelta(seconds=65)
READ_OFFSET_S = -10.0
PAYMENT_FACTOR = 1.10


def raise_newest_payment(factor: float = PAYMENT_FACTOR) -> dict:
    """Assignment multiplying PAY_AMT1 by ``factor``, rounded half away from zero; null stays null."""
    return {"PAY_AMT1": round_half_away("PAY_AMT1", factor)}


def build_history(spark: SparkSession, data_dir: str, root: str | None = None, factor: float = PAYMENT_FACTOR) -> str:
    """Version 0: the account table at T. Version 1: the payment update at T + 60 s."""
    root = root or fresh_path(spark, "account-history")
    history.create(spark, card_accounts(spark, data_dir), root, HISTORY_START)
    history.update(spark, root, raise_newest_payment(factor), HISTORY_START + UPDATE_DELAY)
    return root


def pay_amount_update(spark: SparkSession, data_dir: str, factor: float = PAYMENT_FACTOR) -> DataFrame:
    """Commit the 10% newest-payment raise as a new version of the table and return that version."""
    root = fresh_path(spark, "account-history")
    created = dt.datetime.now(dt.timezone.utc)
    history.create(spark, card_accounts(spark, data_dir), root, created)
    history.update(spark, root, raise_newest_payment(factor))
    return history.read_current(spark, root)


def read_table_as_of(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime | None = None,
    offset_s: float = READ_OFFSET_S,
) -> DataFrame:
    """The table as it stood ``offset_s`` seconds from ``now`` (default T + 65 s, giving version 0)."""
    root = build_history(spark, data_dir)
    return history.read_as_of(spark, root, now=now or HISTORY_START + READ_DELAY, offset_s=offset_s)


def compare_pay_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account number, the newest payments before and after the update and whether they differ."""
    root = build_history(spark, data_dir)
    before = history.read_version(spark, root, 0)
    after = history.read_version(spark, root, 1)
    return history.compare_values(before, after, "PAY_AMT1", key="ID")


def time_travel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's newest payment in the version read by time and in the current version."""
    root = build_history(spark, data_dir)
    before = history.read_as_of(spark, root, now=HISTORY_START + READ_DELAY, offset_s=READ_OFFSET_S, with_row_ids=True)
    after = history.read_current(spark, root, with_row_ids=True)
    paired = history.pair_versions(before, after, ["PAY_AMT1"], key="ID")
    return paired.select(
        "ID",
        F.col("PAY_AMT1_before").alias("pay_amt1_before"),
        F.col("PAY_AMT1_after").alias("pay_amt1_after"),
    )
