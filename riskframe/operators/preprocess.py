"""Batch cleansing chains over typed account records.

``preprocess`` is the lenient chain: fill nulls with column means, then drop exact repeats,
rename and derive the limit band, the six-month bill total and the mean repayment status.
``strict_clean`` drops incomplete rows and repeats instead and bands limits by intervals.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.bands import limit_category, limit_category_cut
from riskframe.functions.rowwise import row_mean, row_total
from riskframe.operators.cleaning import deduplicate, drop_incomplete, mean_parts, rename, truncated_mean
from riskframe.schema import ACCOUNT_COLUMNS, BILL_COLUMNS, CLEAN_RENAMES, LIMIT, STATUS_COLUMNS

log = logging.getLogger(__name__)


def profile_and_fill_values(df: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> tuple[dict, dict]:
    """Null count and truncated mean of every column from one aggregate pass.

    Returns ``(null_counts, fill_values)``; a column without values has fill value None.
    """
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"), *mean_parts(c)]
    row = df.agg(*aggs).first()
    nulls = {c: int(row[f"nulls_{c}"]) for c in columns}
    fills = {c: truncated_mean(row, c) for c in columns}
    return nulls, fills


def fill_nulls(df: DataFrame, fills: dict) -> DataFrame:
    """Replace each column's nulls with its fill value, keeping the column type."""
    types = dict(df.dtypes)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(fills[c]).cast(types[c])).alias(c) if fills.get(c) is not None else F.col(c)
            for c in df.columns
        ]
    )


def derive_features(df: DataFrame) -> DataFrame:
    """Add ``credit_limit_category``, ``total_bill_amount`` and ``avg_payment_status``.

    Expects the clean names (``credit_limit``, ``pay_status_*``).
    """
    status = [CLEAN_RENAMES.get(c, c) for c in STATUS_COLUMNS]
    return df.select(
        "*",
        limit_category("credit_limit").alias("credit_limit_category"),
        row_total(BILL_COLUMNS).alias("total_bill_amount"),
        row_mean(status).alias("avg_payment_status"),
    )


def preprocess_with_profile(typed: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> tuple[DataFrame, dict]:
    """Fill, de-duplicate, rename and derive (28 columns out), with the input's null counts.

    Means are taken over every row, repeats included, before de-duplication, so filled rows may
    then collapse into one. The null counts come from the same aggregate pass as the means.
    """
    nulls, fills = profile_and_fill_values(typed.select(*columns), columns)
    for c in columns:
        log.info("null count after typing: %s=%d", c, nulls[c])
    filled = fill_nulls(typed.select(*columns), fills)
    return derive_features(rename(deduplicate(filled), CLEAN_RENAMES)), nulls


def preprocess(typed: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Fill, de-duplicate, rename and derive: 28 columns out (see ``preprocess_with_profile``)."""
    return preprocess_with_profile(typed, columns)[0]


def null_count_table(spark, nulls: dict) -> DataFrame:
    """``position, column_name, null_count`` from per-column null counts, in column order."""
    rows = [(i, c, int(n)) for i, (c, n) in enumerate(nulls.items(), start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, null_count bigint")


def strict_clean(typed: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Drop incomplete rows and exact repeats, band limits by intervals and total the six bills."""
    complete = deduplicate(drop_incomplete(typed.select(*columns)))
    return complete.select(
        "*",
        limit_category_cut(LIMIT).alias("credit_limit_category"),
        row_total(BILL_COLUMNS).alias("total_bill_amount"),
    )
