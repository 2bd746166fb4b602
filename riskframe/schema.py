"""Names and types of the account record.

An account record holds 25 integer fields: the account number, the credit limit, four
demographic codes, six monthly repayment statuses, six monthly bills, six monthly payments and
the default label. Months run newest first (September, August, July, ...). The status columns
skip ``PAY_1``: the newest status is ``PAY_0``.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = "ID"
LIMIT = "LIMIT_BAL"
LABEL = "default_payment_next_month"

# Repayment status per month, newest first; there is no PAY_1.
STATUS_COLUMNS = ["PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6"]
BILL_COLUMNS = [f"BILL_AMT{i}" for i in range(1, 7)]
PAYMENT_COLUMNS = [f"PAY_AMT{i}" for i in range(1, 7)]
DEMOGRAPHIC_COLUMNS = ["SEX", "EDUCATION", "MARRIAGE", "AGE"]

# The 23 model features in record order: everything except the account number and the label.
FEATURE_COLUMNS = [LIMIT, *DEMOGRAPHIC_COLUMNS, *STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS]

# The 25 fields of a record in feed order.
ACCOUNT_COLUMNS = [ID, *FEATURE_COLUMNS, LABEL]

# Renames used by the clean tables (warehouse clean table and batch preprocessing).
CLEAN_RENAMES = {
    LIMIT: "credit_limit",
    "PAY_0": "pay_status_sept",
    "PAY_2": "pay_status_aug",
    "PAY_3": "pay_status_july",
    LABEL: "default_next_month",
}


def field_type(name: str) -> T.DataType:
    """The account number is 64-bit; every other field is a 32-bit integer."""
    return T.LongType() if name == ID else T.IntegerType()


ACCOUNT_SCHEMA = T.StructType([T.StructField(c, field_type(c), True) for c in ACCOUNT_COLUMNS])

# The feed as landed: the same 25 fields, all text.
FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ACCOUNT_COLUMNS])
