"""Totals and means across the monthly columns of one record.

Sums are widened to 64 bits before adding, so six large months never overflow. A null month
makes the whole total null, as plain addition does.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_total(columns: list[str]) -> Column:
    """Sum of the columns as bigint; null when any of them is null."""
    return reduce(add, [F.col(c).cast("bigint") for c in columns])


def row_mean(columns: list[str]) -> Column:
    """The row total divided by the number of columns, as a double."""
    return row_total(columns) / F.lit(float(len(columns)))
