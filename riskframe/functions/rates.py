"""Rates and rounding in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_two_places(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator * 100 / denominator`` rounded half away from zero to two places, as a double.

    The quotient is a decimal with at least 14 fractional digits before rounding, so counts of
    any realistic size round exactly; null when either side is null or the denominator is 0.
    """
    num = _col(numerator).cast("decimal(20,0)") * F.lit(100)
    den = _col(denominator).cast("decimal(20,0)")
    quotient = F.when(den != 0, num / den)
    return F.round(quotient, 2).cast("double")


def round_half_away(value: str | Column, factor: float | Decimal, to_type: str = "int") -> Column:
    """``value * factor`` in exact decimal arithmetic, rounded half away from zero to an integer."""
    factor_text = str(Decimal(str(factor)))
    scaled = _col(value).cast("decimal(20,0)") * F.lit(Decimal(factor_text))
    return F.round(scaled, 0).cast(to_type)
