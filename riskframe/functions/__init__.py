"""Column expressions shared by the operators and jobs."""

from riskframe.functions.bands import limit_category, limit_category_cut
from riskframe.functions.casting import (
    fails_typing,
    header_field,
    parse_int,
    strip_control,
    typed_field,
    typed_fields,
)
from riskframe.functions.rates import percent_two_places, round_half_away
from riskframe.functions.rowwise import row_mean, row_total

__all__ = [
    "fails_typing",
    "header_field",
    "limit_category",
    "limit_category_cut",
    "parse_int",
    "percent_two_places",
    "round_half_away",
    "row_mean",
    "row_total",
    "strip_control",
    "typed_field",
    "typed_fields",
]
