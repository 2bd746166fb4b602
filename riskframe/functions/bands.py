"""Credit-limit bands.

Two banding rules exist for the same three labels:

* the warehouse and batch rule tests upper bounds in turn, so a null or unmatched limit falls
  through to the last label (null gives ``High``, zero and negative limits give ``Low``);
* the interval rule uses left-open, right-closed intervals and gives null outside them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the Low and Medium bands, inclusive, and the band labels.
LIMIT_UPPER_BOUNDS = [50000, 200000]
LIMIT_LABELS = ["Low", "Medium", "High"]
# Interval edges of the interval rule: (0, 50000], (50000, 200000], (200000, infinity).
LIMIT_EDGES = [0, 50000, 200000, math.inf]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: str | Column, uppers: list[float], labels: list[str]) -> Column:
    """First label whose inclusive upper bound holds the value; otherwise the last label."""
    if len(labels) != len(uppers) + 1:
        raise ValueError("band needs one more label than upper bounds")
    v = _col(value)
    expr = F.when(v <= F.lit(uppers[0]), F.lit(labels[0]))
    for upper, label in zip(uppers[1:], labels[1:-1]):
        expr = expr.when(v <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def cut(value: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the interval (edge[i], edge[i+1]] holding the value; null outside all intervals."""
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs one more edge than labels")
    v = _col(value)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = v > F.lit(lo)
        if not math.isinf(hi):
            cond = cond & (v <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def limit_category(limit: str | Column = "LIMIT_BAL") -> Column:
    """Low up to 50,000, Medium up to 200,000, otherwise High (null included)."""
    return band(limit, LIMIT_UPPER_BOUNDS, LIMIT_LABELS)


def limit_category_cut(limit: str | Column = "LIMIT_BAL") -> Column:
    """Low on (0, 50,000], Medium on (50,000, 200,000], High above; null otherwise."""
    return cut(limit, LIMIT_EDGES, LIMIT_LABELS)
