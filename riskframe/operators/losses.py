"""How much a card portfolio could lose to defaults next month, in an average and in a very bad month.

An account defaults with the chance that its newest repayment status has shown, and then loses its whole bill.
Defaults are linked through one economic factor common to all accounts. The distribution of the total loss comes
from simulated months. Given the factor, accounts default independently, so the many small bills together lose a
nearly normal amount, for which sums per status are enough; only bills that matter by themselves are drawn one by
one. A month therefore costs the same for any number of accounts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.schema import LABEL
from riskframe.sources.workspace import stored

BILL, STATUS = "BILL_AMT1", "PAY_0"
#: Weight of the common factor in each account's fate.
COMMON = 0.2
MONTHS, MONTHS_AT_ONCE = 200_000, 1_000
#: A bill above this part of all bills is drawn by itself; there are fewer than 2,000 of them.
LARGE_PART = 1 / 2_000
LEVELS = {"loss_95": 0.95, "loss_99": 0.99, "loss_999": 0.999}


def _threshold(chance: float) -> float:
    """The value below which an account with this chance of default defaults."""
    return NormalDist().inv_cdf(chance) if 0 < chance < 1 else float("inf") * (1 if chance else -1)


def _simulated(months: np.ndarray, large: np.ndarray, small: np.ndarray, seed: int, of: int) -> np.ndarray:
    """Total loss of each month. ``large`` has bill and threshold, ``small`` sum, sum of squares and threshold."""
    draw, normal, own = np.random.default_rng(seed), NormalDist(), sqrt(1 - COMMON**2)
    # The factor takes evenly likely values over all months, which leaves less to chance than drawing it.
    factor = np.array([normal.inv_cdf((m + 0.5) / of) for m in months])
    loss, variance = np.zeros(len(months)), np.zeros(len(months))
    for bills, squares, threshold in small:
        chance = np.array([normal.cdf(x) for x in (threshold - COMMON * factor) / own])
        loss += bills * chance
        variance += squares * chance * (1 - chance)
    loss = np.clip(loss + np.sqrt(variance) * draw.standard_normal(len(months)), 0, small[:, 0].sum())
    for bill, threshold in large:
        loss += bill * (own * draw.standard_normal(len(months)) < threshold - COMMON * factor)
    return loss


def loss_distribution(accounts: DataFrame, months: int = MONTHS) -> DataFrame:
    """One row: ``exposure, expected_loss, loss_95, loss_99, loss_999``, the losses not exceeded so often.

    Repeated records count once. The portfolio is the records with a bill above 0 and a known newest status; a
    status that no record with label 0 or 1 has shows no defaults. Without such records all figures are 0.
    """
    spark = accounts.sparkSession
    records = stored(accounts.distinct().where(F.col(STATUS).isNotNull()).select(STATUS, BILL, LABEL), "portfolio")
    bill = F.when(F.col(BILL) > 0, F.col(BILL).cast("bigint"))
    chance = F.coalesce(F.avg(F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))), F.lit(0.0))
    statuses = records.groupBy(STATUS).agg(chance.alias("chance"), F.coalesce(F.sum(bill), F.lit(0)).alias("bills")).collect()
    exposure = sum(s["bills"] for s in statuses)
    expected = float(sum(s["chance"] * s["bills"] for s in statuses))
    thresholds = {s[STATUS]: _threshold(s["chance"]) for s in statuses}

    matters = F.col(BILL) > exposure * LARGE_PART
    large = np.array([(r[BILL], thresholds[r[STATUS]]) for r in records.where(matters).collect()]).reshape(-1, 2) if exposure else np.empty((0, 2))
    rest = records.where(~matters & (F.col(BILL) > 0)).groupBy(STATUS)
    sums = rest.agg(F.sum(bill).alias("bills"), F.sum(bill.cast("double") ** 2).alias("squares")).collect()
    small = np.array([(r["bills"], r["squares"], thresholds[r[STATUS]]) for r in sums], dtype=float).reshape(-1, 3)

    def simulate(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks:
            for first in block["id"]:
                of_block = np.arange(first, min(first + MONTHS_AT_ONCE, months))
                yield pd.DataFrame({"loss": _simulated(of_block, large, small, int(first), months)})

    losses = spark.range(0, months, MONTHS_AT_ONCE).mapInPandas(simulate, "loss double")
    within = [F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY loss)").alias(name) for name, level in LEVELS.items()]
    return losses.agg(*within).select(F.lit(exposure).cast("bigint").alias("exposure"), F.lit(expected).alias("expected_loss"), *LEVELS)
