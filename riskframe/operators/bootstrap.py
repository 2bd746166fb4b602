"""A confidence interval for the area under the ROC curve, from resampled accounts in one pass.

Each account gets a Poisson weight for each draw, from a hash of its number, as if accounts were drawn with
replacement. So all records of an account go together, and the same records give the same interval,
however they are spread. Tasks add the weights up by score; whole numbers add up exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 1000
_BELOW = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_SUMS = "score double, label int, weights array<double>"


def _weights(accounts: np.ndarray, draws: int) -> np.ndarray:
    """Poisson weights, a row per account; the first column is 1, the records as they are."""
    x = accounts.astype(np.uint64)[:, None] + np.arange(draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    weights = np.searchsorted(_BELOW, (x ^ (x >> np.uint64(31))) / 2.0**64, side="right").astype(float)
    weights[:, 0] = 1
    return weights


def _areas(scores: pd.DataFrame) -> np.ndarray:
    """The area for each draw, ties counting one half."""
    ordered = scores.sort_values("score")
    columns = np.stack(ordered["weights"].to_list())
    bad = np.where(ordered["label"].to_numpy()[:, None] == 1, columns, 0)
    good = columns - bad
    first = np.flatnonzero(np.diff(ordered["score"], prepend=np.nan) != 0)
    bad, good = np.add.reduceat(bad, first), np.add.reduceat(good, first)
    below = np.cumsum(good, axis=0) - good / 2
    with np.errstate(invalid="ignore", divide="ignore"):
        return (bad * below).sum(axis=0) / (bad.sum(axis=0) * good.sum(axis=0))


def auc_interval(scored: DataFrame, account: str, score: str, label: str = "label", draws: int = DRAWS) -> DataFrame:
    """One row: ``auc``, exact, and ``auc_low`` and ``auc_high``, its 2.5 % and 97.5 % quantiles over the draws.

    For scores with few different values, as a points rule gives; the sums for each of them are brought
    together in the end. Only labels 0 and 1 count; without either, all three are null.
    """
    rows = scored.where(F.col(label).isin(0, 1)).select(
        F.xxhash64(account).alias("account"), F.col(score).cast("double").alias("score"), F.col(label).cast("int").alias("label")
    )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[float, int], np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for start in range(0, len(frame), 2000):
                part = frame[start : start + 2000]
                weights = _weights(part["account"].to_numpy(), draws)
                for key, places in part.reset_index(drop=True).groupby(["score", "label"]).indices.items():
                    total[key] = total.get(key, 0) + weights[places].sum(axis=0)
        if total:
            columns = [pa.array([k[0] for k in total]), pa.array([int(k[1]) for k in total], pa.int32()), pa.array(list(total.values()))]
            yield pa.RecordBatch.from_arrays(columns, names=["score", "label", "weights"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return parts[:1].assign(weights=[np.sum(parts["weights"].to_list(), axis=0)])

    sums = rows.mapInArrow(add_up, _SUMS).groupBy("score", "label").applyInPandas(merge, _SUMS).toPandas()
    found = (None, None, None)
    if sums["label"].nunique() == 2:
        areas = _areas(sums)
        found = (float(areas[0]), *map(float, np.nanquantile(areas[1:], [0.025, 0.975])))
    return scored.sparkSession.createDataFrame([found], "auc double, auc_low double, auc_high double")
