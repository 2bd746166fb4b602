"""Calibration: the default rate that a score stands for, never falling as the score rises.

MLlib's isotonic regression pools neighbouring scores whose rates fall (pool adjacent violators). Each
partition of the sorted scores is pooled first. Strictly rising rates of whole accounts are few, at most
about N^(2/3) among N accounts, so what is left to pool on the driver stays small.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.workspace import stored


def score_counts(scored: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """``score, clients, default_count``: accounts and defaults for each distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col(label) == 1).alias("default_count")
    )


def calibrate(counts: DataFrame) -> tuple[DataFrame, IsotonicRegressionModel | None]:
    """The counts with ``default_rate``, the calibrated rate of each score, and the model that gives it.

    Among all rates that never fall as the score rises, these are closest to the labels in squares. Without
    any scores there is no model.
    """
    counts = stored(counts, "score-counts")
    if counts.isEmpty():
        return counts.withColumn("default_rate", F.lit(None).cast("double")), None
    rates = counts.withColumn("rate", F.col("default_count") / F.col("clients")).withColumn("weight", F.col("clients").cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight", predictionCol="default_rate").fit(rates)
    return model.transform(rates).select("score", "clients", "default_count", "default_rate"), model
