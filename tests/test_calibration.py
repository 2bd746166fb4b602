"""Calibrated default rates against a plain pooling of neighbours. Scores and labels are made up."""

import os
import random
from fractions import Fraction

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel

from riskframe.operators.calibration import calibrate, score_counts
from riskframe.plans import model as jobs


def pooled(rows):
    """The calibrated rate of each (score, clients, defaults), in exact fractions."""
    blocks = []
    for score, clients, defaults in sorted(rows):
        blocks.append([[score], clients, defaults])
        while len(blocks) > 1 and Fraction(blocks[-2][2], blocks[-2][1]) >= Fraction(blocks[-1][2], blocks[-1][1]):
            scores, clients, defaults = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + clients, blocks[-1][2] + defaults]
    return {score: defaults / clients for scores, clients, defaults in blocks for score in scores}


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_against_plain_pooling(spark, size):
    pick = random.Random(size)
    rows = [(s := pick.randrange(size) / size, int(pick.random() < s)) for _ in range(2 * size)]
    scored = spark.createDataFrame(rows, "probability double, label int").repartition(5)
    found = calibrate(score_counts(scored))[0].collect()
    expected = pooled([(r["score"], r["clients"], r["default_count"]) for r in found])
    assert sum(r["clients"] for r in found) == len(rows)
    for row in found:
        assert row["default_rate"] == pytest.approx(expected[row["score"]], abs=1e-12)


def test_rates_that_rise_anyway_stay(spark):
    rows = [(s / 10, int(k < s)) for s in range(10) for k in range(10)]
    found = calibrate(score_counts(spark.createDataFrame(rows, "probability double, label int")))[0]
    assert all(r["default_rate"] == pytest.approx(r["default_count"] / r["clients"]) for r in found.collect())


def test_without_scores(spark):
    rates, model = calibrate(score_counts(spark.createDataFrame([], "probability double, label int")))
    assert rates.columns == ["score", "clients", "default_count", "default_rate"] and rates.isEmpty() and model is None


def test_job_saves_both_models(spark, sf0001, scratch):
    path = os.path.join(scratch, "calibrated")
    found = jobs.score_calibration(spark, sf0001, path).collect()
    assert sum(r["clients"] * r["default_rate"] for r in found) == pytest.approx(sum(r["default_count"] for r in found))
    assert PipelineModel.load(f"{path}/classifier").stages
    score = max(found, key=lambda r: r["score"])
    assert IsotonicRegressionModel.load(f"{path}/calibration").predict(score["score"]) == pytest.approx(score["default_rate"])
