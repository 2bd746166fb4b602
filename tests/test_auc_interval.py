"""The interval of the ROC area against drawing accounts again and again. Scores and labels are made up."""

import numpy as np
import pytest

from riskframe.operators.bootstrap import auc_interval
from riskframe.plans import model as jobs

SCHEMA = "ID bigint, z double, label int"


def area(scores, labels):
    bad, good = scores[labels == 1], scores[labels == 0]
    return ((bad[:, None] > good).mean() + (bad[:, None] >= good).mean()) / 2


def test_against_drawing_accounts(spark):
    draw = np.random.default_rng(1)
    accounts = np.repeat(np.arange(300), draw.integers(1, 4, 300))
    labels = (draw.random(300) < 0.3).astype(int)[accounts]
    scores = np.round(draw.normal(labels, 1.0))
    rows = [(int(a), float(s), int(y)) for a, s, y in zip(accounts, scores, labels)] + [(1, 0.0, None), (2, 0.0, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = auc_interval(df, "ID", "z").first()
    assert found == auc_interval(df.repartition(7), "ID", "z").first()
    assert found["auc"] == pytest.approx(area(scores, labels), abs=1e-12)
    where = [np.flatnonzero(accounts == a) for a in range(300)]
    areas = []
    for _ in range(4000):
        chosen = np.concatenate([where[a] for a in draw.integers(0, 300, 300)])
        areas.append(area(scores[chosen], labels[chosen]))
    low, high = np.quantile(areas, [0.025, 0.975])
    assert abs(found["auc_low"] - low) < 0.1 * (high - low) and abs(found["auc_high"] - high) < 0.1 * (high - low)


def test_one_label_has_no_area(spark):
    for rows in ([(1, 0.5, 1)], []):
        assert tuple(auc_interval(spark.createDataFrame(rows, SCHEMA), "ID", "z").first()) == (None, None, None)


def test_job_has_the_exact_area(spark, sf0001):
    found = jobs.auc_interval(spark, sf0001).first()
    assert found["auc"] == pytest.approx(jobs.auc_roc(spark, sf0001).first()["auc"], abs=1e-12)
    assert found["auc_low"] < found["auc"] < found["auc_high"]
