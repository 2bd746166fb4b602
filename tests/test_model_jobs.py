"""Default-model jobs: SQL-stated metrics, agreement with MLlib's evaluators, and fit quality.

Labels and scores built in these tests are made up for the tests.
"""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskframe.operators import model as m
from riskframe.plans import model as jobs
from riskframe.plans import stated_sql
from tests.oracle import assert_same_rows

SQL_JOBS = [
    "assemble_features",
    "logreg_score",
    "auc_roc",
    "confusion_counts",
    "classification_accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
]


def test_metrics_agree_with_mllib(spark, sf001):
    scored = jobs._fixed_scores(spark, sf001).withColumn("label", F.col("label").cast("double"))
    ours = m.evaluate(scored).first()
    multi = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    for ours_name, mllib_name in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_f1", "f1"),
    ]:
        value = multi.evaluate(scored.drop("probability"), {multi.metricName: mllib_name})
        assert ours[ours_name] == pytest.approx(value, abs=1e-12)
    raw = scored.withColumn("raw", array_to_vector(F.array(1 - F.col("z"), F.col("z"))))
    binary = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", numBins=0)
    assert ours["auc"] == pytest.approx(binary.evaluate(raw), abs=1e-9)


def test_small_metric_cases(spark):
    # Labels [0, 0, 0, 1] all predicted 0.
    rows = spark.createDataFrame([(0, 0.0, 0.1), (0, 0.0, 0.2), (0, 0.0, 0.3), (1, 0.0, 0.4)], "label int, prediction double, probability double")
    out = m.evaluate(rows).first()
    assert out["accuracy"] == pytest.approx(0.75)
    assert out["weighted_precision"] == pytest.approx(0.5625)
    assert out["weighted_recall"] == pytest.approx(0.75)
    assert out["weighted_f1"] == pytest.approx(9 / 14)
    assert out["auc"] == pytest.approx(1.0)
    tied = spark.createDataFrame([(0, 0.0, 0.5), (1, 0.0, 0.5), (1, 0.0, 0.5)], "label int, prediction double, probability double")
    assert m.auc_roc(tied).first()["auc"] == pytest.approx(0.5)
    one_class = spark.createDataFrame([(1, 1.0, 0.9)], "label int, prediction double, probability double")
    assert m.auc_roc(one_class).first()["auc"] is None


def test_exact_auc_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    data = [(rng.randint(0, 1), float(rng.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(data, "label int, probability double")
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert m.auc_roc(df).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_split_is_repeatable_and_near_share(spark, sf001):
    a = jobs.train_test_split(spark, sf001).groupBy("split").count().collect()
    b = jobs.train_test_split(spark, sf001).repartition(7).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    counts = {r["split"]: r["count"] for r in a}
    assert set(counts) == {"train", "test"}
    share = counts["train"] / (counts["train"] + counts["test"])
    assert abs(share - 0.8) < 0.02


def test_split_keeps_equal_rows_together(spark):
    from riskframe.schema import ACCOUNT_SCHEMA

    row = tuple([1] + [2] * 24)
    df = spark.createDataFrame([row] * 50, ACCOUNT_SCHEMA)
    assert df.select(m.split_column().alias("s")).distinct().count() == 1


def test_logreg_fit_beats_intercept_only(spark, sf001):
    coefs = {r["term"]: r["coefficient"] for r in jobs.logreg_fit(spark, sf001).collect()}
    assert len(coefs) == 24 and coefs["PAY_0"] > 0
    rows = m.labelled(jobs.card_accounts(spark, sf001))
    scored = m.score(rows, coefs["intercept"], {k: v for k, v in coefs.items() if k != "intercept"})
    scored = scored.withColumnRenamed("default_payment_next_month", "label")
    auc = m.auc_roc(scored).first()["auc"]
    assert auc > 0.70
    p = scored.agg(F.avg("label")).first()[0]
    base = -(p * math.log(p) + (1 - p) * math.log(1 - p))
    loss = scored.agg(
        F.avg(-(F.col("label") * F.log("probability") + (1 - F.col("label")) * F.log(1 - F.col("probability"))))
    ).first()[0]
    assert loss < base


def test_score_all_accounts(spark, sf001, scratch):
    import os

    from pyspark.ml import PipelineModel

    model_path = os.path.join(scratch, "model")
    scored = jobs.score_all_accounts(spark, sf001, model_path=model_path)
    reloaded = m.score_with_model(jobs.card_accounts(spark, sf001), PipelineModel.load(model_path))
    assert sorted(r["probability"] for r in reloaded.collect()) == sorted(r["probability"] for r in scored.collect())
    complete = m.complete_features(jobs.card_accounts(spark, sf001)).count()
    assert scored.count() == complete
    assert scored.where("probability < 0 or probability > 1").count() == 0


def test_default_model_train_evaluate(spark, sf001, scratch):
    report = os.path.join(scratch, "nulls")
    row = jobs.default_model_train_evaluate(spark, sf001, null_report_path=report).first()
    assert_same_rows(spark.read.parquet(report), sf001, stated_sql("null_profile"))
    assert row["auc"] > 0.70
    assert row["weighted_recall"] == pytest.approx(row["accuracy"], abs=1e-12)


def test_split_depends_on_seed(spark, sf001):
    a = jobs.train_test_split(spark, sf001, seed=42).withColumnRenamed("split", "a")
    b = jobs.train_test_split(spark, sf001, seed=7).withColumnRenamed("split", "b")
    both = a.select(F.monotonically_increasing_id().alias("k"), "a").join(
        b.select(F.monotonically_increasing_id().alias("k"), "b"), "k"
    )
    assert both.where("a != b").count() > 0


def test_split_share_on_a_large_table(spark):
    import os

    large = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    counts = {r["split"]: r["count"] for r in jobs.train_test_split(spark, large).groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] >= 10000
    assert abs(counts["train"] / (counts["train"] + counts["test"]) - 0.8) < 0.01


def test_scores_rank_defaults_and_follow_repayment_status(spark, sf001):
    accounts = jobs.card_accounts(spark, sf001)
    scored = jobs.score_all_accounts(spark, sf001)
    with_label = scored.join(accounts.select("ID", F.col("default_payment_next_month").alias("label"), "PAY_0").dropDuplicates(["ID"]), "ID")
    assert m.auc_roc(with_label.where(F.col("label").isNotNull())).first()["auc"] > 0.70
    late = with_label.where("PAY_0 >= 1").agg(F.avg("probability")).first()[0]
    on_time = with_label.where("PAY_0 <= 0").agg(F.avg("probability")).first()[0]
    assert late > on_time


def test_default_model_comparison(spark, sf001, scratch):
    from pyspark.ml import PipelineModel

    path = os.path.join(scratch, "best")
    rows = {r["model"]: r for r in jobs.default_model_comparison(spark, sf001, model_path=path).collect()}
    assert set(rows) == {"boosted_trees", "logistic", "random_forest"}
    assert all(r["cv_auc"] > 0.70 and r["test_auc"] > 0.65 for r in rows.values())
    best = max(rows.values(), key=lambda r: r["cv_auc"])
    assert [r["model"] for r in rows.values() if r["selected"]] == [best["model"]]
    # The saved model is the selected one: it has the same area on the held-out rows.
    _, test = m.split(m.labelled(jobs.card_accounts(spark, sf001)).where("default_payment_next_month in (0, 1)"))
    scored = m.score_with_model(test, PipelineModel.load(path)).withColumnRenamed("default_payment_next_month", "label")
    assert m.auc_roc(scored).first()["auc"] == pytest.approx(best["test_auc"], abs=1e-6)
