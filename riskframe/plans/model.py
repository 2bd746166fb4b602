"""Default-model jobs: features, split, fit, scoring and held-out metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import bootstrap, cleaning
from riskframe.operators import model as m
from riskframe.operators.calibration import calibrate, score_counts
from riskframe.operators.comparison import compare_classifiers
from riskframe.schema import ACCOUNT_COLUMNS, ID, LABEL
from riskframe.sources.feed import typed_lines
from riskframe.sources.csv import write_parquet
from riskframe.sources.tables import account_lines, card_accounts
from riskframe.sources.workspace import fresh_path, stored

log = logging.getLogger(__name__)


def _fixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, complete records scored by the fixed rule, with the linear score ``z``."""
    rows = m.labelled(card_accounts(spark, data_dir))
    z = m.linear_score(m.DEFAULT_INTERCEPT, m.DEFAULT_COEFFICIENTS)
    return m.score(rows).withColumn("z", z).withColumnRenamed(LABEL, "label")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID, the 23 features as an array of doubles, and the label, for records with all features."""
    return m.assemble_features(card_accounts(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Each record's side of the seeded 80/20 split."""
    return card_accounts(spark, data_dir).select(ID, m.split_column(train, seed).alias("split"))


def logreg_fit(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    """Coefficients of logistic regression fitted on every labelled, complete record."""
    model = m.fit(card_accounts(spark, data_dir), max_iter=max_iter)
    return m.coefficient_table(spark, model)


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with all features scored by the fixed coefficients."""
    rows = m.complete_features(card_accounts(spark, data_dir))
    return m.score(rows).select(ID, F.col(LABEL).alias("label"), "probability", "prediction")


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the fixed score on labelled records."""
    return m.auc_roc(_fixed_scores(spark, data_dir), score_col="z")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of the fixed score on labelled records."""
    return m.confusion_counts(_fixed_scores(spark, data_dir))


def _metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return m.class_metrics(m.class_counts(_fixed_scores(spark, data_dir))).select(name)


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled records whose fixed-score prediction equals the label."""
    return _metric(spark, data_dir, "accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision of the fixed score, weighted by class frequency."""
    return _metric(spark, data_dir, "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class recall of the fixed score, weighted by class frequency (equals accuracy)."""
    return _metric(spark, data_dir, "weighted_recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 of the fixed score, weighted by class frequency."""
    return _metric(spark, data_dir, "weighted_f1")


def score_all_accounts(
    spark: SparkSession, data_dir: str, seed: int = 42, model_path: str | None = None
) -> DataFrame:
    """Fit on the training split of labelled records; score every record with all features.

    The fitted model is saved at ``model_path`` when given, for scoring later batches.
    """
    accounts = card_accounts(spark, data_dir)
    train, _ = m.split(m.labelled(accounts), seed=seed)
    model = m.fit(train)
    if model_path:
        model.write().save(model_path)
    return m.score_with_model(accounts, model).select(ID, "probability", "prediction")


def default_model_comparison(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Cross-validated and held-out ROC area of three kinds of classifier, and which one is best.

    The best model is saved at ``model_path``, by default a new folder beside the job's others.
    """
    table, best = compare_classifiers(card_accounts(spark, data_dir))
    best.write().save(model_path or fresh_path(spark, "selected-model"))
    return table


def train_and_evaluate(
    typed: DataFrame, train_share: float = 0.8, seed: int = 42, max_iter: int = 10, materialize: bool = True
) -> DataFrame:
    """Split labelled, complete records, fit on the training side and evaluate on the held-out side.

    The usable rows are stored first (the fit and the scoring both read them) unless the caller passes
    rows that are already materialised.
    """
    usable = m.labelled(typed)
    if materialize:
        usable = stored(usable, "model-rows")
    train, test = m.split(usable, train_share, seed)
    model = m.fit(train, max_iter=max_iter)
    scored = m.score_with_model(test, model).withColumnRenamed(LABEL, "label")
    return m.evaluate(scored)


def default_model_train_evaluate(spark: SparkSession, data_dir: str, null_report_path: str | None = None) -> DataFrame:
    """Train on the typed feed and report held-out AUC, accuracy and weighted class metrics.

    The null count of each typed field is written to ``null_report_path``, by default a new folder
    beside the job's others, and logged.
    """
    typed = stored(typed_lines(account_lines(spark, data_dir), keep=[]), "typed-feed")
    profile = cleaning.null_profile(typed, ACCOUNT_COLUMNS)
    report = write_parquet(profile, null_report_path or fresh_path(spark, "null-report"))
    for row in spark.read.parquet(report).orderBy("position").collect():
        log.info("null count after typing: %s=%d", row["column_name"], row["null_count"])
    return train_and_evaluate(typed, materialize=False)


def score_calibration(spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """For each score the model gives held-out accounts, the default rate it stands for.

    The classifier and its calibration are saved in ``model_path``, by default a new folder beside the
    job's others, as ``classifier`` and ``calibration``.
    """
    usable = m.labelled(card_accounts(spark, data_dir)).where(F.col(LABEL).isin(0, 1))
    train, test = m.split(usable, seed=seed)
    model = m.fit(train)
    scored = m.score_with_model(test, model).withColumnRenamed(LABEL, "label")
    rates, calibration = calibrate(score_counts(scored))
    path = model_path or fresh_path(spark, "calibrated-model")
    model.write().save(f"{path}/classifier")
    if calibration:
        calibration.write().save(f"{path}/calibration")
    return rates


def auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the fixed score with its 95% confidence interval over resampled accounts."""
    return bootstrap.auc_interval(_fixed_scores(spark, data_dir), ID, "z")
