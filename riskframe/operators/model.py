"""Default classifier: feature assembly, a repeatable split, logistic regression and metrics.

Fitting uses MLlib's logistic regression (distributed gradient aggregation). Scoring with given
coefficients is a plain column expression. Metrics come from one confusion-count aggregate, and
the exact ROC area from per-score counts and running totals, never from pairs of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.ordering import running_totals
from riskframe.schema import ACCOUNT_COLUMNS, FEATURE_COLUMNS, ID, LABEL

# Fixed scoring rule used to evaluate metrics independently of a fit:
# z = -1.05 + 1.00 * PAY_0 + 0.06 * EDUCATION, every other coefficient 0.
DEFAULT_INTERCEPT = -1.05
DEFAULT_COEFFICIENTS = {"PAY_0": 1.00, "EDUCATION": 0.06}


def complete_features(df: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows with a value in every feature (the assembler cannot take nulls)."""
    return df.na.drop(how="any", subset=features)


def labelled(df: DataFrame, features: list[str] = FEATURE_COLUMNS, label: str = LABEL) -> DataFrame:
    """Rows usable for training or evaluation: every feature and the label present."""
    return df.na.drop(how="any", subset=[*features, label])


def assemble(df: DataFrame, features: list[str] = FEATURE_COLUMNS, output: str = "features") -> DataFrame:
    """Add an MLlib vector of the features in the given order; rows must have no null feature."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def assemble_features(df: DataFrame, features: list[str] = FEATURE_COLUMNS, label: str = LABEL) -> DataFrame:
    """``ID, features array<double>, label`` for every row with all features present."""
    vectors = assemble(complete_features(df, features), features)
    return vectors.select(ID, vector_to_array("features").alias("features"), F.col(label).alias("label"))


def split_column(train: float = 0.8, seed: int = 42, columns: list[str] = ACCOUNT_COLUMNS) -> Column:
    """'train' or 'test' from a seeded 64-bit hash of the row's own values.

    The side depends only on the seed and the values, never on partitioning or order, so equal
    rows land together and reruns repeat the split.
    """
    buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(buckets))
    return F.when(bucket < F.lit(int(round(train * buckets))), F.lit("train")).otherwise(F.lit("test"))


def split(
    df: DataFrame, train: float = 0.8, seed: int = 42, columns: list[str] = ACCOUNT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """The training and held-out rows of a seeded, partition-independent split."""
    side = split_column(train, seed, columns)
    return df.where(side == "train"), df.where(side == "test")


def classifier(features: list[str] = FEATURE_COLUMNS, label: str = LABEL, max_iter: int = 10) -> Pipeline:
    """Assembler and binary logistic regression: intercept, standardized features, no regularization."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    estimator = LogisticRegression(
        family="binomial",
        featuresCol="features",
        labelCol=label,
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        threshold=0.5,
    )
    return Pipeline(stages=[assembler, estimator])


def fit(
    train: DataFrame, features: list[str] = FEATURE_COLUMNS, label: str = LABEL, max_iter: int = 10
) -> PipelineModel:
    """Fit the classifier; only rows labelled 0 or 1 with every feature present train it.

    Any other label value is not a binary outcome. The result can be saved with
    ``model.write().save(path)`` and loaded with ``PipelineModel.load(path)``.
    """
    binary = labelled(train, features, label).where(F.col(label).isin(0, 1))
    data = binary.select(*features, F.col(label).cast("double").alias(label))
    return classifier(features, label, max_iter).fit(data)


def coefficient_table(spark: SparkSession, model: PipelineModel, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``term, coefficient``: the intercept and one row per feature, on the original scale."""
    regression = model.stages[-1]
    rows = [("intercept", float(regression.intercept))]
    rows += [(name, float(value)) for name, value in zip(features, regression.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_score(intercept: float, coefficients: dict[str, float], features: list[str] = FEATURE_COLUMNS) -> Column:
    """``intercept + sum(coefficient * feature)`` over the features, in feature order."""
    z = F.lit(float(intercept))
    for name in features:
        weight = float(coefficients.get(name, 0.0))
        if weight != 0.0:
            z = z + F.lit(weight) * F.col(name)
    return z


def score(
    df: DataFrame,
    intercept: float = DEFAULT_INTERCEPT,
    coefficients: dict[str, float] | None = None,
    features: list[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Add ``probability`` (sigmoid of the linear score) and ``prediction`` (1.0 when z > 0)."""
    z = linear_score(intercept, DEFAULT_COEFFICIENTS if coefficients is None else coefficients, features)
    return df.withColumn("_z", z).select(
        *df.columns,
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z")))).alias("probability"),
        F.when(F.col("_z") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def score_with_model(df: DataFrame, model: PipelineModel, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add the model's probability of class 1 and its 0/1 prediction to rows with all features."""
    scored = model.transform(complete_features(df, features))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction"
    )


def auc_roc(scored: DataFrame, label: str = "label", score_col: str = "probability") -> DataFrame:
    """Exact area under the ROC curve, ties counted half; null when a class is absent.

    Rows are reduced to (score, positives, negatives) counts, the negatives are accumulated in
    score order with distributed running totals, and the area is
    ``sum(pos * (2 * negatives_below + neg_at)) / (2 * P * N)`` in exact integer arithmetic
    until the single final division.
    """
    per_score = (
        scored.where(F.col(label).isin(0, 1))
        .groupBy(F.col(score_col).alias("_score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) == 0).alias("_neg"),
        )
    )
    return area_from_counts(per_score)


def area_from_counts(per_score: DataFrame) -> DataFrame:
    """The area from a row per score with its positives and negatives: ``_score, _pos, _neg``."""
    cumulative = running_totals(per_score, ["_score"], ["_neg"], prefix="_cum")
    terms = cumulative.select(
        # Counts of billions overflow a bigint when multiplied.
        (
            F.col("_pos").cast("decimal(18,0)")
            * (F.lit(2) * (F.col("_cum_neg") - F.col("_neg")) + F.col("_neg")).cast("decimal(19,0)")
        ).alias("_t"),
        "_pos",
        "_neg",
    )
    totals = terms.agg(
        F.sum("_t").alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    return totals.select(
        F.when(
            (F.col("_p") > 0) & (F.col("_n") > 0),
            F.col("_num").cast("double") / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")),
        ).alias("auc")
    )


CONFUSION_COLUMNS = ["true_negatives", "false_positives", "false_negatives", "true_positives"]


def class_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the four confusion counts and ``other_labels``, rows whose label is neither 0 nor 1."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("true_negatives"),
        F.count_if((y == 0) & (p == 1)).alias("false_positives"),
        F.count_if((y == 1) & (p == 0)).alias("false_negatives"),
        F.count_if((y == 1) & (p == 1)).alias("true_positives"),
        F.count_if(y.isNotNull() & ~y.isin(0, 1)).alias("other_labels"),
    )


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: true negatives, false positives, false negatives, true positives."""
    return class_counts(scored, label, prediction).select(*CONFUSION_COLUMNS)


@dataclass(frozen=True)
class _Counts:
    tn: Column
    fp: Column
    fn: Column
    tp: Column
    other: Column

    @property
    def total(self) -> Column:
        return self.tn + self.fp + self.fn + self.tp + self.other


def _counts(columns: list[str]) -> _Counts:
    other = F.col("other_labels").cast("double") if "other_labels" in columns else F.lit(0.0)
    return _Counts(*[F.col(c).cast("double") for c in CONFUSION_COLUMNS], other)


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy and class-frequency-weighted precision, recall and F1 from class counts.

    A class never predicted has precision 0; F1 is 0 when precision and recall are both 0. The
    weights are each class's share of the rows, so weighted recall equals accuracy. Rows with a
    label other than 0 or 1 (``other_labels``, when given) form classes that are never predicted:
    they add to the row total and contribute nothing else.
    """
    c = _counts(confusion.columns)
    n = c.total
    n0, n1 = c.tn + c.fp, c.fn + c.tp
    p0, p1 = _safe_ratio(c.tn, c.tn + c.fn), _safe_ratio(c.tp, c.tp + c.fp)
    r0, r1 = _safe_ratio(c.tn, n0), _safe_ratio(c.tp, n1)
    f0 = _safe_ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    f1 = _safe_ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    w0, w1 = n0 / n, n1 / n

    def present(col: Column) -> Column:
        return F.when(n > 0, col)

    return confusion.select(
        present((c.tn + c.tp) / n).alias("accuracy"),
        present(p0 * w0 + p1 * w1).alias("weighted_precision"),
        present(r0 * w0 + r1 * w1).alias("weighted_recall"),
        present(f0 * w0 + f1 * w1).alias("weighted_f1"),
    )


def evaluate(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: auc, accuracy, weighted_precision, weighted_recall, weighted_f1."""
    metrics = class_metrics(class_counts(scored, label))
    return _join_one_row(auc_roc(scored, label), metrics)


def _join_one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place two one-row results side by side on a constant key."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k").drop("_k")

