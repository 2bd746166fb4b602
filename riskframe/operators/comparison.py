"""Choosing between kinds of default classifier by cross-validation.

Folds follow from each row's own values, like the held-out side, so equal rows never stand on both
sides of a comparison and a rerun repeats it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.model import classifier, labelled, split
from riskframe.schema import ACCOUNT_COLUMNS, FEATURE_COLUMNS, LABEL
from riskframe.sources.workspace import stored

FOLDS = 3


def candidates(seed: int = 42) -> dict[str, list]:
    """Pipeline stages of each kind of classifier, by name in alphabetical order."""
    assembler, regression = classifier().getStages()
    columns = {"featuresCol": "features", "labelCol": LABEL, "seed": seed}
    return {
        "boosted_trees": [assembler, GBTClassifier(maxIter=10, maxDepth=4, **columns)],
        "logistic": [assembler, regression],
        "random_forest": [assembler, RandomForestClassifier(numTrees=30, maxDepth=6, **columns)],
    }


def compare_classifiers(accounts: DataFrame, seed: int = 42, at_once: int = 3) -> tuple[DataFrame, PipelineModel]:
    """How well each kind of classifier ranks defaults, and the best one, fitted on all folds.

    The table has ``model``, ``cv_auc`` (mean ROC area over the folds), ``test_auc`` (on the fifth of
    the rows that is held out of training and choice) and ``selected``, true for the highest cv_auc; a
    tie goes to the first name. Rows labelled 0 or 1 with every feature count, repeats included; there
    must be some in each fold. ``at_once`` models are fitted at the same time.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), *map(F.col, ACCOUNT_COLUMNS)), F.lit(FOLDS)).cast("int")
    rows = labelled(accounts).where(F.col(LABEL).isin(0, 1)).withColumn("fold", fold)
    train, test = (
        stored(side.select(*FEATURE_COLUMNS, F.col(LABEL).cast("double").alias(LABEL), "fold"), "comparison-rows")
        for side in split(rows, seed=seed)
    )
    pipeline, stages = Pipeline(stages=[]), candidates(seed)
    area = BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC", numBins=0)
    choices = [{pipeline.stages: s} for s in stages.values()]
    validator = CrossValidator(
        estimator=pipeline, estimatorParamMaps=choices, evaluator=area, numFolds=FOLDS, foldCol="fold", parallelism=at_once
    )
    found = validator.fit(train)
    best = max(range(len(choices)), key=lambda k: found.avgMetrics[k])
    result = []
    for k, (name, choice) in enumerate(zip(stages, choices, strict=True)):
        model = found.bestModel if k == best else pipeline.fit(train, choice)
        result.append((name, float(found.avgMetrics[k]), float(area.evaluate(model.transform(test))), k == best))
    table = accounts.sparkSession.createDataFrame(result, "model string, cv_auc double, test_auc double, selected boolean")
    return table, found.bestModel
