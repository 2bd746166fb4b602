"""From raw documents to weighted training data, in stages that each write their result.

``STAGES`` lists (name, function). A function takes the session, the documents that the stage before
kept, and the data folder, which has the labels and benchmark tables. All but the last return
documents with their columns as they were; the last returns how often to draw each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import contamination, language, linededup, mixing, neardup
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't text in a language."""
    return language.with_language(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that stand earlier in the corpus, and documents of which nothing is left.

    ``n_chars``, where the documents have it, is that of the text that is left.
    """
    # Other columns go under numbers, so that none has the name of one that the step adds.
    names = [c if c in ("doc_id", "text") else f"_{k}" for k, c in enumerate(docs.columns)]
    left = linededup.without_repeats(docs.toDF(*names))
    left = left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*names).toDF(*docs.columns)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return neardup.keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def weigh_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set how often each document is drawn, for the target shares of good, poor and toxic text."""
    return mixing.mix_documents(docs, read_table(spark, sf_dir, "labels"))


STAGES = [
    ("language", identify_language),
    ("repeated_passages", remove_repeated_passages),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_text", remove_benchmark_text),
    ("weights", weigh_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
