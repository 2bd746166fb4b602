"""Reading the folders that stream handlers write, ``<path>/batch_id=<n>`` for each micro-batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def numbers_from(least: int) -> str:
    """A path pattern for whole numbers of ``least`` or more."""
    digits = str(least)
    same_length = [
        f"{digits[:k]}[{int(d) + 1}-9]{'[0-9]' * (len(digits) - k - 1)}" for k, d in enumerate(digits) if d != "9"
    ]
    longer = f"[1-9]{'[0-9]' * len(digits)}*"
    return "{" + ",".join([digits, *same_length, longer]) + "}"


def read_batches(spark: SparkSession, path: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """The rows of all batches, or of those after batch ``after``.

    The files of earlier batches, which a compaction has taken over, aren't listed then.
    """
    reader = spark.read.schema(schema).option("basePath", path)
    if after is None:
        return reader.parquet(path)
    try:
        return reader.parquet(f"{path}/batch_id={numbers_from(after + 1)}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
