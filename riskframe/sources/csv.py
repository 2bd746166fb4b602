"""CSV sources and sinks: header CSV as text, typed strict loads, glob reads and staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.schema import ACCOUNT_SCHEMA


def read_csv_text(spark: SparkSession, path: str, with_file_name: bool = False) -> DataFrame:
    """Read header CSV with every column as text (names from the header, nothing inferred)."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if with_file_name:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def read_chunks(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV file or every file matching a glob, with types inferred unless a schema is given.

    Inference costs one extra pass over the files; give a schema for large inputs.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(pattern)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeated rows; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stage(df: DataFrame, uri: str) -> str:
    """Publish a table as header CSV at a landing location (any Hadoop file-system URI).

    Nulls become empty fields. The output is a folder of part files written in parallel.
    """
    df.write.mode("overwrite").option("header", True).option("nullValue", "").csv(uri)
    return uri


def load_csv_strict(spark: SparkSession, uri: str, schema: T.StructType = ACCOUNT_SCHEMA, sep: str = ",") -> DataFrame:
    """Bind staged header CSV to a declared schema by position; any bad field fails the read.

    The header line of each file is skipped and its names are ignored. An empty field is null.
    Use the result inside a single write so that a failure leaves no partial output.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .csv(uri)
    )


def write_parquet(df: DataFrame, path: str) -> str:
    """Write Parquet, replacing earlier output at the path."""
    df.write.mode("overwrite").parquet(path)
    return path
