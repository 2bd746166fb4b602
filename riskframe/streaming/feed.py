"""The streaming feed source: header CSV files landing in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.casting import typed_fields
from riskframe.schema import ACCOUNT_COLUMNS, FEED_TEXT_SCHEMA

PARTITIONS = "spark.sql.shuffle.partitions"
LONGEST_FUNCTION = "spark.sql.codegen.hugeMethodLimit"
# Numbered feed files carry their line number (header = line 1) as a leading column.
NUMBERED_FEED_SCHEMA = T.StructType([T.StructField("line_no", T.LongType(), True), *FEED_TEXT_SCHEMA.fields])


def read_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Stream the feed files of a directory: ``file_name`` [``line_no``] and the 25 typed fields.

    The declared schema binds fields by position with every field as text; typing then follows the
    feed rule (see ``functions.casting``), so dirty values become nulls instead of failing the
    batch. Files are taken in modification-time order, at most ``max_files_per_trigger`` per
    micro-batch when given; a file already read is never read again.
    """
    reader = (
        spark.readStream.schema(NUMBERED_FEED_SCHEMA if numbered else FEED_TEXT_SCHEMA)
        .option("header", True)
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.csv(landing_dir)
    keep = [F.col("line_no")] if numbered else []
    return raw.select(F.col("_metadata.file_name").alias("file_name"), *keep, *typed_fields(ACCOUNT_COLUMNS))


def start(spark: SparkSession, writer, checkpoint_dir: str, trigger: str | None = None):
    """Start a stream writer with a checkpoint; ``trigger`` None processes what is there and stops.

    Micro-batches are small and adaptive execution doesn't merge their shuffle partitions, each of which costs
    a task, often a file and, in stateful streams, a state store to commit. So a stream gets one partition for
    each core, or the session's number if that is less. It keeps its own copy of the settings; a restarted
    stateful stream goes on with the number in its checkpoint.

    Typing all fields in one generated function makes it longer than the 8000 bytes that the JVM compiles, and
    it would be interpreted for every line. With that limit set, Spark splits such a function.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    configured = {name: spark.conf.get(name) for name in (PARTITIONS, LONGEST_FUNCTION)}
    spark.conf.set(PARTITIONS, str(min(int(configured[PARTITIONS]), spark.sparkContext.defaultParallelism)))
    spark.conf.set(LONGEST_FUNCTION, str(min(int(configured[LONGEST_FUNCTION]), 8000)))
    try:
        return writer.start()
    finally:
        for name, value in configured.items():
            spark.conf.set(name, value)
