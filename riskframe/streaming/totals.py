"""Running totals over the feed, with per-file totals kept in the stream's state store.

A streaming aggregation keyed by file name keeps each file's line count, default count and
newest-bill sum and count in the state store under the checkpoint folder. In update mode each
micro-batch emits the files whose totals changed; the handler writes them to
``<out>/file_totals/batch_id=<n>``, overwritten on replay. After a restart Spark restores the
state from the checkpoint and continues the totals, so no line is counted twice. Totals after
each file, in arrival order, are then prefix sums over the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import running_totals
from riskframe.schema import LABEL
from riskframe.streaming.feed import start
from riskframe.streaming.monitor import arrival_order

TOTAL_COLUMNS = ["total_count", "default_count", "bill_sum", "bill_values"]
FILE_TOTALS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), *[T.StructField(c, T.LongType()) for c in TOTAL_COLUMNS],
     T.StructField("batch_id", T.LongType())]
)


def file_totals_stream(stream: DataFrame) -> DataFrame:
    """Stateful per-file totals of a typed feed stream."""
    return stream.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col(LABEL) == 1).alias("default_count"),
        F.sum(F.col("BILL_AMT1").cast("bigint")).alias("bill_sum"),
        F.count("BILL_AMT1").alias("bill_values"),
    )


class FileTotalsWriter:
    """``foreachBatch`` handler writing the file totals that changed in one micro-batch."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.out_dir}/file_totals/batch_id={batch_id}")


def start_file_totals(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str | None = None):
    """Run the stateful per-file totals; returns the ``StreamingQuery``."""
    writer = file_totals_stream(stream).writeStream.outputMode("update").foreachBatch(FileTotalsWriter(out_dir))
    return start(stream.sparkSession, writer, checkpoint_dir, trigger)


def current_file_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each file's totals as last emitted (the latest batch that changed it)."""
    emitted = spark.read.schema(FILE_TOTALS_SCHEMA).parquet(f"{out_dir.rstrip('/')}/file_totals")
    latest = emitted.groupBy("file_name").agg(
        F.max_by(F.struct(*TOTAL_COLUMNS), F.col("batch_id")).alias("_t")
    )
    return latest.select("file_name", *[F.col(f"_t.{c}").alias(c) for c in TOTAL_COLUMNS])


def running_report(spark: SparkSession, out_dir: str, arrivals: DataFrame) -> DataFrame:
    """Totals after each delivered file in arrival order: lines, defaults and mean newest bill so far."""
    per_file = arrival_order(arrivals).join(current_file_totals(spark, out_dir), "file_name", "left").select(
        "file_name",
        "batch_seq",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in TOTAL_COLUMNS],
    )
    cumulative = running_totals(per_file, ["batch_seq"], TOTAL_COLUMNS)
    return cumulative.select(
        "file_name",
        "batch_seq",
        F.col("cum_total_count").cast("bigint").alias("cum_total_count"),
        F.col("cum_default_count").cast("bigint").alias("cum_default_count"),
        F.when(F.col("cum_bill_values") > 0, F.col("cum_bill_sum").cast("double") / F.col("cum_bill_values")).alias(
            "running_avg_bill_amt1"
        ),
    )
