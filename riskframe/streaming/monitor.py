"""Per-file monitoring of the feed stream: mean newest bill, high-payment alerts, defaults, lines.

Each micro-batch is reduced to mergeable per-file partial sums (bill sum and count, alert,
default and line counts), written to ``<out>/file_stats/batch_id=<n>``; its alert lines go to
``<out>/alerts/batch_id=<n>``, and its totals (one row even for an empty batch) to
``<out>/batches/batch_id=<n>``. The folders are overwritten when a batch is replayed after a
restart, so the results hold every batch exactly once. Reports merge the partial sums per file,
so it does not matter how files were grouped into batches.

Every ``compact_every`` batches the handler folds the batches since the last compaction into one
folder per output, ``<out>/compacted/<output>/upto=<n>``, and then records ``n`` in
``<out>/_compactions``. Readers take the recorded compactions and the batch folders after the
latest one, so a long-running feed does not leave its reports reading one small folder per batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import with_position
from riskframe.operators.validation import first_arrivals
from riskframe.schema import LABEL, LIMIT
from riskframe.streaming.batches import read_batches
from riskframe.streaming.feed import start

ALERT_THRESHOLD = 50000

FILE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("bill_sum", T.LongType()),
        T.StructField("bill_values", T.LongType()),
        T.StructField("alert_count", T.LongType()),
        T.StructField("default_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("PAY_AMT1", T.IntegerType()),
        T.StructField("LIMIT_BAL", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def is_alert(threshold: int = ALERT_THRESHOLD):
    """Newest payment strictly above the threshold (null is never an alert)."""
    return F.coalesce(F.col("PAY_AMT1") > F.lit(threshold), F.lit(False))


def _measures(threshold: int) -> list:
    """Mergeable partial sums: newest-bill sum and count, alert, default and line counts."""
    return [
        F.sum(F.col("BILL_AMT1").cast("bigint")).alias("bill_sum"),
        F.count("BILL_AMT1").alias("bill_values"),
        F.count_if(is_alert(threshold)).alias("alert_count"),
        F.count_if(F.col(LABEL) == 1).alias("default_count"),
        F.count(F.lit(1)).alias("total_count"),
    ]


def file_statistics(lines: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per-file partial sums of a set of typed lines."""
    return lines.groupBy("file_name").agg(*_measures(threshold))


def batch_totals(statistics: DataFrame) -> DataFrame:
    """One row adding up per-file partial sums, even when there are none (bill sum null, counts 0)."""
    counts = ["bill_values", "alert_count", "default_count", "total_count"]
    return statistics.agg(F.sum("bill_sum").alias("bill_sum"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])


def alert_lines(lines: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Every line whose newest payment is above the threshold."""
    return lines.where(is_alert(threshold)).select("ID", "PAY_AMT1", LIMIT, "file_name")


OUTPUT_SCHEMAS = {"file_stats": FILE_STATS_SCHEMA, "alerts": ALERT_SCHEMA, "batches": FILE_STATS_SCHEMA}
COMPACTION_SCHEMA = T.StructType([T.StructField("upto", T.LongType(), False)])


def _compactions(spark: SparkSession, out_dir: str) -> list[int]:
    """Recorded compactions, oldest first."""
    try:
        log = spark.read.schema(COMPACTION_SCHEMA).parquet(f"{out_dir}/_compactions")
    except AnalysisException:
        return []
    return sorted({r["upto"] for r in log.collect()})


def read_output(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    """All rows of one monitor output: recorded compactions and the batch folders after them."""
    out_dir = out_dir.rstrip("/")
    schema = OUTPUT_SCHEMAS[output]
    done = _compactions(spark, out_dir)
    later = read_batches(spark, f"{out_dir}/{output}", schema, after=done[-1] if done else None)
    if not done:
        return later
    compacted = spark.read.schema(schema).parquet(*[f"{out_dir}/compacted/{output}/upto={n}" for n in done])
    return compacted.unionByName(later)


def compact_monitor(spark: SparkSession, out_dir: str, upto: int) -> None:
    """Fold the batches after the last compaction, up to batch ``upto``, into compacted folders."""
    out_dir = out_dir.rstrip("/")
    done = [n for n in _compactions(spark, out_dir) if n < upto]
    after = done[-1] if done else None
    for output, schema in OUTPUT_SCHEMAS.items():
        try:
            batches = read_batches(spark, f"{out_dir}/{output}", schema, after)
        except AnalysisException:  # a monitor without alerts has no such folder
            continue
        chunk = batches.where(F.col("batch_id") <= F.lit(upto))
        chunk.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/compacted/{output}/upto={upto}")
    spark.createDataFrame([(int(upto),)], COMPACTION_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{out_dir}/_compactions"
    )


class MonitorBatchWriter:
    """``foreachBatch`` handler writing one batch's file statistics and alerts idempotently.

    Without ``alerts`` the batch's lines are read once, for the statistics alone. Every ``compact_every`` batches (None: never) it also compacts the outputs.
    """

    def __init__(self, out_dir: str, threshold: int = ALERT_THRESHOLD, compact_every: int | None = 100,
                 alerts: bool = True):
        self.out_dir = out_dir.rstrip("/")
        self.threshold = threshold
        self.compact_every = compact_every
        self.alerts = alerts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stats_path = f"{self.out_dir}/file_stats/batch_id={batch_id}"
        if self.alerts:
            batch = batch.persist()
        try:
            file_statistics(batch, self.threshold).write.mode("overwrite").parquet(stats_path)
            if self.alerts:
                alerts = alert_lines(batch, self.threshold)
                alerts.write.mode("overwrite").parquet(f"{self.out_dir}/alerts/batch_id={batch_id}")
        finally:
            if self.alerts:
                batch.unpersist()
        totals = batch_totals(spark.read.schema(FILE_STATS_SCHEMA).parquet(stats_path))
        totals.write.mode("overwrite").parquet(f"{self.out_dir}/batches/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact_monitor(spark, self.out_dir, batch_id)


def start_monitor(stream: DataFrame, out_dir: str, checkpoint_dir: str, trigger: str | None = None,
                  threshold: int = ALERT_THRESHOLD, compact_every: int | None = 100, alerts: bool = True):
    """Run the monitor over a typed feed stream; returns the ``StreamingQuery``.

    Only the fields it uses are typed. ``alerts=False`` leaves out the table of alert lines.
    """
    handler = MonitorBatchWriter(out_dir, threshold, compact_every, alerts)
    fields = ["file_name", "BILL_AMT1", "PAY_AMT1", LABEL, *(["ID", LIMIT] if alerts else [])]
    writer = stream.select(*fields).writeStream.foreachBatch(handler).outputMode("append")
    return start(stream.sparkSession, writer, checkpoint_dir, trigger)


def merged_file_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monitor's partial sums merged per file over all batches."""
    stats = read_output(spark, out_dir, "file_stats")
    return stats.groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in ["bill_sum", "bill_values", "alert_count", "default_count", "total_count"]]
    )


def alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert line written by the monitor."""
    return read_output(spark, out_dir, "alerts").drop("batch_id")


def arrival_order(arrivals: DataFrame) -> DataFrame:
    """Per delivered file: first arrival and ``batch_seq``, its rank by (first arrival, name) from 1."""
    first = first_arrivals(arrivals)
    ranked = with_position(first, ["first_arrived_at", "file_name"], name="_pos")
    return ranked.select("file_name", "first_arrived_at", (F.col("_pos") + 1).cast("int").alias("batch_seq"))


def monitor_report(spark: SparkSession, out_dir: str, arrivals: DataFrame) -> DataFrame:
    """One row per delivered file, files without lines included.

    ``file_name, batch_seq, avg_bill_amt1, alert_count, default_count, total_count``; the mean is
    of that file's own lines and null when it has no bill values.
    """
    stats = merged_file_statistics(spark, out_dir)
    joined = arrival_order(arrivals).join(stats, "file_name", "left")
    return joined.select(
        "file_name",
        "batch_seq",
        (F.col("bill_sum").cast("double") / F.col("bill_values")).alias("avg_bill_amt1"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["alert_count", "default_count", "total_count"]],
    )


def batch_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per micro-batch: mean newest bill of that batch alone, alerts, defaults and lines.

    ``batch_id, avg_bill_amt1, alert_count, default_count, total_count``; the mean is null for
    a batch whose lines have no bill value.
    """
    totals = read_output(spark, out_dir, "batches")
    return totals.select(
        "batch_id",
        (F.col("bill_sum").cast("double") / F.col("bill_values")).alias("avg_bill_amt1"),
        "alert_count",
        "default_count",
        "total_count",
    )
