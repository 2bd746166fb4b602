"""Latest record per account number, upserted from the feed stream.

Files apply in order of first arrival (ties by name) and lines within a file by line number. The
delivery log may learn of a file after its lines were streamed, so arrival order isn't applied while
streaming. Each micro-batch keeps the last line per account number and file and writes it to
``<table>/changes/batch_id=<n>`` (overwritten on replay). Every ``compact_every`` batches the writer
merges the change sets since the last base into a further one, ``<table>/base/v=<n>``, and then records
``n`` in ``<table>/_bases``. Readers take all bases and the later change sets, join the delivery log as it
stands then and keep the record of the latest file per account number; lines of a file without a log entry wait for it. Because every merge
takes a maximum, applying a batch twice or out of order changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.validation import first_arrivals
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, ID
from riskframe.streaming.batches import read_batches
from riskframe.streaming.feed import start

RECORD_COLUMNS = [*ACCOUNT_COLUMNS, "file_name", "line_no"]
CHANGE_SCHEMA = T.StructType(
    [
        *ACCOUNT_SCHEMA.fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def _last(rows: DataFrame, keys: list[str], order: str | Column) -> DataFrame:
    """Per keys, the row with the greatest order (a partial aggregate, safe for hot keys)."""
    record = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    newest = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max_by(record, order).alias("_r"))
    return newest.select("_r.*")


def last_per_file(changes: DataFrame) -> DataFrame:
    """Per account number and file, its last line."""
    return _last(changes, [ID, "file_name"], "line_no")


BASE_LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False)])


class LatestBatchWriter:
    """``foreachBatch`` handler writing one batch's last line per account number and file.

    Every ``compact_every`` batches (None: never) it also folds the change sets into a new base.
    """

    def __init__(self, table_path: str, compact_every: int | None = 50):
        self.table_path = table_path.rstrip("/")
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(F.col(ID).isNotNull())
        last_per_file(lines).select(*CHANGE_SCHEMA.names).write.mode("overwrite").parquet(f"{self.table_path}/changes/batch_id={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            compact(spark, self.table_path, batch_id)


def start_latest(
    stream: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    trigger: str | None = None,
    compact_every: int | None = 50,
):
    """Upsert a numbered feed stream into the latest-record table; returns the ``StreamingQuery``."""
    handler = LatestBatchWriter(table_path, compact_every)
    writer = stream.writeStream.foreachBatch(handler).outputMode("append")
    return start(stream.sparkSession, writer, checkpoint_dir, trigger)


def _bases(spark: SparkSession, table_path: str) -> list[int]:
    """The versions of the recorded bases, oldest first."""
    try:
        log = spark.read.schema(BASE_LOG_SCHEMA).parquet(f"{table_path}/_bases")
    except AnalysisException:
        return []
    return sorted({r["version"] for r in log.collect()})


def _changes(spark: SparkSession, table_path: str, after: int | None) -> DataFrame:
    schema = T.StructType([*CHANGE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return read_batches(spark, f"{table_path}/changes", schema, after)


def _records(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all bases and of the change sets after the newest."""
    table_path = table_path.rstrip("/")
    done = _bases(spark, table_path)
    rows = _changes(spark, table_path, done[-1] if done else None).select(*CHANGE_SCHEMA.names)
    if not done:
        return rows
    return spark.read.schema(CHANGE_SCHEMA).parquet(*[f"{table_path}/base/v={n}" for n in done]).unionByName(rows)


def latest_table(spark: SparkSession, table_path: str, arrivals: DataFrame) -> DataFrame:
    """The latest record per account number, by the delivery log as it stands now."""
    delivered = _records(spark, table_path).join(first_arrivals(arrivals), "file_name")
    return _last(delivered, [ID], F.struct("first_arrived_at", "file_name", "line_no"))


def compact(spark: SparkSession, table_path: str, version: int) -> DataFrame:
    """Merge the change sets after the base before, up to batch ``version``, into base ``version``.

    Earlier bases stay as they are, so each line is merged once however long the feed runs. The base is
    written in full before its version is recorded, so readers never see it half written; rewriting the
    same version (after a replayed batch) gives the same rows.
    """
    table_path = table_path.rstrip("/")
    done = [n for n in _bases(spark, table_path) if n < version]
    changes = _changes(spark, table_path, done[-1] if done else None).where(F.col("batch_id") <= F.lit(version))
    merged = last_per_file(changes)
    merged.write.mode("overwrite").parquet(f"{table_path}/base/v={version}")
    record = spark.createDataFrame([(int(version),)], BASE_LOG_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{table_path}/_bases")
    return spark.read.parquet(f"{table_path}/base/v={version}")
