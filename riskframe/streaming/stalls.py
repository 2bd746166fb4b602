"""Runs of deliveries per feeder host, and the stalls between them, while deliveries come in.

Deliveries are grouped into session windows on their arrival time. A late delivery extends a session,
joins two or forms its own. Once the watermark has passed a session, it is appended to a table and
leaves the state, which therefore holds recent sessions only. A report takes both: the sessions in the
table, and those still open from the state in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.streaming.feed import start

COLUMNS = ["feeder_host", "session_start", "session_end", "deliveries"]


def start_sessions(
    deliveries: DataFrame, table_path: str, checkpoint_dir: str, pause: str = "24 hours", late: str = "31 days",
    trigger: str | None = None,
):
    """Append each finished session to a Parquet table; ``deliveries`` has ``feeder_host`` and ``arrived_at``.

    A session goes on as long as each delivery comes at most ``pause`` after the one before. Deliveries may
    be up to ``late`` behind the latest one; those of a null host are one host's.
    """
    sessions = (
        deliveries.withWatermark("arrived_at", late)
        .groupBy("feeder_host", F.session_window("arrived_at", pause))
        .agg(
            F.min("arrived_at").alias("session_start"),
            F.max("arrived_at").alias("session_end"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select(*COLUMNS)
    )
    writer = sessions.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return start(deliveries.sparkSession, writer, checkpoint_dir, trigger)


def stall_report(spark: SparkSession, table_path: str, checkpoint_dir: str) -> DataFrame:
    """All sessions so far, with ``stall_s``, the seconds from a session's end to the host's next one.

    Null for a host's last session. A host has one session a pause at most, so its sessions are few.
    """
    kept = spark.read.format("statestore").load(checkpoint_dir)
    # The aggregates lie in the state in the order of their definition: first arrival, last arrival, number.
    values = [f for f in kept.schema["value"].dataType.names if f not in ("feeder_host", "session_window")]
    still_open = kept.select("value.feeder_host", *(F.col("value")[v].alias(c) for v, c in zip(values, COLUMNS[1:])))
    # A session that is finished between the two reads is in both.
    sessions = spark.read.schema(still_open.schema).parquet(table_path).union(still_open).distinct()
    after = F.lead("session_start").over(Window.partitionBy("feeder_host").orderBy("session_start"))
    return sessions.withColumn("stall_s", (F.unix_micros(after) - F.unix_micros("session_end")) / F.lit(1e6))
