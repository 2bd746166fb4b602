"""Streams that follow event time: late rows, restarts and state that is given up. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskframe.operators import deliveries
from riskframe.streaming import stalls

T0 = dt.datetime(2025, 3, 1)
LOG = "delivery_id bigint, feeder_host string, arrived_at timestamp"
LINES = "file_name string, line_no bigint, ID bigint, PAY_0 int, PAY_2 int, PAY_3 int"


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def state_rows(spark, checkpoint):
    return spark.read.format("statestore").load(checkpoint).count()


def test_late_deliveries_extend_join_and_form_sessions(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("in", "out", "checkpoint"))
    # One run for each batch. "late" has a delivery 30 days behind the latest one.
    batches = [
        [("a", 0), ("a", 24), ("a", 72.5), (None, 5), ("joined", 0), ("joined", 40)],
        [("a", 48.5), ("joined", 20), ("b", 1), ("b", 1)],
        [("a", 800)],
        [("late", 85), ("a", 810)],
        [("a", 3000)],
        [],
    ]
    rows = []
    for batch in batches:
        new = [(len(rows) + k, host, at(hours)) for k, (host, hours) in enumerate(batch)]
        rows += new
        if new:
            spark.createDataFrame(new, LOG).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LOG).parquet(landing)
        stalls.start_sessions(stream, table, checkpoint).awaitTermination()
        assert stalls.stall_report(spark, table, checkpoint).agg(F.sum("deliveries")).first()[0] == len(rows)
    found = {(r["feeder_host"], r["session_start"]): (r["session_end"], r["deliveries"], r["stall_s"])
             for r in stalls.stall_report(spark, table, checkpoint).collect()}
    assert found == {
        ("a", at(0)): (at(24), 2, 24.5 * 3600),
        ("a", at(48.5)): (at(72.5), 2, 727.5 * 3600),
        ("a", at(800)): (at(810), 2, 2190 * 3600.0),
        ("a", at(3000)): (at(3000), 1, None),
        (None, at(5)): (at(5), 1, None),
        ("b", at(1)): (at(1), 2, None),
        ("joined", at(0)): (at(40), 3, None),
        ("late", at(85)): (at(85), 1, None),
    }
    assert state_rows(spark, checkpoint) == 1  # the rest is finished and has left the state


def test_record_before_an_event_of_an_account_with_very_many_records(spark):
    schema = "first_arrived_at timestamp, file_name string, line_no bigint, ID bigint, LIMIT_BAL int"
    rows = [(at(k // 2), f"f{k // 2:04}", k % 2, 7, k) for k in range(2000)] + [(at(0), "g", 1, 8, 5)]
    typed = spark.createDataFrame(rows, schema).repartition(6)
    found = deliveries.records_before(typed.drop("LIMIT_BAL"), typed, {"LIMIT_BAL": "limit_before"}).collect()
    got = {(r["ID"], r["file_name"], r["line_no"]): r["limit_before"] for r in found}
    assert got == {(7, f"f{k // 2:04}", k % 2): (k - k % 2 - 1 if k > 1 else None) for k in range(2000)} | {(8, "g", 1): None}
