"""History, warehouse and export jobs: SQL-stated results, round trips and failure cases.

Rows built in these tests, including the deliberately broken CSV line, are made up for the tests.
"""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import history
from riskframe.plans import history as hist_jobs
from riskframe.plans import stated_sql
from riskframe.plans import warehouse as wh_jobs
from riskframe.schema import ACCOUNT_SCHEMA
from riskframe.sources.csv import load_csv_strict, stage
from riskframe.sources.export import export_chunks
from tests.oracle import assert_same_rows

SQL_JOBS = {
    "pay_amount_update": hist_jobs.pay_amount_update,
    "read_table_as_of": hist_jobs.read_table_as_of,
    "time_travel_audit": hist_jobs.time_travel_audit,
    "compare_pay_versions": hist_jobs.compare_pay_versions,
    "warehouse_load": wh_jobs.warehouse_load,
    "load_typed_accounts": wh_jobs.load_typed_accounts,
    "chunk_export": wh_jobs.chunk_export,
    "warehouse_feed_merge": wh_jobs.warehouse_feed_merge,
}


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_matches_sql(spark, sf001, name):
    assert_same_rows(SQL_JOBS[name](spark, sf001), sf001, stated_sql(name))


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(SQL_JOBS[name](spark, odd), odd, stated_sql(name))


def _table(spark, rows):
    return spark.createDataFrame(rows, "ID bigint, PAY_AMT1 int")


def test_update_rounds_half_away_from_zero(spark, scratch):
    root = os.path.join(scratch, "t")
    t0 = dt.datetime(2025, 1, 1)
    history.create(spark, _table(spark, [(1, 5), (2, 15), (3, -5), (4, 689), (5, None)]), root, t0)
    history.update(spark, root, hist_jobs.raise_newest_payment(), t0 + dt.timedelta(seconds=60))
    got = dict(history.read_current(spark, root).collect())
    assert got == {1: 6, 2: 17, 3: -6, 4: 758, 5: None}


def test_reads_before_at_and_after_a_commit(spark, scratch):
    root = os.path.join(scratch, "t")
    t0 = dt.datetime(2025, 1, 1)
    history.create(spark, _table(spark, [(1, 100)]), root, t0)
    history.update(spark, root, hist_jobs.raise_newest_payment(), t0 + dt.timedelta(seconds=60))
    now = t0 + dt.timedelta(seconds=65)
    assert history.read_as_of(spark, root, now=now, offset_s=-10).first()["PAY_AMT1"] == 100
    assert history.read_as_of(spark, root, now=now, offset_s=-5).first()["PAY_AMT1"] == 110
    assert history.read_as_of(spark, root, at=t0 + dt.timedelta(seconds=60)).first()["PAY_AMT1"] == 110
    assert history.read_as_of(spark, root, at=t0).first()["PAY_AMT1"] == 100
    with pytest.raises(history.HistoryError):
        history.read_as_of(spark, root, at=t0 - dt.timedelta(microseconds=1))
    with pytest.raises(history.HistoryError):
        history.update(spark, root, hist_jobs.raise_newest_payment(), t0)


def test_compare_values_lists_and_empty_sides(spark):
    before = spark.createDataFrame([(1, 3), (1, None), (1, 3), (2, 7)], "ID bigint, PAY_AMT1 int")
    after = spark.createDataFrame([(1, 3), (1, None), (1, 3), (3, 1)], "ID bigint, PAY_AMT1 int")
    got = {r["ID"]: (r["before_values"], r["after_values"], r["changed"]) for r in history.compare_values(before, after, "PAY_AMT1").collect()}
    assert got[1] == ([3, 3, None], [3, 3, None], False)
    assert got[2] == ([7], [], True)
    assert got[3] == ([], [1], True)


def test_strict_load_fails_whole_load_on_bad_field(spark, scratch):
    csv_dir = os.path.join(scratch, "bad")
    os.makedirs(csv_dir)
    header = ",".join(f.name for f in ACCOUNT_SCHEMA.fields)
    good = ",".join(["1"] * 25)
    bad = ",".join(["2", "1.9"] + ["1"] * 23)
    with open(os.path.join(csv_dir, "part.csv"), "w") as fh:
        fh.write("\n".join([header, good, bad, good]) + "\n")
    target = os.path.join(scratch, "table")
    with pytest.raises(Exception):
        load_csv_strict(spark, csv_dir).write.parquet(target)
    assert not glob.glob(os.path.join(target, "*.parquet"))


def test_strict_load_round_trip_keeps_nulls(spark, scratch):
    rows = [tuple([i] + [None if (i + j) % 5 == 0 else j for j in range(24)]) for i in range(1, 30)]
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA)
    staged = stage(df, os.path.join(scratch, "staged"))
    back = load_csv_strict(spark, staged)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_chunks_files_and_round_trip(spark, scratch):
    rows = [tuple([i // 3] + [i] * 23 + [None]) for i in range(2500)]
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA).repartition(4)
    out = os.path.join(scratch, "chunks")
    export_chunks(df.union(df), out)  # a longer earlier export, which is replaced
    summary = sorted(export_chunks(df, out).collect())
    assert [(r["chunk"], r["row_count"]) for r in summary] == [(0, 1000), (1, 1000), (2, 500)]
    names = sorted(os.listdir(out))
    assert [n for n in names if n.endswith(".csv")] == ["credit_chunk_0.csv", "credit_chunk_1.csv", "credit_chunk_2.csv"]
    for chunk, name in enumerate(["credit_chunk_0.csv", "credit_chunk_1.csv", "credit_chunk_2.csv"]):
        back = spark.read.schema(ACCOUNT_SCHEMA).option("header", True).csv(os.path.join(out, name))
        ids = [r["ID"] for r in back.collect()]
        assert ids == sorted(ids)
    back = spark.read.schema(ACCOUNT_SCHEMA).option("header", True).csv(os.path.join(out, "*.csv"))
    assert sorted(back.collect()) == sorted(df.collect())
    first = spark.read.schema(ACCOUNT_SCHEMA).option("header", True).csv(os.path.join(out, "credit_chunk_1.csv"))
    assert first.agg(F.min("ID")).first()[0] >= summary[0]["last_id"]


def test_warehouse_insights_runs(spark, sf0001):
    out = wh_jobs.warehouse_insights(spark, sf0001, namespace="insights_test")
    reports = {r["report"] for r in out.select("report").distinct().collect()}
    assert {"bill_trend", "default_rate_by_education", "payment_totals", "payment_lookup_earlier",
            "payment_lookup_current", "avg_bill_by_category"} <= reports


def test_chunk_files_read_back_as_the_table(spark, sf001, scratch):
    out = os.path.join(scratch, "chunks")
    summary = wh_jobs.chunk_export(spark, sf001, path=out).collect()
    back = spark.read.schema(ACCOUNT_SCHEMA).option("header", True).csv(os.path.join(out, "credit_chunk_*.csv"))
    table = spark.read.parquet(os.path.join(sf001, "card_accounts.parquet"))
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    assert len([n for n in os.listdir(out) if n.endswith(".csv")]) == len(summary)
    sizes = sorted((r["chunk"], r["row_count"]) for r in summary)
    assert all(size == 1000 for _, size in sizes[:-1]) and 0 < sizes[-1][1] <= 1000


def test_strict_load_fails_on_a_short_line(spark, scratch):
    csv_dir = os.path.join(scratch, "short")
    os.makedirs(csv_dir)
    header = ",".join(f.name for f in ACCOUNT_SCHEMA.fields)
    with open(os.path.join(csv_dir, "part.csv"), "w") as fh:
        fh.write("\n".join([header, ",".join(["1"] * 25), ",".join(["2"] * 24)]) + "\n")
    with pytest.raises(Exception):
        load_csv_strict(spark, csv_dir).write.parquet(os.path.join(scratch, "table"))


def test_an_unrecorded_snapshot_does_not_block_a_retry(spark, scratch):
    root = os.path.join(scratch, "t")
    t0 = dt.datetime(2025, 1, 1)
    history.create(spark, _table(spark, [(1, 10)]), root, t0)
    # Left behind by an update whose write failed before its commit record.
    _table(spark, [(1, 999)]).write.parquet(os.path.join(root, "v=1-abandoned"))
    history.update(spark, root, hist_jobs.raise_newest_payment(), t0 + dt.timedelta(seconds=60))
    assert [tuple(r) for r in history.read_current(spark, root).collect()] == [(1, 11)]
    assert [tuple(r) for r in history.read_version(spark, root, 0).collect()] == [(1, 10)]
    with pytest.raises(history.HistoryError):
        history.create(spark, _table(spark, [(2, 1)]), root, t0)
