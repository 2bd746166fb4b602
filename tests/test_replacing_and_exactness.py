"""Replacing tables in place, history in any time zone, exact sums, and the reports on trends and pauses."""

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from riskframe.operators import cleaning, history, model, reports, validation
from riskframe.plans import accounts, feed, stated_sql, warehouse
from riskframe.schema import ACCOUNT_SCHEMA
from riskframe.sources import warehouse as tables
from tests.oracle import assert_same_rows


def test_warehouse_loads_twice_in_place(spark, sf0001, scratch):
    namespace = f"w{uuid.uuid4().hex[:8]}"
    rows = spark.read.parquet(os.path.join(sf0001, "card_accounts.parquet"))
    assert warehouse.load_warehouse(spark, rows, scratch, namespace).count() == rows.count()
    warehouse.load_warehouse(spark, rows.limit(10), scratch, namespace)
    assert spark.table(f"{namespace}.{warehouse.CLEAN_TABLE}").count() == 10


def test_failed_load_leaves_the_table_empty(spark, scratch):
    namespace = f"w{uuid.uuid4().hex[:8]}"
    tables.create_namespace(spark, namespace, f"{scratch}/{namespace}.db")
    tables.create_table(spark, f"{namespace}.raw", ACCOUNT_SCHEMA, f"{scratch}/raw")
    header = ",".join(ACCOUNT_SCHEMA.names)
    spark.createDataFrame([(header,), ("not a number" + ",1" * 24,)], "value string").coalesce(1).write.text(f"{scratch}/staged")
    with pytest.raises(Exception):
        tables.load_into(spark, f"{scratch}/staged", f"{namespace}.raw")
    assert spark.table(f"{namespace}.raw").count() == 0


def test_history_off_utc(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        history.create(spark, spark.createDataFrame([(1, 5)], "ID int, v int"), scratch, dt.datetime(2025, 1, 1))
        assert history.commits(spark, scratch).select(F.unix_seconds("committed_at")).first()[0] == 1_735_689_600
        aware = dt.datetime(2025, 1, 1, 1, 30, tzinfo=dt.timezone(dt.timedelta(hours=1)))
        history.update(spark, scratch, {"v": F.lit(6)}, aware)
        assert history.read_as_of(spark, scratch, at=dt.datetime(2025, 1, 1, 0, 29)).first()["v"] == 5
        assert history.read_as_of(spark, scratch, at=aware).first()["v"] == 6
    finally:
        monkeypatch.undo()
        time.tzset()


def test_mean_of_large_integers_is_exact(spark):
    df = spark.createDataFrame([(2**60 + 1,), (2**60 + 1,), (None,)], "a bigint")
    assert cleaning.column_fill_values(df) == {"a": 2**60 + 1}
    assert cleaning.column_fill_values(spark.createDataFrame([(-1,), (-2,)], "a bigint")) == {"a": -1}


def test_area_from_counts_of_billions(spark):
    counts = spark.createDataFrame([(0.1, 3 * 10**9, 5 * 10**9), (0.9, 5 * 10**9, 3 * 10**9)], "_score double, _pos bigint, _neg bigint")
    assert model.area_from_counts(counts).first()["auc"] == pytest.approx((3 * 2.5 + 5 * 6.5) / 64)


def test_files_that_arrive_together_are_not_late(spark):
    at = dt.datetime(2025, 3, 1)
    log = spark.createDataFrame([(f"credit_chunk_{n}.csv", at) for n in (9, 10)], "file_name string, arrived_at timestamp")
    assert validation.late_files(log).count() == 0


def test_utilization_counts_every_record(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "card_accounts.parquet"))
    assert reports.default_rate_by_utilization(df).agg(F.sum("total_clients")).first()[0] == df.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trend_and_pauses_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(accounts.default_rate_by_bill_trend(spark, data), data, stated_sql("default_rate_by_bill_trend"))
    assert_same_rows(feed.feed_delivery_gaps(spark, data), data, stated_sql("feed_delivery_gaps"))
