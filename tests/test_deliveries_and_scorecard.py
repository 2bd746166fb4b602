"""Merging deliveries, account versions, decile bins and drift on small tables made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskframe.operators import deliveries, scorecard
from riskframe.plans.warehouse import load_warehouse
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA
from riskframe.sources.warehouse import (
    build_clean_table, create_namespace, create_table, merge_into_clean, replace_table,
)


def _accounts(spark, limits):
    rows = [tuple({"ID": i, "LIMIT_BAL": limit}.get(c) for c in ACCOUNT_COLUMNS) for i, limit in limits]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def _limits(table):
    return sorted((r["ID"], r["credit_limit"] or 0) for r in table.collect())


def test_merging_replaces_adds_and_repeats_without_effect(spark, scratch):
    namespace = "merge_test"
    load_warehouse(spark, _accounts(spark, [(1, 10), (1, 11), (2, 20), (2, 20)]), os.path.join(scratch, "wh"), namespace)
    records = _accounts(spark, [(1, None), (3, 30)])
    for _ in range(2):
        merged = merge_into_clean(records, f"{namespace}.credit_card_clean")
        assert _limits(merged) == [(1, 0), (2, 20), (2, 20), (3, 30)]


def test_a_record_that_returns_is_a_new_version(spark):
    start = dt.datetime(2025, 3, 1)
    lines = [(0, 1, 10), (0, 2, 10), (1, 1, 20), (2, 1, 20), (3, 1, 10), (3, 2, None), (3, 3, None)]
    typed = None
    for hour, line_no, limit in lines:
        row = _accounts(spark, [(7, limit)]).select(
            F.lit(start + dt.timedelta(hours=hour)).alias("first_arrived_at"),
            F.lit(f"f{hour}").alias("file_name"),
            F.lit(line_no).alias("line_no"),
            "*",
        )
        typed = row if typed is None else typed.unionByName(row)
    got = deliveries.account_versions(typed).orderBy("version").collect()
    assert [(r["version"], r["LIMIT_BAL"]) for r in got] == [(1, 10), (2, 20), (3, 10), (4, None)]
    assert [r["valid_from"] for r in got[1:]] == [r["valid_to"] for r in got[:-1]]
    assert got[-1]["valid_to"] is None
    assert deliveries.latest_records(typed).first()["LIMIT_BAL"] is None


def test_drift_is_zero_against_itself_and_null_for_an_empty_table(spark):
    table = _accounts(spark, [(i, i % 17 if i % 5 else None) for i in range(200)])
    same = scorecard.population_drift(table, table)
    assert {r["psi"] for r in same.collect()} == {0.0}
    none = scorecard.population_drift(table.limit(0), table)
    assert none.count() == 24 and none.where("psi IS NOT NULL").isEmpty()
    assert scorecard.scorecard_bins(table.limit(0)).isEmpty()


def test_one_value_is_one_bin_and_one_class_has_no_weight(spark):
    table = _accounts(spark, [(i, 5) for i in range(30)]).withColumn("default_payment_next_month", F.lit(0))
    rows = scorecard.scorecard_bins(table, ["LIMIT_BAL", "AGE"]).collect()
    got = {(r["column_name"], r["bin"], r["good_count"], r["bad_count"], r["woe"], r["information_value"]) for r in rows}
    assert got == {("LIMIT_BAL", 1, 30, 0, None, None), ("AGE", 0, 30, 0, None, None)}


def test_a_merge_leaves_other_account_ranges_alone(spark, scratch):
    def accounts(numbers, limit):
        return _accounts(spark, [(n, limit) for n in numbers])

    def folders():
        files = spark.table("ranges_test.clean").select("account_range", F.input_file_name().alias("file")).distinct().collect()
        found = {}
        for row in files:
            found.setdefault(row["account_range"], set()).add(row["file"])
        return found

    create_namespace(spark, "ranges_test", f"{scratch}/db")
    create_table(spark, "ranges_test.raw", ACCOUNT_SCHEMA, f"{scratch}/raw")
    replace_table(accounts(range(100), 1), "ranges_test.raw")
    build_clean_table(spark, "ranges_test.raw", "ranges_test.clean", f"{scratch}/clean", rows_per_range=25)
    before = folders()
    assert sorted(before) == [0, 1, 2, 3]
    # One account of the second range changes; a new one lies beyond the last.
    merged = merge_into_clean(accounts([30, 500], 2), "ranges_test.clean")
    assert _limits(merged) == sorted([(n, 2 if n == 30 else 1) for n in range(100)] + [(500, 2)])
    after = folders()
    assert after[0] == before[0] and after[2] == before[2]
    assert not after[1] & before[1] and not after[3] & before[3]
    # A table without rows has no range yet.
    replace_table(accounts([], 1), "ranges_test.raw")
    build_clean_table(spark, "ranges_test.raw", "ranges_test.clean", f"{scratch}/clean")
    assert _limits(merge_into_clean(accounts([7], 3), "ranges_test.clean")) == [(7, 3)]
