"""Edge cases of the column expressions and the operators, on rows built here.

All account values below are made up for the tests.
"""

import random

import pytest

from riskframe.functions import casting
from riskframe.functions.bands import limit_category, limit_category_cut
from riskframe.functions.rates import percent_two_places, round_half_away
from riskframe.functions.rowwise import row_mean, row_total
from riskframe.operators import cleaning, ordering, reports, validation
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, BILL_COLUMNS, FEED_TEXT_SCHEMA


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


TYPING_CASES = [
    (" 7 ", 7), ("1.9", 1), ("-1.9", -1), ("+12", 12), ("0012", 12), ("-0", 0), ("7\t", 7), ("\r8\r", 8),
    ("abc", None), ("", None), ("   ", None), ("5e+05", None), ("50,000", None), ("3000000000", None),
    ("\uff11", None), ("\u00a07", None), ("7\u0085", None), ("1.", None), (".5", None), ("n/a", None),
    ("NaN", None), ("1.2.3", None), ("--1", None), (None, None), ("2147483647", 2147483647), ("-2147483648", -2147483648),
]


def test_typing_rule(spark):
    df = _one_column(spark, [t for t, _ in TYPING_CASES])
    got = [r[0] for r in df.select(casting.parse_int("v")).collect()]
    assert got == [want for _, want in TYPING_CASES]


def test_account_number_types_as_bigint(spark):
    df = _one_column(spark, ["3000000000", " 60000005 ", "99999999999999999999"])
    got = [r[0] for r in df.select(casting.typed_field("ID", "v")).collect()]
    assert got == [3000000000, 60000005, None]


def test_failure_flag_skips_missing_fields(spark):
    df = _one_column(spark, [None, "", " \t", "abc", "12", "ID"])
    got = [r[0] for r in df.select(casting.fails_typing("LIMIT_BAL", "v")).collect()]
    assert got == [False, False, False, True, False, True]


def test_limit_bands(spark):
    df = _one_column(spark, [None, 0, 50000, 50001, 200000, 200001, -5], "v int")
    rows = df.select(limit_category("v"), limit_category_cut("v")).collect()
    assert [r[0] for r in rows] == ["High", "Low", "Low", "Medium", "Medium", "High", "Low"]
    assert [r[1] for r in rows] == [None, None, "Low", "Medium", "Medium", "High", None]


def test_row_totals_widen_and_propagate_null(spark):
    big = tuple([2_000_000_000] * 6)
    df = spark.createDataFrame([big, (1, 2, 3, 4, 5, None)], ", ".join(f"{c} int" for c in BILL_COLUMNS))
    got = [r[0] for r in df.select(row_total(BILL_COLUMNS)).collect()]
    assert got == [12_000_000_000, None]
    means = [r[0] for r in df.select(row_mean(BILL_COLUMNS)).collect()]
    assert means == [2e9, None]


def test_percent_rounds_half_away_exactly(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (1, 800), (2, 3), (None, 3), (0, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(percent_two_places("n", "d")).collect()]
    assert got == [33.33, 12.5, 0.13, 66.67, None, None]


def test_round_half_away_from_zero(spark):
    df = _one_column(spark, [5, 15, -5, 689, None, 25], "v int")
    got = [r[0] for r in df.select(round_half_away("v", 1.10)).collect()]
    assert got == [6, 17, -6, 758, None, 28]


def test_impute_truncates_and_keeps_all_null_column(spark):
    df = spark.createDataFrame([(1, -1, None), (2, -2, None), (None, None, None)], "a int, b int, c int")
    got = cleaning.impute_mean(df).collect()
    assert [tuple(r) for r in got] == [(1, -1, None), (2, -2, None), (1, -1, None)]


def test_null_profile_reports_zero_counts(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "a int, b int")
    got = [tuple(r) for r in cleaning.null_profile(df).collect()]
    assert got == [(1, "a", 0), (2, "b", 2)]


def _accounts(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def _record(account, **values):
    base = {c: 1 for c in ACCOUNT_COLUMNS}
    base["ID"] = account
    base.update(values)
    return tuple(base[c] for c in ACCOUNT_COLUMNS)


def test_rates_and_shares_with_a_null_label(spark):
    df = _accounts(spark, [_record(1, default_payment_next_month=1), _record(2, default_payment_next_month=0),
                           _record(3, default_payment_next_month=None)])
    rate = reports.default_rate_by_education(df).first()
    assert (rate["total_clients"], rate["default_count"], rate["default_rate"]) == (3, 1, 33.33)
    assert reports.portfolio_kpis(df).first()["default_rate"] == pytest.approx(50.0)
    assert reports.default_share_by_education(df).first()["default_share"] == pytest.approx(0.5)


def test_histogram_edges(spark):
    df = _accounts(spark, [_record(i, LIMIT_BAL=v) for i, v in enumerate([10, 20, 110, None])])
    got = {r["bin"]: r["account_count"] for r in reports.histogram(df).collect()}
    assert got == {1: 1, 6: 1, 50: 1}
    constant = _accounts(spark, [_record(i, LIMIT_BAL=7) for i in range(3)])
    assert [(r["bin"], r["account_count"]) for r in reports.histogram(constant).collect()] == [(1, 3)]
    empty = _accounts(spark, [_record(1, LIMIT_BAL=None)])
    assert reports.histogram(empty).count() == 0


def test_preview_orders_nulls_first(spark):
    df = _accounts(spark, [_record(2), _record(1, LIMIT_BAL=5), _record(1, LIMIT_BAL=None), _record(3)])
    got = [(r["ID"], r["LIMIT_BAL"]) for r in reports.preview(df, 3).collect()]
    assert got == [(1, None), (1, 5), (2, 1)]


def test_duplicates_count_versions_with_null_equal_null(spark):
    rows = [_record(1, AGE=None), _record(1, AGE=None), _record(1, AGE=30), _record(2), _record(3), _record(3)]
    got = {r["ID"]: (r["row_count"], r["distinct_versions"]) for r in reports.duplicate_accounts(_accounts(spark, rows)).collect()}
    assert got == {1: (3, 2), 3: (2, 1)}
    dedup = cleaning.deduplicate(_accounts(spark, rows))
    assert dedup.count() == 4 and cleaning.deduplicate(dedup).count() == 4


def test_long_form_has_six_rows_per_record(spark):
    df = _accounts(spark, [_record(1, PAY_0=-2, BILL_AMT1=None, PAY_AMT6=9), _record(2)])
    rows = reports.monthly_long_form(df).where("ID = 1").orderBy("month_index").collect()
    assert [r["month_index"] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert (rows[0]["pay_status"], rows[0]["bill_amount"], rows[5]["paid_amount"]) == (-2, None, 9)


def test_approximate_quantiles_meet_the_rank_bound(spark):
    rng = random.Random(3)
    values = [rng.randint(-5000, 900000) for _ in range(5000)]
    df = _accounts(spark, [_record(i, LIMIT_BAL=v, BILL_AMT1=None) for i, v in enumerate(values)])
    got = reports.approx_quantiles(df).collect()
    n = len(values)
    for r in got:
        if r["column_name"] == "BILL_AMT1":
            assert r["value"] is None
            continue
        p, v = r["probability"], r["value"]
        assert sum(x <= v for x in values) >= (p - 0.01) * n
        assert sum(x >= v for x in values) >= (1 - p - 0.01) * n
    assert len(got) == 14


def test_approximate_distinct_is_within_five_percent(spark):
    df = _accounts(spark, [_record(i % 7000) for i in range(10000)])
    estimate = reports.approx_distinct(df).first()[0]
    assert abs(estimate - 7000) <= 350


def test_positions_and_running_totals_match_brute_force(spark):
    rng = random.Random(11)
    # One hot key holds a third of the rows.
    keys = [0] * 400 + [rng.randint(1, 300) for _ in range(800)]
    rows = [(k, i, rng.randint(0, 9)) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k int, t int, v int").repartition(5)
    expected = {(k, t): i for i, (k, t, _) in enumerate(sorted(rows))}
    for partitions in (6, None):
        positioned = ordering.with_position(df, ["k", "t"], partitions=partitions).collect()
        assert {(r["k"], r["t"]): r["position"] for r in positioned} == expected
    running, acc = {}, 0
    for k, t, v in sorted(rows):
        acc += v
        running[(k, t)] = acc
    for partitions in (6, None):
        totals = ordering.running_totals(df, ["k", "t"], ["v"], partitions=partitions).collect()
        assert {(r["k"], r["t"]): r["cum_v"] for r in totals} == running


def test_cast_failures_and_file_quality(spark):
    header = {c: c for c in ACCOUNT_COLUMNS}
    good = {c: "1" for c in ACCOUNT_COLUMNS}
    bad = dict(good, AGE="n/a", LIMIT_BAL=" ", PAY_AMT2=None)
    padded_header = dict(header, ID=" ID\t")
    rows = [("f.csv", 2, good), ("f.csv", 3, bad), ("f.csv", 4, header), ("g.csv", 2, padded_header)]
    data = [(f, n, *[v[c] for c in ACCOUNT_COLUMNS]) for f, n, v in rows]
    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in FEED_TEXT_SCHEMA.names)
    lines = spark.createDataFrame(data, schema)
    failures = validation.cast_failures(lines).collect()
    assert sorted((r["line_no"], r["column_name"]) for r in failures if r["line_no"] == 3) == [(3, "AGE")]
    assert len([r for r in failures if r["line_no"] == 4]) == 25
    quality = {r["file_name"]: tuple(r)[1:] for r in validation.feed_file_quality(lines).collect()}
    assert quality == {"f.csv": (3, 2, 1), "g.csv": (1, 1, 1)}


def test_running_max_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(t, rng.randint(0, 50)) for t in range(500)]
    df = spark.createDataFrame(rows, "t int, v int").repartition(3)
    best, expected = -1, {}
    for t, v in rows:
        best = max(best, v)
        expected[t] = best
    for partitions in (4, None):
        got = ordering.running_max(df, ["t"], ["v"], partitions=partitions).collect()
        assert {r["t"]: r["max_v"] for r in got} == expected
