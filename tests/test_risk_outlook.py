"""Outlook, default patterns and file summaries against plain versions on collected rows."""

import collections
import itertools
import os
import random

import numpy as np
import pytest

from riskframe.operators import outlook, patterns, sketches
from riskframe.operators.deliveries import delivered_lines, typed_deliveries
from riskframe.plans import accounts, feed
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, LABEL, STATUS_COLUMNS


def made_up_accounts(spark, rows):
    return spark.createDataFrame([tuple({"ID": k, **row}.get(c) for c in ACCOUNT_COLUMNS) for k, row in enumerate(rows)], ACCOUNT_SCHEMA)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_outlook_against_matrix_powers(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(f"{folder}/card_accounts.parquet").select(*STATUS_COLUMNS, LABEL).collect()
    codes = sorted({r[c] for r in rows for c in STATUS_COLUMNS} - {None})
    place, n = {c: k for k, c in enumerate(codes)}, len(codes)
    moves, now, bad, known = np.zeros((n, n)), np.zeros(n), np.zeros(n), np.zeros(n)
    for r in rows:
        for new, old in zip(STATUS_COLUMNS, STATUS_COLUMNS[1:]):
            if r[new] is not None and r[old] is not None:
                moves[place[r[old]], place[r[new]]] += 1
        if r["PAY_0"] is not None:
            now[place[r["PAY_0"]]] += 1
            if r[LABEL] in (0, 1):
                bad[place[r["PAY_0"]]] += r[LABEL]
                known[place[r["PAY_0"]]] += 1
    moves[moves.sum(axis=1) == 0] = np.eye(n)[moves.sum(axis=1) == 0]
    lost = bad / np.maximum(known, 1)
    step = np.zeros((n + 1, n + 1))
    step[:n, :n] = (1 - lost)[:, None] * moves / moves.sum(axis=1, keepdims=True)
    step[:n, n], step[n, n] = lost, 1
    found = {(r["month_ahead"], r["status"]): r["share"] for r in accounts.repayment_outlook(spark, folder).collect()}
    assert len(found) == 13 * (n + 1)
    for month in range(13):
        expected = np.append(now / now.sum(), 0) @ np.linalg.matrix_power(step, month)
        assert [found[month, str(c)] for c in [*codes, "default"]] == pytest.approx(list(expected), abs=1e-12)


def test_outlook_without_newest_statuses(spark):
    assert outlook.repayment_outlook(made_up_accounts(spark, [{"PAY_2": 1}, {}])).isEmpty()
    found = outlook.repayment_outlook(made_up_accounts(spark, [{"PAY_0": 2}]), months=1).collect()
    assert [tuple(r) for r in found] == [(0, "2", 1.0), (0, "default", 0.0), (1, "2", 1.0), (1, "default", 0.0)]


def test_patterns_against_all_combinations(spark):
    pick = random.Random(4)
    names = {"SEX": (1, 2, None), "EDUCATION": (1, 2, 3), "AGE": (20, 29, 30, None), "LIMIT_BAL": (0, 60_000, None), "PAY_0": (0, 1, 2)}
    rows = []
    for _ in range(600):
        row = {c: pick.choice(values) for c, values in names.items()}
        rows.append(row | {LABEL: pick.choice([0, 0, 0, int(row["PAY_0"] == 2), int(row["SEX"] == 1), None, 2])})
    counts = collections.defaultdict(lambda: [0, 0])
    used = [r for r in rows if r[LABEL] in (0, 1)]
    for r in used:
        items = [("LIMIT", None if r["LIMIT_BAL"] is None else "Low" if r["LIMIT_BAL"] <= 50_000 else "Medium")]
        items += [("SEX", r["SEX"]), ("EDUCATION", r["EDUCATION"]), ("AGE", r["AGE"] and r["AGE"] // 10 * 10), ("PAY_0", r["PAY_0"])]
        items = [f"{name}={value}" for name, value in items if value is not None]
        for size in range(1, len(items) + 1):
            for some in itertools.combinations(items, size):
                counts[", ".join(some)][0] += 1
                counts[", ".join(some)][1] += r[LABEL]
    total, bad = len(used), sum(r[LABEL] for r in used)
    expected = {p: (n, d) for p, (n, d) in counts.items() if 100 * n >= total and d * total >= 2 * bad * n}
    found = {r["pattern"]: (r["clients"], r["default_count"]) for r in patterns.default_patterns(made_up_accounts(spark, rows)).collect()}
    assert found == expected and found
    assert patterns.default_patterns(made_up_accounts(spark, [{"SEX": 1, LABEL: 0}])).isEmpty()


def test_pattern_counts_add_up_over_blocks_of_records(spark):
    records = 2 * patterns.BLOCK + 1000
    items = "array_compact(array(IF(id % 2 = 0, 0, -1), IF(id % 3 = 0, 1, NULL), IF(id % 5 = 0, 2, -1)))"
    rows = spark.range(0, records, 1, 2).selectExpr(f"{items} AS items", "int(id % 7 = 0) AS label")
    tried = {(0, 1): 6, (0, 2): 10, (1, 2): 15, (0, 1, 2): 30}
    counts = {r["place"]: (r["clients"], r["default_count"]) for r in patterns._counted(rows, list(tried), 3).collect()}
    up_to = lambda step: len(range(0, records, step))
    assert counts == {k: (up_to(step), up_to(7 * step)) for k, step in enumerate(tried.values())}


def test_summaries_answer_for_all_files_so_far(spark, odd, scratch):
    path = os.path.join(scratch, "summaries")
    found = {r["day"]: r for r in feed.feed_sketches(spark, odd, path).collect()}
    lines, log = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("account_lines", "file_arrivals"))
    rows = typed_deliveries(delivered_lines(lines, log)).select("first_arrived_at", "ID", "BILL_AMT1").collect()
    first = {}
    for r in log.collect():
        first[r["file_name"]] = min(first.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    assert set(found) == {t.date() for t in first.values()}
    for day, row in found.items():
        some = [r for r in rows if r["first_arrived_at"].date() <= day]
        assert row["files"] == sum(t.date() <= day for t in first.values())
        assert row["accounts"] == pytest.approx(len({r["ID"] for r in some} - {None}), rel=0.05)
        bills = np.array([r["BILL_AMT1"] for r in some if r["BILL_AMT1"] is not None])
        for name, p in (("bill_median", 0.5), ("bill_p90", 0.9)):
            assert (bills <= row[name]).mean() >= p - 0.01 and (bills >= row[name]).mean() >= 1 - p - 0.01

    before = set(os.listdir(path))
    again = feed.feed_sketches(spark, odd, path)
    assert sketches.read_summaries(spark, path).count() == lines.select("file_name").distinct().count()
    # Merging sketches of bills draws at random, so only counts are the same each time.
    assert {(r["day"], r["files"], r["accounts"]) for r in again.collect()} == {(r["day"], r["files"], r["accounts"]) for r in found.values()}
    assert before <= set(os.listdir(path))
