"""Portfolio losses against every combination of defaults, and against drawing every account."""

import itertools
import os
from statistics import NormalDist

import numpy as np
import pytest

from riskframe.operators.losses import LEVELS, loss_distribution
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, LABEL


def made_up_accounts(spark, rows):
    rows = [{"ID": k, "PAY_0": status, "BILL_AMT1": bill, LABEL: label} for k, (status, bill, label) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in ACCOUNT_COLUMNS) for r in rows], ACCOUNT_SCHEMA)


def test_few_accounts_against_all_combinations(spark):
    bills = [(0, 900), (0, 2500), (0, 400), (1, 7000), (1, 1300), (1, 620), (2, 3000), (2, 50)]
    seen = [(0, 0, int(k < 1)) for k in range(10)] + [(1, None, int(k < 3)) for k in range(10)] + [(2, -5, 2)]
    accounts = made_up_accounts(spark, [(*b, None) for b in bills] + seen + [(None, 10**6, 1)])
    found = loss_distribution(accounts.union(accounts)).first()
    chances = {0: 0.1, 1: 0.3, 2: 0.0}
    assert found["exposure"] == sum(b for _, b in bills)
    assert found["expected_loss"] == pytest.approx(sum(chances[s] * b for s, b in bills))
    normal, likely = NormalDist(), {}
    for step in range(400):
        factor = normal.inv_cdf((step + 0.5) / 400)
        given = {s: normal.cdf((normal.inv_cdf(p) - 0.2 * factor) / 0.96**0.5) if p else 0 for s, p in chances.items()}
        for fates in itertools.product((0, 1), repeat=6):
            odds = np.prod([given[s] if bad else 1 - given[s] for bad, (s, _) in zip(fates, bills)])
            loss = sum(b for bad, (_, b) in zip(fates, bills) if bad)
            likely[loss] = likely.get(loss, 0) + odds / 400
    for name, level in LEVELS.items():
        assert sum(p for loss, p in likely.items() if loss <= found[name] * 1.03) >= level
        assert sum(p for loss, p in likely.items() if loss < found[name] * 0.97) < level


def test_table_against_drawing_every_account(spark, sf001):
    accounts = spark.read.parquet(os.path.join(sf001, "card_accounts.parquet"))
    table = accounts.distinct().toPandas()
    known = table[table[LABEL].isin([0, 1])].groupby("PAY_0")[LABEL].mean()
    held = table[(table["BILL_AMT1"] > 0) & table["PAY_0"].notna()]
    chance, bills = held["PAY_0"].map(known).fillna(0).to_numpy(), held["BILL_AMT1"].to_numpy()
    limit = np.array([NormalDist().inv_cdf(p) if 0 < p < 1 else np.inf * (1 if p else -1) for p in chance])
    draw, losses = np.random.default_rng(1), []
    for _ in range(8000):
        losses.append(bills[0.2 * draw.standard_normal() + 0.96**0.5 * draw.standard_normal(len(bills)) < limit].sum())
    found = loss_distribution(accounts).first()
    assert found["exposure"] == bills.sum() and found["expected_loss"] == pytest.approx((chance * bills).sum())
    assert [found["loss_95"], found["loss_99"]] == pytest.approx(list(np.quantile(losses, [0.95, 0.99])), rel=0.03)
    assert found["loss_99"] <= found["loss_999"] <= found["exposure"]


def test_without_a_portfolio(spark):
    for rows in ([], [(1, 0, 1), (None, 5, 0)]):
        assert tuple(loss_distribution(made_up_accounts(spark, rows)).first()) == (0, 0.0, 0.0, 0.0, 0.0)
