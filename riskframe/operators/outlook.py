"""Where accounts' repayment statuses lead if accounts keep moving as they did."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.schema import LABEL, STATUS_COLUMNS


def status_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``kind, status, next, n``: moves to the next newer month, codes found, and labels by newest status."""
    pair = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.alias("status"), b.alias("next"))
    moves = [pair("move", F.col(old), F.col(new)) for new, old in zip(STATUS_COLUMNS, STATUS_COLUMNS[1:])]
    codes = [pair("code", F.col(c), F.lit(None).cast("int")) for c in STATUS_COLUMNS]
    found = df.select(F.inline(F.array(*moves, *codes, pair("label", F.col(STATUS_COLUMNS[0]), F.col(label)))))
    return found.where("status IS NOT NULL").groupBy("kind", "status", "next").agg(F.count(F.lit(1)).alias("n"))


def repayment_outlook(df: DataFrame, months: int = 12) -> DataFrame:
    """``month_ahead, status, share``: expected share of accounts in each status and in default.

    Each month, accounts default for good at the rate of those with their status, and the others move to
    the statuses that followed theirs in the past months. A status that nobody left stays. Spark counts
    the moves; only these counts, one for each pair of status codes, are carried on to later months.
    """
    moves, labels = defaultdict(dict), defaultdict(dict)
    codes = set()
    for row in status_counts(df).collect():
        codes.add(row["status"])
        if row["kind"] != "code":
            (moves if row["kind"] == "move" else labels)[row["status"]][row["next"]] = row["n"]
    share = {s: float(sum(n.values())) for s, n in labels.items()}
    total = sum(share.values())
    share = {s: n / total for s, n in share.items()}
    defaulted, rows = 0.0, []
    for month in range(months + 1 if total else 0):
        rows += [(month, str(s), share.get(s, 0.0)) for s in sorted(codes)] + [(month, "default", defaulted)]
        after = defaultdict(float)
        for status, part in share.items():
            bad, good = (labels[status].get(k, 0) for k in (1, 0))
            lost = part * bad / (bad + good) if bad else 0.0
            defaulted += lost
            left = {s: n for s, n in moves[status].items() if s is not None} or {status: 1}
            for following, n in left.items():
                after[following] += (part - lost) * n / sum(left.values())
        share = after
    return df.sparkSession.createDataFrame(rows, "month_ahead int, status string, share double")
