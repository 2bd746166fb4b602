"""Portfolio reports: counts, means, default rates, histograms and chart data.

Every report is one grouped or global aggregate, so Spark computes partial results in each task
and shuffles only one small row per group and task. Only global extremes (two numbers) ever
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.bands import limit_category
from riskframe.functions.rates import percent_two_places
from riskframe.functions.rowwise import row_total
from riskframe.schema import (
    BILL_COLUMNS,
    ID,
    LABEL,
    LIMIT,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def column_means(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """One row of means, each skipping nulls of its own column only."""
    return df.agg(*[F.avg(c).cast("double").alias(a) for c, a in aliases.items()])


def avg_bill_trend(df: DataFrame) -> DataFrame:
    """Mean September, August and July bill across all records."""
    return column_means(
        df, {"BILL_AMT1": "avg_bill_sept", "BILL_AMT2": "avg_bill_aug", "BILL_AMT3": "avg_bill_july"}
    )


def default_rate_by(df: DataFrame, key: str | Column, key_name: str, label: str = LABEL) -> DataFrame:
    """Per key: all rows, the sum of non-null labels, and that sum as a percentage of all rows.

    The percentage is rounded half away from zero to two places. Ordered by rate descending,
    then key ascending, nulls last in both.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    grouped = df.groupBy(key_col.alias(key_name)).agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.sum(F.col(label).cast("bigint")).alias("default_count"),
    )
    return grouped.select(
        key_name,
        "total_clients",
        "default_count",
        percent_two_places("default_count", "total_clients").alias("default_rate"),
    ).orderBy(F.col("default_rate").desc_nulls_last(), F.col(key_name).asc_nulls_last())


def default_rate_by_education(df: DataFrame) -> DataFrame:
    return default_rate_by(df, "EDUCATION", "EDUCATION")


def default_rate_by_limit_category(df: DataFrame) -> DataFrame:
    return default_rate_by(df, limit_category(LIMIT), "credit_limit_category")


def payment_totals(df: DataFrame) -> DataFrame:
    """Total six-month payments (rows with a missing month add nothing) and total defaults."""
    return df.agg(
        F.sum(row_total(PAYMENT_COLUMNS)).cast("bigint").alias("total_payments"),
        F.sum(F.col(LABEL).cast("bigint")).alias("total_defaults"),
    )


def avg_total_by(df: DataFrame, key: Column, key_name: str, columns: list[str]) -> DataFrame:
    """Per key, the mean of the row total of ``columns`` over rows where all are present; highest first."""
    return (
        df.groupBy(key.alias(key_name))
        .agg(F.avg(row_total(columns)).cast("double").alias("avg_total_bill"))
        .orderBy(F.col("avg_total_bill").desc_nulls_last(), F.col(key_name).asc_nulls_last())
    )


def avg_bill_by_category(df: DataFrame) -> DataFrame:
    """Mean six-month total bill per credit-limit category."""
    return avg_total_by(df, limit_category(LIMIT), "credit_limit_category", BILL_COLUMNS)


def portfolio_kpis(df: DataFrame) -> DataFrame:
    """Records, mean credit limit and default rate as an unrounded percentage of non-null labels."""
    return df.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg(LIMIT).cast("double").alias("avg_credit_limit"),
        (F.avg(LABEL) * F.lit(100.0)).alias("default_rate"),
    )


def histogram(df: DataFrame, column: str = LIMIT, bins: int = 50) -> DataFrame:
    """Counts of the non-null values in ``bins`` equal-width bins over [min, max].

    Value x goes to bin ``floor(bins * (x - lo) / (hi - lo)) + 1`` in exact integer arithmetic,
    the maximum to the last bin, and every value to bin 1 when lo equals hi. Empty bins are
    omitted. The extremes come from one aggregate; the binning is a grouped count. Both operands
    of the bin division are integers below 2**53 and the divisor is below 2**32, so the floor of
    the correctly rounded quotient equals the exact integer quotient.
    """
    extremes = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = extremes["lo"], extremes["hi"]
    values = df.where(F.col(column).isNotNull())
    if lo is None:
        return values.select(
            F.lit(None).cast("int").alias("bin"),
            F.lit(None).cast("double").alias("bin_low"),
            F.lit(None).cast("double").alias("bin_high"),
            F.lit(None).cast("bigint").alias("account_count"),
        ).limit(0)
    width = int(hi) - int(lo)
    if width == 0:
        bin_expr = F.lit(1)
    else:
        offset = (F.col(column).cast("bigint") - F.lit(int(lo))) * F.lit(bins)
        raw = F.floor(offset / F.lit(width)).cast("int") + F.lit(1)
        bin_expr = F.least(raw, F.lit(bins))
    counts = values.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("account_count"))
    return counts.select(
        F.col("bin").cast("int").alias("bin"),
        (F.lit(int(lo)) + (F.col("bin") - 1).cast("bigint") * F.lit(width) / F.lit(float(bins))).alias("bin_low"),
        (F.lit(int(lo)) + F.col("bin").cast("bigint") * F.lit(width) / F.lit(float(bins))).alias("bin_high"),
        "account_count",
    )


def point_counts(df: DataFrame, x: str = "AGE", y: str = LIMIT, by: str = LABEL) -> DataFrame:
    """Distinct (x, y, by) points with their row counts; rows missing x or y are left out."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y, by)
        .agg(F.count(F.lit(1)).alias("point_count"))
    )


def mean_by(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    """Per non-null key, the mean of ``column``'s non-null values, in key order."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(column).cast("double").alias(alias))
        .orderBy(key)
    )


def default_share_by_education(df: DataFrame) -> DataFrame:
    return mean_by(df, "EDUCATION", LABEL, "default_share")


def period_means(df: DataFrame, columns: list[str] = STATUS_COLUMNS) -> DataFrame:
    """Mean of each column, one row per column: ``(position, period, avg_status)`` in column order."""
    means = df.agg(*[F.avg(c).cast("double").alias(c) for c in columns])
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("period"), F.col(c).alias("avg_status"))
            for i, c in enumerate(columns, start=1)
        ]
    )
    return means.select(F.inline(rows))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` then every other column, ascending, nulls first.

    Runs as a top-n (each task keeps its own n best rows), never as a full sort.
    """
    order = list(order_by or [ID])
    order += [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def duplicate_accounts(df: DataFrame, key: str = ID) -> DataFrame:
    """Keys held by two or more rows, with the row count and the number of distinct rows.

    Equal rows are first collapsed with their counts (a partial aggregate absorbs exact repeats
    before the shuffle), then versions are counted per key; a hot key therefore never moves more
    than its distinct versions.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_key.where(F.col("row_count") > 1)


def monthly_long_form(df: DataFrame) -> DataFrame:
    """Six rows per record, month 1 (newest) to 6: status, bill and payment of that month."""
    months = F.array(
        *[
            F.struct(
                F.lit(k).alias("month_index"),
                F.col(status).alias("pay_status"),
                F.col(bill).alias("bill_amount"),
                F.col(paid).alias("paid_amount"),
            )
            for k, (status, bill, paid) in enumerate(zip(STATUS_COLUMNS, BILL_COLUMNS, PAYMENT_COLUMNS), start=1)
        ]
    )
    return df.select(ID, F.inline(months))


QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_quantiles(
    df: DataFrame,
    columns: list[str] = (LIMIT, "BILL_AMT1"),
    probabilities: list[float] = QUANTILE_PROBABILITIES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles per column: ``(column_name, probability, value)``.

    Uses Spark's mergeable quantile sketch (rank error at most 1/accuracy), one aggregate for
    all columns. A column with no values gives null values.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    sketches = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in columns])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values"))
            for c in columns
        ]
    )
    per_column = sketches.select(F.inline(rows))
    return per_column.select(
        "column_name",
        F.posexplode(probs).alias("pos", "probability"),
        "values",
    ).select(
        "column_name",
        "probability",
        F.col("values")[F.col("pos")].cast("int").alias("value"),
    )


def approx_distinct(df: DataFrame, column: str = ID, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``column`` (relative error ``rsd``)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("approx_distinct_ids"))


def six_month_totals(df: DataFrame) -> DataFrame:
    return df.select(
        ID,
        row_total(BILL_COLUMNS).alias("total_bill_amount"),
        row_total(PAYMENT_COLUMNS).alias("total_payment_amount"),
    )



def age_band(age: str = "AGE", width: int = 10) -> Column:
    """Lower bound of the age's band of ``width`` years (null age gives null)."""
    return (F.floor(F.col(age) / F.lit(width)) * F.lit(width)).cast("int")


def default_rate_by_age_band(df: DataFrame, width: int = 10) -> DataFrame:
    """Default rate per age band of ``width`` years, as a percentage with two places."""
    return default_rate_by(df, age_band("AGE", width), "age_band")


# Utilization bands of the newest bill against the credit limit, in order. The edges are the
# band's upper bounds as fractions of the limit (inclusive); a bill above the limit falls in the
# last band, and a bill at or below zero in the first.
UTILIZATION_BANDS = [("credit_or_zero", 0, 1), ("up_to_30pct", 3, 10), ("up_to_60pct", 6, 10),
                     ("up_to_90pct", 9, 10), ("up_to_100pct", 1, 1), ("over_limit", None, None)]


def utilization_band(bill: str = "BILL_AMT1", limit: str = LIMIT) -> Column:
    """Band of ``bill / limit`` in exact integer arithmetic; null when either is null or the limit is not positive."""
    b, lim = F.col(bill).cast("bigint"), F.col(limit).cast("bigint")
    expr = None
    for name, num, den in UTILIZATION_BANDS:
        cond = F.lit(True) if num is None else (b * F.lit(den) <= lim * F.lit(num))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(b.isNotNull() & (lim > 0), expr)


def default_rate_by_utilization(df: DataFrame) -> DataFrame:
    """Default rate per utilization band of the newest bill; records without a band are a group of their own."""
    return default_rate_by(df, utilization_band(), "utilization_band")


def bill_trend() -> Column:
    """Whether the least-squares line through the six monthly bills rises, falls or is flat; null if a bill is."""
    # The slope's sign, from the months' distances to the middle, newest first.
    slope = sum(((F.col(c).cast("bigint") * w) for c, w in zip(BILL_COLUMNS, (5, 3, 1, -1, -3, -5))), F.lit(0))
    return F.when(slope > 0, "rising").when(slope < 0, "falling").when(slope == 0, "flat")


def default_rate_by_bill_trend(df: DataFrame) -> DataFrame:
    """Default rate per trend of the six monthly bills."""
    return default_rate_by(df, bill_trend(), "bill_trend")


def status_transitions(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Counts of moves between consecutive months' repayment status, older month to newer.

    Each record gives five moves (PAY_6 to PAY_5, ..., PAY_2 to PAY_0); a move with a missing
    status is skipped. Grouped with the record's label.
    """
    older_to_newer = list(zip(STATUS_COLUMNS[1:], STATUS_COLUMNS[:-1]))
    moves = F.array(
        *[F.struct(F.col(a).alias("from_status"), F.col(b).alias("to_status")) for a, b in older_to_newer]
    )
    exploded = df.select(F.col(label), F.inline(moves))
    return (
        exploded.where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull())
        .groupBy("from_status", "to_status", label)
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )


CUBE_COLUMNS = ["EDUCATION", "MARRIAGE", "SEX", "credit_limit_category"]


def default_rate_cube(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Default rates for every combination of education, marriage, sex and limit band, with all subtotals.

    ``totalled`` has a bit for each column that a row adds up over (8, 4, 2 and 1, in that order), which
    tells a total from a group whose value is null. Records are counted once, per full combination; only
    those few counts are added up for the 16 sets of columns.
    """
    finest = df.groupBy(*CUBE_COLUMNS[:3], limit_category(LIMIT).alias(CUBE_COLUMNS[3])).agg(
        F.count(F.lit(1)).alias("total_clients"), F.sum(F.col(label).cast("bigint")).alias("default_count")
    )
    return (
        finest.cube(*CUBE_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("total_clients").alias("total_clients"),
            F.sum("default_count").alias("default_count"),
        )
        .withColumn("default_rate", percent_two_places("default_count", "total_clients"))
    )
