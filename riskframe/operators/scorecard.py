"""Decile bins of integer attributes: scorecard statistics and drift between two populations.

Rows are first reduced to one row per attribute and distinct value with its counts. Everything else,
the exact decile cuts included, comes from that table, so no task ever sorts a whole attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.operators.ordering import running_totals
from riskframe.schema import FEATURE_COLUMNS, LABEL
from riskframe.sources.csv import union_all
from riskframe.sources.workspace import stored

BINS = 10


def value_counts(df: DataFrame, columns: list[str], conditions: dict[str, Column]) -> DataFrame:
    """``column_name, value`` and, per named condition, how many rows with that value meet it."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value")) for c in columns])
    long = df.select(*[condition.alias(name) for name, condition in conditions.items()], F.inline(cells))
    return long.groupBy("column_name", "value").agg(*[F.count_if(name).alias(name) for name in conditions])


def quantile_cuts(counts: DataFrame, weight: str, bins: int = BINS) -> DataFrame:
    """``column_name, cuts``: the distinct values at positions ceil(k * N / bins), k = 1 to bins - 1.

    ``weight`` holds how often a value occurs; N is its sum over an attribute's non-null values.
    """
    values = counts.where(F.col("value").isNotNull() & (F.col(weight) > 0)).select("column_name", "value", weight)
    running = running_totals(values, ["column_name", "value"], [weight], prefix="_to_")
    running = running.withColumn("_from", F.col(f"_to_{weight}") - F.col(weight))
    spans = running.groupBy("column_name").agg(F.min("_from").alias("_start"), F.max(f"_to_{weight}").alias("_end"))

    def cuts_up_to(total: str) -> Column:
        return F.least(F.lit(bins - 1), F.expr(f"({total} - _start) * {bins} div (_end - _start)"))

    at_cut = running.join(F.broadcast(spans), "column_name").where(cuts_up_to(f"_to_{weight}") > cuts_up_to("_from"))
    return at_cut.groupBy("column_name").agg(F.collect_list("value").alias("cuts"))


def binned(counts: DataFrame, weight: str, bins: int = BINS) -> DataFrame:
    """Value counts with ``bin``: 0 for null, else 1 plus the number of the attribute's cuts below the value.

    The cuts are broadcast: ``bins - 1`` numbers for each attribute at most.
    """
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<int>")), lambda cut: cut < F.col("value")))
    cuts = quantile_cuts(counts, weight, bins)
    return counts.join(F.broadcast(cuts), "column_name", "left").select(
        *counts.columns, F.when(F.col("value").isNull(), 0).otherwise(below + 1).alias("bin")
    )


def _share(rows: str, total: Column) -> Column:
    """Smoothed share of a bin in its population; null if the population is empty."""
    return (F.col(rows) + 0.5) / F.nullif(total, F.lit(0))


def scorecard_bins(accounts: DataFrame, columns: list[str] = FEATURE_COLUMNS, label: str = LABEL) -> DataFrame:
    """Good and bad counts, weight of evidence and information value per attribute and bin.

    Rows labelled 0 are good and 1 bad; others are left out. Half a row is added to each count, so that
    a bin without good or bad rows has a finite weight.
    """
    rows = accounts.where(F.col(label).isin(0, 1))
    conditions = {"good_count": F.col(label) == 0, "bad_count": F.col(label) == 1}
    counts = value_counts(rows, columns, conditions).withColumn("_rows", F.col("good_count") + F.col("bad_count"))
    bins = binned(stored(counts, "value-counts"), "_rows").groupBy("column_name", "bin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("good_count").alias("good_count"),
        F.sum("bad_count").alias("bad_count"),
    )
    attribute = Window.partitionBy("column_name")
    good = _share("good_count", F.sum("good_count").over(attribute))
    bad = _share("bad_count", F.sum("bad_count").over(attribute))
    shares = bins.select("*", good.alias("_good"), bad.alias("_bad")).withColumn("woe", F.ln(F.col("_good") / F.col("_bad")))
    value = F.sum((F.col("_good") - F.col("_bad")) * F.col("woe")).over(attribute)
    return shares.withColumn("information_value", value).drop("_good", "_bad")


def population_drift(base: DataFrame, new: DataFrame, columns: list[str] = [*FEATURE_COLUMNS, LABEL]) -> DataFrame:
    """``column_name, psi``: population stability index of each attribute, over the base's deciles.

    Nulls are a bin of their own. A table against itself gives 0; an empty table gives null.
    """
    rows = union_all([df.select(*columns, F.lit(is_new).alias("_new")) for df, is_new in ((base, False), (new, True))])
    counts = value_counts(rows, columns, {"base_rows": ~F.col("_new"), "new_rows": F.col("_new")})
    bins = binned(stored(counts, "value-counts"), "base_rows").groupBy("column_name", "bin").agg(
        F.sum("base_rows").alias("base_rows"), F.sum("new_rows").alias("new_rows")
    )
    attribute = Window.partitionBy("column_name")
    p = _share("base_rows", F.sum("base_rows").over(attribute))
    q = _share("new_rows", F.sum("new_rows").over(attribute))
    shares = bins.select("column_name", p.alias("p"), q.alias("q"))
    drift = shares.groupBy("column_name").agg(F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p"))).alias("psi"))
    names = base.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(drift, "column_name", "left")
