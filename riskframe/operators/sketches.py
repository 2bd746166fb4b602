"""Small summaries of feed files that answer for any set of files without their lines.

A file's summary is a HyperLogLog sketch of its account numbers and a KLL sketch of its newest bills. Both
have a bounded size and can be merged, in any order, into that of several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.casting import typed_field
from riskframe.schema import ID

#: Distinct counts are off by 0.8 % on average, ranks of quantiles by less than 0.5 % nearly always.
ACCOUNT_BITS, BILL_ITEMS = 14, 800
SUMMARY_SCHEMA = "file_name string, accounts binary, bills binary"


def add_summaries(lines: DataFrame, path: str, known: DataFrame | None = None) -> None:
    """Append a summary of each file of text lines to the table at ``path``, but for those in ``known``."""
    if known is not None:
        lines = lines.join(known.select("file_name"), "file_name", "left_anti")
    typed = lines.select("file_name", typed_field(ID), typed_field("BILL_AMT1").cast("bigint"))
    summaries = typed.groupBy("file_name").agg(
        F.hll_sketch_agg(ID, ACCOUNT_BITS).alias("accounts"), F.kll_sketch_agg_bigint("BILL_AMT1", BILL_ITEMS).alias("bills")
    )
    summaries.write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """All summaries stored at ``path``."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def totals_by_day(summaries: DataFrame, first_arrivals: DataFrame) -> DataFrame:
    """For each UTC day with new files: files so far, their accounts, and median and 90 % quantile of newest bills.

    Files without lines have no summary and count as files only.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("first_arrived_at") / 86_400).cast("int")).alias("day")
    by_day = first_arrivals.join(summaries, "file_name", "left").groupBy(day).agg(
        F.count(F.lit(1)).alias("files"), F.hll_union_agg("accounts").alias("accounts"), F.kll_merge_agg_bigint("bills").alias("bills")
    )
    so_far = Window.orderBy("day")  # one row for each day
    merged = by_day.select(
        "day",
        F.sum("files").over(so_far).alias("files"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts").over(so_far)), F.lit(0)).alias("accounts"),
        F.kll_merge_agg_bigint("bills").over(so_far).alias("bills"),
    )
    filled = F.kll_sketch_get_n_bigint("bills") > 0
    quantile = lambda p: F.when(filled, F.kll_sketch_get_quantile_bigint("bills", F.lit(p))).cast("int")
    return merged.select("day", "files", "accounts", quantile(0.5).alias("bill_median"), quantile(0.9).alias("bill_p90"))
