"""Warehouse jobs: staging, strict typed load, the clean table, exports and the insight script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.casting import typed_field
from riskframe.operators import cleaning, deliveries, history, reports
from riskframe.plans.history import HISTORY_START, READ_DELAY, READ_OFFSET_S, UPDATE_DELAY, raise_newest_payment
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, CLEAN_RENAMES, ID
from riskframe.sources import warehouse as wh
from riskframe.sources.csv import load_csv_strict, stage, write_parquet
from riskframe.sources.export import export_chunks
from riskframe.sources.tables import account_lines, card_accounts, file_arrivals
from riskframe.sources.workspace import fresh_path, stored

NAMESPACE = "credit_analytics"
RAW_TABLE = "credit_card_raw"
CLEAN_TABLE = "credit_card_clean"


def load_warehouse(spark: SparkSession, accounts: DataFrame, root: str, namespace: str = NAMESPACE) -> DataFrame:
    """Stage, create the namespace and the typed raw table, load strictly and build the clean table."""
    staged = stage(accounts, f"{root}/stage/credit_card")
    wh.create_namespace(spark, namespace, f"{root}/{namespace}.db")
    raw, clean = f"{namespace}.{RAW_TABLE}", f"{namespace}.{CLEAN_TABLE}"
    wh.create_table(spark, raw, ACCOUNT_SCHEMA, f"{root}/tables/{RAW_TABLE}")
    wh.load_into(spark, staged, raw)
    return wh.build_clean_table(spark, raw, clean, f"{root}/tables/{CLEAN_TABLE}")


def warehouse_load(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """The clean warehouse table built from the staged account table."""
    return load_warehouse(spark, card_accounts(spark, data_dir), fresh_path(spark, "warehouse"), namespace)


def warehouse_feed_merge(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    quarantine_path: str | None = None,
    null_report_path: str | None = None,
) -> DataFrame:
    """The clean table after each account's last delivered record has replaced its old ones.

    Delivered lines without an account number go to ``quarantine_path`` as text, the null count of each
    typed field to ``null_report_path``; both are by default new folders beside the job's others.
    """
    warehouse_load(spark, data_dir, namespace)
    delivered = deliveries.delivered_lines(account_lines(spark, data_dir), file_arrivals(spark, data_dir))
    write_parquet(delivered.where(typed_field(ID).isNull()), quarantine_path or fresh_path(spark, "quarantine"))
    typed = stored(deliveries.typed_deliveries(delivered), "typed-feed")
    write_parquet(cleaning.null_profile(typed, ACCOUNT_COLUMNS), null_report_path or fresh_path(spark, "null-report"))
    records = stored(deliveries.latest_records(typed), "latest-records")
    return wh.merge_into_clean(records, f"{namespace}.{CLEAN_TABLE}")


def load_typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the account table as header CSV and bulk-load it back under the declared schema."""
    root = fresh_path(spark, "typed-load")
    staged = stage(card_accounts(spark, data_dir), f"{root}/staged")
    loaded = write_parquet(load_csv_strict(spark, staged, ACCOUNT_SCHEMA), f"{root}/table")
    return spark.read.parquet(loaded)


def chunk_export(spark: SparkSession, data_dir: str, rows: int = 1000, path: str | None = None) -> DataFrame:
    """Cut the account table into 1,000-row header CSV files in ID order; one summary row per file."""
    return export_chunks(card_accounts(spark, data_dir), path or fresh_path(spark, "chunks"), "ID", rows)


def _long(df: DataFrame, report: str, item: str | None, measures: list[str]) -> DataFrame:
    item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
    cells = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    )
    return df.select(F.lit(report).alias("report"), item_col.alias("item"), F.inline(cells))


def warehouse_insights(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Run the warehouse script end to end and return every report in long form.

    Load and clean; bill trend, default rate by education and payment totals; the 10% newest
    payment update as a new version; the newest payments of accounts 1 to 5 read 10 seconds back
    and now; and the mean six-month bill per limit band. Columns: report, item, measure, value.
    """
    root = fresh_path(spark, "warehouse")
    clean = load_warehouse(spark, card_accounts(spark, data_dir), root, namespace)
    raw_names = clean.withColumnsRenamed({v: k for k, v in CLEAN_RENAMES.items()}).drop("credit_limit_category")
    parts = [
        _long(reports.avg_bill_trend(raw_names), "bill_trend", None, ["avg_bill_sept", "avg_bill_aug", "avg_bill_july"]),
        _long(
            reports.default_rate_by_education(raw_names),
            "default_rate_by_education",
            "EDUCATION",
            ["total_clients", "default_count", "default_rate"],
        ),
        _long(reports.payment_totals(raw_names), "payment_totals", None, ["total_payments", "total_defaults"]),
    ]
    table = f"{root}/history/{CLEAN_TABLE}"
    history.create(spark, clean, table, HISTORY_START)
    history.update(spark, table, raise_newest_payment(), HISTORY_START + UPDATE_DELAY)
    earlier = history.read_as_of(spark, table, now=HISTORY_START + READ_DELAY, offset_s=READ_OFFSET_S)
    current = history.read_current(spark, table)
    for name, version in [("payment_lookup_earlier", earlier), ("payment_lookup_current", current)]:
        parts.append(_long(version.where(F.col("ID") <= 5), name, "ID", ["PAY_AMT1"]))
    current_raw = current.withColumnsRenamed({v: k for k, v in CLEAN_RENAMES.items()}).drop("credit_limit_category")
    parts.append(
        _long(reports.avg_bill_by_category(current_raw), "avg_bill_by_category", "credit_limit_category", ["avg_total_bill"])
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
