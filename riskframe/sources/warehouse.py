"""Catalog tables: namespace, typed raw table, strict bulk load and the clean table.

Tables are external Parquet tables at explicit locations. Each version of a table is written to a new
folder under its location before the name is pointed at it, so a table can be replaced in place and a
failed write leaves the old one as it was.

The clean table is kept in ranges of account numbers, each a partition with a folder of its own. A merge writes
and replaces only the ranges that hold an account it changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.bands import limit_category
from riskframe.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, CLEAN_RENAMES, ID, LIMIT
from riskframe.sources.csv import load_csv_strict, union_all

# Partition column of the clean table, and about how many of its rows make a range.
RANGE = "account_range"
ROWS_PER_RANGE = 5_000_000


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist, at ``location`` when given."""
    where = "" if location is None else " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(name)}{where}")


def _in_quotes(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def _publish(df: DataFrame, name: str, location: str) -> None:
    """Write a new version of a table under ``location``, then point the name at it.

    A table with the same columns keeps its name throughout, so readers find one version or the other.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION {_in_quotes(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.catalog.createTable(name, path=path, source="parquet")


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create or replace an empty typed Parquet table at ``location``."""
    _publish(spark.createDataFrame([], schema), name, location)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the table's next version; ``df`` may read the table itself."""
    spark = df.sparkSession
    _publish(df, table, _location(spark, table).rsplit("/", 1)[0])
    return spark.table(table)


def load_into(spark: SparkSession, staged_uri: str, table: str, schema: T.StructType = ACCOUNT_SCHEMA) -> DataFrame:
    """Bulk-load staged header CSV into ``table`` by position, all or nothing.

    Any field that does not parse under the declared type, or a line with the wrong number of
    fields, fails the load's single write job, and the table stays as it was.
    """
    return replace_table(load_csv_strict(spark, staged_uri, schema), table)


def clean_columns(raw: DataFrame) -> list:
    """The clean table's projection: five renames and the warehouse limit category."""
    out = [F.col(c).alias(CLEAN_RENAMES.get(c, c)) for c in ACCOUNT_COLUMNS]
    return [*out, limit_category(LIMIT).alias("credit_limit_category")]


def _range_of(first: int, width: int, count: int) -> Column:
    """The range an account is in; numbers outside the first table's go to the ranges at its ends."""
    place = F.floor((F.col(ID).cast("double") - first) / width)
    return F.coalesce(F.greatest(F.lit(0), F.least(F.lit(count - 1), place)), F.lit(0)).cast("int")


def _write_ranges(df: DataFrame, path: str) -> None:
    """Write each range to its own folder, in few files; a range with very many rows is spread over tasks."""
    tie = F.xxhash64(*df.columns)
    df.repartitionByRange(RANGE, ID, tie).write.partitionBy(RANGE).parquet(path)


def build_clean_table(
    spark: SparkSession, raw_table: str, clean_table: str, location: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Create or replace the clean table from the raw one; nothing is filled or dropped."""
    raw = spark.table(raw_table)
    rows, low, high = raw.agg(F.count("*"), F.min(ID), F.max(ID)).first()
    low, high = low or 0, high or 0
    count = max(1, -(-rows // rows_per_range))
    ranges = {"first": low, "width": (high - low) // count + 1, "count": count}
    clean = raw.select(*clean_columns(raw)).withColumn(RANGE, _range_of(**ranges))
    path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    _write_ranges(clean, path)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in clean.dtypes)
    properties = ", ".join(f"'ranges.{name}' = '{value}'" for name, value in ranges.items())
    spark.sql(f"DROP TABLE IF EXISTS {_quote(clean_table)}")
    spark.sql(
        f"CREATE TABLE {_quote(clean_table)} ({columns}) USING parquet PARTITIONED BY ({RANGE}) "
        f"LOCATION {_in_quotes(path)} TBLPROPERTIES ({properties})"
    )
    spark.catalog.recoverPartitions(clean_table)
    return read_clean_table(spark, clean_table)


def read_clean_table(spark: SparkSession, clean_table: str) -> DataFrame:
    """The clean table without the column of its ranges."""
    return spark.table(clean_table).drop(RANGE)


def merge_into_clean(records: DataFrame, clean_table: str) -> DataFrame:
    """Replace the clean table's rows of each account in ``records`` by its record there; add new accounts.

    ``records`` has one row per account, under the raw names. Merging the same records again changes nothing.
    Ranges without such an account stay as they are. The others are written to new folders before the table is
    pointed at them, so a merge that fails can be repeated.
    """
    spark = records.sparkSession
    set_up = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(clean_table)}").collect()}
    ranges = {name: int(set_up[f"ranges.{name}"]) for name in ("first", "width", "count")}
    arriving = records.select(*clean_columns(records)).withColumn(RANGE, _range_of(**ranges))
    changed = [r[0] for r in arriving.select(RANGE).distinct().collect()]
    current = spark.table(clean_table).where(F.col(RANGE).isin(changed))
    untouched = current.join(records.select(ID), ID, "left_anti")
    path = f"{_location(spark, clean_table).rsplit('/', 1)[0]}/{uuid.uuid4().hex}"
    _write_ranges(union_all([untouched, arriving]), path)
    for number in changed:
        partition, folder = f"PARTITION ({RANGE} = {number})", _in_quotes(f"{path}/{RANGE}={number}")
        spark.sql(f"ALTER TABLE {_quote(clean_table)} ADD IF NOT EXISTS {partition} LOCATION {folder}")
        spark.sql(f"ALTER TABLE {_quote(clean_table)} {partition} SET LOCATION {folder}")
    spark.catalog.refreshTable(clean_table)
    return read_clean_table(spark, clean_table)
