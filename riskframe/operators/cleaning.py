"""Cleansing steps: typing, null profiles, mean imputation, dropping and de-duplicating rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.casting import typed_field
from riskframe.schema import ACCOUNT_COLUMNS, CLEAN_RENAMES


def cast_columns(df: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Type text fields as integers in one projection; ``keep`` columns pass through first.

    Fields not in ``columns`` are dropped. Unparseable text becomes null (see ``functions.casting``).
    """
    columns = list(ACCOUNT_COLUMNS if columns is None else columns)
    return df.select(*(keep or []), *[typed_field(c) for c in columns])


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count of every column in one pass: ``(position, column_name, null_count)``.

    All counts are computed by a single aggregate (partial counts per task, one tiny merge), then
    turned into one row per column, zero counts included.
    """
    columns = list(df.columns if columns is None else columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for i, c in enumerate(columns, start=1)
        ]
    )
    return counts.select(F.inline(rows))


def mean_parts(column: str) -> list[Column]:
    """The exact sum and the count of an integer column's values."""
    return [F.sum(F.col(column).cast("decimal(20,0)")).alias(f"sum_{column}"), F.count(column).alias(f"n_{column}")]


def truncated_mean(row: Row, column: str) -> int | None:
    """The mean from ``mean_parts``, truncated toward zero; None without values."""
    total, n = row[f"sum_{column}"], row[f"n_{column}"]
    if not n:
        return None
    mean = abs(int(total)) // n
    return -mean if total < 0 else mean


def column_fill_values(df: DataFrame, columns: list[str] | None = None) -> dict[str, int | None]:
    """Each column's mean over its non-null values, truncated toward zero; None if all null.

    One aggregate row comes back to the driver: a single number per column, whatever the data size.
    """
    columns = list(df.columns if columns is None else columns)
    row = df.agg(*[total for c in columns for total in mean_parts(c)]).first()
    return {c: truncated_mean(row, c) for c in columns}


def impute_mean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls with the column's truncated mean; a column with no values stays null.

    The means include every row, repeats too, and are computed before any other step.
    """
    columns = list(df.columns if columns is None else columns)
    fills = column_fill_values(df, columns)
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column (or in ``columns``); repeats stay."""
    return df.na.drop(how="any", subset=columns)


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all column values; null equals null.

    Runs as a hash aggregate with a map-side partial step, so heavily repeated rows collapse
    before the shuffle.
    """
    return df.dropDuplicates()


def rename(df: DataFrame, mapping: dict[str, str] = CLEAN_RENAMES) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
