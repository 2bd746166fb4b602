"""Versioned account tables on plain Parquet: update as a new snapshot, read as of an instant.

Layout under a table root::

    <root>/v=<n>-<id>/   full snapshot of version n (Parquet), one folder per write attempt
    <root>/_commits/     one small Parquet file per commit: (version, committed_at, snapshot)

A version is written in full before its commit record is appended, so a reader that resolves
versions through the commit log never sees a half-written snapshot. A write that fails leaves
only an unrecorded folder, and a retry writes a new one. Snapshots are immutable:
an update reads one version and writes the next, leaving every earlier version readable. Each
snapshot keeps a hidden ``_row_id`` assigned when the table is created, so rows of different
versions can be paired exactly. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_ID = "_row_id"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("snapshot", T.StringType(), False),
    ]
)


class HistoryError(ValueError):
    """Raised for a read before the first commit or an inconsistent commit log."""


def _utc(at: dt.datetime) -> dt.datetime:
    """The instant with its zone; one without a zone is UTC."""
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at


def _new_snapshot(version: int) -> str:
    return f"v={version}-{uuid.uuid4().hex}"


def _snapshot_path(root: str, snapshot: str) -> str:
    return f"{root.rstrip('/')}/{snapshot}"


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit log: one row per version."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))


def _append_commit(spark: SparkSession, root: str, version: int, at: dt.datetime, snapshot: str) -> None:
    record = spark.createDataFrame([(version, _utc(at), snapshot)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(_commits_path(root))


def _latest(spark: SparkSession, root: str, at: dt.datetime | None = None) -> Row | None:
    """The newest commit (at or before ``at`` when given): version, committed_at, snapshot."""
    log = commits(spark, root)
    if at is not None:
        log = log.where(F.col("committed_at") <= F.lit(_utc(at)))
    row = log.agg(F.max_by(F.struct("version", "committed_at", "snapshot"), "version").alias("c")).first()
    return row["c"]


def _write_snapshot(df: DataFrame, root: str, version: int) -> str:
    snapshot = _new_snapshot(version)
    df.write.mode("errorifexists").parquet(_snapshot_path(root, snapshot))
    return snapshot


def create(spark: SparkSession, df: DataFrame, root: str, at: dt.datetime) -> int:
    """Write ``df`` as version 0 committed at ``at``."""
    if _has_commits(spark, root):
        raise HistoryError(f"table at {root} already has committed versions")
    snapshot = _write_snapshot(df.withColumn(ROW_ID, F.monotonically_increasing_id()), root, 0)
    _append_commit(spark, root, 0, at, snapshot)
    return 0


def _has_commits(spark: SparkSession, root: str) -> bool:
    try:
        return commits(spark, root).limit(1).count() > 0
    except AnalysisException:
        return False


def read_version(spark: SparkSession, root: str, version: int, with_row_ids: bool = False) -> DataFrame:
    """Rows of one committed version."""
    found = commits(spark, root).where(F.col("version") == version).select("snapshot").first()
    if found is None:
        raise HistoryError(f"table at {root} has no committed version {version}")
    return _read_commit(spark, root, found, with_row_ids)


def _read_commit(spark: SparkSession, root: str, commit: Row, with_row_ids: bool) -> DataFrame:
    df = spark.read.parquet(_snapshot_path(root, commit["snapshot"]))
    return df if with_row_ids else df.drop(ROW_ID)


def read_current(spark: SparkSession, root: str, with_row_ids: bool = False) -> DataFrame:
    latest = _latest(spark, root)
    if latest is None:
        raise HistoryError(f"table at {root} has no committed version")
    return _read_commit(spark, root, latest, with_row_ids)


def read_as_of(
    spark: SparkSession,
    root: str,
    at: dt.datetime | None = None,
    offset_s: float = 0.0,
    now: dt.datetime | None = None,
    with_row_ids: bool = False,
) -> DataFrame:
    """Rows of the latest version committed at or before an instant.

    The instant is ``at``, or ``now + offset_s`` seconds (``now`` defaults to the current UTC
    time). An instant before the first commit is an error, not an empty table.
    """
    if at is None:
        base = now or dt.datetime.now(dt.timezone.utc)
        at = base + dt.timedelta(seconds=offset_s)
    found = _latest(spark, root, at)
    if found is None:
        raise HistoryError(f"no version of {root} was committed at or before {at}")
    return _read_commit(spark, root, found, with_row_ids)


def update(
    spark: SparkSession,
    root: str,
    assignments: dict[str, Column],
    at: dt.datetime | None = None,
) -> int:
    """Apply column assignments to every row of the current version, committing a new version.

    The new snapshot is written in full first; only then is its commit record appended with an
    instant later than the current version's.
    """
    latest = _latest(spark, root)
    if latest is None:
        raise HistoryError(f"table at {root} has no committed version")
    # Spark gives timestamps in the local zone, without naming it.
    version, committed = latest["version"], latest["committed_at"].astimezone(dt.timezone.utc)
    at = _utc(at or dt.datetime.now(dt.timezone.utc))
    if at <= committed:
        raise HistoryError(f"commit instant {at} is not after the current commit at {committed}")
    current = _read_commit(spark, root, latest, with_row_ids=True)
    snapshot = _write_snapshot(current.withColumns(assignments), root, version + 1)
    _append_commit(spark, root, version + 1, at, snapshot)
    return version + 1


def pair_versions(before: DataFrame, after: DataFrame, columns: list[str], key: str = "ID") -> DataFrame:
    """Pair each row of one version with the same row of another through the hidden row id.

    Returns ``key`` and, per column, ``<column>_before`` and ``<column>_after``.
    """
    left = before.select(ROW_ID, key, *[F.col(c).alias(f"{c}_before") for c in columns])
    right = after.select(ROW_ID, *[F.col(c).alias(f"{c}_after") for c in columns])
    return left.join(right, ROW_ID, "full").drop(ROW_ID)


def _value_lists(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    """Per key, the column's values one entry per row, ascending with nulls last.

    Rows are first reduced to (key, value, copies), so a key held by many rows moves only its
    distinct values before the list is expanded.
    """
    counted = df.groupBy(key, column).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = counted.groupBy(key).agg(
        F.sort_array(
            F.collect_list(F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("v"), F.col("_copies").alias("n"))))
        ).alias("_values"),
        F.sum(F.when(F.col(column).isNull(), F.col("_copies")).otherwise(0)).alias("_nulls"),
    )
    expanded = F.flatten(F.transform("_values", lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    nulls = F.array_repeat(F.lit(None).cast(df.schema[column].dataType), F.col("_nulls").cast("int"))
    return per_key.select(key, F.concat(expanded, nulls).alias(alias))


def compare_values(before: DataFrame, after: DataFrame, column: str, key: str = "ID") -> DataFrame:
    """Per key present in either version: the sorted values of ``column`` in each and whether they differ."""
    element = before.schema[column].dataType
    empty = F.array().cast(T.ArrayType(element))
    b = _value_lists(before, key, column, "before_values")
    a = _value_lists(after, key, column, "after_values")
    joined = b.join(a, key, "full")
    return joined.select(
        key,
        F.coalesce("before_values", empty).alias("before_values"),
        F.coalesce("after_values", empty).alias("after_values"),
    ).withColumn("changed", ~F.col("before_values").eqNullSafe(F.col("after_values")))
