"""Validation of the text feed: per-field typing failures, per-file quality and arrival audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.casting import fails_typing, header_field
from riskframe.operators.ordering import running_max, with_position
from riskframe.schema import ACCOUNT_COLUMNS, ID


def cast_failures(lines: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """One row per (file_name, line_no, field) whose non-blank text does not type as an integer.

    Returns ``file_name, line_no, column_name, raw_value`` with the raw text unchanged. The
    fields are unpivoted inside the scan's generated code and filtered at once; nothing shuffles.
    """
    fields = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                fails_typing(c).alias("_failed"),
            )
            for c in columns
        ]
    )
    return (
        lines.select("file_name", "line_no", F.inline(fields))
        .where(F.col("_failed"))
        .drop("_failed")
    )


def any_field_fails(columns: list[str] = ACCOUNT_COLUMNS):
    """True when at least one field of the line fails typing."""
    flags = [fails_typing(c) for c in columns]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def feed_file_quality(lines: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Per feed file: all lines, lines with a failing field, and repeated header lines.

    A single grouped aggregate; partial counts per task keep a very large file from landing on
    one reducer as raw lines.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(any_field_fails(columns)).alias("bad_lines"),
        F.count_if(F.coalesce(header_field(ID, ID), F.lit(False))).alias("header_lines"),
    )


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Per delivered file name: its first arrival instant."""
    return arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrived_at"))


def file_arrival_audit(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file: first and last arrival, number of deliveries and lines held (0 if none).

    Both sides are reduced to one row per file before the join, so the join moves one row per
    file rather than per line.
    """
    deliveries = arrivals.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    line_counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    return deliveries.join(line_counts, "file_name", "left").select(
        "file_name",
        "first_arrived_at",
        "last_arrived_at",
        "deliveries",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
    )


def repeated_lines(lines: DataFrame, columns: list[str] = ACCOUNT_COLUMNS) -> DataFrame:
    """Feed line contents that occur on two or more lines, with where they first occur.

    One row per repeated content (all fields equal, null equal to null): ``copies``,
    ``distinct_files`` and the first ``(file_name, line_no)`` holding it. Copies collapse in a
    partial aggregate first, so a content repeated many times moves one row per task.
    """
    location = F.struct("file_name", "line_no")
    per_file = lines.groupBy(*columns, "file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min(location).alias("_first")
    )
    grouped = per_file.groupBy(*columns).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_files"),
        F.min("_first").alias("_first"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "ID",
        F.col("copies").cast("bigint").alias("copies"),
        "distinct_files",
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.line_no").alias("first_line_no"),
    )


# Regular chunk files and their number: credit_chunk_<digits>.csv.
CHUNK_NUMBER_REGEX = r"\Acredit_chunk_([0-9]+)\.csv\z"


def late_files(arrivals: DataFrame) -> DataFrame:
    """Chunk files first delivered after a higher-numbered chunk file.

    Files are taken in order of first arrival (ties by number); a file is late when the largest
    chunk number delivered up to it exceeds its own. Returns ``file_name, chunk_number,
    first_arrived_at, max_earlier_chunk``. The running maximum is computed per range partition
    with partition offsets, never in a single task.
    """
    first = first_arrivals(arrivals).where(F.col("file_name").rlike(CHUNK_NUMBER_REGEX))
    numbered = first.withColumn(
        "chunk_number", F.regexp_extract("file_name", CHUNK_NUMBER_REGEX, 1).try_cast("bigint")
    ).where(F.col("chunk_number").isNotNull())
    ranked = running_max(numbered, ["first_arrived_at", "chunk_number"], ["chunk_number"], prefix="_max_")
    return ranked.where(F.col("_max_chunk_number") > F.col("chunk_number")).select(
        "file_name",
        "chunk_number",
        "first_arrived_at",
        F.col("_max_chunk_number").alias("max_earlier_chunk"),
    )


def delivery_gaps(arrivals: DataFrame) -> DataFrame:
    """Per feeder host, the longest pause between consecutive deliveries, the earliest of equal ones.

    Deliveries are numbered in order of host and time and each is joined with the one before it, so a
    host with most of the deliveries is spread over tasks. Null hosts are one group; a host with a
    single delivery has no pause.
    """
    numbered = with_position(arrivals.select("feeder_host", "arrived_at"), ["feeder_host", "arrived_at"], "_at")
    before = numbered.select((F.col("_at") + 1).alias("_at"), F.col("feeder_host").alias("_host"), F.col("arrived_at").alias("_before"))
    pause = F.unix_micros("arrived_at") - F.unix_micros("_before")
    found = F.when(
        F.col("_before").isNotNull() & F.col("feeder_host").eqNullSafe(F.col("_host")),
        F.struct((-pause).alias("shorter"), F.col("_before").alias("gap_start"), F.col("arrived_at").alias("gap_end")),
    )
    longest = numbered.join(before, "_at", "left").groupBy("feeder_host").agg(F.min(found).alias("g"))
    return longest.select("feeder_host", (-F.col("g.shorter") / F.lit(1e6)).alias("longest_gap_s"), "g.gap_start", "g.gap_end")
