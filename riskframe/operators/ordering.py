"""Global positions and running totals without funnelling rows through one task.

A window with no partition key would move every row into a single task. Instead the rows are
range-partitioned on the ordering key, each partition numbers or sums its own rows, and a
per-partition total (one row per partition, a bounded table) gives every partition its offset.
The offsets are broadcast: their size is the number of range partitions, never the data size.

The range-partitioned rows are read twice (for the partition totals and for the rows), so they
are materialised once with a reliable checkpoint: a second evaluation could otherwise sample
different range bounds and disagree with the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.workspace import checkpointed

_PART = "_range_part"
_LOCAL = "_local_index"
# monotonically_increasing_id() keeps the partition index in the upper 31 bits and the record
# index within the partition in the lower 33 bits.
_LOCAL_BITS = 33


def _range_partitioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on the ordering. Without an explicit count, adaptive execution sizes the
    partitions from the data (it only merges neighbouring ranges, so the order is kept)."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def _order(order_cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def with_position(
    df: DataFrame, order_cols: list[str | Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add the 0-based position of each row in ``order_cols`` order.

    Rows that tie on the whole ordering get consecutive positions in an unspecified order. One
    range shuffle sorts the data; a tiny aggregate of per-partition counts gives the offsets.
    """
    order = _order(order_cols)
    ranged = checkpointed(
        _range_partitioned(df, order, partitions)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col("_mid"), _LOCAL_BITS).cast("int"))
        .withColumn(_LOCAL, F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_offset") + F.col(_LOCAL))
        .drop(_PART, _LOCAL, "_offset")
    )


def _running(
    df: DataFrame,
    order_cols: list[str | Column],
    columns: list[str],
    combine: str,
    prefix: str,
    partitions: int | None,
) -> DataFrame:
    """Running sum or maximum of each column in order, by range partitions and partition offsets."""
    order = _order(order_cols)
    agg = {"sum": F.sum, "max": F.max}[combine]
    ranged = checkpointed(
        _range_partitioned(df, order, partitions).withColumn(_PART, F.spark_partition_id())
    )
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[agg(c).over(within).alias(f"_local_{c}") for c in columns])
    part_totals = ranged.groupBy(_PART).agg(*[agg(c).alias(f"_part_{c}") for c in columns])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(_PART, *[agg(f"_part_{c}").over(before).alias(f"_offset_{c}") for c in columns])
    joined = local.join(F.broadcast(offsets), _PART)
    if combine == "sum":
        merged = [(F.coalesce(F.col(f"_offset_{c}"), F.lit(0)) + F.col(f"_local_{c}")) for c in columns]
    else:
        merged = [F.greatest(F.col(f"_offset_{c}"), F.col(f"_local_{c}")) for c in columns]
    return joined.select(*df.columns, *[m.alias(prefix + c) for m, c in zip(merged, columns)])


def running_totals(
    df: DataFrame,
    order_cols: list[str | Column],
    sum_cols: list[str],
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over this row and every row before it in order.

    The ordering must be total (no ties) for the totals to be well defined. Each range partition
    accumulates its own rows; the partition totals, one row per partition, give the offsets.
    """
    return _running(df, order_cols, sum_cols, "sum", prefix, partitions)


def running_max(
    df: DataFrame,
    order_cols: list[str | Column],
    max_cols: list[str],
    prefix: str = "max_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c``: the largest ``c`` over this row and every row before it in order."""
    return _running(df, order_cols, max_cols, "max", prefix, partitions)
