"""Chunked CSV export: consecutive fixed-size header CSV files in key order, numbered from 0."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import with_position
from riskframe.sources.workspace import stored


def chunk_assignments(df: DataFrame, order_by: str = "ID", rows: int = 1000) -> DataFrame:
    """Add ``chunk``: the row's 0-based position in ``order_by`` order, divided by ``rows``.

    A scan-order tie-breaker joins the ordering so that rows sharing one key value can spread
    over several range partitions instead of piling into one task.
    """
    tagged = df.withColumn("_scan_order", F.monotonically_increasing_id())
    positioned = with_position(tagged, [order_by, "_scan_order"], name="_position")
    return positioned.withColumn("chunk", F.floor(F.col("_position") / F.lit(rows)).cast("int")).drop(
        "_scan_order"
    )


def export_chunks(
    df: DataFrame,
    path: str,
    order_by: str = "ID",
    rows: int = 1000,
    prefix: str = "credit_chunk_",
) -> DataFrame:
    """Write ``<path>/<prefix><chunk>.csv`` files of ``rows`` rows each, with a header line.

    Rows go to chunks by position in ``order_by`` order; every chunk but the last is full. Nulls
    are empty fields. An earlier export at ``path`` is replaced. Returns one row per chunk:
    ``chunk, first_id, last_id, row_count``.

    The task that holds a chunk writes its file and gives it its name when it is complete, so a task that is
    run again replaces the file of the lost one. ``path`` is a folder that all executors reach, as a path or a URI
    that Arrow's file systems can open (``file``, ``hdfs``, ``s3``, ``gs``, ``abfs``).
    """
    spark = df.sparkSession
    # Spark's overwrite mode clears the folder; a partitioned table without rows leaves no file in it.
    spark.createDataFrame([], "line string, chunk int").write.mode("overwrite").partitionBy("chunk").text(path)

    names = F.struct(*(F.lit(c).alias(f"_{k}") for k, c in enumerate(df.columns)))
    header = spark.range(1).select(F.to_csv(names)).first()[0]
    line = F.to_csv(F.struct(*(F.col(f"`{c}`") for c in df.columns)), {"nullValue": ""})
    key = F.col(order_by)
    lines = chunk_assignments(df, order_by, rows).select("chunk", "_position", key.alias("id"), line.alias("line"))

    def write_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("_position")
        files, folder = fs.FileSystem.from_uri(path)
        name = f"{prefix}{chunk['chunk'][0]}.csv"
        unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(unfinished, compression=None) as out:
            out.write("\n".join([header, *chunk["line"].to_pylist(), ""]).encode())
        files.move(unfinished, f"{folder}/{name}")
        ends = chunk.take([0, len(chunk) - 1])["id"]
        return pa.table({"chunk": chunk["chunk"][:1], "first_id": ends[:1], "last_id": ends[1:], "row_count": pa.array([len(chunk)], pa.int32())})

    kind = df.schema[order_by].dataType
    types = {"chunk": T.IntegerType(), "first_id": kind, "last_id": kind, "row_count": T.IntegerType()}
    summary = T.StructType([T.StructField(name, of) for name, of in types.items()])
    return stored(lines.groupBy("chunk").applyInArrow(write_chunk, summary), "chunks-written")
