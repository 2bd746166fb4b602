"""CSV sources and sinks on small files built by the tests (values made up for the tests)."""

import os

from pyspark.sql import functions as F

from riskframe.sources.csv import read_chunks, read_csv_text, union_all, write_parquet


def _write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_text_read_keeps_every_field_as_text(spark, scratch):
    _write(os.path.join(scratch, "a.csv"), "ID,LIMIT_BAL\n1, 5e+04\n2,n/a\n")
    df = read_csv_text(spark, os.path.join(scratch, "a.csv"), with_file_name=True)
    assert dict(df.dtypes) == {"ID": "string", "LIMIT_BAL": "string", "file_name": "string"}
    assert [tuple(r) for r in df.orderBy("ID").collect()] == [("1", " 5e+04", "a.csv"), ("2", "n/a", "a.csv")]


def test_glob_read_infers_types_and_unions(spark, scratch):
    _write(os.path.join(scratch, "credit_chunk_0.csv"), "ID,LIMIT_BAL\n1,50000\n2,20000\n")
    _write(os.path.join(scratch, "credit_chunk_1.csv"), "ID,LIMIT_BAL\n3,10000\n")
    _write(os.path.join(scratch, "other.csv"), "ID,LIMIT_BAL\n9,1\n")
    df = read_chunks(spark, os.path.join(scratch, "credit_chunk_*.csv"))
    assert dict(df.dtypes) == {"ID": "int", "LIMIT_BAL": "int"}
    assert sorted(r["ID"] for r in df.collect()) == [1, 2, 3]


def test_union_by_name_keeps_repeats_and_fills_missing(spark):
    a = spark.createDataFrame([(1, 2), (1, 2)], "ID int, X int")
    b = spark.createDataFrame([(3, 4)], "X int, Y int")
    out = union_all([a, b])
    assert out.columns == ["ID", "X", "Y"]
    assert sorted(tuple(r) for r in out.fillna(-1).collect()) == [(-1, 3, 4), (1, 2, -1), (1, 2, -1)]


def test_parquet_sink_replaces_earlier_output(spark, scratch):
    path = os.path.join(scratch, "out")
    write_parquet(spark.range(5), path)
    write_parquet(spark.range(2), path)
    assert spark.read.parquet(path).agg(F.count("*")).first()[0] == 2
