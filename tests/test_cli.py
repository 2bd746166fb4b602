"""The command-line runner finds every batch job and writes a result."""

import os

from riskframe.__main__ import jobs, main


def test_lists_batch_jobs():
    found = jobs()
    assert {"default_rate_by_education", "batch_preprocess", "default_model_train_evaluate", "chunk_export"} <= set(found)
    assert all(fn.__doc__ for fn in found.values())


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    out = os.path.join(scratch, "rates")
    assert main(["default_rate_by_education", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
