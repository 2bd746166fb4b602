"""Run one job from the command line.

    python -m riskframe JOB DATA_DIR [--output PATH] [--show N]

JOB is the name of a job in ``riskframe.plans`` (for example ``default_rate_by_education``);
DATA_DIR holds the account tables as Parquet, or for ``batch_preprocess`` the feed's CSV files. The result is written as Parquet to ``--output``
when given, otherwise its first rows are printed. ``python -m riskframe --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from riskframe.plans import accounts, feed, history, model, warehouse

MODULES = [accounts, feed, history, model, warehouse]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "data_dir"], ["spark", "feed_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m riskframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet here, replacing earlier output")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"riskframe {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
