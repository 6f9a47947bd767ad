"""Run one job from the command line.

    python -m portolan JOB SOURCE_DIR [--root DIR] [--show N] [--write PATH]

JOB is any function of :mod:`portolan.jobs`. Without ``--write`` the first N rows are
shown; with it the result is stored as Parquet at PATH (replacing what is there). Jobs that
store tables keep them under ``--root``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from portolan import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m portolan", description="Run one portolan job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", help="store the result as Parquet at this path")
    parser.add_argument("--root", help="folder for the tables that a job stores")
    args = parser.parse_args(argv)
    if args.root and "root" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} stores no tables")
    spark = SparkSession.builder.appName(f"portolan-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir, **({"root": args.root} if args.root else {}))
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
