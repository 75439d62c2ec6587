"""Run one job from the command line.

    python -m skillgrid JOB FOLDER [--output PATH] [--show N]
    spark-submit --py-files skillgrid.zip -m skillgrid scheduled_refresh /data/workforce

JOB is any job name from `skillgrid.jobs` (see --list); FOLDER holds the
stored tables as `<table>.parquet`. The result is written as Parquet to
--output when given, otherwise its row count (and --show rows) is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from skillgrid.jobs import accounts, analytics, loads, marts, plans, recovery, streams


def available_jobs() -> dict:
    jobs = {}
    for module in (marts, analytics, accounts, loads, plans, recovery, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "base"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="skillgrid", description="Run one skillgrid job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        width = max(len(n) for n in jobs)
        for name, fn in jobs.items():
            print(f"{name:{width}}  {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(jobs)}")
    spark = SparkSession.builder.appName(f"skillgrid-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
