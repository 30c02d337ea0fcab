"""Run one job from the command line and write its result as Parquet.

    python -m cartlake <job> <tables_dir> <output_path> [--mode overwrite|append]
    python -m cartlake --list

``<job>`` is any function of ``cartlake.jobs`` taking ``(spark, tables_dir)``.
The Spark session comes from the environment (``spark-submit`` settings or
``SparkSession.builder`` defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from cartlake import jobs


def available_jobs() -> dict[str, object]:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cartlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"cartlake-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    result.write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
