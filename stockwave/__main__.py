"""Run one batch job from the command line.

    python -m stockwave current_amounts /data/tables --output /data/reports/current
    python -m stockwave position_statistics /data/exports --format csv --show 20
    python -m stockwave --list

The job reads its tables from the folder (``<table>.parquet``, or ``.csv`` /
``.avro`` with ``--format``) and either writes its result as Parquet to
``--output`` (replacing what is there) or prints its first rows.
"""

import argparse
import inspect
import sys

from stockwave.plans import jobs


def available() -> list[str]:
    """Names of the batch jobs: public functions of :mod:`stockwave.plans.jobs` taking (spark, root, fmt)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockwave", description="Run one stockwave batch job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "avro"], help="format of the input tables")
    parser.add_argument("--output", help="write the result here as Parquet, replacing earlier output")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, such as k=20 or threshold=5.00")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not args.job or not args.tables:
        parser.error("a job and a tables folder are required")
    if args.job not in available():
        parser.error(f"unknown job {args.job!r}; see --list")

    settings = {name: int(value) if value.isdigit() else value for name, _, value in (s.partition("=") for s in args.set)}

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stockwave {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables, args.format, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
