"""Command line: list the jobs, or run one over a folder of tables.

    python -m reviewlens list
    python -m reviewlens run reviews_per_business /data/tables --show 20
    python -m reviewlens run county_review_totals /data/tables --master local[8]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewlens.jobs import all_jobs
from reviewlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and print its first rows")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", default=None, help="also write the result here as Parquet")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.cmd == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m reviewlens list'", file=sys.stderr)
        return 2
    reused = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    df.show(args.show, truncate=False)
    if not reused:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
