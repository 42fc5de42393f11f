"""Command line: run a job over a table folder and write or show its result.

    spark-submit --py-files tidemark.zip -m tidemark list
    python -m tidemark run rank_changes --root /data/market --out /marts/rank_changes
    python -m tidemark run top_performers --root /data/market --show 5
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark.plans import jobs


def available_jobs() -> dict:
    """Jobs of ``plans.jobs`` taking (spark, root) as their first two arguments."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
