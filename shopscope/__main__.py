"""Command line: run a query or a job over a folder of tables.

    python -m shopscope query NAME --data FOLDER [--out PATH] [--show N]
    python -m shopscope segment --data FOLDER --out PATH [--method mllib|fixed]
    python -m shopscope reports --data FOLDER --out PATH
    python -m shopscope kpis --data FOLDER --out PATH
    python -m shopscope daily --data FOLDER --out PATH [--method fixed|mllib]
    python -m shopscope list

A query's result is written as Parquet to --out, or shown with --show.
Pass --master to run outside spark-submit (default: the session's own).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopscope.plans import jobs, queries


def _query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    )


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("shopscope")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shopscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["query", "segment", "reports", "kpis", "daily", "list"])
    parser.add_argument("name", nargs="?", help="query name (for the query command)")
    parser.add_argument("--data", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows of a query")
    parser.add_argument("--method", default=None, help="K-Means method: mllib or fixed")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0
    if not args.data:
        parser.error("--data is required")
    spark = _session(args.master)
    if args.command == "query":
        if args.name not in _query_names():
            parser.error(f"unknown query {args.name!r}; see `python -m shopscope list`")
        df = getattr(queries, args.name)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        if args.show or not args.out:
            df.show(args.show or 20, truncate=False)
        return 0
    if not args.out:
        parser.error("--out is required")
    if args.command == "segment":
        result = jobs.segment_customers(spark, args.data, args.out, method=args.method or "mllib")
        print(f"wrote {result.count()} customers to {args.out}")
    elif args.command == "reports":
        jobs.refresh_reports(spark, args.data, args.out).show(truncate=False)
    elif args.command == "kpis":
        jobs.refresh_kpis(spark, args.data, args.out).show(truncate=False)
    elif args.command == "daily":
        jobs.daily_refresh(spark, args.data, args.out, method=args.method or "fixed").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
