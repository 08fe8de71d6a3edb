"""Command line for scheduled runs, e.g. under ``spark-submit``.

    spark-submit --py-files tagpulse.zip tagpulse/cli.py run-reports --tables /data/kw --out /reports/d [--resume]
    spark-submit --py-files tagpulse.zip tagpulse/cli.py query daily_city_keywords --tables /data/kw --out /t/daily

``run-reports`` writes the three text reports under ``<out>/result/``;
``query`` writes any report of ``tagpulse.jobs`` as Parquet to ``--out``
(failing if it exists).  The session comes from ``spark-submit`` (or a local
one when run with plain Python).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tagpulse import jobs
from tagpulse.plans.run import run_reports
from tagpulse.sources.tables import load_inputs

_NOT_QUERIES = {"run_reports", "merge_daily_city_keywords"}


def query_names() -> list[str]:
    """Reports that ``query`` can write: the ``(spark, base_dir)`` functions of ``tagpulse.jobs``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_QUERIES:
            names.append(name)
    return sorted(names)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagpulse", description="Keyword and event reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-reports", help="write the three text reports")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder; reports go to <out>/result/")
    run.add_argument("--log", help="text files to read instead of log_lines.parquet")
    run.add_argument("--tags", help="text file to read instead of tag_lines.parquet")
    run.add_argument("--cities", help="text file to read instead of city_lines.parquet")
    run.add_argument("--resume",action="store_true", help="keep complete report folders, write the rest")
    q = sub.add_parser("query", help="write one report as Parquet")
    q.add_argument("name", choices=query_names())
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName(f"tagpulse {args.command}").getOrCreate()
    if args.command == "run-reports":
        inputs = load_inputs(spark, args.tables, args.log, args.tags, args.cities)
        lines = run_reports(spark, inputs, args.out, resume=args.resume)
        counts = {r["report"]: r["count"] for r in lines.groupBy("report").count().collect()}
        print(" ".join(f"{k}={counts[k]}" for k in sorted(counts)))
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
