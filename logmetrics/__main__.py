"""Command line: ``python -m logmetrics {clean,metrics,all} ...``.

    clean   INPUT OUTPUT            raw log files to the cleaned table (--gzip-objects: only
                                    visible '.gz' objects, at any depth)
    metrics INPUT OUTPUT            cleaned table to the four report tables
    all     RAW CLEANED METRICS     both, in order; reports are not touched if cleaning fails
    sql     INPUT QUERY OUTPUT      answer a SQL query over the cleaned table user_logs

The session comes from ``spark-submit`` (or a local one when run directly); table
format defaults to Parquet. ``--format versioned`` replaces tables at once and keeps their
earlier versions; ``--format delta`` needs Delta Lake on the classpath.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logmetrics.plans import jobs
from logmetrics.sources import storage


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logmetrics", description="Access-log cleaning and reports on Spark")
    p.add_argument("--format", default="parquet", help="table format for stored tables")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="clean raw log lines into the user_logs table")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("--gzip-objects", action="store_true", help="read only visible '.gz' objects, at any depth")
    m = sub.add_parser("metrics", help="compute the four report tables from user_logs")
    m.add_argument("input")
    m.add_argument("output")
    a = sub.add_parser("all", help="clean, then compute the reports")
    a.add_argument("raw")
    a.add_argument("cleaned")
    a.add_argument("metrics")
    q = sub.add_parser("sql", help="store the result of a SQL query over the table user_logs")
    q.add_argument("input")
    q.add_argument("query")
    q.add_argument("output")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logmetrics-{args.command}").getOrCreate()
    if args.command == "clean":
        lines = None
        if args.gzip_objects:
            lines = storage.read_object_lines(spark, args.input, storage.gzip_object_keys(spark, args.input))
        jobs.run_clean(spark, args.input, args.output, args.format, lines)
    elif args.command == "metrics":
        jobs.run_metrics(spark, args.input, args.output, args.format)
    elif args.command == "sql":
        jobs.query_logs(spark, args.input, args.query, args.format).write.parquet(args.output)
    else:
        jobs.run_pipeline(spark, args.raw, args.cleaned, args.metrics, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
