"""Command-line entry point for the catalog report job.

Run with spark-submit (or python with pyspark installed)::

    spark-submit marquee/cli.py report --input s3://b/titles/ \\
        --ratings s3://b/catalog/title_ratings.parquet --export s3://b/out/csv \\
        --work s3://b/work --results s3://b/out/results [--single-file]

The session comes from spark-submit's configuration. Each named result is
written as Parquet under ``--results/<name>``, a few at a time
(``--parallel``), and ``--show N`` also prints the first N rows of each; the
parsed titles are exported as CSV under ``--export``.
"""

from __future__ import annotations

import argparse
import os
import sys
from concurrent.futures import ThreadPoolExecutor


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marquee")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="ingest title TSV files, profile, query and export")
    r.add_argument("--input", required=True, nargs="+", help="TSV files or folders")
    r.add_argument("--ratings", required=True, help="ratings table (Parquet)")
    r.add_argument("--export", required=True, help="CSV export folder (replaced)")
    r.add_argument("--work", required=True, help="shared folder for the parsed Parquet copy")
    r.add_argument("--results", required=True, help="folder for one Parquet table per result")
    r.add_argument("--single-file", action="store_true", help="export as one CSV file")
    r.add_argument("--parallel", type=int, default=4, help="results written concurrently")
    r.add_argument("--show", type=int, default=0, metavar="N", help="also print the first N rows of each result")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from marquee.plans.report import title_report

    spark = SparkSession.builder.appName("marquee-report").getOrCreate()
    ratings = spark.read.parquet(args.ratings)
    report = title_report(spark, args.input, ratings, args.export, args.work, single_file=args.single_file)
    base = args.results.rstrip("/")

    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{base}/{name}")

    # the results are small, independent jobs; submitting a few at once keeps
    # the cluster busy instead of running them one after another
    with ThreadPoolExecutor(max_workers=max(1, args.parallel)) as pool:
        list(pool.map(write, report.results.items()))
    if args.show > 0:
        for name in report.results:
            print(f"== {name}")
            spark.read.parquet(f"{base}/{name}").show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    # run as a script, Python looks for packages in this file's folder; the library is one above
    sys.path[0] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    sys.exit(main())
