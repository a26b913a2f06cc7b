"""Run one job over a folder of stored tables and write its result.

    spark-submit --py-files skyfold.zip skyfold/__main__.py city_weather_summary <tables> <output>
    python -m skyfold city_weather_summary <tables> <output> [--format json]
    python -m skyfold --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from skyfold.plans.catalog import jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        print("\n".join(catalog))
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("job, base_dir and output are required")
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see --list")
    session = spark or SparkSession.builder.appName(f"skyfold-{args.job}").getOrCreate()
    result = catalog[args.job](session, args.base_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
