"""Command line: ``python -m tillroll report ...`` or ``spark-submit tillroll/__main__.py report ...``.

Runs the report job over text feeds:

    python -m tillroll report --customers PATH [PATH ...] --sales PATH [PATH ...] \\
        --output FOLDER [--delimiter '#'] [--min-partitions N] [--quarantine FOLDER]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillroll.plans.batch import sales_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    commands = parser.add_subparsers(dest="command", required=True)
    rep = commands.add_parser("report", help="write the ordered per-state sales report")
    rep.add_argument("--customers", nargs="+", required=True, help="customer text files, folders or globs")
    rep.add_argument("--sales", nargs="+", required=True, help="sale text files, folders or globs")
    rep.add_argument("--output", required=True, help="report folder; must not exist yet")
    rep.add_argument("--delimiter", default="#", help="output delimiter (default '#')")
    rep.add_argument("--min-partitions", type=int, default=None, help="parallelism hint for the scans")
    rep.add_argument("--quarantine", default=None, help="table folder for rejected lines")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tillroll-report").getOrCreate()
    sales_report(
        spark,
        args.customers,
        args.sales,
        args.output,
        delimiter=args.delimiter,
        min_partitions=args.min_partitions,
        quarantine_table=args.quarantine,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
