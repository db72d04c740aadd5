"""Text rendering of the rollup: keys, lines, global text order, header and files.

The report is the header followed by one line per rollup group, ascending by
the rendered key compared as UTF-8 bytes (Spark's binary string order). With
``#`` a subtotal sorts before its children and month 10 before month 2;
with ``|`` subtotals follow their children. Keys are unique, so the order
has no ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.render import check_delimiter, header_text, report_key
from tillroll.operators.ordering import number_sorted_rows
from tillroll.sources.text import number_lines_in_files

HEADER_SECTION = 0
BODY_SECTION = 1


def format_report_key(rollup: DataFrame, delimiter: str = "#") -> DataFrame:
    """Add ``report_key``: state, year, month, day, hour, each followed by the delimiter."""
    return rollup.withColumn("report_key", report_key(delimiter))


def format_report_lines(keyed: DataFrame) -> DataFrame:
    """Add ``line``: the key followed directly by the decimal sum (no trailing delimiter)."""
    return keyed.withColumn("line", F.concat("report_key", F.col("sales").cast("string")))


def sort_report(keyed: DataFrame) -> DataFrame:
    """Sort globally, ascending on the rendered key as text (range-partitioned sort)."""
    return keyed.orderBy("report_key")


def prepend_header(spark: SparkSession, body: DataFrame, delimiter: str = "#") -> DataFrame:
    """Put the header line before the body lines: ``section, report_key, line`` sorted.

    The header is section 0 and the body section 1, so a single global sort
    on ``(section, report_key)`` places the header first even when the body
    is empty.
    """
    header = spark.range(1).select(
        F.lit(HEADER_SECTION).alias("section"),
        F.lit("").alias("report_key"),
        F.lit(header_text(delimiter)).alias("line"),
    )
    lines = body.select(
        F.lit(BODY_SECTION).alias("section"), "report_key", "line"
    )
    return header.unionByName(lines).orderBy("section", "report_key")


def report_lines(spark: SparkSession, rollup: DataFrame, delimiter: str = "#") -> DataFrame:
    """The whole report, globally sorted: ``section, report_key, line``."""
    check_delimiter(delimiter)
    body = format_report_lines(format_report_key(rollup, delimiter))
    return prepend_header(spark, body, delimiter)


def number_report(report: DataFrame) -> DataFrame:
    """``line_no, line`` of a report from :func:`report_lines`, counted from 1."""
    return number_sorted_rows(report, ["section", "report_key"]).select("line_no", "line")


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as text part files whose concatenation in name order is the report.

    ``report`` must be globally sorted (as :func:`report_lines` returns it);
    each partition becomes one part file in key-range order. Writing to an
    existing path fails.
    """
    report.select("line").write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as ``line_no, line``: part files in name order, each top to bottom."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_chunk"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    return number_lines_in_files(raw, file_order=True).select("line_no", "line")
