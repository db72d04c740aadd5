"""Delivered text files read as one row per line, with file identity and line position.

Spark's text source splits large files into chunks that are read in parallel,
and nothing in a row says where in its file it sat. The position is
recovered without moving the lines: within one chunk the rows are read in
file order inside a single task, so ``monotonically_increasing_id`` counts
them consecutively; a small per-chunk aggregate (one row per file chunk)
gives each chunk's first id and line count, and a running sum over a file's
chunks gives the lines that precede the chunk. Only that per-chunk table is
shuffled; the lines themselves stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _path_list(paths: str | Iterable[str]) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    out = list(paths)
    if not out:
        raise ValueError("at least one input path is required")
    return out


def number_lines_in_files(raw: DataFrame, file_order: bool = False) -> DataFrame:
    """Add ``line_no`` to rows tagged with ``file_path``, ``_chunk`` and ``_row``.

    ``line_no`` is the 1-based position within the file, or within the
    concatenation of all files in name order when ``file_order`` is true.
    ``raw`` must come straight from a file scan, with ``_row`` a
    ``monotonically_increasing_id`` taken before any filter.
    """
    chunks = raw.groupBy("file_path", "_chunk").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    scope = Window.partitionBy() if file_order else Window.partitionBy("file_path")
    earlier = scope.orderBy("file_path", "_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks = chunks.withColumn(
        "_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    ).drop("_lines")
    numbered = raw.join(chunks, ["file_path", "_chunk"])
    return numbered.withColumn(
        "line_no", F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    ).drop("_chunk", "_row", "_first_row", "_before")


def scan_text_lines(
    spark: SparkSession,
    paths: str | Iterable[str],
    min_partitions: int | None = None,
    line_separator: str | None = None,
    with_line_numbers: bool = True,
) -> DataFrame:
    """Read text files (paths, folders or globs) as ``file_path, line_no, line``.

    Lines may end in LF, CRLF or CR, or only at ``line_separator`` when one is
    given (a CR before it then stays part of the line); empty lines are kept. ``line_no`` is the
    1-based position of the line in its file, so ``(file_path, line_no)`` is
    the input order. ``min_partitions`` is a parallelism hint: when the scan
    yields fewer splits, the lines are spread over that many partitions.

    Numbering needs a second pass over the files. When only the order of
    lines matters (for example to let a later line win), pass
    ``with_line_numbers=False``: the result then has ``file_path, line_pos,
    line`` in a single pass, where ``line_pos`` is a struct that sorts like
    the position in the file but does not count lines.
    """
    reader = spark.read.format("text")
    if line_separator is not None:
        reader = reader.option("lineSep", line_separator)
    raw = reader.load(_path_list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_chunk"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    if with_line_numbers:
        lines = number_lines_in_files(raw).select("file_path", "line_no", "line")
    else:
        lines = raw.select(
            "file_path", F.struct("_chunk", "_row").alias("line_pos"), "line"
        )
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(int(min_partitions))
    return lines
