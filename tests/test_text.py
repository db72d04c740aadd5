"""Text files: line positions across split files, line ends, and report part-file order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillroll.operators.report import read_report, write_report
from tillroll.sources.text import scan_text_lines


def _write(path, lines, ending="\n"):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + ending for line in lines))


def test_line_numbers_survive_file_splitting(spark, scratch):
    a = [f"a{i}#{'x' * (i % 13)}" for i in range(3000)]
    b = ["", "b1", "", "b3"]
    _write(os.path.join(scratch, "a.txt"), a)
    _write(os.path.join(scratch, "b.txt"), b)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        lines = scan_text_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 5
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(os.path.basename(r["file_path"]), r["line_no"]): r["line"] for r in rows}
    expected = {("a.txt", i + 1): v for i, v in enumerate(a)} | {("b.txt", i + 1): v for i, v in enumerate(b)}
    assert got == expected


def test_line_ends_and_separator_choice(spark, scratch):
    path = os.path.join(scratch, "c.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("1#2#3\r\n4#5#6\r\n7#8#9\n")
    default = [r["line"] for r in scan_text_lines(spark, path).orderBy("line_no").collect()]
    assert default == ["1#2#3", "4#5#6", "7#8#9"]
    exact = [r["line"] for r in scan_text_lines(spark, path, line_separator="\n").orderBy("line_no").collect()]
    assert exact == ["1#2#3\r", "4#5#6\r", "7#8#9"]


def test_report_part_files_concatenate_in_order(spark, scratch):
    n = 5000
    report = spark.range(n, numPartitions=6).select(
        F.lit(1).alias("section"), F.format_string("k%06d", "id").alias("report_key"),
        F.format_string("k%06d#1", "id").alias("line"),
    ).orderBy("section", "report_key")
    out = os.path.join(scratch, "report")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_report(report, out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) > 1
    text = []
    for name in parts:
        with open(os.path.join(out, name), encoding="utf-8") as fh:
            text.extend(fh.read().splitlines())
    assert text == [f"k{i:06d}#1" for i in range(n)]
    back = read_report(spark, out).orderBy("line_no").collect()
    assert [r["line"] for r in back] == text
    assert [r["line_no"] for r in back] == list(range(1, n + 1))


def test_single_pass_positions_sort_like_line_numbers(spark, scratch):
    a = [f"a{i}#{'y' * (i % 17)}" for i in range(2000)]
    _write(os.path.join(scratch, "a.txt"), a)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
        rows = scan_text_lines(spark, scratch, with_line_numbers=False).orderBy("file_path", "line_pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r["line"] for r in rows] == a
