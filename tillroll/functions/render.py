"""Rendering of rollup rows as report text.

A report key is the state, year, month, day and hour, each followed by the
delimiter, with rolled-up parts left empty and numbers unpadded, e.g.
``CA#2016#2#1##`` for a day subtotal. The delimiter is literal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column titles of the report header, in output order.
HEADER_TITLES = ("State", "Year", "Month", "Day", "Hour", "Sales")

# Dimensions of a rollup row in key order.
KEY_PARTS = ("state", "year", "month", "day", "hour")


def check_delimiter(delimiter: str) -> str:
    """Return ``delimiter`` if usable; refuse empty ones and ones holding a digit.

    An empty delimiter would make 11 January and 1 November render alike, and a
    digit would make keys ambiguous, so both are refused.
    """
    if not isinstance(delimiter, str) or delimiter == "":
        raise ValueError("the report delimiter must be a non-empty string")
    if any(ch.isdigit() for ch in delimiter):
        raise ValueError(f"the report delimiter must not contain digits: {delimiter!r}")
    return delimiter


def header_text(delimiter: str) -> str:
    """Header line of the report; like every key it ends with the delimiter."""
    check_delimiter(delimiter)
    return "".join(title + delimiter for title in HEADER_TITLES)


def report_key(delimiter: str, parts=KEY_PARTS) -> Column:
    """Report key of a rollup row: each part then the delimiter, NULL parts as empty text."""
    check_delimiter(delimiter)
    pieces = []
    for part in parts:
        pieces.append(F.coalesce(F.col(part).cast("string"), F.lit("")))
        pieces.append(F.lit(delimiter))
    return F.concat(*pieces)
