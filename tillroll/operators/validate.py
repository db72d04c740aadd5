"""Validation and typing of raw feed lines, and the table of rejected lines.

Every operator takes a DataFrame with one row per delivered line (the text in
``line_col``) and keeps its other columns, so provenance such as ``line_id``,
``source_file`` or ``landed_at`` travels with each row. The line is split once
per row; validity, typed values and the rejection reason all derive from that
one array inside a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import (
    CUSTOMER_FIELDS,
    SALE_FIELDS,
    customer_reason,
    customer_values,
    sale_reason,
    sale_values,
    split_fields,
)

CUSTOMER_FEED = "customer"
SALES_FEED = "sales"

_FIELDS = "_fields"


def _parsed(lines: DataFrame, line_col: str, values_of, reason_of, n_fields: int) -> DataFrame:
    # The split array passes through a one-row generator: Catalyst does not
    # push filters below a generator, so a later filter on validity reads
    # the array once split instead of splitting the line again per field.
    with_fields = lines.select(
        "*", F.explode(F.array(split_fields(line_col, keep=n_fields))).alias(_FIELDS)
    )
    fields = F.col(_FIELDS)
    return with_fields.withColumns(
        {f"_v_{name}": value for name, value in values_of(fields).items()}
        | {"_reason": reason_of(fields)}
    ).drop(_FIELDS)


def parse_customer_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed customer fields (``_v_<name>``) and ``_reason`` (NULL when the line is valid)."""
    return _parsed(lines, line_col, customer_values, customer_reason, len(CUSTOMER_FIELDS))


def parse_sale_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed sale fields (``_v_<name>``) and ``_reason`` (NULL when the line is valid)."""
    return _parsed(lines, line_col, sale_values, sale_reason, len(SALE_FIELDS))


def filter_valid_customers(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the customer lines with at least six fields whose id and zipcode are 32-bit integers."""
    parsed = parse_customer_lines(lines, line_col)
    return parsed.where(F.col("_reason").isNull()).select(*lines.columns)


def filter_valid_sales(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep the sale lines whose first three fields are epoch seconds in range, an int and a long."""
    parsed = parse_sale_lines(lines, line_col)
    return parsed.where(F.col("_reason").isNull()).select(*lines.columns)


def _typed(parsed: DataFrame, line_col: str, layout, keep) -> DataFrame:
    keep = [c for c in parsed.columns if c in keep] if keep is not None else [
        c for c in parsed.columns if not c.startswith("_") and c != line_col
    ]
    return parsed.where(F.col("_reason").isNull()).select(
        *keep, *[F.col(f"_v_{name}").alias(name) for name, _ in layout]
    )


def ingest_customers(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None
) -> DataFrame:
    """Typed six-field customers of the valid lines, repeated ids kept.

    Other input columns (all but the line, or those named in ``keep``) are
    carried in front of ``customer_id, name, street, city, state, zipcode``.
    """
    return _typed(parse_customer_lines(lines, line_col), line_col, CUSTOMER_FIELDS, keep)


def ingest_sales(
    lines: DataFrame, line_col: str = "line", keep: list[str] | None = None
) -> DataFrame:
    """Typed ``epoch_seconds, customer_id, sales_price`` of the valid sale lines, repeats kept."""
    return _typed(parse_sale_lines(lines, line_col), line_col, SALE_FIELDS, keep)


def rejects_of(parsed: DataFrame, feed: str, line_col: str = "line") -> DataFrame:
    """Rejected rows of a parsed feed: input columns plus ``feed`` and ``reason``."""
    keep = [c for c in parsed.columns if not c.startswith("_")]
    return parsed.where(F.col("_reason").isNotNull()).select(
        F.lit(feed).alias("feed"), *keep, F.col("_reason").alias("reason")
    )


def rejected_records(
    customer_lines: DataFrame | None,
    sale_lines: DataFrame | None,
    line_col: str = "line",
) -> DataFrame:
    """Every dropped line of either feed with ``feed`` ('customer' or 'sales') and ``reason``.

    ``reason`` is ``too_few_fields`` when a line has fewer fields than its
    layout, else ``bad_<field>`` for the first failing numeric field in line
    order. Valid plus rejected lines equal all input lines.
    """
    parts = []
    if customer_lines is not None:
        parts.append(rejects_of(parse_customer_lines(customer_lines, line_col), CUSTOMER_FEED, line_col))
    if sale_lines is not None:
        parts.append(rejects_of(parse_sale_lines(sale_lines, line_col), SALES_FEED, line_col))
    if not parts:
        raise ValueError("rejected_records needs at least one feed")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
