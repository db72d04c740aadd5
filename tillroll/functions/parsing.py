"""Line validity and typed values of the two ``#``-separated feeds.

A customer line is ``customer_id#name#street#city#state#zipcode`` and a sale
line is ``epoch_seconds#customer_id#sales_price``. Lines are split on every
``#`` with empty fields kept and no quoting, escaping or trimming; extra
trailing fields are ignored. Numeric fields must be an optional sign followed
by ASCII digits and fit their integer type; anything else (spaces, decimals,
currency signs, non-ASCII digits, overflow) rejects the whole line.

Everything here is a built-in Spark expression, so validation runs inside
whole-stage code generation and a bad line can never fail a job: casts are
``try_cast`` behind a digits-only pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of both input feeds.
INPUT_SEPARATOR = "#"

# An optional sign then one or more ASCII digits, anchored at both ends.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Largest magnitude of epoch seconds whose microseconds still fit a Spark timestamp.
EPOCH_SECONDS_LIMIT = 9_223_372_036_854

# Positional layout of each feed: (field name, Spark type or None for verbatim text).
CUSTOMER_FIELDS = (
    ("customer_id", "int"),
    ("name", None),
    ("street", None),
    ("city", None),
    ("state", None),
    ("zipcode", "int"),
)
SALE_FIELDS = (
    ("epoch_seconds", "bigint"),
    ("customer_id", "int"),
    ("sales_price", "bigint"),
)

TOO_FEW_FIELDS = "too_few_fields"


def split_fields(line: Column | str, keep: int | None = None) -> Column:
    """Array of the ``#``-separated fields of ``line``, empty fields kept.

    With ``keep``, only the first ``keep`` fields are separated and the rest
    of the line stays in one last element, which saves splitting long
    trailing extras that validation never reads.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, INPUT_SEPARATOR, -1 if keep is None else keep + 1)


def strict_integer(text: Column, kind: str) -> Column:
    """``text`` as an integer of Spark type ``kind``, or NULL unless it is sign-and-digits in range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def _values(fields: Column, layout) -> dict[str, Column]:
    out = {}
    for i, (name, kind) in enumerate(layout):
        raw = F.get(fields, i)
        out[name] = raw if kind is None else strict_integer(raw, kind)
    return out


def customer_values(fields: Column) -> dict[str, Column]:
    """Typed columns of a customer line, given its split ``fields``; numeric ones NULL when invalid."""
    return _values(fields, CUSTOMER_FIELDS)


def sale_values(fields: Column) -> dict[str, Column]:
    """Typed columns of a sale line, given its split ``fields``; NULL when invalid or out of range."""
    values = _values(fields, SALE_FIELDS)
    epoch = values["epoch_seconds"]
    values["epoch_seconds"] = F.when(
        epoch.between(-EPOCH_SECONDS_LIMIT, EPOCH_SECONDS_LIMIT), epoch
    )
    return values


def _reason(fields: Column, values: dict[str, Column], layout) -> Column:
    # A NULL line has no fields at all, so it counts as too short.
    n_fields = F.coalesce(F.size(fields), F.lit(0))
    reason = F.when(n_fields < len(layout), F.lit(TOO_FEW_FIELDS))
    for name, kind in layout:
        if kind is not None:
            reason = reason.when(values[name].isNull(), F.lit(f"bad_{name}"))
    return reason


def customer_reason(fields: Column) -> Column:
    """Why a customer line is rejected (first failing check in line order), NULL when valid."""
    return _reason(fields, customer_values(fields), CUSTOMER_FIELDS)


def sale_reason(fields: Column) -> Column:
    """Why a sale line is rejected (first failing check in line order), NULL when valid."""
    return _reason(fields, sale_values(fields), SALE_FIELDS)
