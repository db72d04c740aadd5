"""Mending rejected lines whose meaning is plain.

Senders pad numbers, write ZIP+4 codes and type prices with a currency sign and decimals. Such
lines are rejected as they stand; the rules here turn their numeric fields into what the sender
meant. They never touch a valid line, and a line that stays invalid stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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
from tillroll.operators.enrich import join_sales_state

PADDING = " \t\r"
ZIP_PLUS_4 = r"\A([0-9]{5})-[0-9]{4}\z"
# An optional currency sign, an optional sign, whole units and two decimals.
DECIMAL_PRICE = r"\A[$]?([+-]?[0-9]+)\.([0-9]{2})\z"


def mend_fields(fields: Column, layout: tuple) -> Column:
    """The split ``fields`` of a line with the numeric ones of ``layout`` mended."""

    def mended(i: int, name: str) -> Column:
        text = F.btrim(F.get(fields, i), F.lit(PADDING))
        if name == "zipcode":
            return F.regexp_replace(text, ZIP_PLUS_4, "$1")
        return F.regexp_replace(text, DECIMAL_PRICE, "$1$2") if name == "sales_price" else text

    own = [F.get(fields, i) if kind is None else mended(i, name) for i, (name, kind) in enumerate(layout)]
    return F.when(F.size(fields) >= len(layout), F.array(*own)).otherwise(fields)


def _mend(lines: DataFrame, layout: tuple, values_of, reason_of) -> DataFrame:
    # One-row generators keep Catalyst from splitting and mending the line again for every value.
    split = lines.withColumn("_fields", F.explode(F.array(split_fields("line", keep=len(layout)))))
    judged = split.withColumn("reason", reason_of(F.col("_fields")))
    own = F.when(F.col("reason").isNull(), F.col("_fields")).otherwise(mend_fields(F.col("_fields"), layout))
    mended = judged.withColumn("_mended", F.explode(F.array(own)))
    fields = F.col("_mended")
    return mended.withColumns({**values_of(fields), "still": reason_of(fields)}).drop("_fields", "_mended")


def mend_customer_lines(lines: DataFrame) -> DataFrame:
    """Add typed customer fields after mending, ``reason`` as delivered and ``still``, what is left of it.

    ``reason`` is NULL for valid lines. A line with a ``reason`` but no ``still`` has been mended.
    """
    return _mend(lines, CUSTOMER_FIELDS, customer_values, customer_reason)


def mend_sale_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`mend_customer_lines`, for sale lines."""
    return _mend(lines, SALE_FIELDS, sale_values, sale_reason)


def yearly_sales_before_and_after(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales per state and year from valid lines alone and with mended ones.

    Takes mended lines with their ``reason``. Returns ``state, year, sales_reported, sales_mended``;
    a total is NULL where its computation has no such group. A mended customer line can be the
    customer's last and then moves all its sales.
    """
    as_delivered = F.col("reason").isNull()
    last = F.max(F.when(as_delivered, F.struct("line_id", "state")))["state"]
    states = customers.groupBy("customer_id").agg(
        last.alias("state_reported"), F.max(F.struct("line_id", "state"))["state"].alias("state")
    )
    per_customer = sales.groupBy("customer_id", "year").agg(
        F.sum(F.when(as_delivered, F.col("sales_price"))).alias("reported"), F.sum("sales_price").alias("mended")
    )
    reported = join_sales_state(per_customer, states.select("customer_id", F.col("state_reported").alias("state")))
    both = join_sales_state(reported.withColumnRenamed("state", "state_reported"), states)
    nothing = F.lit(None).cast("bigint")
    shares = F.array(
        F.struct(F.col("state_reported").alias("state"), F.col("reported").alias("sales_reported"), nothing.alias("sales_mended")),
        F.struct("state", nothing.alias("sales_reported"), F.col("mended").alias("sales_mended")),
    )
    totals = both.select("year", F.explode(shares).alias("share")).select("share.*", "year").groupBy("state", "year")
    return totals.agg(F.sum("sales_reported").alias("sales_reported"), F.sum("sales_mended").alias("sales_mended")).where(
        "sales_reported IS NOT NULL OR sales_mended IS NOT NULL"
    )
