"""Data-quality views of the deliveries: line counts, rejects, repeats, late lines, manifests.

A delivery is one landing of a file, identified by ``(source_file,
landed_at)``; a file re-sent later is a second delivery of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch, utc_time
from tillroll.operators.enrich import join_sales_state
from tillroll.operators.validate import (
    CUSTOMER_FEED,
    SALES_FEED,
    parse_customer_lines,
    parse_sale_lines,
)

DELIVERY = ["source_file", "landed_at"]

# Sales older than this many seconds at landing revise report periods already published.
LATE_AFTER_SECONDS = 2 * 24 * 3600


def _line_counts(parsed: DataFrame, feed: str) -> DataFrame:
    valid = F.col("_reason").isNull().cast("bigint")
    counts = parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("total_lines"), F.sum(valid).alias("valid_lines")
    )
    return counts.select(
        F.lit(feed).alias("feed"),
        *DELIVERY,
        "total_lines",
        "valid_lines",
        (F.col("total_lines") - F.col("valid_lines")).alias("rejected_lines"),
    )


def delivery_quality(customer_lines: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Total, valid and rejected lines of every delivery of either feed."""
    return _line_counts(parse_customer_lines(customer_lines), CUSTOMER_FEED).unionByName(
        _line_counts(parse_sale_lines(sale_lines), SALES_FEED)
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines per ``feed, source_file, reason``, over all deliveries of the file."""
    return rejects.groupBy("feed", "source_file", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def delivery_reconciliation(
    manifest: DataFrame, customer_lines: DataFrame, sale_lines: DataFrame
) -> DataFrame:
    """Match announcements to arrived deliveries and flag missing, unannounced and truncated files.

    Per feed and file name, the n-th announcement (by ``announced_at``, then
    ``delivery_id``) is matched with the n-th delivery (by ``landed_at``).
    ``status`` is ``missing`` (announced, never arrived), ``unannounced``
    (arrived, never announced), else ``ok``, ``short`` or ``long`` as the
    arrived line count equals, is below or exceeds the declared count.
    """
    arrived = (
        customer_lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("delivered_lines"))
        .withColumn("feed", F.lit("customers"))
        .unionByName(
            sale_lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("delivered_lines"))
            .withColumn("feed", F.lit("sales"))
        )
    )
    per_file = ["feed", "source_file"]
    arrived = arrived.withColumn(
        "delivery_no",
        F.row_number().over(Window.partitionBy(*per_file).orderBy("landed_at")).cast("int"),
    )
    announced = manifest.withColumn(
        "delivery_no",
        F.row_number()
        .over(Window.partitionBy(*per_file).orderBy("announced_at", "delivery_id"))
        .cast("int"),
    )
    matched = announced.select(*per_file, "delivery_no", "declared_lines").join(
        arrived.select(*per_file, "delivery_no", "delivered_lines"),
        [*per_file, "delivery_no"],
        "full",
    )
    declared, delivered = F.col("declared_lines"), F.col("delivered_lines")
    status = (
        F.when(delivered.isNull(), "missing")
        .when(declared.isNull(), "unannounced")
        .when(delivered == declared, "ok")
        .when(delivered < declared, "short")
        .otherwise("long")
    )
    return matched.select(
        *per_file,
        "delivery_no",
        "declared_lines",
        F.coalesce(delivered, F.lit(0)).cast("bigint").alias("delivered_lines"),
        status.alias("status"),
    )


def duplicate_sale_lines(valid_sale_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Valid sale line texts on at least two rows, with copies and distinct deliveries holding them.

    Nearly all texts differ, so each task holds nearly all its lines: ``tasks`` says over how many to deal them.
    """
    if tasks:
        valid_sale_lines = valid_sale_lines.repartition(tasks, "line")
    per_text = valid_sale_lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(*DELIVERY).alias("deliveries"),
    )
    return per_text.where(F.col("copies") >= 2)


def late_sale_lines(sales: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Deliveries carrying sales older than ``late_after_seconds`` at landing.

    ``sales`` are typed valid sales with ``source_file`` and ``landed_at``.
    Returns ``source_file, landed_at, late_lines, earliest_sale``.
    """
    lag = F.unix_seconds(F.col("landed_at")) - F.col("epoch_seconds")
    late = sales.where(lag > late_after_seconds)
    per_delivery = late.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("late_lines"), F.min("epoch_seconds").alias("_earliest")
    )
    return per_delivery.select(
        *DELIVERY, "late_lines", utc_time("_earliest").alias("earliest_sale")
    )


def late_revisions_by_month(
    sales: DataFrame, states: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Per state and UTC month, how much of the total arrived late and revised the period.

    ``sales`` are typed valid sales with ``landed_at``; a line is late when it
    landed more than ``late_after_seconds`` after the sale. Returns ``state,
    year, month, sales, late_sales, late_lines``: the month's full total, the
    part carried by late lines, and how many late lines there were. Sales
    are summed per customer, month and lateness before the state join.
    """
    parts = calendar_parts_of_epoch("epoch_seconds")
    late = (F.unix_seconds(F.col("landed_at")) - F.col("epoch_seconds")) > late_after_seconds
    per_customer = sales.groupBy(
        "customer_id", parts["year"].alias("year"), parts["month"].alias("month"), late.alias("late")
    ).agg(F.sum("sales_price").alias("sales"), F.count(F.lit(1)).alias("lines"))
    joined = join_sales_state(per_customer, states)
    return joined.groupBy("state", "year", "month").agg(
        F.sum("sales").alias("sales"),
        F.sum(F.when(F.col("late"), F.col("sales")).otherwise(F.lit(0))).alias("late_sales"),
        F.sum(F.when(F.col("late"), F.col("lines")).otherwise(F.lit(0))).alias("late_lines"),
    )
