"""Book refunds against the purchases they pay back.

Purchases and refunds of a customer nest like brackets: a refund pays back what is left of the latest
purchase before it, then of the one before. So the running total, held at zero where refunds exceed
purchases, tells everything: what is left of a purchase is what later totals never fall below. This holds
for whole hours as for single sales, if an hour counts as what it pays back from before, followed by
what is left of its own purchases. A customer with very many sales is thus worked on hour by hour, and
only one row per hour meets in the customer's own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_hour, epoch_hour
from tillroll.operators.enrich import join_sales_state


def refunds_to_purchase_month(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Monthly sales per state, and what was kept of them after refunds.

    ``sales`` holds ``customer_id, epoch_seconds, line_id, sales_price``; a negative price is a refund. A
    customer's sales follow each other by time, then ``line_id``; repeated lines count each time. Columns:
    ``state, year, month``; ``sales``, the month's sum; ``sales_kept``, its purchases less the refunds booked
    there; ``refunds_open``, refunds of this month that had no purchases left to pay back, which stay in it.
    """
    before, so_far = (Window.unboundedPreceding, -1), (Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    within_hour = Window.partitionBy("customer_id", "hour").orderBy("epoch_seconds", "line_id").rowsBetween(*so_far)
    hours = (
        sales.withColumn("hour", epoch_hour("epoch_seconds"))
        .withColumn("total", F.sum("sales_price").over(within_hour))
        .groupBy("customer_id", "hour")
        .agg(F.sum("sales_price").alias("sales"), F.least(F.min("total"), zero).alias("paid_back"))
    )
    by_time, backwards = (Window.partitionBy("customer_id").orderBy(order) for order in (F.asc("hour"), F.desc("hour")))
    opening = F.coalesce(F.sum("sales").over(by_time.rowsBetween(*before)), zero)
    # "owed" is how far refunds have exceeded purchases so far; "low" and "high" are the total held at
    # zero, after what the hour pays back and after what is left of its purchases.
    totals = (
        hours.withColumn("opening", opening)
        .withColumn("lowest", F.col("opening") + F.col("paid_back"))
        .withColumn("owed", F.greatest(-F.min("lowest").over(by_time.rowsBetween(*so_far)), zero))
        .withColumn("low", F.col("lowest") + F.col("owed"))
        .withColumn("high", F.col("opening") + F.col("sales") + F.col("owed"))
        .withColumn("refunds_open", F.col("owed") - F.lag("owed", 1, 0).over(by_time))
        .withColumn("later_low", F.min("low").over(backwards.rowsBetween(*before)))
    )
    left = F.greatest(F.least("high", F.coalesce("later_low", "high")) - F.col("low"), zero)
    parts = calendar_parts_of_hour("hour")
    sums = lambda *names: [F.sum(name).alias(name) for name in names]
    monthly = (
        totals.select("customer_id", parts["year"].alias("year"), parts["month"].alias("month"), "sales", (left - F.col("refunds_open")).alias("sales_kept"), "refunds_open")
        .groupBy("customer_id", "year", "month")
        .agg(*sums("sales", "sales_kept", "refunds_open"))
    )
    return join_sales_state(monthly, states).groupBy("state", "year", "month").agg(*sums("sales", "sales_kept", "refunds_open"))
