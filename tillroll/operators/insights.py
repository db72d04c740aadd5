"""Analyses over the enriched sales: customers, rankings, calendar order and estimates.

Per-customer results aggregate sales per customer before any join, so a
customer with a large share of all lines reaches the join as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch
from tillroll.operators.enrich import join_sales_state
from tillroll.operators.ordering import number_sorted_rows
from tillroll.operators.rollup import ALL_LEVELS, rollup_from_hours, state_hour_sales


def _per_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_lines"), F.sum("sales_price").alias("sales")
    )


def sales_by_customer(sales: DataFrame, states: DataFrame) -> DataFrame:
    """``customer_id, state, sale_lines, sales`` for every customer on a valid sale, known or not."""
    joined = join_sales_state(_per_customer(sales), states)
    return joined.select("customer_id", "state", "sale_lines", "sales")


def unmatched_sales(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Customers on valid sales without any valid customer line, with their line count and total."""
    return _per_customer(sales).join(
        states.select("customer_id"), "customer_id", "left_anti"
    )


def customers_without_sales(states: DataFrame, sales: DataFrame) -> DataFrame:
    """Known customers (``customer_id, state``) that no valid sale names."""
    buyers = sales.select("customer_id").distinct()
    return states.select("customer_id", "state").join(buyers, "customer_id", "left_anti")


def top_states_per_month(by_month: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` states by sales in each UTC month, ties broken by state text.

    ``by_month`` holds ``state, year, month, sales``; the result is ``year,
    month, rank, state, sales`` with a 1-based rank unique within the month.
    """
    ranking = Window.partitionBy("year", "month").orderBy(
        F.col("sales").desc(), F.col("state").asc()
    )
    ranked = by_month.withColumn("rank", F.row_number().over(ranking).cast("int"))
    return ranked.where(F.col("rank") <= top).select("year", "month", "rank", "state", "sales")


def calendar_order(rollup: DataFrame) -> DataFrame:
    """Rollup rows numbered by state, then year, month, day and hour as numbers, NULL first.

    Each subtotal comes before its children and month 2 before month 10.
    """
    order = [F.col(c).asc_nulls_first() for c in ("state", "year", "month", "day", "hour")]
    return number_sorted_rows(rollup, order)


def approx_customers_per_state_year(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct buying customers per ``(state, year)``.

    Sale lines are first reduced to distinct ``(customer_id, year)`` pairs, which map-side
    aggregation does before any shuffle, so heavy accounts reach the state join as one row per
    year. A customer has one state, so counting those pairs is exact and needs no sketch.
    """
    years = sales.select(
        "customer_id", calendar_parts_of_epoch("epoch_seconds")["year"].alias("year")
    ).distinct()
    joined = join_sales_state(years, states)
    return joined.groupBy("state", "year").agg(
        F.count(F.lit(1)).cast("double").alias("customers_estimate")
    )


def approx_heavy_customers(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Customers holding at least ``min_share`` of the valid sale lines, with their share.

    Candidates come from Spark's frequent-items sketch, which keeps at most
    ``1 / min_share`` counters per partition and misses no item above the
    threshold. Only those candidates (a set bounded by ``1 / min_share``) are
    then counted exactly, in a pass that shuffles one row per candidate and
    one for everything else.
    """
    ids = sales.select("customer_id")
    candidates = ids.freqItems(["customer_id"], support=min_share).select(
        F.explode("customer_id_freqItems").alias("candidate")
    )
    tagged = ids.join(
        F.broadcast(candidates), F.col("customer_id") == F.col("candidate"), "left"
    )
    counts = tagged.groupBy("candidate").agg(F.count(F.lit(1)).alias("_lines"))
    everything = Window.partitionBy()
    shares = counts.withColumn("share_estimate", F.col("_lines") / F.sum("_lines").over(everything))
    return shares.where(
        F.col("candidate").isNotNull() & (F.col("share_estimate") >= min_share)
    ).select(F.col("candidate").cast("int").alias("customer_id"), "share_estimate")


def sampled_sales_rollup(
    sales: DataFrame,
    states: DataFrame,
    fraction: float = 0.1,
    seed: int = 17,
    levels: Sequence[int] = ALL_LEVELS,
) -> DataFrame:
    """Preview of the rollup from a sample of sale lines, scaled back up.

    A line is drawn by a hash of its ``line_id`` and ``seed``, so that the same lines are drawn
    however many tasks read them.
    The sample is drawn before any shuffle or join, so the preview costs a
    scan plus work proportional to ``fraction``. ``sales_estimate`` is the
    sampled sum divided by ``fraction``; ``sampled_lines`` says how many lines
    support each estimate.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    drawn = F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1 << 30)) < int(fraction * (1 << 30))
    sample = sales.where(drawn)
    rolled = rollup_from_hours(state_hour_sales(sample, states), levels, with_lines=True)
    return rolled.select(
        "state", "level", "year", "month", "day", "hour",
        F.round(F.col("sales") / F.lit(fraction)).cast("bigint").alias("sales_estimate"),
        F.col("lines").alias("sampled_lines"),
    )
