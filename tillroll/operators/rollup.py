"""Per-state sales totals at five UTC grains: hour, day, month, year and all time.

Levels count the time parts kept: 4 groups by state, year, month, day and
hour; 3 drops the hour; 2 the day; 1 keeps only the year; 0 only the state.
There is no all-states grand total, because the state is part of every key.

The plan pre-aggregates before it shuffles or joins anything wide. Sales are
first summed per ``(customer_id, epoch hour)``; map-side partial aggregation
collapses the many lines of heavy accounts, so even a customer holding a
large share of all lines reaches the join as at most one row per hour. That
small table meets the one-row-per-customer state table, the calendar parts
are computed once per hour rather than once per line, and one ``Expand``
(grouping sets) produces all five grains in a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch, calendar_parts_of_hour, epoch_hour
from tillroll.operators.enrich import join_sales_state

TIME_PARTS = ("year", "month", "day", "hour")
ALL_LEVELS = (4, 3, 2, 1, 0)
HOURS_PER_DEAL = 30 * 24
ROLLUP_COLUMNS = ("state", "level", "year", "month", "day", "hour", "sales")


def parts_of_level(level: int) -> tuple[str, ...]:
    """Time parts kept at ``level`` (0 to 4)."""
    if level not in ALL_LEVELS:
        raise ValueError(f"level must be one of {ALL_LEVELS}, got {level!r}")
    return TIME_PARTS[:level]


def expand_time_levels(df: DataFrame) -> DataFrame:
    """Five rows per input row, ``level`` 4 down to 0, time parts finer than the level NULL.

    ``df`` needs ``year, month, day, hour``; its other columns are copied.
    """
    levels = F.array(*[F.lit(level) for level in ALL_LEVELS])
    expanded = df.withColumn("level", F.explode(levels))
    return expanded.withColumns(
        {
            part: F.when(F.col("level") > i, F.col(part)).cast("int")
            for i, part in enumerate(TIME_PARTS)
        }
    )


def customer_hour_sales(sales: DataFrame) -> DataFrame:
    """Sales summed per ``customer_id`` and epoch hour, with the number of lines summed."""
    return sales.groupBy(
        "customer_id", epoch_hour("epoch_seconds").alias("epoch_hour")
    ).agg(F.sum("sales_price").alias("sales"), F.count(F.lit(1)).alias("lines"))


def state_hour_sales(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Per customer and hour totals with the customer's resolved state attached."""
    return join_sales_state(customer_hour_sales(sales), states)


def rollup_from_hours(
    hourly: DataFrame,
    levels: Sequence[int] = ALL_LEVELS,
    extra_keys: Sequence[str] = (),
    with_lines: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Roll ``state, epoch_hour, sales[, lines]`` rows up to the requested levels.

    ``extra_keys`` are grouped at every level (for example a delivery id).
    The result has ``extra_keys``, ``state, level, year, month, day, hour,
    sales`` and, with ``with_lines``, the number of sale lines per group.
    Where ``extra_keys`` leave little to sum, a task holds nearly all its rows
    at every level: ``tasks`` deals them, about a month of a group together.
    """
    if tasks:
        hourly = hourly.repartition(tasks, *extra_keys, "state", F.floor(F.col("epoch_hour") / HOURS_PER_DEAL))
    levels = sorted({int(level) for level in levels}, reverse=True)
    for level in levels:
        parts_of_level(level)
    with_parts = hourly.withColumns(calendar_parts_of_hour("epoch_hour"))
    keys = [*extra_keys, "state", *TIME_PARTS]
    aggs = [F.sum("sales").alias("sales")]
    if with_lines:
        aggs.append(F.sum("lines").alias("lines"))
    if len(levels) == 1:
        kept = [*extra_keys, "state", *parts_of_level(levels[0])]
        grouped = with_parts.groupBy(*kept).agg(*aggs).withColumn("level", F.lit(levels[0]))
        for part in TIME_PARTS[levels[0]:]:
            grouped = grouped.withColumn(part, F.lit(None).cast("int"))
    else:
        sets = [[*extra_keys, "state", *parts_of_level(level)] for level in levels]
        grouped = with_parts.groupingSets(sets, *keys).agg(
            *aggs, F.grouping_id().alias("_gid")
        )
        grouped = grouped.withColumn(
            "level", (F.lit(len(TIME_PARTS)) - F.bit_count("_gid")).cast("int")
        )
    out = [*extra_keys, *ROLLUP_COLUMNS] + (["lines"] if with_lines else [])
    return grouped.select(*out)


def sales_rollup(
    sales: DataFrame, states: DataFrame, levels: Sequence[int] = ALL_LEVELS
) -> DataFrame:
    """All requested grains of per-state totals: ``state, level, year, month, day, hour, sales``.

    ``sales`` are typed valid sales, ``states`` one state per customer. Sales
    of unknown customers count under the state ``'null'``. Only buckets with
    sales appear; negative and zero prices and repeated lines all count.
    """
    return rollup_from_hours(state_hour_sales(sales, states), levels)


def sum_by_grain(sales: DataFrame, states: DataFrame, level: int) -> DataFrame:
    """Per-state totals at one grain, with only the parts that grain keeps.

    Sales are first summed per customer at that grain, so coarse totals never shuffle hourly rows.
    """
    kept = parts_of_level(level)
    parts = calendar_parts_of_epoch("epoch_seconds")
    by_customer = (
        sales.select("customer_id", "sales_price", *[parts[part].alias(part) for part in kept])
        .groupBy("customer_id", *kept)
        .agg(F.sum("sales_price").alias("sales"))
    )
    return join_sales_state(by_customer, states).groupBy("state", *kept).agg(F.sum("sales").alias("sales"))
