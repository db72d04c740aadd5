"""Customer states over time, and what their changes do to sales already counted.

A customer's state is that of its valid line with the highest ``line_id`` among those landed so
far. ``state_spans`` cuts a customer's time at the landings that change it; sales then meet the
spans instead of single customer lines. Both sides are summed first, so an account with a large
share of all lines reaches the join as one row per hour and delivery, or per second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch, epoch_hour
from tillroll.operators.enrich import UNKNOWN_STATE
from tillroll.operators.rollup import TIME_PARTS, rollup_from_hours

GROUP = ["state", "level", *TIME_PARTS]


def state_spans(customers: DataFrame) -> DataFrame:
    """The spans in which each customer keeps its state: ``customer_id, state, since, until, last_state``.

    ``customers`` are typed valid lines with ``line_id`` and ``landed_at``. A span starts with the
    landing at ``since`` and ends before the one at ``until``. The first has no ``since`` and the
    unknown state, the last no ``until``. ``last_state`` is the state of the customer's last span.
    """
    landed = customers.groupBy("customer_id", "landed_at").agg(
        F.max(F.struct("line_id", "state")).alias("line")
    )
    in_time = Window.partitionBy("customer_id").orderBy("landed_at")
    known = landed.select("customer_id", "landed_at", F.max("line").over(in_time)["state"].alias("state"))
    before = F.lag("state", 1, UNKNOWN_STATE).over(in_time)
    changes = known.select("customer_id", "landed_at", "state", before.alias("old_state")).where("state != old_state")
    spans = changes.select(
        "customer_id", "state", F.col("landed_at").alias("since"), F.lead("landed_at").over(in_time).alias("until"),
        F.row_number().over(in_time).alias("nth"),
        F.last("state").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_state"),
    )
    no_time = F.lit(None).cast(customers.schema["landed_at"].dataType)
    first = F.struct(F.lit(UNKNOWN_STATE).alias("state"), no_time.alias("since"), F.col("since").alias("until"))
    own_span = F.struct("state", "since", "until")
    both = F.when(F.col("nth") == 1, F.array(first, own_span)).otherwise(F.array(own_span))
    return spans.select("customer_id", "last_state", F.explode(both).alias("span")).select(
        "customer_id", "span.state", "span.since", "span.until", "last_state"
    )


def rollup_state_changes(customers: DataFrame, sales: DataFrame, tasks: int | None = None) -> DataFrame:
    """What every landed batch does to the per-state rollup, as upserts and deletes.

    Both inputs are typed valid lines with ``landed_at``; all lines landed at one time form a batch.
    Returns ``landed_at``, the rollup group, ``change`` and ``sales``: ``upsert`` with the group's
    new total, or ``delete`` with NULL when the batch leaves no sale line in it. A batch that brings
    a customer into another state moves all its earlier sales. Groups that end a batch as they
    began it give no row. Applying the rows batch by batch to an empty table gives the rollup.

    All batches are computed in one plan: a sale enters a state's totals with its own landing or with the
    span that follows, and leaves them when the span ends; running sums per group do the rest. ``tasks`` is
    passed to :func:`rollup_from_hours`.
    """
    hourly = sales.groupBy("customer_id", "landed_at", epoch_hour("epoch_seconds").alias("epoch_hour")).agg(
        F.sum("sales_price").alias("sales"), F.count(F.lit(1)).alias("lines")
    )
    spans = state_spans(customers).withColumnRenamed("customer_id", "_customer")
    met = hourly.join(
        spans, (F.col("customer_id") == F.col("_customer")) & (F.col("until").isNull() | (F.col("landed_at") < F.col("until"))), "left"
    )
    entry = F.struct(F.greatest("landed_at", "since").alias("landed_at"), F.lit(1).alias("sign"))
    leaving = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("landed_at"), F.lit(-1).alias("sign")))
    moves = met.select(
        F.coalesce("state", F.lit(UNKNOWN_STATE)).alias("state"), "epoch_hour", "sales", "lines",
        F.explode(F.array_compact(F.array(entry, leaving))).alias("move"),
    ).select(
        "move.landed_at", "state", "epoch_hour", (F.col("sales") * F.col("move.sign")).alias("sales"), (F.col("lines") * F.col("move.sign")).alias("lines")
    )
    per_batch = rollup_from_hours(moves, extra_keys=["landed_at"], with_lines=True, tasks=tasks)
    so_far = Window.partitionBy(*GROUP).orderBy("landed_at")
    totals = per_batch.select(
        "landed_at", *GROUP, F.col("sales").alias("added"), F.sum("sales").over(so_far).alias("sales"),
        F.sum("lines").over(so_far).alias("lines"), (F.sum("lines").over(so_far) - F.col("lines")).alias("lines_before"),
    )
    emptied = F.col("lines") == 0
    changed = F.when(emptied, F.col("lines_before") > 0).otherwise((F.col("lines_before") == 0) | (F.col("added") != 0))
    return totals.where(changed).select(
        "landed_at", *GROUP, F.when(emptied, "delete").otherwise("upsert").alias("change"), F.when(~emptied, F.col("sales")).alias("sales")
    )


def sales_moved_between_states(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales per year by the customer's state when buying and the state that reports book them under.

    The state when buying is the one known from lines landed by then, so reports that follow the
    latest state can be compared with what was known at the time. Returns ``state_when_sold,
    state_reported, year, sale_lines, sales``; pairs of equal states are included.
    """
    per_second = sales.groupBy("customer_id", "epoch_seconds").agg(
        F.sum("sales_price").alias("sales"), F.count(F.lit(1)).alias("lines")
    )
    # A landing counts from the first whole second that is not before it.
    second = lambda time: F.ceil(F.unix_micros(time) / 1_000_000)
    spans = state_spans(customers).select(
        F.col("customer_id").alias("_customer"), "state", "last_state", second(F.col("since")).alias("since"), second(F.col("until")).alias("until")
    )
    time = F.col("epoch_seconds")
    known = (F.col("since").isNull() | (F.col("since") <= time)) & (F.col("until").isNull() | (time < F.col("until")))
    met = per_second.join(spans, (F.col("customer_id") == F.col("_customer")) & known, "left")
    state = lambda name: F.coalesce(name, F.lit(UNKNOWN_STATE))
    return met.groupBy(
        state("state").alias("state_when_sold"), state("last_state").alias("state_reported"), calendar_parts_of_epoch(time)["year"].alias("year")
    ).agg(F.sum("lines").alias("sale_lines"), F.sum("sales").alias("sales"))
