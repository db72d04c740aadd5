"""Attach UTC time, calendar parts and the customer's state to typed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar_parts_of_epoch, utc_time

# State text of sales whose customer is unknown or rejected; it merges with a literal 'null'.
UNKNOWN_STATE = "null"


def epoch_to_utc(sales: DataFrame, epoch_col: str = "epoch_seconds") -> DataFrame:
    """Add ``sale_time``, the TIMESTAMP_NTZ UTC wall-clock time of the epoch seconds."""
    return sales.withColumn("sale_time", utc_time(epoch_col))


def calendar_parts(sales: DataFrame, epoch_col: str = "epoch_seconds") -> DataFrame:
    """Add UTC ``year``, ``month``, ``day`` and ``hour`` of the epoch seconds."""
    return sales.withColumns(calendar_parts_of_epoch(epoch_col))


def join_sales_state(sales: DataFrame, states: DataFrame) -> DataFrame:
    """Left-join each sale to its customer's resolved state; unmatched sales get ``'null'``.

    ``states`` must hold one row per ``customer_id`` (see
    ``dedup_customer_state``), so the join keeps the sale count. No broadcast
    hint is given: adaptive execution broadcasts the state table when its
    measured size is small and otherwise keeps a shuffle join, splitting the
    partitions of heavily skewed customers.
    """
    joined = sales.join(states.select("customer_id", "state"), "customer_id", "left")
    return joined.withColumn("state", F.coalesce(F.col("state"), F.lit(UNKNOWN_STATE)))
