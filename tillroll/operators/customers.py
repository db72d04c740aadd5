"""Customer dimension: states per line, the latest record per customer, moves and history.

All operators take typed customers (see ``ingest_customers``) with an
``order_col`` giving delivery order; for landed tables that is ``line_id``,
for text files the ``(file_path, line_no)`` pair packed in a struct. A later
valid line supersedes an earlier one; invalid lines never reach here, so
they can neither replace nor close a record.

Per-customer aggregates use ``max_by``/``min_by``, which Spark combines
partially before the shuffle, so a customer with very many lines costs one
row per map task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import next_in_key_order

# Two ASCII capital letters: the usual spelling of a state code.
STATE_CODE_PATTERN = r"\A[A-Z]{2}\z"


def project_customer_state(customers: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Narrow valid customer lines to ``order_col, customer_id, state``, keeping every line."""
    return customers.select(order_col, "customer_id", "state")


def latest_per_customer(
    customers: DataFrame, columns: list[str], order_col: str = "line_id"
) -> DataFrame:
    """One row per customer with ``columns`` taken from its last line by ``order_col``."""
    packed = F.struct(*[F.col(c) for c in columns], F.col(order_col).alias("_order"))
    latest = customers.groupBy("customer_id").agg(
        F.max_by(packed, F.col(order_col)).alias("_latest")
    )
    return latest.select(
        "customer_id",
        *[F.col(f"_latest.{c}").alias(c) for c in columns],
        F.col("_latest._order").alias(order_col),
    )


def dedup_customer_state(customers: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One state per customer: the state on its last valid line (``customer_id, state``)."""
    return customers.groupBy("customer_id").agg(
        F.max_by("state", F.col(order_col)).alias("state")
    )


def current_customers(customers: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Each customer's full record from its last valid line, with that line's ``order_col``."""
    return latest_per_customer(
        customers, ["name", "street", "city", "state", "zipcode"], order_col
    )


def customer_moves(customers: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Customers whose valid lines carry at least two distinct states, first and current state."""
    per_customer = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_distinct("state").cast("int").alias("states_seen"),
        F.min_by("state", F.col(order_col)).alias("first_state"),
        F.max_by("state", F.col(order_col)).alias("last_state"),
    )
    return per_customer.where(F.col("states_seen") >= 2)


def customer_state_history(
    customers: DataFrame, order_col: str = "line_id", time_col: str = "landed_at"
) -> DataFrame:
    """Dated state history: one record per valid line, closed by the customer's next valid line.

    ``valid_from`` is the line's landing time and ``valid_to`` the landing time
    of the same customer's next valid line (NULL for the current record). The
    next line is found without gathering a customer's lines in one task, so
    a customer with a huge number of lines does not stall the job.
    """
    base = customers.select(order_col, "customer_id", "state", time_col)
    linked = next_in_key_order(
        base.withColumn("_order", F.col(order_col)), "customer_id", order_col,
        [time_col, "_order"], prefix="_next_",
    )
    return linked.select(
        order_col,
        "customer_id",
        "state",
        F.col(time_col).alias("valid_from"),
        F.col(f"_next_{time_col}").alias("valid_to"),
        F.col("_next__order").isNull().alias("is_current"),
    )


def state_spelling_variants(customers: DataFrame) -> DataFrame:
    """State values that are not two capital letters, with their line and customer counts.

    Such values (lower case, padded, empty or the word ``null``) form report
    groups of their own, apart from the properly spelled state.
    """
    odd = customers.where(~F.col("state").rlike(STATE_CODE_PATTERN))
    return odd.groupBy("state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )
