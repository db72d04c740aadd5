"""Batch jobs that keep tables: the report, the rollup table, quarantine, loads and merges.

Every job takes the raw line frames of the feeds -- rows with ``line_id``,
``source_file``, ``landed_at`` and ``line`` (see ``tillroll.sources``) -- and
the folder of the table(s) it keeps. Jobs that consume deliveries record the
deliveries they committed, so running them again, or after a crash, skips
what is done and repeats nothing (see ``tillroll.plans.storage``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import calendar_parts_of_epoch
from tillroll.functions.render import check_delimiter
from tillroll.operators import customers as cust
from tillroll.operators import quality, report, rollup
from tillroll.operators.enrich import UNKNOWN_STATE, join_sales_state
from tillroll.operators.validate import (
    CUSTOMER_FEED,
    SALES_FEED,
    parse_customer_lines,
    parse_sale_lines,
    rejects_of,
)
from tillroll.plans import storage
from tillroll.sources.text import scan_text_lines

QUARANTINE_COLUMNS = ["feed", "line_id", "source_file", "line", "reason"]
STATE_SCHEMA = "customer_id INT, state STRING, line_id BIGINT"
# Hash buckets of the per-customer hourly log; lookups of a few customers read only their buckets.
HOUR_LOG_BUCKETS = 32
ROLLUP_KEY = ["state", "level", "year", "month", "day", "hour"]
CHANGE_SCHEMA = (
    "state STRING, level INT, year INT, month INT, day INT, hour INT, sales BIGINT, lines BIGINT, op STRING"
)
HISTORY_SCHEMA = "line_id BIGINT, customer_id INT, state STRING, landed_at TIMESTAMP"


def _valid(parsed: DataFrame, layout_names: Iterable[str], keep: list[str]) -> DataFrame:
    return parsed.where(F.col("_reason").isNull()).select(
        *keep, *[F.col(f"_v_{n}").alias(n) for n in layout_names]
    )


def _valid_customers(lines: DataFrame, keep: list[str]) -> DataFrame:
    return _valid(
        parse_customer_lines(lines),
        ["customer_id", "name", "street", "city", "state", "zipcode"],
        keep,
    )


def _valid_sales(lines: DataFrame, keep: list[str]) -> DataFrame:
    return _valid(parse_sale_lines(lines), ["epoch_seconds", "customer_id", "sales_price"], keep)


def _rejects(customer_lines: DataFrame | None, sale_lines: DataFrame | None) -> DataFrame:
    parts = []
    if customer_lines is not None:
        parts.append(rejects_of(parse_customer_lines(customer_lines), CUSTOMER_FEED))
    if sale_lines is not None:
        parts.append(rejects_of(parse_sale_lines(sale_lines), SALES_FEED))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).alias(c) for c in QUARANTINE_COLUMNS])


def _sort_out(
    parsed: DataFrame, feed: str, values: list[str], keep: list[str]
) -> tuple[DataFrame, DataFrame]:
    """The valid rows (``keep`` and typed ``values``) and the quarantine rows of a parsed feed.

    Both are written in one pass and read back, so the raw lines are scanned and parsed once. Of
    valid lines only the typed columns are stored, of rejected ones only where they came from.
    """
    rejected = F.col("_reason").isNotNull()
    origin = [
        F.col(c) if c in parsed.columns and not isinstance(parsed.schema[c].dataType, T.StructType)
        else F.lit(None).cast("bigint" if c == "line_id" else "string").alias(c)
        for c in ("line_id", "source_file", "line")
    ]
    sorted_out = parsed.select(
        *keep,
        *[F.col(f"_v_{name}").alias(name) for name in values],
        F.when(rejected, F.struct(*origin, F.col("_reason").alias("reason"))).alias("_rejected"),
    ).checkpoint()
    rejects = sorted_out.where("_rejected IS NOT NULL").select(F.lit(feed).alias("feed"), "_rejected.*")
    valid = sorted_out.where("_rejected IS NULL").drop("_rejected")
    return valid, rejects.select(*QUARANTINE_COLUMNS)


def _sort_out_customers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _sort_out(parse_customer_lines(lines), CUSTOMER_FEED, ["customer_id", "state"], ["line_id"])


def _sort_out_sales(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _sort_out(parse_sale_lines(lines), SALES_FEED, ["epoch_seconds", "customer_id", "sales_price"], [])


# ---------------------------------------------------------------- the report


def _text_feed(spark: SparkSession, source, min_partitions) -> DataFrame:
    """Lines from text paths, tagged with their file and an order column (one pass)."""
    lines = scan_text_lines(spark, source, min_partitions, with_line_numbers=False)
    return lines.select(
        F.struct("file_path", "line_pos").alias("line_id"),
        F.col("file_path").alias("source_file"),
        "line",
    )


def sales_report(
    spark: SparkSession,
    customer_input,
    sales_input,
    output_path: str,
    delimiter: str = "#",
    min_partitions: int | None = None,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Turn two raw feeds into the ordered text report written to ``output_path``.

    ``customer_input`` and ``sales_input`` are text paths (files, folders,
    globs or lists of them) or DataFrames of lines with ``line_id`` (delivery
    order) and ``line``. Invalid lines never fail the job; with a
    ``quarantine_table`` they are appended there with feed and reason.
    ``min_partitions`` is a parallelism hint for text inputs. The report
    folder must not exist yet. Returns the typed rollup (lazy).
    """
    check_delimiter(delimiter)
    customers_raw = (
        customer_input if isinstance(customer_input, DataFrame)
        else _text_feed(spark, customer_input, min_partitions)
    )
    sales_raw = (
        sales_input if isinstance(sales_input, DataFrame)
        else _text_feed(spark, sales_input, min_partitions)
    )
    rejects = None
    if quarantine_table is None:
        customers, sales = _valid_customers(customers_raw, ["line_id"]), _valid_sales(sales_raw, [])
    else:
        customers, bad_customers = _sort_out_customers(customers_raw)
        sales, bad_sales = _sort_out_sales(sales_raw)
        rejects = bad_customers.unionByName(bad_sales)
    states = cust.dedup_customer_state(customers)
    rolled = rollup.sales_rollup(sales, states)
    report.write_report(report.report_lines(spark, rolled, delimiter), output_path)
    if rejects is not None:
        batch = storage.new_batch_id()
        storage.write_batch(rejects, quarantine_table, batch)
        storage.commit(spark, quarantine_table, batch)
    return rolled


# ---------------------------------------------------------------- rollup table


def build_rollup_table(
    spark: SparkSession,
    customer_lines: DataFrame,
    sale_lines: DataFrame,
    table: str,
    quarantine_table: str,
) -> DataFrame:
    """Compute the rollup from all lines and store it as the new contents of ``table``.

    Invalid lines of both feeds go to ``quarantine_table`` as that build's
    rejects. Both become visible in one step when the batch commits to
    ``table``'s log (read the rejects with ``storage.read_latest(spark,
    quarantine_table, commit_table=table)``). Returns the committed rollup.
    """
    batch = storage.new_batch_id()
    customers, bad_customers = _sort_out_customers(customer_lines)
    sales, bad_sales = _sort_out_sales(sale_lines)
    storage.write_batch(bad_customers.unionByName(bad_sales), quarantine_table, batch)
    rolled = rollup.sales_rollup(sales, cust.dedup_customer_state(customers))
    storage.write_batch(rolled, table, batch)
    storage.commit(spark, table, batch)
    return storage.read_latest(spark, table).select(*rollup.ROLLUP_COLUMNS)


# ---------------------------------------------------------------- manifest check


class DeliveryMismatch(RuntimeError):
    """Raised when deliveries disagree with the manifest in a way the caller chose to stop on."""


RECONCILIATION_SCHEMA = (
    "feed STRING, source_file STRING, delivery_no INT, declared_lines BIGINT, "
    "delivered_lines BIGINT, status STRING"
)


def reconcile_then_build_rollup(
    spark: SparkSession,
    manifest: DataFrame,
    customer_lines: DataFrame,
    sale_lines: DataFrame,
    folder: str,
    stop_on: tuple[str, ...] = (),
) -> DataFrame:
    """Check deliveries against the manifest, store the findings, then build the rollup table.

    The reconciliation (see ``delivery_reconciliation``) is committed to
    ``folder/reconciliation`` before the rollup starts, so mismatched,
    missing and unannounced files are on record even if the rollup later
    fails. If any delivery has a status in ``stop_on`` (for example
    ``("short", "missing")``), the job stops with :class:`DeliveryMismatch`
    before computing anything else. Returns the stored findings.
    """
    table = f"{folder.rstrip('/')}/reconciliation"
    batch = storage.new_batch_id()
    storage.write_batch(
        quality.delivery_reconciliation(manifest, customer_lines, sale_lines), table, batch
    )
    storage.commit(spark, table, batch)
    findings = storage.read_latest(spark, table, RECONCILIATION_SCHEMA)
    if stop_on:
        stopping = findings.where(F.col("status").isin(list(stop_on)))
        if not storage.is_empty(stopping):
            raise DeliveryMismatch(
                f"deliveries with status in {sorted(stop_on)}; see {table}"
            )
    build_rollup_table(
        spark, customer_lines, sale_lines, f"{folder.rstrip('/')}/rollup",
        f"{folder.rstrip('/')}/quarantine",
    )
    return findings.select(
        "feed", "source_file", "delivery_no", "declared_lines", "delivered_lines", "status"
    )


# ---------------------------------------------------------------- quarantine


def quarantine_rejects(
    spark: SparkSession,
    customer_lines: DataFrame,
    sale_lines: DataFrame,
    quarantine_table: str,
) -> DataFrame:
    """Append the invalid lines of deliveries not yet quarantined; returns the whole table.

    Rows are ``feed, line_id, source_file, line, reason``. Deliveries already
    committed are skipped, so a rerun never appends a line twice.
    """
    batch = storage.new_batch_id()
    pending = storage.plan_batch(
        spark,
        quarantine_table,
        batch,
        storage.new_deliveries(spark, quarantine_table, customer_lines, CUSTOMER_FEED).unionByName(
            storage.new_deliveries(spark, quarantine_table, sale_lines, SALES_FEED)
        ),
    )
    if not storage.is_empty(pending):
        rejects = _rejects(
            storage.lines_of(customer_lines, pending, CUSTOMER_FEED),
            storage.lines_of(sale_lines, pending, SALES_FEED),
        )
        storage.write_batch(rejects, quarantine_table, batch)
        storage.commit(spark, quarantine_table, batch, pending)
    return storage.read_committed(spark, quarantine_table).select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- typed sales table


def load_sales(
    spark: SparkSession, sale_lines: DataFrame, table: str, quarantine_table: str
) -> DataFrame:
    """Load new sale deliveries into a typed table partitioned by UTC year and month.

    Invalid lines go to ``quarantine_table`` only. Each delivery is loaded
    once: deliveries already committed to ``table`` are skipped, and a load
    that died before its commit stays invisible and is redone. The
    quarantined lines of a load become visible with it, through ``table``'s
    commit log (``storage.read_committed(spark, quarantine_table,
    commit_table=table)``). Returns the committed table.
    """
    batch = storage.new_batch_id()
    pending = storage.plan_batch(
        spark, table, batch, storage.new_deliveries(spark, table, sale_lines, SALES_FEED)
    )
    if storage.is_empty(pending):
        return _sales_table(spark, table)
    lines = storage.lines_of(sale_lines, pending, SALES_FEED)
    parsed = parse_sale_lines(lines)
    rejects = rejects_of(parsed, SALES_FEED).select(*QUARANTINE_COLUMNS)
    storage.write_batch(rejects, quarantine_table, batch)
    typed = _valid(
        parsed, ["epoch_seconds", "customer_id", "sales_price"], ["line_id", "source_file", "landed_at"]
    )
    parts = calendar_parts_of_epoch("epoch_seconds")
    typed = typed.withColumns({"year": parts["year"], "month": parts["month"]})
    storage.write_batch(typed, table, batch, partition_by=("year", "month"))
    storage.commit(spark, table, batch, pending)
    return _sales_table(spark, table)


def _sales_table(spark: SparkSession, table: str) -> DataFrame:
    return storage.read_committed(spark, table).select(
        "line_id", "source_file", "landed_at", "epoch_seconds", "customer_id", "sales_price",
        "year", "month",
    )


# ---------------------------------------------------------------- customer dimension


def _committed(spark: SparkSession, table: str, schema: str, commit_table: str | None = None) -> DataFrame:
    """Rows of all committed batches of ``table``, none before the first."""
    rows = storage.read_committed(spark, table, commit_table)
    return spark.createDataFrame([], f"{schema}, batch_id STRING") if rows is None else rows


def _current_states(spark: SparkSession, table: str, commit_table: str | None = None) -> DataFrame:
    """``customer_id, state, line_id`` of each customer's latest line in an appended states table."""
    rows = _committed(spark, table, STATE_SCHEMA, commit_table)
    return cust.latest_per_customer(rows, ["state"]).select("customer_id", "state", "line_id")


def merge_customer_states(spark: SparkSession, customer_lines: DataFrame, table: str) -> DataFrame:
    """Merge new customer deliveries into the customer-to-state table; returns the table.

    The state of a customer is that of its valid line with the highest ``line_id``. A batch appends
    one row for each customer it names, and reading keeps the latest row of each, so replaying or
    reordering deliveries can never put an older line over a newer one.
    """
    batch = storage.new_batch_id()
    pending = storage.plan_batch(
        spark, table, batch, storage.new_deliveries(spark, table, customer_lines, CUSTOMER_FEED)
    )
    if not storage.is_empty(pending):
        new = _valid_customers(storage.lines_of(customer_lines, pending, CUSTOMER_FEED), ["line_id"])
        storage.write_batch(cust.latest_per_customer(new, ["state"]), table, batch)
        storage.commit(spark, table, batch, pending)
    return _current_states(spark, table)


def merge_customer_history(spark: SparkSession, customer_lines: DataFrame, table: str) -> DataFrame:
    """Merge new customer deliveries into the dated state history; returns the history.

    A batch appends its own lines only. Each record ends where the customer's next one, by
    ``line_id``, begins; reading finds that out, so no stored record is ever written again.
    """
    batch = storage.new_batch_id()
    pending = storage.plan_batch(
        spark, table, batch, storage.new_deliveries(spark, table, customer_lines, CUSTOMER_FEED)
    )
    if not storage.is_empty(pending):
        new = _valid_customers(storage.lines_of(customer_lines, pending, CUSTOMER_FEED), ["line_id", "landed_at"])
        storage.write_batch(new.select("line_id", "customer_id", "state", "landed_at"), table, batch)
        storage.commit(spark, table, batch, pending)
    return cust.customer_state_history(_committed(spark, table, HISTORY_SCHEMA))


# ---------------------------------------------------------------- incremental rollup


def _customer_bucket():
    return F.pmod(F.xxhash64("customer_id"), F.lit(HOUR_LOG_BUCKETS)).cast("int")


def _same_key(left: str, right: str):
    cond = None
    for k in ROLLUP_KEY:
        eq = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = eq if cond is None else cond & eq
    return cond


def _rollup_changes(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Groups touched by ``delta``: ``op`` 'upsert' with new totals, or 'delete' when emptied."""
    touched = delta.groupBy(*ROLLUP_KEY).agg(
        F.sum("sales").alias("d_sales"), F.sum("lines").alias("d_lines")
    )
    joined = touched.alias("d").join(current.alias("c"), _same_key("d", "c"), "left")
    sales = F.coalesce(F.col("c.sales"), F.lit(0)) + F.col("d_sales")
    lines = F.coalesce(F.col("c.lines"), F.lit(0)) + F.col("d_lines")
    return joined.select(
        *[F.col(f"d.{k}").alias(k) for k in ROLLUP_KEY],
        sales.cast("bigint").alias("sales"),
        lines.cast("bigint").alias("lines"),
        F.when(lines == 0, F.lit("delete")).otherwise(F.lit("upsert")).alias("op"),
    )


def _current_rollup(spark: SparkSession, changes_table: str, root: str) -> DataFrame:
    """The rollup as the committed changes leave it: each group's last total, without emptied groups."""
    last = _committed(spark, changes_table, CHANGE_SCHEMA, root).groupBy(*ROLLUP_KEY).agg(
        F.max_by(F.struct("op", "sales", "lines"), "batch_id").alias("last")
    )
    return last.where("last.op = 'upsert'").select(*ROLLUP_KEY, "last.sales", "last.lines")


def update_rollup(
    spark: SparkSession, customer_lines: DataFrame, sale_lines: DataFrame, folder: str
) -> DataFrame:
    """Bring the rollup kept in ``folder`` up to date with every delivery not yet applied.

    Keeps four tables under ``folder``, to which a batch appends only what it
    changes: ``states`` (customer to state), ``customer_hours`` (sales per
    customer and hour, partitioned by a hash bucket of the customer, so
    looking up the history of moved customers reads only their buckets),
    ``changes`` (the groups upserted with their new totals and line counts,
    and the groups deleted because no line is left in them) and
    ``quarantine``. The rollup is the last change of every group. The commit
    log of ``folder`` itself records the deliveries of every applied batch
    and decides which rows of the tables are visible.

    A batch applies new customer lines before new sale lines. Sales of
    customers whose state changed (including customers seen for the first
    time, whose earlier sales sat under ``'null'``) move from the old state's
    groups to the new one's, and groups left without lines disappear. The
    result equals the rollup over all lines applied so far.
    """
    root = folder.rstrip("/")
    states_t, hours_t, quarantine_t, changes_t = (
        f"{root}/states", f"{root}/customer_hours", f"{root}/quarantine", f"{root}/changes",
    )
    batch = storage.new_batch_id()
    pending = storage.plan_batch(
        spark,
        root,
        batch,
        storage.new_deliveries(spark, root, customer_lines, CUSTOMER_FEED).unionByName(
            storage.new_deliveries(spark, root, sale_lines, SALES_FEED)
        ),
    )
    if storage.is_empty(pending):
        return _current_rollup(spark, changes_t, root).select(*rollup.ROLLUP_COLUMNS)
    new_customer_lines = storage.lines_of(customer_lines, pending, CUSTOMER_FEED)
    new_sale_lines = storage.lines_of(sale_lines, pending, SALES_FEED)
    customers, bad_customers = _sort_out_customers(new_customer_lines)
    sales, bad_sales = _sort_out_sales(new_sale_lines)
    storage.write_batch(bad_customers.unionByName(bad_sales), quarantine_t, batch)

    old_states = _current_states(spark, states_t, root)
    batch_states = cust.latest_per_customer(customers, ["state"])
    storage.write_batch(batch_states, states_t, batch)
    batch_states = storage.read_batch(batch_states, states_t, batch)
    new_states = cust.latest_per_customer(old_states.unionByName(batch_states), ["state"])

    movers = (
        batch_states.alias("n")
        .join(old_states.alias("o"), "customer_id", "left")
        .where(F.col("o.line_id").isNull() | (F.col("o.line_id") < F.col("n.line_id")))
        .select(
            "customer_id",
            F.coalesce(F.col("o.state"), F.lit(UNKNOWN_STATE)).alias("old_state"),
            F.col("n.state").alias("new_state"),
        )
        .where(F.col("old_state") != F.col("new_state"))
    )
    old_hours = storage.read_committed(spark, hours_t, commit_table=root)
    deltas = []
    if old_hours is not None:
        # Joining on the bucket partition column lets dynamic partition
        # pruning skip every bucket that holds no moved customer.
        mover_hours = (
            old_hours.join(movers.withColumn("bucket", _customer_bucket()), ["bucket", "customer_id"])
            .groupBy("customer_id", "epoch_hour", "old_state", "new_state")
            .agg(F.sum("sales").alias("sales"), F.sum("lines").alias("lines"))
        )
        deltas.append(mover_hours.select(
            F.col("new_state").alias("state"), "epoch_hour", "sales", "lines"))
        deltas.append(mover_hours.select(
            F.col("old_state").alias("state"), "epoch_hour",
            (-F.col("sales")).alias("sales"), (-F.col("lines")).alias("lines")))

    batch_hours = rollup.customer_hour_sales(sales)
    bucketed = batch_hours.withColumn("bucket", _customer_bucket())
    storage.write_batch(bucketed, hours_t, batch, partition_by=("bucket",))
    batch_hours = storage.read_batch(bucketed, hours_t, batch).drop("bucket")
    deltas.append(
        join_sales_state(batch_hours, new_states).select("state", "epoch_hour", "sales", "lines")
    )
    delta = deltas[0]
    for part in deltas[1:]:
        delta = delta.unionByName(part)
    delta_rollup = rollup.rollup_from_hours(delta, with_lines=True)

    changes = _rollup_changes(_current_rollup(spark, changes_t, root), delta_rollup)
    storage.write_batch(changes, changes_t, batch)
    storage.commit(spark, root, batch, pending)
    return _current_rollup(spark, changes_t, root).select(*rollup.ROLLUP_COLUMNS)
