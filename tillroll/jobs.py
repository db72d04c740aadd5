"""Named jobs over a folder of landed feed tables.

Each job takes a ``SparkSession`` and the folder holding ``customer_feed``,
``sale_feed``, ``sale_topic`` and ``feed_manifest`` (one Parquet table each)
and returns a DataFrame. Most jobs only read and return a lazy plan; the
ones at the end keep tables or run streams (see ``tillroll.plans`` and
``tillroll.streaming``) in a fresh folder under the session's shared work
folder and return the tables they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.render import check_delimiter
from tillroll.operators import customers as cust
from tillroll.operators import enrich, insights, outlook, quality, refunds, report, rollup, timeline
from tillroll.operators.ordering import number_sorted_rows
from tillroll.operators.validate import (
    CUSTOMER_FEED,
    SALES_FEED,
    filter_valid_customers,
    filter_valid_sales,
    ingest_customers,
    ingest_sales,
    parse_customer_lines,
    parse_sale_lines,
    rejected_records,
    rejects_of,
)
from tillroll.plans import batch as plans
from tillroll.plans.mending import mend_feeds
from tillroll.plans.storage import new_run_folder
from tillroll.sources.feeds import customer_feed, feed_manifest, sale_feed, small_tasks
from tillroll.sources.topic import read_topic_stream
from tillroll.streaming import jobs as streams
from tillroll.streaming.rollup_sink import read_rollup

DELIVERY = ["source_file", "landed_at"]


# ---------------------------------------------------------------- building blocks


def valid_customers(spark: SparkSession, root: str) -> DataFrame:
    """Typed valid customer lines with their ``line_id``."""
    return ingest_customers(customer_feed(spark, root).select("line_id", "line"))


def valid_sales(spark: SparkSession, root: str, provenance: bool = False) -> DataFrame:
    """Typed valid sale lines with ``line_id`` (and delivery columns when ``provenance``)."""
    cols = ["line_id", *DELIVERY, "line"] if provenance else ["line_id", "line"]
    return ingest_sales(sale_feed(spark, root).select(*cols))


def customer_states(spark: SparkSession, root: str) -> DataFrame:
    """One state per customer, from its valid line with the highest ``line_id``."""
    return cust.dedup_customer_state(valid_customers(spark, root))


def rollup_of(spark: SparkSession, root: str, levels=rollup.ALL_LEVELS) -> DataFrame:
    """Per-state totals at the given levels over all valid lines."""
    return rollup.sales_rollup(valid_sales(spark, root), customer_states(spark, root), levels)


# ---------------------------------------------------------------- ingestion


def scan_valid_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines passing the validity rule: ``line_id, line``."""
    return filter_valid_customers(customer_feed(spark, root).select("line_id", "line"))


def scan_valid_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines passing the validity rule: ``line_id, line``."""
    return filter_valid_sales(sale_feed(spark, root).select("line_id", "line"))


def typed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Typed six-field customers of the valid lines, with ``line_id``."""
    return valid_customers(spark, root).select(
        "line_id", "customer_id", "name", "street", "city", "state", "zipcode"
    )


def typed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed three-field sales of the valid lines, with ``line_id``."""
    return valid_sales(spark, root).select("line_id", "epoch_seconds", "customer_id", "sales_price")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected line of both feeds: ``feed, line_id, line, reason``."""
    return rejected_records(
        customer_feed(spark, root).select("line_id", "line"),
        sale_feed(spark, root).select("line_id", "line"),
    ).select("feed", "line_id", "line", "reason")


def customer_state_lines(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, customer_id, state`` of every valid customer line."""
    return cust.project_customer_state(valid_customers(spark, root))


def resolved_states(spark: SparkSession, root: str) -> DataFrame:
    """``customer_id, state``: the last valid line's state per customer."""
    return customer_states(spark, root)


# ---------------------------------------------------------------- enrichment


def sale_times(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, epoch_seconds, sale_time`` of every valid sale."""
    return enrich.epoch_to_utc(valid_sales(spark, root)).select(
        "line_id", "epoch_seconds", "sale_time"
    )


def sale_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, year, month, day, hour`` (UTC) of every valid sale."""
    return enrich.calendar_parts(valid_sales(spark, root)).select(
        "line_id", "year", "month", "day", "hour"
    )


def sales_with_state(spark: SparkSession, root: str) -> DataFrame:
    """Every valid sale with its customer's state (``'null'`` when unknown)."""
    joined = enrich.join_sales_state(valid_sales(spark, root), customer_states(spark, root))
    return joined.select("line_id", "epoch_seconds", "customer_id", "sales_price", "state")


def sales_time_levels(spark: SparkSession, root: str) -> DataFrame:
    """Five rows per valid sale, one per level, finer time parts blanked."""
    joined = enrich.calendar_parts(
        enrich.join_sales_state(valid_sales(spark, root), customer_states(spark, root))
    )
    return rollup.expand_time_levels(joined).select(
        "line_id", "level", "state", "year", "month", "day", "hour", "sales_price"
    )


# ---------------------------------------------------------------- rollup


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All five grains of per-state totals in one typed table."""
    return rollup_of(spark, root)


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per-state totals per UTC hour."""
    return rollup.sum_by_grain(valid_sales(spark, root), customer_states(spark, root), 4)


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per-state totals per UTC day."""
    return rollup.sum_by_grain(valid_sales(spark, root), customer_states(spark, root), 3)


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per-state totals per UTC month."""
    return rollup.sum_by_grain(valid_sales(spark, root), customer_states(spark, root), 2)


def sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per-state totals per UTC year."""
    return rollup.sum_by_grain(valid_sales(spark, root), customer_states(spark, root), 1)


def sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-state totals over all time."""
    return rollup.sum_by_grain(valid_sales(spark, root), customer_states(spark, root), 0)


# ---------------------------------------------------------------- report text


def report_keys(spark: SparkSession, root: str, delimiter: str = "#") -> DataFrame:
    """Rollup dimensions with their rendered ``report_key``."""
    keyed = report.format_report_key(rollup_of(spark, root), delimiter)
    return keyed.select("state", "level", "year", "month", "day", "hour", "report_key")


def report_body_lines(spark: SparkSession, root: str, delimiter: str = "#") -> DataFrame:
    """``report_key, line`` for every rollup group."""
    keyed = report.format_report_key(rollup_of(spark, root), delimiter)
    return report.format_report_lines(keyed).select("report_key", "line")


def sorted_report_keys(spark: SparkSession, root: str, delimiter: str = "#") -> DataFrame:
    """``line_no, report_key, sales`` numbered in text order of the key."""
    keyed = report.format_report_key(rollup_of(spark, root), delimiter).select("report_key", "sales")
    return number_sorted_rows(keyed, ["report_key"]).select("line_no", "report_key", "sales")


def numbered_report(spark: SparkSession, root: str, delimiter: str = "#") -> DataFrame:
    """The report as ``line_no, line``: header first, then lines in key text order."""
    check_delimiter(delimiter)
    return report.number_report(report.report_lines(spark, rollup_of(spark, root), delimiter))


def header_first_report(spark: SparkSession, root: str) -> DataFrame:
    """The ``#`` report with the header prepended to the sorted lines."""
    return numbered_report(spark, root, "#")


def pipe_report(spark: SparkSession, root: str) -> DataFrame:
    """The report rendered with ``|``, which puts subtotals after their children."""
    return numbered_report(spark, root, "|")


def calendar_ordered_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rollup rows numbered in calendar order per state, subtotals first."""
    return insights.calendar_order(rollup_of(spark, root)).select(
        "line_no", "state", "level", "year", "month", "day", "hour", "sales"
    )


# ---------------------------------------------------------------- customers


def latest_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's full record from its last valid line."""
    return cust.current_customers(valid_customers(spark, root)).select(
        "customer_id", "name", "street", "city", "state", "zipcode", "line_id"
    )


def moved_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers seen with more than one state, first and current."""
    return cust.customer_moves(valid_customers(spark, root)).select(
        "customer_id", "valid_lines", "states_seen", "first_state", "last_state"
    )


def odd_state_spellings(spark: SparkSession, root: str) -> DataFrame:
    """State values that are not two capital letters, with line and customer counts."""
    return cust.state_spelling_variants(valid_customers(spark, root))


def customers_with_no_sales(spark: SparkSession, root: str) -> DataFrame:
    """Known customers that no valid sale names, with their current state."""
    return insights.customers_without_sales(customer_states(spark, root), valid_sales(spark, root))


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales of customers without a valid customer line, per customer."""
    return insights.unmatched_sales(valid_sales(spark, root), customer_states(spark, root)).select(
        "customer_id", "sale_lines", "sales"
    )


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Valid sale lines and total per customer with the resolved state."""
    return insights.sales_by_customer(valid_sales(spark, root), customer_states(spark, root))


# ---------------------------------------------------------------- deliveries and quality


def delivery_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, valid and rejected lines of every delivery of both feeds."""
    return quality.delivery_quality(customer_feed(spark, root), sale_feed(spark, root))


def rejects_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per feed, file and reason."""
    rejects = rejects_of(parse_customer_lines(customer_feed(spark, root)), CUSTOMER_FEED).unionByName(
        rejects_of(parse_sale_lines(sale_feed(spark, root)), SALES_FEED)
    )
    return quality.reject_summary(rejects)


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Announced deliveries matched against arrived ones, with a status per delivery."""
    return quality.delivery_reconciliation(
        feed_manifest(spark, root), customer_feed(spark, root), sale_feed(spark, root)
    )


def repeated_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid sale texts occurring more than once, with copies and deliveries."""
    return quality.duplicate_sale_lines(
        filter_valid_sales(sale_feed(spark, root).select(*DELIVERY, "line")), small_tasks(spark, root, "sale_feed")
    )


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries carrying sales more than two days older than their landing."""
    return quality.late_sale_lines(valid_sales(spark, root, provenance=True))


def late_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per state and month: total, the part that arrived late, and the late line count."""
    return quality.late_revisions_by_month(
        valid_sales(spark, root, provenance=True), customer_states(spark, root)
    )


def first_delivery_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The rollup counting each sale file only from its first delivery."""
    lines = sale_feed(spark, root).select("line_id", *DELIVERY, "line")
    first = lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    firsts = lines.join(first, DELIVERY, "left_semi")
    return rollup.sales_rollup(ingest_sales(firsts), customer_states(spark, root))


def delivery_rollup_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Each sale delivery's contribution to every rollup group it touches."""
    sales = valid_sales(spark, root, provenance=True)
    hourly = sales.groupBy(
        *DELIVERY, "customer_id", rollup.epoch_hour("epoch_seconds").alias("epoch_hour")
    ).agg(F.sum("sales_price").alias("sales"))
    joined = enrich.join_sales_state(hourly, customer_states(spark, root))
    return rollup.rollup_from_hours(joined, extra_keys=DELIVERY, tasks=small_tasks(spark, root, "sale_feed"))


# ---------------------------------------------------------------- rankings and estimates


def top_three_states_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling states of every UTC month."""
    return insights.top_states_per_month(sales_by_month(spark, root))


def estimated_customers_per_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per state and year."""
    return insights.approx_customers_per_state_year(valid_sales(spark, root), customer_states(spark, root))


def heavy_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding a large share of the valid sale lines."""
    return insights.approx_heavy_customers(valid_sales(spark, root))


def sampled_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rollup estimated from a 10% sample of sale lines."""
    return insights.sampled_sales_rollup(valid_sales(spark, root), customer_states(spark, root))


# ---------------------------------------------------------------- states and customers over time

FIRST_YEAR = 2016


def _landed_customers(spark: SparkSession, root: str) -> DataFrame:
    lines = customer_feed(spark, root).select("line_id", "landed_at", "line")
    return ingest_customers(lines, keep=["line_id", "landed_at"]).select("line_id", "landed_at", "customer_id", "state")


def state_changes_of_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The upserts and deletes that each landed batch makes to the rollup."""
    sales = ingest_sales(sale_feed(spark, root).select("landed_at", "line"))
    return timeline.rollup_state_changes(_landed_customers(spark, root), sales, small_tasks(spark, root, "sale_feed"))


def moved_sales(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales by the customer's state when buying and the state they are reported under."""
    return timeline.sales_moved_between_states(_landed_customers(spark, root), valid_sales(spark, root))


def returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each state and first month buy again in later months."""
    return outlook.customer_retention(valid_sales(spark, root), customer_states(spark, root))


def sales_after_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly sales, with refunds booked in the month of the purchases they pay back."""
    return refunds.refunds_to_purchase_month(valid_sales(spark, root), customer_states(spark, root))


def next_quarter_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each state's forecast sales for the three months after the recorded years 2016 to 2018."""
    monthly = sales_by_month(spark, root)
    return outlook.state_sales_forecast(monthly, FIRST_YEAR).select("state", "year", "month", "forecast")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each forecast method's mean absolute error per state on the last recorded quarter."""
    histories = outlook.monthly_histories(sales_by_month(spark, root), FIRST_YEAR, 3)
    return outlook.forecast_errors(histories).select("state", "errors.*")


# ---------------------------------------------------------------- jobs that keep tables
#
# Each run keeps its tables in a fresh folder under the session's shared work
# folder (``spark.checkpoint.dir``) and applies every landed delivery.


def written_report(spark: SparkSession, root: str, delimiter: str = "#") -> DataFrame:
    """Write the report to a new folder (quarantining bad lines) and read it back in file order."""
    folder = new_run_folder(spark, "sales_report")
    plans.sales_report(
        spark,
        customer_feed(spark, root).select("line_id", "source_file", "line"),
        sale_feed(spark, root).select("line_id", "source_file", "line"),
        f"{folder}/report",
        delimiter=delimiter,
        quarantine_table=f"{folder}/quarantine",
    )
    return report.read_report(spark, f"{folder}/report")


def written_pipe_report(spark: SparkSession, root: str) -> DataFrame:
    """The ``|`` report, written to a new folder and read back."""
    return written_report(spark, root, "|")


def manifest_check_before_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store the manifest reconciliation, then build the rollup table; returns the findings."""
    folder = new_run_folder(spark, "delivery_reconciliation")
    return plans.reconcile_then_build_rollup(
        spark, feed_manifest(spark, root), customer_feed(spark, root), sale_feed(spark, root), folder
    )


def rollup_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the rollup table (and quarantine) from all lines of both feeds."""
    folder = new_run_folder(spark, "sales_rollup_table")
    return plans.build_rollup_table(
        spark, customer_feed(spark, root), sale_feed(spark, root),
        f"{folder}/rollup", f"{folder}/quarantine",
    )


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every invalid line of both feeds, delivery by delivery."""
    folder = new_run_folder(spark, "reject_quarantine")
    args = (spark, customer_feed(spark, root), sale_feed(spark, root), f"{folder}/quarantine")
    return plans.quarantine_rejects(*args)


def mended_yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Mend rejected lines, storing what was changed; yearly sales per state before and after."""
    return mend_feeds(spark, customer_feed(spark, root), sale_feed(spark, root), new_run_folder(spark, "mended_lines"))


def sales_table(spark: SparkSession, root: str) -> DataFrame:
    """Load all sale deliveries into the typed, year/month-partitioned sales table."""
    folder = new_run_folder(spark, "load_sales_table")
    args = (spark, sale_feed(spark, root), f"{folder}/sales", f"{folder}/quarantine")
    return plans.load_sales(*args)


def customer_state_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge all customer deliveries into the customer-to-state table."""
    folder = new_run_folder(spark, "customer_state_merge")
    args = (spark, customer_feed(spark, root), f"{folder}/states")
    return plans.merge_customer_states(*args)


def customer_history_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge all customer deliveries into the dated state history."""
    folder = new_run_folder(spark, "customer_state_history")
    args = (spark, customer_feed(spark, root), f"{folder}/history")
    return plans.merge_customer_history(*args)


def incremental_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Apply all landed deliveries to an incrementally kept rollup table."""
    folder = new_run_folder(spark, "sales_rollup_incremental")
    args = (spark, customer_feed(spark, root), sale_feed(spark, root), f"{folder}/rollup")
    return plans.update_rollup(*args)


# ---------------------------------------------------------------- streaming jobs over the topic
#
# The topic is replayed from its archived table; each job runs with an
# ``availableNow`` trigger, so it reads every message and stops.


def _topic_messages(spark: SparkSession, root: str) -> DataFrame:
    # A stream opens a plain path only if it is a folder; a pattern also matches a table kept as one file.
    return read_topic_stream(spark, path=f"{root.rstrip('/')}/sale_topic[.]parquet")


def topic_rollup(spark: SparkSession, root: str, drop_resent: bool = False) -> DataFrame:
    """The rollup kept by a streaming query over every sale message on the topic."""
    folder = new_run_folder(spark, "topic_rollup")
    query = streams.stream_topic_rollup(
        spark, _topic_messages(spark, root), customer_states(spark, root),
        f"{folder}/rollup", f"{folder}/checkpoint", drop_resent=drop_resent,
        quarantine_table=f"{folder}/quarantine",
    )
    query.awaitTermination()
    return read_rollup(spark, f"{folder}/rollup")


def topic_rollup_once_per_message(spark: SparkSession, root: str) -> DataFrame:
    """The streaming rollup counting each re-sent message once."""
    return topic_rollup(spark, root, drop_resent=True)


def topic_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that are not valid sale lines, appended by a streaming query."""
    folder = new_run_folder(spark, "topic_quarantine")
    streams.stream_topic_rejects(
        _topic_messages(spark, root), f"{folder}/quarantine", f"{folder}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/quarantine").select(
        "topic_partition", "record_offset", "record_value", "reason"
    )


def topic_late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages that reached the topic more than an hour after the sale."""
    folder = new_run_folder(spark, "topic_late_messages")
    streams.stream_late_messages(
        _topic_messages(spark, root), f"{folder}/late", f"{folder}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/late").select(
        "topic_partition", "record_offset", "epoch_seconds", "delay_seconds"
    )
