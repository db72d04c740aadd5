"""Streaming jobs over landing sale files and the sale topic.

All queries checkpoint to a caller-given folder on shared storage, so a
restarted query resumes from its last committed offsets: no file or message
is lost or read twice. ``trigger`` defaults to ``availableNow``, which
processes what has arrived and stops; pass ``{"processingTime": "1 minute"}``
to run continuously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.calendar import calendar_parts_of_epoch
from tillroll.operators.enrich import join_sales_state
from tillroll.operators.validate import parse_sale_lines
from tillroll.plans import storage
from tillroll.streaming.rollup_sink import apply_rejects_batch, apply_sales_batch, snapshot_states

SALE_VALUES = ["epoch_seconds", "customer_id", "sales_price"]
AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def valid_sale_values(lines: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """Typed valid sales of a (streaming) frame of sale lines, with ``keep`` columns."""
    parsed = parse_sale_lines(lines, line_col)
    return parsed.where(F.col("_reason").isNull()).select(
        *keep, *[F.col(f"_v_{n}").alias(n) for n in SALE_VALUES]
    )


def sale_value_rejects(messages: DataFrame) -> DataFrame:
    """Topic messages whose value is not a valid sale line, with the reason."""
    parsed = parse_sale_lines(messages, "record_value")
    return parsed.where(F.col("_reason").isNotNull()).select(
        "topic_partition", "record_offset", "record_value", F.col("_reason").alias("reason")
    )


def _rollup_query(
    spark: SparkSession,
    sales: DataFrame,
    states: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None,
) -> StreamingQuery:
    snapshot = snapshot_states(spark, states, table)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        apply_sales_batch(batch.sparkSession, batch, snapshot, table, checkpoint, epoch_id)

    writer = sales.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def stream_file_rollup(
    spark: SparkSession,
    landing_folder: str,
    states: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    line_separator: str | None = "\n",
) -> StreamingQuery:
    """Keep the rollup in ``table`` current as sale text files land in ``landing_folder``.

    Every line of every new file counts, late lines revise their buckets and
    a re-delivered file counts again. ``states`` is the customer-to-state
    table (see ``dedup_customer_state``). Lines end at ``line_separator``
    only, so a stray carriage return stays part of its line and is judged by
    the validity rule like any other character; pass None for Spark's
    default of also splitting at CR and CRLF.
    """
    reader = spark.readStream.format("text")
    if line_separator is not None:
        reader = reader.option("lineSep", line_separator)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(landing_folder)
    sales = valid_sale_values(lines, "value", [])
    return _rollup_query(spark, sales, states, table, checkpoint, trigger)


def stream_topic_rollup(
    spark: SparkSession,
    messages: DataFrame,
    states: DataFrame,
    table: str,
    checkpoint: str,
    drop_resent: bool = False,
    trigger: dict | None = None,
    resend_window: str | None = None,
    quarantine_table: str | None = None,
) -> StreamingQuery:
    """Keep the rollup in ``table`` current from a stream of topic messages.

    With ``drop_resent``, messages with equal key (NULL equal to NULL) and
    byte-equal value count once whatever their offsets, partitions or times:
    the seen keys live in the query's checkpointed state store, so re-sent
    messages are still recognised after a restart. That state grows with the
    number of distinct messages; when re-sends are known to arrive within a
    bounded delay, ``resend_window`` (e.g. ``"7 days"`` of append time) lets
    Spark expire older keys and keeps the state bounded. Without
    ``drop_resent`` every message counts, as in at-least-once consumption.
    """
    if drop_resent and resend_window:
        messages = messages.withWatermark("record_time", resend_window).dropDuplicatesWithinWatermark(
            ["record_key", "record_value"]
        )
    elif drop_resent:
        messages = messages.dropDuplicates(["record_key", "record_value"])
    if quarantine_table is None:
        sales = valid_sale_values(messages, "record_value", [])
        return _rollup_query(spark, sales, states, table, checkpoint, trigger)

    snapshot = snapshot_states(spark, states, table)
    parsed = parse_sale_lines(messages, "record_value")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        try:
            rejects = batch.where(F.col("_reason").isNotNull()).select(
                "topic_partition", "record_offset", "record_value", F.col("_reason").alias("reason")
            )
            apply_rejects_batch(session, rejects, quarantine_table, checkpoint, epoch_id)
            valid = batch.where(F.col("_reason").isNull()).select(
                *[F.col(f"_v_{n}").alias(n) for n in SALE_VALUES]
            )
            apply_sales_batch(session, valid, snapshot, table, checkpoint, epoch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a quarantine table kept by a stream (committed epochs only)."""
    rows = storage.read_committed(spark, table)
    if rows is None:
        return spark.createDataFrame(
            [], "topic_partition INT, record_offset BIGINT, record_value STRING, reason STRING"
        )
    return rows.drop("batch_id")


def stream_topic_rejects(
    messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append topic messages that are not valid sale lines to a Parquet quarantine table.

    The file sink commits each micro-batch exactly once through its own log.
    """
    writer = (
        sale_value_rejects(messages)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def late_messages(messages: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Valid messages appended to the topic more than ``max_delay_seconds`` after the sale."""
    sales = valid_sale_values(messages, "record_value", ["topic_partition", "record_offset", "record_time"])
    delay = F.unix_seconds(F.col("record_time")) - F.col("epoch_seconds")
    return sales.select(
        "topic_partition", "record_offset", "epoch_seconds", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > max_delay_seconds)


def stream_late_messages(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    max_delay_seconds: int = 3600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append late valid messages (see :func:`late_messages`) to a Parquet table."""
    writer = (
        late_messages(messages, max_delay_seconds)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def _dated_after_message() -> Column:
    return F.col("epoch_seconds") > F.unix_seconds(F.col("record_time"))


def future_dated_sales(messages: DataFrame) -> DataFrame:
    """Valid sales dated after their own message reached the topic, with the reason they are set aside."""
    sales = valid_sale_values(messages, "record_value", ["topic_partition", "record_offset", "record_time"])
    return sales.where(_dated_after_message()).withColumn("reason", F.lit("dated_after_message"))


def stream_future_dated_sales(
    messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the sales that hourly totals leave out (see :func:`future_dated_sales`) to a Parquet table."""
    writer = (
        future_dated_sales(messages)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)


def hourly_totals_with_watermark(
    messages: DataFrame, states: DataFrame, watermark: str = "1 hour"
) -> DataFrame:
    """Final per-state totals of each UTC hour, emitted once the hour closes.

    Event time is the sale time in the message value. An hour's total is
    emitted when the watermark -- the latest sale time seen minus
    ``watermark`` -- passes the end of the hour; messages for hours already
    closed are dropped rather than revising emitted totals. Sales dated after
    their own message reached the topic (for instance milliseconds sent as
    seconds) cannot be on time for any hour and would drag the watermark
    centuries ahead, so they are not used here; :func:`stream_future_dated_sales`
    records them in a table of their own.
    """
    sales = valid_sale_values(messages, "record_value", ["record_time"]).where(~_dated_after_message())
    timed = join_sales_state(
        sales.withColumn("sale_instant", F.timestamp_seconds("epoch_seconds")), states
    )
    hourly = (
        timed.withWatermark("sale_instant", watermark)
        .groupBy("state", F.window("sale_instant", "1 hour").alias("hour_window"))
        .agg(F.sum("sales_price").alias("sales"), F.count(F.lit(1)).alias("sale_lines"))
    )
    hour_start = F.unix_seconds(F.col("hour_window.start"))
    parts = calendar_parts_of_epoch(hour_start)
    return hourly.select(
        "state",
        *[parts[p].alias(p) for p in ("year", "month", "day", "hour")],
        hour_start.alias("hour_start_epoch"),
        "sales",
        "sale_lines",
    )


def stream_hourly_totals(
    messages: DataFrame,
    states: DataFrame,
    output: str,
    checkpoint: str,
    watermark: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append closed hours' per-state totals (see :func:`hourly_totals_with_watermark`)."""
    writer = (
        hourly_totals_with_watermark(messages, states, watermark)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _start(writer, trigger)
