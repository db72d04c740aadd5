"""Streaming jobs: several micro-batches, restarts from the checkpoint, re-sent messages."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for, lines_frame
from tillroll import duckdb_sql, jobs
from tillroll.operators.customers import dedup_customer_state
from tillroll.operators.validate import ingest_customers
from tillroll.sources.feeds import sale_topic
from tillroll.sources.topic import TOPIC_SCHEMA, read_topic_stream
from tillroll.streaming import jobs as streams
from tillroll.streaming.rollup_sink import read_rollup


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _replay(spark, folder, target, slices):
    """Write the topic in ``slices`` files by offset, as successive arrivals."""
    topic = sale_topic(spark, folder).withColumn("_slice", F.pmod(F.col("record_offset"), F.lit(slices)))
    for i in range(slices):
        topic.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{target}/slice-{i}")


def test_topic_rollup_over_several_batches_and_a_restart(spark, folder, scratch):
    _replay(spark, folder, f"{scratch}/topic", 4)
    states = jobs.customer_states(spark, folder)
    table, ckpt = f"{scratch}/rollup", f"{scratch}/ckpt"

    def run():
        messages = read_topic_stream(spark, path=f"{scratch}/topic/*/", max_files_per_trigger=1)
        streams.stream_topic_rollup(spark, messages, states, table, ckpt).awaitTermination()

    run()
    run()  # a restart with nothing new must not count anything twice
    assert_same(read_rollup(spark, table), duck_for(folder), duckdb_sql.TOPIC_ROLLUP)


def test_resent_messages_count_once_across_restarts(spark, scratch):
    # Made-up messages: the same sale re-sent under a new offset, later, after a restart.
    t = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    rows1 = [(0, 0, "7", "100#7#5", t), (0, 1, None, "100#8#3", t)]
    rows2 = [(0, 2, "7", "100#7#5", t), (0, 3, None, "100#8#3", t), (0, 4, "7", "100#7#1", t)]
    spark.createDataFrame(rows1, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/a")
    states = dedup_customer_state(ingest_customers(lines_frame(spark, ["7#n#s#c#CA#1"])))
    table, ckpt = f"{scratch}/rollup", f"{scratch}/ckpt"

    def run():
        messages = read_topic_stream(spark, path=f"{scratch}/topic/*/")
        streams.stream_topic_rollup(spark, messages, states, table, ckpt, drop_resent=True).awaitTermination()

    run()
    spark.createDataFrame(rows2, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/b")
    run()
    totals = {r["state"]: r["sales"] for r in read_rollup(spark, table).where("level = 0").collect()}
    assert totals == {"CA": 6, "null": 3}


def test_topic_quarantine_and_late_messages(spark, folder, scratch):
    con = duck_for(folder)
    assert_same(jobs.topic_rejects(spark, folder), con, duckdb_sql.TOPIC_REJECTS)
    assert_same(jobs.topic_late_messages(spark, folder), con, duckdb_sql.TOPIC_LATE_MESSAGES)


def test_hourly_watermark_emits_closed_hours_only(spark, scratch):
    # Made-up messages spread over three hours, then one far later to close them.
    base = 1_600_000_000 - 1_600_000_000 % 3600
    rec = datetime.datetime.fromtimestamp(base + 10 * 3600, tz=datetime.timezone.utc)
    values = [f"{base + 60}#1#5", f"{base + 3700}#1#7", f"{base + 7300}#2#1"]
    rows = [(0, i, None, v, rec) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/a")
    spark.createDataFrame([(0, 9, None, f"{base + 9 * 3600}#1#2", rec)], TOPIC_SCHEMA).coalesce(1) \
        .write.parquet(f"{scratch}/topic/b")
    states = dedup_customer_state(ingest_customers(lines_frame(spark, ["1#n#s#c#CA#1"])))
    messages = read_topic_stream(spark, path=f"{scratch}/topic/*/", max_files_per_trigger=1)
    streams.stream_hourly_totals(messages, states, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = sorted((r["state"], r["hour_start_epoch"], r["sales"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("CA", base, 5), ("CA", base + 3600, 7), ("null", base + 7200, 1)]


def test_a_replayed_epoch_is_applied_once(spark, scratch):
    from tillroll.streaming.rollup_sink import apply_sales_batch

    sales = spark.createDataFrame([(0, 1, 5), (3600, 2, 7)], "epoch_seconds BIGINT, customer_id INT, sales_price BIGINT")
    states = spark.createDataFrame([(1, "CA")], "customer_id INT, state STRING")
    table = f"{scratch}/rollup"
    apply_sales_batch(spark, sales, states, table, "first", 0)
    apply_sales_batch(spark, sales, states, table, "first", 0)  # the same epoch replayed after a failure
    apply_sales_batch(spark, sales, states, table, "second", 0)  # another stream also starts at 0
    totals = {r["state"]: r["sales"] for r in read_rollup(spark, table).where("level = 0").collect()}
    assert totals == {"CA": 10, "null": 14}


def test_topic_rollup_sets_invalid_messages_aside(spark, folder, scratch):
    from tillroll.streaming.jobs import read_quarantine

    _replay(spark, folder, f"{scratch}/topic", 3)
    states = jobs.customer_states(spark, folder)
    messages = read_topic_stream(spark, path=f"{scratch}/topic/*/", max_files_per_trigger=1)
    streams.stream_topic_rollup(
        spark, messages, states, f"{scratch}/rollup", f"{scratch}/ckpt",
        quarantine_table=f"{scratch}/quarantine",
    ).awaitTermination()
    con = duck_for(folder)
    assert_same(read_rollup(spark, f"{scratch}/rollup"), con, duckdb_sql.TOPIC_ROLLUP)
    assert_same(read_quarantine(spark, f"{scratch}/quarantine"), con, duckdb_sql.TOPIC_REJECTS)


def test_file_stream_resumes_without_losing_or_repeating_files(spark, scratch):
    import os

    # Made-up sale files landing in two waves, with a run of the stream after each.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def land(name, lines):
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))

    states = dedup_customer_state(ingest_customers(lines_frame(spark, ["1#n#s#c#CA#1"])))
    table, ckpt = f"{scratch}/rollup", f"{scratch}/ckpt"

    def run():
        streams.stream_file_rollup(spark, landing, states, table, ckpt, max_files_per_trigger=1).awaitTermination()

    land("a.txt", ["0#1#5", "0#1#5", "bad line"])
    land("b.txt", ["3600#2#7", "0#1#1\r"])
    run()
    land("c.txt", ["7200#1#2"])
    run()
    run()
    totals = {r["state"]: r["sales"] for r in read_rollup(spark, table).where("level = 0").collect()}
    assert totals == {"CA": 12, "null": 7}


def test_hourly_watermark_ignores_sales_dated_after_their_message(spark, scratch):
    # Made-up messages: one normal sale, and one whose time is in milliseconds (far future).
    base = 1_600_000_000 - 1_600_000_000 % 3600
    rec = datetime.datetime.fromtimestamp(base + 3 * 3600, tz=datetime.timezone.utc)
    rows = [(0, 0, None, f"{base + 60}#1#5", rec), (0, 1, None, f"{(base + 120) * 1000}#1#9", rec)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/a")
    closing = [(0, 2, None, f"{base + 3 * 3600}#1#1", rec)]
    spark.createDataFrame(closing, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/b")
    states = dedup_customer_state(ingest_customers(lines_frame(spark, ["1#n#s#c#CA#1"])))
    messages = read_topic_stream(spark, path=f"{scratch}/topic/*/", max_files_per_trigger=1)
    streams.stream_hourly_totals(messages, states, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = [(r["state"], r["hour_start_epoch"], r["sales"]) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert got == [("CA", base, 5)]


def test_sales_dated_after_their_message_are_kept_in_a_side_table(spark, scratch):
    # Made-up messages: one sale on time, one dated a second after its message.
    base = 1_600_000_000
    rec = datetime.datetime.fromtimestamp(base, tz=datetime.timezone.utc)
    rows = [(0, 0, None, f"{base}#1#5", rec), (0, 1, None, f"{base + 1}#1#9", rec)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch}/topic/a")
    messages = read_topic_stream(spark, path=f"{scratch}/topic/*/")
    streams.stream_future_dated_sales(messages, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = [(r["record_offset"], r["sales_price"], r["reason"]) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert got == [(1, 9, "dated_after_message")]


@pytest.fixture
def topic_of_two_files(spark, scratch):
    """A folder whose topic table is a folder of two files with made-up messages: one late, one not a sale."""
    sold = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(0, 0, "7", "1577836800#7#5", sold + datetime.timedelta(hours=2)), (0, 1, "7", "1577836800#7#5", sold), (1, 0, None, "no sale", sold)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(2).write.parquet(f"{scratch}/sale_topic.parquet")
    return scratch


def test_late_messages_of_a_topic_kept_in_several_files(spark, topic_of_two_files):
    assert [tuple(row) for row in jobs.topic_late_messages(spark, topic_of_two_files).collect()] == [(0, 0, 1577836800, 7200)]


def test_rejects_of_a_topic_kept_in_several_files(spark, topic_of_two_files):
    found = jobs.topic_rejects(spark, topic_of_two_files).collect()
    assert [(row.topic_partition, row.record_offset, row.record_value) for row in found] == [(1, 0, "no sale")]


def test_micro_batches_do_not_broadcast_the_customer_states(spark, scratch):
    from tillroll.operators.enrich import join_sales_state
    from tillroll.streaming.rollup_sink import snapshot_states

    states = snapshot_states(spark, spark.createDataFrame([(1, "CA")], "customer_id INT, state STRING"), f"{scratch}/rollup")
    joined = join_sales_state(spark.createDataFrame([(1, 5), (2, 7)], "customer_id INT, sales_price BIGINT"), states)
    assert {(row.state, row.sales_price) for row in joined.collect()} == {("CA", 5), ("null", 7)}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
