"""Exactly-once application of streaming micro-batches to a kept rollup table.

Each micro-batch is a bounded DataFrame, so it runs through the same batch
operators as the batch jobs: sales are summed per customer and hour before
the join with the customer states, then rolled up to five grains. Only these
totals are appended, so a micro-batch costs what it holds, however large the
rollup has become; reading adds the totals of all batches up.

The table's commit log records the stream and its epoch id with every batch.
If Spark replays an epoch after a failure, the epoch is found in the log and
skipped, so nothing is counted twice; if the job died before the commit, the
half-written batch is invisible and the replay redoes it. A stream is known
by its checkpoint folder: every new checkpoint numbers its epochs from 0 again,
and several streams may feed one table in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import rollup
from tillroll.plans import storage

ROLLUP_KEY = ["state", "level", "year", "month", "day", "hour"]
ROLLUP_SCHEMA = "state STRING, level INT, year INT, month INT, day INT, hour INT, sales BIGINT"
STATE_SCHEMA = "customer_id INT, state STRING"


def snapshot_states(spark: SparkSession, states: DataFrame, table: str) -> DataFrame:
    """Store the customer states once and return them read back from storage.

    A stream joins every micro-batch with the states; reading a stored
    snapshot keeps that join from recomputing the states from raw lines each
    time. The join is a shuffle join: a broadcast would bring all customers to
    Spark's driver again with every micro-batch.
    """
    folder = f"{table.rstrip('/')}/state_snapshot"
    batch = storage.new_batch_id()
    storage.write_batch(states.select("customer_id", "state"), folder, batch)
    storage.commit(spark, folder, batch)
    return storage.read_latest(spark, folder, STATE_SCHEMA).hint("merge")


def _epoch_done(spark: SparkSession, table: str, stream: str, epoch_id: int) -> bool:
    commits = storage.read_commits(spark, table)
    if commits is None or "stream" not in commits.columns:
        return False
    return not storage.is_empty(commits.where((F.col("stream") == stream) & (F.col("epoch_id") == epoch_id)))


def _commit_epoch(spark: SparkSession, table: str, batch: str, stream: str, epoch_id: int) -> None:
    epoch = spark.range(1).select(F.lit(stream).alias("stream"), F.lit(epoch_id).alias("epoch_id"))
    storage.commit(spark, table, batch, epoch)


def apply_rejects_batch(
    spark: SparkSession, rejects: DataFrame, table: str, stream: str, epoch_id: int
) -> None:
    """Append one micro-batch of rejected rows to ``table``, once per epoch of ``stream``."""
    if _epoch_done(spark, table, stream, epoch_id):
        return
    batch = storage.new_batch_id()
    storage.write_batch(rejects, table, batch)
    _commit_epoch(spark, table, batch, stream, epoch_id)


def apply_sales_batch(
    spark: SparkSession, sales: DataFrame, states: DataFrame, table: str, stream: str, epoch_id: int
) -> None:
    """Add one micro-batch of typed valid sales to the rollup kept in ``table``, once per epoch of ``stream``."""
    if _epoch_done(spark, table, stream, epoch_id):
        return
    delta = rollup.rollup_from_hours(rollup.state_hour_sales(sales, states))
    batch = storage.new_batch_id()
    storage.write_batch(delta, table, batch)
    _commit_epoch(spark, table, batch, stream, epoch_id)


def read_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The rollup over all committed micro-batches: ``state, level, year, month, day, hour, sales``."""
    deltas = storage.read_committed(spark, table)
    if deltas is None:
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return deltas.groupBy(*ROLLUP_KEY).agg(F.sum("sales").alias("sales"))
