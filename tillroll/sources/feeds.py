"""Landed feed tables: one Parquet table per feed under a common root folder.

``customer_feed`` and ``sale_feed`` hold one row per delivered line
(``line_id``, ``source_file``, ``landed_at``, ``line``), where ``line_id``
ascends in delivery order. ``sale_topic`` holds sale messages read from a
topic and ``feed_manifest`` the senders' announcements of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (local path or URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Most tasks a single scan split is dealt over when spreading (see spread_lines).
SPREAD_PER_SPLIT = 8


def spread_lines(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over more tasks when it yields too few splits to keep cores busy.

    Parsing and validating lines is CPU work per row. A feed landed as one
    unsplittable file would put all of it in a single task, so such a scan
    is dealt round-robin over ``min_partitions`` tasks -- by default the
    cluster's default parallelism, but never more than ``SPREAD_PER_SPLIT``
    tasks per split, so a small delivery is not scattered over thousands of
    tiny tasks. Scans that already have enough splits -- any large feed --
    are left as they are and cost no extra shuffle.
    """
    splits = df.rdd.getNumPartitions()
    wanted = min_partitions or min(
        df.sparkSession.sparkContext.defaultParallelism, max(splits, 1) * SPREAD_PER_SPLIT
    )
    if splits < wanted:
        return df.repartition(int(wanted))
    return df


def small_tasks(spark: SparkSession, root: str, name: str) -> int:
    """How many tasks to deal the lines of a feed table over where each must hold its lines in memory.

    The number grows with the table, so a task's share does not.
    """
    return spark.read.parquet(table_path(root, name)).rdd.getNumPartitions() * SPREAD_PER_SPLIT


def read_feed_table(
    spark: SparkSession, root: str, name: str, min_partitions: int | None = None
) -> DataFrame:
    """Read one feed table with at least ``min_partitions`` tasks (see :func:`spread_lines`).

    Columns are pruned and filters pushed down to the scan as usual.
    """
    return spread_lines(spark.read.parquet(table_path(root, name)), min_partitions)


def customer_feed(spark: SparkSession, root: str) -> DataFrame:
    """Customer master lines: line_id, source_file, landed_at, line."""
    return read_feed_table(spark, root, "customer_feed")


def sale_feed(spark: SparkSession, root: str) -> DataFrame:
    """Point-of-sale lines: line_id, source_file, landed_at, line."""
    return read_feed_table(spark, root, "sale_feed")


def sale_topic(spark: SparkSession, root: str) -> DataFrame:
    """Sale messages: topic_partition, record_offset, record_key, record_value, record_time."""
    return read_feed_table(spark, root, "sale_topic")


def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Delivery announcements: delivery_id, feed, source_file, announced_at, declared_lines."""
    return read_feed_table(spark, root, "feed_manifest")
