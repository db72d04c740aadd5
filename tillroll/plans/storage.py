"""Restart-safe table layout: batch-partitioned data made visible by a commit log.

A table is a folder with two Parquet datasets:

* ``data/``    -- rows, partitioned by ``batch_id`` (after any other partition columns);
* ``commits/`` -- one row per committed batch (plus whatever the job records
  about it, such as the deliveries it consumed).

A job writes its batch's rows first and appends the commit rows last. Readers
only see rows whose ``batch_id`` has a commit, so a job that dies half-way
leaves files no reader ever sees, and its rerun -- which gets a new batch id --
neither loses nor doubles anything. Nothing is ever deleted or overwritten.
Batch ids sort in creation order, so "the latest committed batch" is well
defined for tables that are replaced as a whole on every run.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def new_batch_id() -> str:
    """A fresh batch id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Shared folder for tables and checkpoints: ``work_dir`` or the session's checkpoint folder.

    On a cluster this must be storage every executor can reach, which is what
    ``spark.checkpoint.dir`` names.
    """
    if work_dir:
        return work_dir.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("no work folder: pass work_dir or set spark.checkpoint.dir")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str, work_dir: str | None = None) -> str:
    """A folder under the work folder that no earlier run used."""
    return f"{work_folder(spark, work_dir)}/tillroll-runs/{name}/{new_batch_id()}"


def data_path(table: str) -> str:
    return f"{table.rstrip('/')}/data"


def commits_path(table: str) -> str:
    return f"{table.rstrip('/')}/commits"


def writes_path(table: str) -> str:
    return f"{table.rstrip('/')}/writes"


def write_batch(
    df: DataFrame, table: str, batch_id: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Append ``df`` as batch ``batch_id`` (not yet visible to readers).

    The columns are noted beside the data, since a batch without rows leaves no file to read them from.
    """
    out = df.withColumn("batch_id", F.lit(batch_id))
    if partition_by:
        # Few files per partition value; Spark still splits large ones over several tasks.
        out = out.hint("rebalance", *partition_by)
    out.write.mode("append").partitionBy(*partition_by, "batch_id").parquet(data_path(table))
    note = df.sparkSession.createDataFrame([(batch_id, out.schema.json())], "batch_id STRING, columns STRING")
    note.coalesce(1).write.mode("append").parquet(writes_path(table))


def commit(spark: SparkSession, table: str, batch_id: str, details: DataFrame | None = None) -> None:
    """Make batch ``batch_id`` visible; ``details`` rows (e.g. deliveries) are recorded with it."""
    rows = details if details is not None else spark.range(1).select()
    rows.withColumn("batch_id", F.lit(batch_id)).withColumn(
        "committed_at", F.current_timestamp()
    ).coalesce(1).write.mode("append").parquet(commits_path(table))


def read_commits(spark: SparkSession, table: str) -> DataFrame | None:
    """All commit rows of ``table``, or None before its first commit."""
    try:
        return spark.read.parquet(commits_path(table))
    except AnalysisException:
        return None


def _newest_write(spark: SparkSession, table: str, commits: DataFrame | None) -> tuple[str, T.StructType] | None:
    """Newest committed batch that wrote ``table``, with or without rows, and its columns."""
    if commits is None:
        return None
    try:
        writes = spark.read.parquet(writes_path(table))
    except AnalysisException:
        return None
    seen = writes.join(commits.select("batch_id").distinct(), "batch_id", "left_semi")
    newest = seen.agg(F.max(F.struct("batch_id", "columns")).alias("w")).first()["w"]
    return newest and (newest["batch_id"], T.StructType.fromJson(json.loads(newest["columns"])))


def _read_data(spark: SparkSession, table: str, columns: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(columns).parquet(data_path(table))
    except AnalysisException:  # no batch had any row
        return spark.createDataFrame([], columns)


def read_batch(like: DataFrame, table: str, batch_id: str) -> DataFrame:
    """The rows that ``write_batch`` stored for ``like``, which need not be committed yet."""
    columns = like.withColumn("batch_id", F.lit(batch_id)).schema
    return _read_data(like.sparkSession, table, columns).where(F.col("batch_id") == batch_id).select(*like.columns)


def read_committed(
    spark: SparkSession, table: str, commit_table: str | None = None
) -> DataFrame | None:
    """Rows of every committed batch (with ``batch_id``), or None when nothing is committed.

    ``commit_table`` names the table whose commit log decides visibility when
    several tables are committed together (default: ``table`` itself).
    """
    commits = read_commits(spark, commit_table or table)
    if commits is None:
        return None
    newest = _newest_write(spark, table, commits)
    if newest is None:
        return None
    batches = commits.select("batch_id").distinct()
    return _read_data(spark, table, newest[1]).join(batches, "batch_id", "left_semi")


def latest_batch(spark: SparkSession, table: str) -> str | None:
    """Id of the newest committed batch (a single scalar from the small commit log)."""
    commits = read_commits(spark, table)
    if commits is None:
        return None
    row = commits.agg(F.max("batch_id").alias("b")).first()
    return row["b"] if row else None


def read_latest(
    spark: SparkSession,
    table: str,
    empty_schema: str | None = None,
    commit_table: str | None = None,
) -> DataFrame | None:
    """Rows of the newest committed batch that wrote ``table``, for tables replaced as a whole.

    Returns an empty frame of ``empty_schema`` (or None) before the first commit.
    """
    newest = _newest_write(spark, table, read_commits(spark, commit_table or table))
    if newest is None:
        return spark.createDataFrame([], empty_schema) if empty_schema else None
    batch_id, columns = newest
    return _read_data(spark, table, columns).where(F.col("batch_id") == batch_id).drop("batch_id")


def plan_batch(spark: SparkSession, table: str, batch_id: str, deliveries: DataFrame) -> DataFrame:
    """Fix the deliveries a batch will consume by writing their (small) list first.

    Later steps read the list back, so files that land while the batch runs
    are left for the next batch instead of being half-processed.
    """
    path = f"{table.rstrip('/')}/pending/batch_id={batch_id}"
    deliveries.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows (reads at most one row)."""
    return df.limit(1).count() == 0


def new_deliveries(
    spark: SparkSession, table: str, lines: DataFrame, feed: str
) -> DataFrame:
    """Distinct ``feed, source_file, landed_at`` of ``lines`` not yet committed to ``table``."""
    deliveries = lines.select(F.lit(feed).alias("feed"), "source_file", "landed_at").distinct()
    commits = read_commits(spark, table)
    if commits is None or "source_file" not in commits.columns:
        return deliveries
    done = commits.select("feed", "source_file", "landed_at")
    return deliveries.join(done, ["feed", "source_file", "landed_at"], "left_anti")


def lines_of(lines: DataFrame, pending: DataFrame, feed: str) -> DataFrame:
    """The rows of ``lines`` that belong to the ``feed`` deliveries listed in ``pending``.

    Lines that landed before the earliest of them are left out in the scan, which skips their files.
    """
    chosen = pending.where(F.col("feed") == feed).select("source_file", "landed_at")
    earliest = chosen.agg(F.min("landed_at").cast("string")).first()[0]
    since = F.lit(earliest).cast(chosen.schema["landed_at"].dataType)
    return lines.where(F.col("landed_at") >= since).join(chosen, ["source_file", "landed_at"], "left_semi")
