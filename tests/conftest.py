"""Shared fixtures: one local Spark session, the test-data folder and DuckDB helpers."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_TABLES = ("customer_feed", "sale_feed", "sale_topic", "feed_manifest")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A zone with daylight saving: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-work-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the feed tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, str) and value.startswith("+"):
        return value[1:]
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``df`` with timestamps made comparable across engines.

    Instants (TIMESTAMP) become epoch microseconds; wall-clock times
    (TIMESTAMP_NTZ) become text, which also covers years beyond 9999.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(f"unix_micros(`{field.name}`) AS `{field.name}`")
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(f"CAST(`{field.name}` AS STRING) AS `{field.name}`")
        else:
            cols.append(f"`{field.name}`")
    rows = df.selectExpr(*cols).collect()
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of a DuckDB statement, normalised like :func:`spark_rows`."""
    described = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    exprs = []
    for name, kind, *_ in described:
        kind = str(kind).upper()
        if kind.startswith("TIMESTAMP WITH TIME ZONE") or kind == "TIMESTAMPTZ":
            exprs.append(f'epoch_us("{name}") AS "{name}"')
        elif kind.startswith("TIMESTAMP"):
            exprs.append(f"strftime(\"{name}\", '%Y-%m-%d %H:%M:%S') AS \"{name}\"")
        else:
            exprs.append(f'"{name}"')
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    cols = [d[0] for d in described]
    return cols, sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols
    if srows != drows:
        only_spark = [r for r in srows if r not in set(drows)][:5]
        only_duck = [r for r in drows if r not in set(srows)][:5]
        raise AssertionError(
            f"{len(srows)} vs {len(drows)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )


def lines_frame(spark: SparkSession, lines: list[str], start: int = 0, source: str = "f.txt") -> DataFrame:
    """A feed frame (line_id, source_file, landed_at, line) over the given lines."""
    landed = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame(
        [(start + i, source, landed, line) for i, line in enumerate(lines)],
        "line_id BIGINT, source_file STRING, landed_at TIMESTAMP, line STRING",
    )
