"""The restart-safe table layout: planned deliveries, commits and versions."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tests.conftest import lines_frame
from tillroll.plans import storage


def _landed(df, day):
    return df.withColumn("landed_at", F.lit(datetime.datetime(2020, 1, day, tzinfo=datetime.timezone.utc)))


def test_deliveries_landing_during_a_batch_wait_for_the_next(spark, scratch):
    table = f"{scratch}/t"
    first = _landed(lines_frame(spark, ["0#1#1", "0#1#2"], 0, "a.txt"), 1)
    batch = storage.new_batch_id()
    pending = storage.plan_batch(spark, table, batch, storage.new_deliveries(spark, table, first, "sales"))
    # A second file lands after the batch fixed its deliveries.
    both = first.unionByName(_landed(lines_frame(spark, ["0#1#3"], 10, "b.txt"), 2))
    assert sorted(r["line"] for r in storage.lines_of(both, pending, "sales").collect()) == ["0#1#1", "0#1#2"]
    storage.commit(spark, table, batch, pending)
    later = storage.new_deliveries(spark, table, both, "sales").collect()
    assert [(r["feed"], r["source_file"]) for r in later] == [("sales", "b.txt")]


def test_latest_version_and_committed_rows(spark, scratch):
    table = f"{scratch}/t"
    assert storage.read_commits(spark, table) is None
    assert storage.read_latest(spark, table, "id BIGINT").count() == 0
    ids = []
    for n in (2, 5):
        b = storage.new_batch_id()
        ids.append(b)
        storage.write_batch(spark.range(n), table, b)
        storage.commit(spark, table, b)
    assert ids == sorted(ids)
    assert storage.read_latest(spark, table).count() == 5
    assert storage.read_committed(spark, table).count() == 7
    assert storage.is_empty(spark.range(0)) and not storage.is_empty(spark.range(1))
