"""Table-keeping jobs: idempotent reruns, invisible half-done batches, waves equal one batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck_for, spark_rows
from tillroll import duckdb_sql
from tillroll.plans import batch as plans
from tillroll.plans import storage
from tillroll.sources.feeds import customer_feed, sale_feed


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def con(folder):
    return duck_for(folder)


def _waves(df, cutoffs):
    """Rows landed by each cutoff: what had arrived at successive run times."""
    return [df.where(F.col("landed_at") <= F.lit(c)) for c in cutoffs] + [df]


def _cutoffs(spark, folder, n=3):
    sales = sale_feed(spark, folder)
    qs = sales.select(F.unix_seconds("landed_at").alias("t")).approxQuantile("t", [i / (n + 1) for i in range(1, n + 1)], 0.0)
    import datetime
    return [datetime.datetime.fromtimestamp(q, tz=datetime.timezone.utc) for q in qs]


def test_incremental_waves_equal_the_batch_rollup(spark, folder, con, scratch):
    cuts = _cutoffs(spark, folder)
    state = f"{scratch}/inc"
    for cust, sales in zip(_waves(customer_feed(spark, folder), cuts), _waves(sale_feed(spark, folder), cuts)):
        result = plans.update_rollup(spark, cust, sales, state)
    assert_same(result, con, duckdb_sql.SALES_ROLLUP)
    # Running again with nothing new changes nothing.
    again = plans.update_rollup(spark, customer_feed(spark, folder), sale_feed(spark, folder), state)
    assert_same(again, con, duckdb_sql.SALES_ROLLUP)


def test_incremental_moves_earlier_sales_to_the_new_state(spark, scratch):
    from tests.conftest import lines_frame
    import datetime
    # Made-up feeds: customer 1 starts in CA and moves to NY in a later delivery.
    t0 = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    t1 = datetime.datetime(2020, 1, 2, tzinfo=datetime.timezone.utc)
    c0 = lines_frame(spark, ["1#n#s#c#CA#1"], 0, "c0").withColumn("landed_at", F.lit(t0))
    s0 = lines_frame(spark, ["0#1#10", "0#2#5"], 0, "s0").withColumn("landed_at", F.lit(t0))
    c1 = lines_frame(spark, ["1#n#s#c#NY#1", "2#n#s#c#TX#1"], 10, "c1").withColumn("landed_at", F.lit(t1))
    state = f"{scratch}/move"
    first = {(r["state"], r["level"]): r["sales"] for r in plans.update_rollup(spark, c0, s0, state).collect()}
    assert first[("CA", 0)] == 10 and first[("null", 0)] == 5
    second = plans.update_rollup(spark, c0.unionByName(c1), s0, state).collect()
    got = {(r["state"], r["level"]): r["sales"] for r in second}
    assert got[("NY", 0)] == 10 and got[("TX", 0)] == 5
    assert not any(r["state"] in ("CA", "null") for r in second)
    changes = storage.read_latest(spark, f"{state}/changes", commit_table=state).collect()
    ops = {(r["state"], r["level"]): r["op"] for r in changes}
    assert ops[("CA", 0)] == "delete" and ops[("null", 0)] == "delete"
    assert ops[("NY", 0)] == "upsert" and ops[("TX", 0)] == "upsert"


def test_half_written_batch_stays_invisible(spark, scratch):
    table = f"{scratch}/t"
    storage.write_batch(spark.range(3), table, "b1")
    storage.commit(spark, table, "b1")
    storage.write_batch(spark.range(100), table, "b2")  # never committed: a crash
    assert storage.read_committed(spark, table).count() == 3
    assert storage.read_latest(spark, table).count() == 3


def test_state_merge_in_waves_and_reruns(spark, folder, con, scratch):
    cuts = _cutoffs(spark, folder)
    table = f"{scratch}/states"
    for cust in _waves(customer_feed(spark, folder), cuts):
        result = plans.merge_customer_states(spark, cust, table)
    result = plans.merge_customer_states(spark, customer_feed(spark, folder), table)
    assert_same(result, con, duckdb_sql.CUSTOMER_STATE_TABLE)


def test_history_merge_in_waves(spark, folder, con, scratch):
    cuts = _cutoffs(spark, folder)
    table = f"{scratch}/history"
    for cust in _waves(customer_feed(spark, folder), cuts):
        result = plans.merge_customer_history(spark, cust, table)
    assert_same(result, con, duckdb_sql.CUSTOMER_STATE_HISTORY)


def test_sales_load_is_idempotent_and_partitioned(spark, folder, con, scratch):
    cuts = _cutoffs(spark, folder)
    table, quarantine = f"{scratch}/sales", f"{scratch}/quarantine"
    for sales in _waves(sale_feed(spark, folder), cuts):
        result = plans.load_sales(spark, sales, table, quarantine)
    result = plans.load_sales(spark, sale_feed(spark, folder), table, quarantine)
    assert_same(result, con, duckdb_sql.SALES_TABLE)
    import os
    assert any(name.startswith("year=") for name in os.listdir(f"{table}/data"))
    rejected = storage.read_committed(spark, quarantine, commit_table=table).count()
    assert rejected == con.execute(
        f"SELECT count(*) FROM ({duckdb_sql.REJECTED_LINES}) WHERE feed = 'sales'").fetchone()[0]


def test_quarantine_appends_each_line_once(spark, folder, con, scratch):
    cuts = _cutoffs(spark, folder)
    table = f"{scratch}/q"
    for cust, sales in zip(_waves(customer_feed(spark, folder), cuts), _waves(sale_feed(spark, folder), cuts)):
        result = plans.quarantine_rejects(spark, cust, sales, table)
    assert_same(result, con, duckdb_sql.QUARANTINED_LINES)


def test_rollup_table_replaces_contents(spark, folder, con, scratch):
    args = (spark, customer_feed(spark, folder), sale_feed(spark, folder), f"{scratch}/r", f"{scratch}/q")
    plans.build_rollup_table(*args)
    result = plans.build_rollup_table(*args)
    assert_same(result, con, duckdb_sql.SALES_ROLLUP)
    assert spark_rows(result)[1] == spark_rows(storage.read_latest(spark, f"{scratch}/r").drop("batch_id"))[1]


def test_reconciliation_is_stored_before_the_rollup_and_can_stop_it(spark, folder, con, scratch):
    from tillroll.sources.feeds import feed_manifest

    args = (spark, feed_manifest(spark, folder), customer_feed(spark, folder), sale_feed(spark, folder))
    findings = plans.reconcile_then_build_rollup(*args, f"{scratch}/ok")
    assert_same(findings, con, duckdb_sql.MANIFEST_CHECK)
    assert storage.read_latest(spark, f"{scratch}/ok/rollup").count() > 0
    statuses = {r["status"] for r in findings.select("status").distinct().collect()}
    stop = tuple(s for s in statuses if s != "ok")
    if stop:
        with pytest.raises(plans.DeliveryMismatch):
            plans.reconcile_then_build_rollup(*args, f"{scratch}/stop", stop_on=stop)
        assert storage.read_latest(spark, f"{scratch}/stop/reconciliation").count() > 0
        assert storage.read_commits(spark, f"{scratch}/stop/rollup") is None


def _stop_at_commit(monkeypatch):
    """Make the next commit fail, as if the job were stopped just before it."""
    def stopped(*args, **kwargs):
        raise RuntimeError("stopped before commit")
    monkeypatch.setattr(storage, "commit", stopped)


def test_incremental_rerun_after_a_stop_counts_nothing_twice(spark, folder, con, scratch, monkeypatch):
    state = f"{scratch}/inc"
    cust, sales = customer_feed(spark, folder), sale_feed(spark, folder)
    commit = storage.commit
    _stop_at_commit(monkeypatch)
    with pytest.raises(RuntimeError):
        plans.update_rollup(spark, cust, sales, state)
    monkeypatch.setattr(storage, "commit", commit)
    assert_same(plans.update_rollup(spark, cust, sales, state), con, duckdb_sql.SALES_ROLLUP)
    quarantined = storage.read_committed(spark, f"{state}/quarantine", commit_table=state).count()
    assert quarantined == con.execute(f"SELECT count(*) FROM ({duckdb_sql.REJECTED_LINES})").fetchone()[0]


def test_sales_load_rerun_after_a_stop_loads_each_line_once(spark, folder, con, scratch, monkeypatch):
    table, quarantine = f"{scratch}/sales", f"{scratch}/q"
    commit = storage.commit
    _stop_at_commit(monkeypatch)
    with pytest.raises(RuntimeError):
        plans.load_sales(spark, sale_feed(spark, folder), table, quarantine)
    monkeypatch.setattr(storage, "commit", commit)
    assert_same(plans.load_sales(spark, sale_feed(spark, folder), table, quarantine), con, duckdb_sql.SALES_TABLE)
    rejected = storage.read_committed(spark, quarantine, commit_table=table).count()
    assert rejected == con.execute(
        f"SELECT count(*) FROM ({duckdb_sql.REJECTED_LINES}) WHERE feed = 'sales'").fetchone()[0]


def test_state_merge_rerun_after_a_stop(spark, folder, con, scratch, monkeypatch):
    table = f"{scratch}/states"
    commit = storage.commit
    _stop_at_commit(monkeypatch)
    with pytest.raises(RuntimeError):
        plans.merge_customer_states(spark, customer_feed(spark, folder), table)
    monkeypatch.setattr(storage, "commit", commit)
    assert_same(plans.merge_customer_states(spark, customer_feed(spark, folder), table), con,
                duckdb_sql.CUSTOMER_STATE_TABLE)
