"""State changes, moved sales, retention, mending and forecasts: against DuckDB, brute force and their laws."""

from __future__ import annotations

import datetime
import random

import pytest

from tests.conftest import assert_same, duck_for, lines_frame
from tillroll import duckdb_sql, jobs
from tillroll.operators import outlook, timeline
from tillroll.operators.rollup import sales_rollup
from tillroll.operators.validate import ingest_customers, ingest_sales
from tillroll.plans import storage
from tillroll.plans.mending import mend_feeds

KEY = ["state", "level", "year", "month", "day", "hour"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job, sql", [
    (jobs.moved_sales, duckdb_sql.SALES_BY_STATE_WHEN_SOLD),
    (jobs.returning_customers, duckdb_sql.RETURNING_CUSTOMERS),
    (jobs.sales_after_refunds, duckdb_sql.MONTHLY_SALES_AFTER_REFUNDS),
    (jobs.mended_yearly_sales, duckdb_sql.YEARLY_SALES_BEFORE_AND_AFTER_MENDING),
])
def test_jobs_match_duckdb(spark, folder, job, sql):
    assert_same(job(spark, folder), duck_for(folder), sql)


def replay(rows) -> dict:
    """The table that a consumer holds after applying the changes in order."""
    held: dict = {}
    for row in sorted(rows, key=lambda r: r.landed_at):
        group = tuple(row[k] for k in KEY)
        if row.change == "delete":
            del held[group]  # fails unless the group was there
        else:
            held[group] = row.sales
    return held


def test_changes_rebuild_the_rollup(spark, folder):
    held = replay(jobs.state_changes_of_rollup(spark, folder).collect())
    want = {tuple(row[:-1]): row.sales for row in jobs.sales_rollup(spark, folder).select(*KEY, "sales").collect()}
    assert held == want


def test_every_batch_changes_just_what_it_touches(spark):
    """Made-up lines of three customers, one of which holds most sales and keeps moving."""
    draw = random.Random(4)
    day = lambda n: datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)
    customers = [(i, "c", day(draw.randrange(8)), f"{draw.choice([1, 1, 2])}#n#s#c#{draw.choice(['CA', 'NY', 'null'])}#1") for i in range(12)]
    sales = [(i, "s", day(draw.randrange(8)), f"{draw.randrange(3) * 3600}#{draw.choice([1, 1, 1, 2, 3])}#{draw.choice([-5, 0, 5])}") for i in range(40)]
    schema = "line_id BIGINT, source_file STRING, landed_at TIMESTAMP, line STRING"
    people = ingest_customers(spark.createDataFrame(customers, schema))
    sold = ingest_sales(spark.createDataFrame(sales, schema))
    changes = timeline.rollup_state_changes(people, sold).collect()
    before: dict = {}
    for n in range(8):
        landed = lambda rows: spark.createDataFrame([r for r in rows if r[2] <= day(n)] or [(0, "", day(0), "")], schema)
        latest = ingest_customers(landed(customers)).groupBy("customer_id").agg({"line_id": "max"}).withColumnRenamed("max(line_id)", "line_id")
        states = people.join(latest, ["customer_id", "line_id"]).select("customer_id", "state")
        now = {tuple(r[:-1]): r.sales for r in sales_rollup(ingest_sales(landed(sales)), states).select(*KEY, "sales").collect()}
        want = {(k, "upsert", v) for k, v in now.items() if before.get(k, "none") != v} | {(k, "delete", None) for k in before if k not in now}
        at = day(n).timestamp()
        assert {(tuple(r[k] for k in KEY), r.change, r.sales) for r in changes if r.landed_at.timestamp() == at} == want
        before = now


def test_mending_changes_only_what_is_plain(spark, scratch):
    customers = lines_frame(spark, ["1#n#s#c#CA#12345", " 1 #n#s#c#NY#12345-6789", "2#n#s#c#TX#1234-5678", "2#n#s#c#TX"], source="c")
    sales = lines_frame(spark, ["0#1#100", "0#1#$-19.99\r", "0 # 1#5.5", "\t0#1#+7.00", "0#1#", "0#1#1,000.00", "", "0#1#$7"], source="s")
    assert [tuple(r) for r in mend_feeds(spark, customers, sales, scratch).orderBy("state").collect()] == [("CA", 1970, 100, None), ("NY", 1970, None, -1199)]
    mended = storage.read_committed(spark, f"{scratch}/mended", commit_table=scratch)
    kept = storage.read_committed(spark, f"{scratch}/quarantine", commit_table=scratch)
    assert {(r.feed, r.line_id, r.line) for r in mended.collect()} == {
        ("customer", 1, " 1 #n#s#c#NY#12345-6789"), ("sales", 1, "0#1#$-19.99\r"), ("sales", 3, "\t0#1#+7.00"),
    }
    assert kept.count() == 7


def test_forecasts_repeat_what_repeats(spark):
    """Made-up totals: one state repeats itself, one grows, one has a single odd month."""
    months = [(year, month) for year in (2016, 2017, 2018) for month in range(1, 13)]
    rows = [("CA", y, m, 100 * m) for y, m in months] + [("up", y, m, 10 * m * (y - 2015)) for y, m in months]
    rows += [("", 2017, 5, -3), ("CA", 2019, 1, 10**12), ("CA", 2015, 1, 10**12), ("late", 2019, 1, 5)]
    monthly = spark.createDataFrame(rows, "state string, year int, month int, sales bigint")
    found = {(r.state, r.year, r.month): r for r in outlook.state_sales_forecast(monthly, 2016).collect()}
    assert set(found) == {(state, 2019, month) for state in ("CA", "up", "") for month in (1, 2, 3)}
    assert all(abs(found["CA", 2019, m].forecast - 100 * m) < 1e-6 for m in (1, 2, 3))
    assert all(found["up", 2019, m].forecast > 30 * m and found["up", 2019, m].method == "last_year_grown" for m in (1, 2, 3))
    assert outlook.state_sales_forecast(monthly.where("false"), 2016).count() == 0
