"""Approximate jobs against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import insights
from tillroll.operators.rollup import ROLLUP_COLUMNS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_customer_estimates_within_five_percent(spark, folder):
    exact = jobs.sales_with_state(spark, folder).groupBy(
        "state", F.year(F.timestamp_seconds("epoch_seconds")).alias("year")
    ).agg(F.count_distinct("customer_id").alias("exact"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    est = jobs.estimated_customers_per_state_year(spark, folder)
    joined = est.join(exact, ["state", "year"], "full").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert joined
    for r in joined:
        assert r["exact"] is not None and r["customers_estimate"] is not None
        assert abs(r["customers_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_heavy_customers_match_brute_force(spark, folder):
    sales = jobs.typed_sales(spark, folder)
    total = sales.count()
    exact = {r["customer_id"]: r["n"] / total for r in sales.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    got = {r["customer_id"]: r["share_estimate"] for r in jobs.heavy_customers(spark, folder).collect()}
    must = {c for c, s in exact.items() if s >= 0.01}
    assert must <= set(got)
    for c, share in got.items():
        assert exact[c] >= 0.005
        assert abs(share - exact[c]) <= 0.1 * exact[c]


def test_full_sample_reproduces_the_rollup(spark, folder):
    sales = jobs.valid_sales(spark, folder)
    states = jobs.customer_states(spark, folder)
    full = insights.sampled_sales_rollup(sales, states, fraction=1.0).select(
        *ROLLUP_COLUMNS[:-1], F.col("sales_estimate").alias("sales"))
    exact = jobs.sales_rollup(spark, folder)
    assert full.exceptAll(exact).count() == 0 and exact.exceptAll(full).count() == 0


def test_sample_estimates_scale_back_up(spark, folder):
    sales = jobs.valid_sales(spark, folder)
    states = jobs.customer_states(spark, folder)
    est = insights.sampled_sales_rollup(sales, states, fraction=0.5).where("level = 0")
    lines = est.agg(F.sum("sampled_lines")).first()[0]
    assert 0.4 * sales.count() < lines < 0.6 * sales.count()


def test_heavy_customers_when_one_holds_a_third_of_all_lines(spark):
    # Made-up sales: customer 1 has a third of the lines, customers 2-4 about 2% each,
    # and the rest are spread thinly over many customers.
    n = 30000
    df = spark.range(n, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit(1))
        .when(F.col("id") % 50 == 1, F.lit(2))
        .when(F.col("id") % 50 == 2, F.lit(3))
        .when(F.col("id") % 50 == 4, F.lit(4))
        .otherwise((F.col("id") % 9973) + 100)
        .cast("int").alias("customer_id"),
        F.col("id").alias("epoch_seconds"),
        F.lit(1).cast("bigint").alias("sales_price"),
    )
    exact = {r["customer_id"]: r["n"] / n for r in df.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    got = {r["customer_id"]: r["share_estimate"] for r in insights.approx_heavy_customers(df).collect()}
    assert {c for c, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[c] >= 0.005 and abs(s - exact[c]) <= 0.1 * exact[c] for c, s in got.items())
    assert abs(got[1] - 1 / 3) < 0.01


def test_sampled_rollup_does_not_depend_on_partitions(spark, folder):
    sales = jobs.valid_sales(spark, folder)
    states = jobs.customer_states(spark, folder)
    a = insights.sampled_sales_rollup(sales, states, fraction=0.2, seed=5)
    b = insights.sampled_sales_rollup(sales.repartition(7), states, fraction=0.2, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
