"""Laws the rollup must obey, and independence from partitioning and time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from tillroll import jobs
from tillroll.operators import rollup
from tillroll.operators.ordering import number_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_every_level_sums_to_the_valid_total(spark, folder):
    total = jobs.typed_sales(spark, folder).agg(F.sum("sales_price")).first()[0]
    per_level = {r["level"]: r["s"] for r in
                 jobs.sales_rollup(spark, folder).groupBy("level").agg(F.sum("sales").alias("s")).collect()}
    assert per_level == {level: total for level in rollup.ALL_LEVELS}


def test_each_parent_is_the_sum_of_its_children(spark, folder):
    r = jobs.sales_rollup(spark, folder)
    for level in (1, 2, 3, 4):
        parent_keys = ["state", *rollup.TIME_PARTS[: level - 1]]
        children = r.where(F.col("level") == level).groupBy(*parent_keys).agg(F.sum("sales").alias("c"))
        parents = r.where(F.col("level") == level - 1).select(*parent_keys, F.col("sales").alias("p"))
        joined = parents.join(children, parent_keys, "full")
        assert joined.where(~F.col("p").eqNullSafe(F.col("c"))).count() == 0


def test_valid_plus_rejected_lines_are_all_lines(spark, folder):
    rejected = jobs.rejected_lines(spark, folder)
    assert jobs.typed_customers(spark, folder).count() + rejected.where("feed = 'customer'").count() == \
        spark.read.parquet(f"{folder}/customer_feed.parquet").count()
    assert jobs.typed_sales(spark, folder).count() + rejected.where("feed = 'sales'").count() == \
        spark.read.parquet(f"{folder}/sale_feed.parquet").count()


def test_join_keeps_the_sale_count(spark, folder):
    assert jobs.sales_with_state(spark, folder).count() == jobs.typed_sales(spark, folder).count()


def test_expanded_levels_grouped_equal_the_rollup(spark, folder):
    expanded = jobs.sales_time_levels(spark, folder).groupBy(
        "state", "level", "year", "month", "day", "hour").agg(F.sum("sales_price").alias("sales"))
    assert spark_rows(expanded.select(*rollup.ROLLUP_COLUMNS))[1] == \
        spark_rows(jobs.sales_rollup(spark, folder))[1]


def test_result_does_not_depend_on_partitions_or_zone(spark, folder):
    base = spark_rows(jobs.sales_rollup(spark, folder))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert spark_rows(jobs.sales_rollup(spark, folder)) == base
        assert spark_rows(jobs.sale_calendar_parts(spark, folder))[1] == \
            spark_rows(jobs.sale_calendar_parts(spark, folder))[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_line_numbers_follow_the_sort(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        ((F.col("id") * 7919) % 5000).alias("k"), F.col("id").alias("v"))
    rows = number_sorted_rows(df, ["k"]).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == list(range(1, 5001))
    assert [r["k"] for r in rows] == list(range(5000))


def test_next_in_key_order_matches_lead_with_one_huge_key(spark):
    from pyspark.sql import Window
    from tillroll.operators.ordering import next_in_key_order
    # One key holds most rows, as a hot customer would.
    df = spark.range(0, 20000, numPartitions=5).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 97).alias("k"),
        ((F.col("id") * 7919) % 20011).alias("o"),
        (F.col("id") * 3).alias("v"),
    )
    got = next_in_key_order(df, "k", "o", ["v"], piece=700).select("k", "o", "next_v")
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", F.lead("v").over(w).alias("next_v"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rollup_equals_brute_force_on_skewed_odd_rows(spark):
    import datetime
    import random

    import pandas as pd

    rng = random.Random(11)
    # Made-up sales: customer 1 holds a third of the lines; prices include refunds and zeros;
    # times include pre-1970 seconds; customer 99 is unknown.
    rows = []
    for i in range(6000):
        cust = 1 if i % 3 == 0 else rng.choice([2, 3, 4, 5, 99])
        epoch = rng.choice([rng.randint(-5 * 86400, 0), rng.randint(1_450_000_000, 1_460_000_000)])
        rows.append((epoch, cust, rng.randint(-50, 500)))
    sales = spark.createDataFrame(rows, "epoch_seconds BIGINT, customer_id INT, sales_price BIGINT")
    states = spark.createDataFrame(
        [(1, "CA"), (2, "null"), (3, ""), (4, "ca"), (5, "CA")], "customer_id INT, state STRING")
    got = spark_rows(rollup.sales_rollup(sales, states))[1]

    state_of = {1: "CA", 2: "null", 3: "", 4: "ca", 5: "CA"}
    base = datetime.datetime(1970, 1, 1)
    records = []
    for epoch, cust, price in rows:
        t = base + datetime.timedelta(seconds=epoch)
        records.append((state_of.get(cust, "null"), t.year, t.month, t.day, t.hour, price))
    pdf = pd.DataFrame(records, columns=["state", "year", "month", "day", "hour", "price"])
    want = []
    for level in rollup.ALL_LEVELS:
        keys = ["state", *rollup.TIME_PARTS[:level]]
        for key, total in pdf.groupby(keys)["price"].sum().items():
            key = key if isinstance(key, tuple) else (key,)
            parts = list(key[1:]) + [None] * (4 - level)
            want.append((key[0], level, *[None if p is None else int(p) for p in parts], int(total)))
    assert got == sorted(want, key=repr)
