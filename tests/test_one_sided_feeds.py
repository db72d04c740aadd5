"""Kept tables when a feed is clean, without a valid line, or has not delivered yet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_frame
from tillroll.operators.ordering import next_in_key_order
from tillroll.plans import batch, storage

CUSTOMERS = ["1#Ann#Street 1#Town#CA#90001", "2#Bo#Street 2#Town#NY#10001"]
SALES = ["1451606400#1#5", "1451606400#2#7"]


@pytest.mark.parametrize("customers, sales", [(CUSTOMERS, SALES), ([], SALES), (CUSTOMERS, []), (CUSTOMERS, ["bad"]), ([], [])])
def test_rollup_table_follows_its_feeds(spark, scratch, customers, sales):
    table, rejects = f"{scratch}/rollup", f"{scratch}/rejects"
    batch.build_rollup_table(spark, lines_frame(spark, CUSTOMERS), lines_frame(spark, SALES), table, rejects)
    rebuilt = batch.build_rollup_table(spark, lines_frame(spark, customers), lines_frame(spark, sales), table, rejects)
    total = rebuilt.where("year IS NULL").agg(F.sum("sales")).first()[0]
    assert total == (12 if sales == SALES else None)


def test_a_table_replaced_by_no_rows_is_empty(spark, scratch):
    for number, rows in enumerate((spark.range(3), spark.range(0))):
        storage.write_batch(rows, scratch, f"{number}")
        storage.commit(spark, scratch, f"{number}")
        assert storage.read_latest(spark, scratch).count() == rows.count()
    assert storage.read_committed(spark, scratch).count() == 3


def test_sales_and_customers_may_arrive_in_either_order(spark, scratch):
    nothing = lines_frame(spark, [])
    customers, sales = lines_frame(spark, CUSTOMERS, source="c"), lines_frame(spark, SALES, source="s")
    for name, first in (("sales", (nothing, sales)), ("customers", (customers, nothing))):
        batch.update_rollup(spark, *first, f"{scratch}/{name}")
        kept = batch.update_rollup(spark, customers, sales, f"{scratch}/{name}")
        assert {tuple(row) for row in kept.where("year IS NULL").select("state", "sales").collect()} == {("CA", 5), ("NY", 7)}


def test_next_row_of_a_key_cut_into_pieces(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("o"), F.lit("x").alias("other"))
    got = next_in_key_order(rows.withColumn("v", F.col("o")), "k", "o", ["v"], piece=700)
    assert got.where("next_v <= o").count() == 0
    assert got.where("next_v IS NULL").count() == rows.select("k").distinct().count()


def test_deliveries_are_loaded_once(spark, scratch):
    first = lines_frame(spark, [*SALES, "bad"], source="first")
    both = first.unionByName(lines_frame(spark, SALES, source="second"))
    for landed, rows in ((first, 2), (first, 2), (both, 4), (both, 4)):
        assert batch.load_sales(spark, landed, f"{scratch}/sales", f"{scratch}/rejects").count() == rows


def test_only_lines_since_the_earliest_new_delivery_are_scanned(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/sale_feed.parquet")
    newest = lines.select(F.lit("sales").alias("feed"), "source_file", "landed_at").orderBy(F.desc("landed_at")).limit(1)
    chosen = storage.lines_of(lines, newest, "sales")
    assert "GreaterThanOrEqual(landed_at" in chosen._jdf.queryExecution().executedPlan().toString()
    assert chosen.count() == lines.join(newest, ["source_file", "landed_at"], "left_semi").count() > 0
