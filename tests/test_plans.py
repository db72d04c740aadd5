"""Physical plan checks: one scan of the sales, one Expand, no Python, pruned columns."""

from __future__ import annotations

import pytest

from tests.conftest import lines_frame
from tillroll import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _formatted(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_rollup_scans_each_feed_once_and_expands_once(spark, folder):
    plan = _formatted(spark, jobs.sales_rollup(spark, folder))
    assert plan.count("Expand (") == 1
    assert plan.count("sale_feed.parquet]") == 1
    assert plan.count("customer_feed.parquet]") == 1


def test_no_python_evaluation_anywhere(spark, folder):
    for job in (jobs.sales_rollup, jobs.header_first_report, jobs.rejected_lines,
                jobs.manifest_check, jobs.heavy_customers):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.sales_rollup(spark, folder))
    read_schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert read_schemas, plan
    for schema in read_schemas:
        assert "landed_at" not in schema and "source_file" not in schema


def test_sales_are_pre_aggregated_before_the_join(spark, folder):
    plan = _optimized(jobs.sales_rollup(spark, folder))
    join_at = plan.index("Join LeftOuter")
    assert "Aggregate [customer_id" in plan[join_at:], plan


def test_state_totals_never_group_by_time(spark, folder):
    plan = _optimized(jobs.sales_by_state(spark, folder))
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("hour" in line for line in groups), plan


def test_repeated_lines_are_dealt_over_more_tasks_in_larger_tables(spark, scratch):
    for files in (1, 3):
        lines = lines_frame(spark, ["1#1#1", "1#1#1", "2#1#1", "no sale"])
        lines.repartition(files, "line_id").write.parquet(f"{scratch}/{files}/sale_feed.parquet")
        found = jobs.repeated_sale_lines(spark, f"{scratch}/{files}")
        splits = spark.read.parquet(f"{scratch}/{files}/sale_feed.parquet").rdd.getNumPartitions()
        assert "hashpartitioning(line#" in (plan := found._jdf.queryExecution().toString()) and f", {8 * splits}), REPARTITION_BY_NUM" in plan
        assert [tuple(row) for row in found.collect()] == [("1#1#1", 2, 1)]


def _small_feeds(spark, folder):
    lines_frame(spark, ["1#n#s#c#CA#1"]).write.parquet(f"{folder}/customer_feed.parquet")
    lines_frame(spark, ["0#1#5", "3600#1#2", "0#2#1"]).write.parquet(f"{folder}/sale_feed.parquet")
    return 8 * spark.read.parquet(f"{folder}/sale_feed.parquet").rdd.getNumPartitions()


def test_rollup_per_delivery_is_dealt_over_more_tasks_in_larger_tables(spark, scratch):
    tasks = _small_feeds(spark, scratch)
    found = jobs.delivery_rollup_deltas(spark, scratch)
    assert f", {tasks}), REPARTITION_BY_NUM" in _plan(found)
    assert {(row.state, row.sales) for row in found.where("level = 0").collect()} == {("CA", 7), ("null", 1)}


def test_state_changes_are_dealt_over_more_tasks_in_larger_tables(spark, scratch):
    tasks = _small_feeds(spark, scratch)
    found = jobs.state_changes_of_rollup(spark, scratch)
    assert f", {tasks}), REPARTITION_BY_NUM" in _plan(found)
    assert {(row.state, row.change, row.sales) for row in found.where("level = 0").collect()} == {("CA", "upsert", 7), ("null", "upsert", 1)}
