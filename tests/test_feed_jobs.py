"""Every read-only job over the feed tables against an independent DuckDB statement."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck_for
from tillroll import duckdb_sql, jobs

CASES = [
    (jobs.typed_customers, duckdb_sql.TYPED_CUSTOMERS),
    (jobs.typed_sales, duckdb_sql.TYPED_SALES),
    (jobs.scan_valid_customer_lines, duckdb_sql.VALID_CUSTOMER_LINES),
    (jobs.scan_valid_sale_lines, duckdb_sql.VALID_SALE_LINES),
    (jobs.rejected_lines, duckdb_sql.REJECTED_LINES),
    (jobs.customer_state_lines, duckdb_sql.CUSTOMER_STATE_LINES),
    (jobs.resolved_states, duckdb_sql.RESOLVED_STATES),
    (jobs.sale_times, duckdb_sql.SALE_TIMES),
    (jobs.sale_calendar_parts, duckdb_sql.SALE_CALENDAR_PARTS),
    (jobs.sales_with_state, duckdb_sql.SALES_WITH_STATE),
    (jobs.sales_time_levels, duckdb_sql.SALES_TIME_LEVELS),
    (jobs.sales_rollup, duckdb_sql.SALES_ROLLUP),
    (jobs.sales_by_hour, duckdb_sql.SALES_BY_HOUR),
    (jobs.sales_by_day, duckdb_sql.SALES_BY_DAY),
    (jobs.sales_by_month, duckdb_sql.SALES_BY_MONTH),
    (jobs.sales_by_year, duckdb_sql.SALES_BY_YEAR),
    (jobs.sales_by_state, duckdb_sql.SALES_BY_STATE),
    (jobs.report_keys, duckdb_sql.REPORT_KEYS),
    (jobs.report_body_lines, duckdb_sql.REPORT_BODY_LINES),
    (jobs.sorted_report_keys, duckdb_sql.SORTED_REPORT_KEYS),
    (jobs.header_first_report, duckdb_sql.NUMBERED_REPORT),
    (jobs.pipe_report, duckdb_sql.PIPE_REPORT),
    (jobs.calendar_ordered_rollup, duckdb_sql.CALENDAR_ORDERED_ROLLUP),
    (jobs.latest_customer_records, duckdb_sql.LATEST_CUSTOMER_RECORDS),
    (jobs.moved_customers, duckdb_sql.MOVED_CUSTOMERS),
    (jobs.odd_state_spellings, duckdb_sql.ODD_STATE_SPELLINGS),
    (jobs.customers_with_no_sales, duckdb_sql.CUSTOMERS_WITH_NO_SALES),
    (jobs.orphan_sales, duckdb_sql.ORPHAN_SALES),
    (jobs.customer_totals, duckdb_sql.CUSTOMER_TOTALS),
    (jobs.delivery_line_counts, duckdb_sql.DELIVERY_LINE_COUNTS),
    (jobs.manifest_check, duckdb_sql.MANIFEST_CHECK),
    (jobs.rejects_by_file, duckdb_sql.REJECTS_BY_FILE),
    (jobs.repeated_sale_lines, duckdb_sql.REPEATED_SALE_LINES),
    (jobs.late_deliveries, duckdb_sql.LATE_DELIVERIES),
    (jobs.late_revisions, duckdb_sql.LATE_REVISIONS_BY_MONTH),
    (jobs.first_delivery_rollup, duckdb_sql.FIRST_DELIVERY_ROLLUP),
    (jobs.delivery_rollup_deltas, duckdb_sql.DELIVERY_ROLLUP_DELTAS),
    (jobs.top_three_states_per_month, duckdb_sql.TOP_THREE_STATES_PER_MONTH),
]


@pytest.fixture(scope="module")
def small(data_root):
    folder = f"{data_root}/sf0.001"
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_duckdb(spark, small, job, sql):
    folder, con = small
    assert_same(job(spark, folder), con, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(jobs.sales_rollup, duckdb_sql.SALES_ROLLUP), (jobs.rejected_lines, duckdb_sql.REJECTED_LINES),
     (jobs.manifest_check, duckdb_sql.MANIFEST_CHECK)],
    ids=["sales_rollup", "rejected_lines", "manifest_check"],
)
def test_job_matches_duckdb_at_larger_scale(spark, data_root, job, sql):
    folder = f"{data_root}/sf0.01"
    assert_same(job(spark, folder), duck_for(folder), sql)


ODD_CASES = [
    (jobs.sales_rollup, duckdb_sql.SALES_ROLLUP),
    (jobs.rejected_lines, duckdb_sql.REJECTED_LINES),
    (jobs.resolved_states, duckdb_sql.RESOLVED_STATES),
    (jobs.repeated_sale_lines, duckdb_sql.REPEATED_SALE_LINES),
    (jobs.manifest_check, duckdb_sql.MANIFEST_CHECK),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_job_matches_duckdb_on_odd_tables(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys, when it sits beside the scales."""
    import os

    folder = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables next to the test data")
    assert_same(job(spark, folder), duck_for(folder), sql)
