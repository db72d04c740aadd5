"""Named jobs that write tables or run streams, end to end over the smallest feed tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck_for
from tillroll import duckdb_sql, jobs

CASES = [
    (jobs.written_report, duckdb_sql.NUMBERED_REPORT),
    (jobs.written_pipe_report, duckdb_sql.PIPE_REPORT),
    (jobs.manifest_check_before_rollup, duckdb_sql.MANIFEST_CHECK),
    (jobs.rollup_table, duckdb_sql.SALES_ROLLUP),
    (jobs.quarantine, duckdb_sql.QUARANTINED_LINES),
    (jobs.sales_table, duckdb_sql.SALES_TABLE),
    (jobs.customer_state_table, duckdb_sql.CUSTOMER_STATE_TABLE),
    (jobs.customer_history_table, duckdb_sql.CUSTOMER_STATE_HISTORY),
    (jobs.incremental_rollup, duckdb_sql.SALES_ROLLUP),
    (jobs.topic_rollup, duckdb_sql.TOPIC_ROLLUP),
    (jobs.topic_rollup_once_per_message, duckdb_sql.TOPIC_ROLLUP_ONCE_PER_MESSAGE),
    (jobs.topic_rejects, duckdb_sql.TOPIC_REJECTS),
    (jobs.topic_late_messages, duckdb_sql.TOPIC_LATE_MESSAGES),
]


@pytest.fixture(scope="module")
def small(data_root):
    folder = f"{data_root}/sf0.001"
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_kept_table_job_matches_duckdb(spark, small, job, sql):
    folder, con = small
    assert_same(job(spark, folder), con, sql)
