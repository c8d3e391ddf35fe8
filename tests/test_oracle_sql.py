"""Jobs with a plain-SQL statement of their result agree with DuckDB."""

import os

import pytest

from profileflow.plans import api_reports, oracle, topic_reports, users_reports
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

JOBS = {
    "total_users": users_reports.total_users,
    "gender_distribution": users_reports.gender_distribution,
    "post_code_frequency": users_reports.post_code_frequency,
    "top_post_codes": users_reports.top_post_codes,
    "registrations_by_year": users_reports.registrations_by_year,
    "registrations_by_year_gender": users_reports.registrations_by_year_gender,
    "registrations_per_month": users_reports.registrations_per_month,
    "cumulative_registrations": users_reports.cumulative_registrations,
    "http_errors_per_hour": api_reports.http_errors_per_hour,
    "late_landing_report": api_reports.late_landing_report,
    "topic_partition_lag": topic_reports.topic_partition_lag,
    "replay_summary": topic_reports.replay_summary,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.ORACLE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = rows_of_spark(JOBS[name](spark, data_dir))
    want = rows_of_duck(duck(data_dir), oracle.ORACLE_SQL[name])
    assert_same_rows(got, want)
