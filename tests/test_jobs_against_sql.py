"""Check each job's output against its reference SQL query, where one exists."""

import pytest

from tests.comparing import assert_matches_sql
from touchtrail.catalogue import discover_jobs, get_reference_sql
from touchtrail.plans import stages

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
END_TO_END_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != stages.__name__
]

# Together, these jobs cover every scan type and every lookup join type.
SPLITTING_JOBS = [
    "path_share_report",
    "cohort_history_extract",
    "request_batch_reports",
    "late_hit_report_refresh",
    "delivery_upsert",
    "month_close_archive",
    "hit_quality_profile",
    "scope_waterfall",
    "journey_table",
    "approx_heavy_paths",
    "collapsed_path_report",
    "path_length_distribution",
    "lookback_sensitivity",
    "stitched_path_report",
    "retargeting_audience",
    "view_through_conversions",
    "ad_frequency_response",
    "attribution_rule_comparison",
    "goal_value_attribution",
    "stream_click_matching",
    "click_landing_reconciliation",
    "inactive_client_purge",
]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_edge_case_rows(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), JOBS[name], odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in END_TO_END_JOBS if name in JOBS_WITH_SQL]
)
def test_sample_tables(spark, tiny_dir, name):
    assert_matches_sql(JOBS[name](spark, tiny_dir), JOBS[name], tiny_dir)


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, JOBS[name], empty_dir)
    else:
        assert result.collect() == []
