"""Every result with a DuckDB statement equals it, on the scale tables and on the odd tables."""

from __future__ import annotations

import pytest

from cadence.jobs import delivery as delivery_jobs
from cadence.jobs import marts as mart_jobs
from cadence.jobs import operators as operator_jobs
from cadence.jobs import reports as report_jobs
from cadence.plans import delivery, marts, reports
from tests.conftest import as_bag, duck

CASES = [
    (mart_jobs.process_time_history, marts.PROCESS_TIME_HISTORY_SQL),
    (mart_jobs.deploy_count, marts.DEPLOY_COUNT_SQL),
    (mart_jobs.process_time_by_team_name, marts.PROCESS_TIME_BY_TEAM_NAME_SQL),
    (mart_jobs.process_time_history_by_team_name, marts.PROCESS_TIME_HISTORY_BY_TEAM_NAME_SQL),
    (mart_jobs.deploy_count_by_team_name, marts.DEPLOY_COUNT_BY_TEAM_NAME_SQL),
    (mart_jobs.teams_repositories_relation, marts.TEAMS_REPOSITORIES_RELATION_SQL),
    (mart_jobs.flatten_team_repositories, reports.FLATTEN_TEAM_REPOSITORIES_SQL),
] + [
    (getattr(report_jobs, name), getattr(reports, name.upper() + "_SQL"))
    for name in (
        "lead_time_per_pull_request release_log daily_merge_counts coding_and_review_time lead_time_by_pr_size "
        "review_count_vs_lead_time lead_time_by_author time_between_releases first_time_contributors "
        "repository_leaderboard_monthly bot_share_by_month base_branch_breakdown label_usage_monthly "
        "org_delivery_summary_monthly release_frequency_weekly rolling_pr_size_percentiles "
        "rolling_lead_time_by_repository process_time_history_quartiles slowest_pull_requests_by_team "
        "release_frequency_by_team_weekly monthly_team_summary repository_ownership_coverage "
        "unowned_repository_activity shared_repository_report allowlist_mismatches lead_time_anomalies "
        "cap_label_lists cap_team_repositories duplicate_pull_request_report column_null_profile "
        "team_lead_time_ranking merge_activity_by_weekday_hour unreviewed_merges_monthly "
        "contributor_concentration_by_team_quarter"
    ).split()
]


CASES += [
    (getattr(operator_jobs, name), getattr(operator_jobs, name.upper() + "_SQL"))
    for name in (
        "scan_nested_table teams_to_show join_team_allowlist exclude_bots filter_releases derive_columns "
        "join_prs_to_teams date_bounds_observed date_bounds_to_today date_spine attach_scalar_bounds "
        "join_trailing_days window_count window_median window_quartiles collapse_by_day cap_nested_lists "
        "register_views join_long_short_windows"
    ).split()
] + [(operator_jobs.sort_by_date, marts.DEPLOY_COUNT_SQL)]

CASES += [
    (getattr(delivery_jobs, name), getattr(delivery, name.upper() + "_SQL"))
    for name in (
        "change_failure_rate time_to_restore delivery_scorecard_by_team open_pull_requests_by_team release_contents "
        "release_train_gaps review_turnaround commit_to_release_time_by_team"
    ).split()
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder)
    want = duck(folder).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert as_bag(got.collect()) == as_bag(want.fetchall())
