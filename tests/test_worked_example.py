"""Test metrics on sixteen synthetic records against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from shipgauge.operators import (
    audits,
    dashboard,
    failure_rates,
    frequency,
    incident_links,
    lead_statistics,
    lead_times,
    restores,
)
from shipgauge.operators.dashboard import DeliveryTables, Slicers
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, REPOSITORIES
from tests import records
from tests.comparing import values
from tests.records import NOON, at, create_df

API = "acme/api"
WEB = "acme/web"
FORK = "acme/fork"


@pytest.fixture(scope="module")
def deployments(spark):
    rows = [
        ("D1", API, "production", "a", at("01-08 10:00"), "SUCCESS"),
        ("D2", API, "staging", "a", at("01-08 09:00"), "SUCCESS"),
        ("D3", API, "production", "b", at("01-09 08:00"), "SUCCESS"),
        ("D4", API, "production", "c", at("01-09 15:00"), "FAILURE"),
        ("D5", API, "production", "c", at("01-09 16:00"), "ERROR"),
        ("D6", WEB, "production", "d", at("01-10 11:00"), "SUCCESS"),
        ("D7", WEB, "production", "e", at("01-10 11:30"), "pending"),
        ("D8", FORK, "production", "a", at("01-08 12:00"), "INACTIVE"),
    ]
    columns = (
        "deployment_id",
        "repository",
        "environment",
        "commit_sha",
        "created_at",
        "status",
    )
    return create_df(
        spark, DEPLOYMENTS, (records.deployment(**dict(zip(columns, r))) for r in rows)
    )


@pytest.fixture(scope="module")
def pull_requests(spark):
    rows = [
        (API, 1, at("01-07 10:00"), at("01-07 12:00"), at("01-08 08:30"), "a"),
        (API, 2, None, at("01-09 07:00:59"), at("01-09 07:50"), "b"),
        (WEB, 1, at("01-01 11:00"), at("01-09 09:00"), at("01-10 10:00"), "d"),
        (WEB, 2, at("01-10 08:00"), at("01-10 09:00"), at("01-10 11:45"), "f"),
    ]
    timestamp_columns = ("first_commit_date", "created_at", "merged_at")
    columns = ("repository", "pr_number", *timestamp_columns, "merge_commit_sha")
    return create_df(
        spark,
        PULL_REQUESTS,
        (records.pull_request(**dict(zip(columns, r))) for r in rows),
    )


@pytest.fixture(scope="module")
def incidents(spark):
    rows = [
        (API, 10, at("01-09 10:00:00"), at("01-09 10:30")),  # exactly 24 hours after D1
        (
            API,
            11,
            at("01-09 10:00:01"),
            at("01-09 11:01"),
        ),  # one second past D1's window
        (API, 12, at("01-09 15:00:00"), None),  # same timestamp as D4
        (WEB, 10, at("01-10 10:59:59"), None),  # one second before D6
    ]
    columns = ("repository", "issue_number", "created_at", "closed_at")
    return create_df(
        spark, INCIDENTS, (records.incident(**dict(zip(columns, r))) for r in rows)
    )


@pytest.fixture(scope="module")
def tables(deployments, pull_requests, incidents):
    return DeliveryTables(deployments, pull_requests, incidents)


def test_pull_request_joins_every_deployment_of_its_commit(pull_requests, deployments):
    result_df = lead_times.lead_time_analysis(pull_requests, deployments)
    columns = (
        "pr_id",
        "deployment_id",
        "lead_time_minutes",
        "lead_time_from_pr_minutes",
    )
    assert values(result_df, *columns) == [
        ("acme/api#1", "D1", 1440, 1320),
        ("acme/api#1", "D2", 1380, 1260),
        ("acme/api#1", "D8", 1560, 1440),
        ("acme/api#2", "D3", 60, 60),
        ("acme/web#1", "D6", 12960, 1560),
        ("acme/web#2", None, None, None),
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"same_repository": True}, ["D1", "D2", "D3", "D6", None]),
        ({"first_success_only": True}, ["D2", "D3", "D6", None]),
        (
            {"same_repository": True, "first_success_only": True},
            ["D2", "D3", "D6", None],
        ),
    ],
)
def test_forks_and_redeployments_can_be_excluded(
    pull_requests, deployments, options, expected
):
    result_df = lead_times.lead_time_analysis(pull_requests, deployments, **options)
    assert values(result_df, "deployment_id") == expected


def test_median_lead_time_of_exactly_one_day_is_not_elite(pull_requests, deployments):
    commits_df = lead_statistics.count_commits(pull_requests, deployments)
    medians_df = lead_statistics.median_lead_time(commits_df)
    assert values(lead_statistics.lead_time_tier(medians_df)) == [
        (5, 24.0, "High (1-7 days)")
    ]


def test_histogram_edges_belong_to_the_upper_bucket(pull_requests, deployments):
    commits_df = lead_statistics.count_commits(pull_requests, deployments)
    histogram_df = lead_statistics.lead_time_histogram(commits_df, edges=(1, 24))
    assert values(histogram_df) == [(0, None, 1, 0), (1, 1, 24, 2), (2, 24, None, 3)]
    with pytest.raises(ValueError, match="rising"):
        lead_statistics.lead_time_histogram(commits_df, edges=(24, 1))


def test_incident_window_bounds_are_inclusive(deployments, incidents):
    result_df = incident_links.cfr_analysis(deployments, incidents)
    assert values(
        result_df, "deployment_id", "issue_number", "minutes_after_deployment"
    ) == [
        ("D1", 10, 1440),
        ("D3", 10, 120),
        ("D3", 11, 120),
        ("D3", 12, 420),
        ("D6", None, None),
    ]


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        (1, ["D4"]),
        (2, ["D3", "D4"]),
        (24, ["D1", "D3", "D4"]),
        (25, ["D1", "D2", "D3", "D4"]),
    ],
)
def test_failure_flags_match_incident_pairs_across_windows(
    deployments, incidents, hours, expected
):
    flagged_df = incident_links.flag_failed_deployments(deployments, incidents, hours)
    assert values(flagged_df.filter("has_incident = 1"), "deployment_id") == expected
    incident_starts_df = incidents.select("repository", "issue_number", "created_at")
    pairs_df = incident_links.incident_pairs(deployments, incident_starts_df, hours)
    assert values(pairs_df.select("deployment_id").distinct()) == expected


def test_daily_failure_rate_is_sorted_by_date_descending(deployments, incidents):
    assert failure_rates.daily_change_failure_rate(
        deployments, incidents, NOON
    ).collect() == [
        (date(2024, 1, 10), WEB, 1, 0, Decimal("0.00")),
        (date(2024, 1, 9), API, 1, 1, Decimal("100.00")),
        (date(2024, 1, 8), API, 1, 1, Decimal("100.00")),
    ]


def test_overall_failure_rate_counts_every_deployment(deployments, incidents):
    tier_df = failure_rates.cfr_tier(
        failure_rates.change_failure_rate(deployments, incidents)
    )
    assert values(tier_df) == [(8, 3, 37.5, "Low (>15%)")]


def test_daily_rollup_supports_partial_first_day(deployments):
    group_key = (date(2024, 1, 9), API, "production")
    assert (*group_key, 3, 1, 2) in values(
        frequency.daily_deployment_metrics(deployments)
    )
    assert values(
        frequency.daily_deployment_metrics(deployments, since=at("01-09 12:00"))
    ) == [
        (*group_key, 2, 0, 2),
        (date(2024, 1, 10), WEB, "production", 2, 1, 0),
    ]


def test_correlation_rate_can_exceed_100_percent(pull_requests, deployments):
    rate_df = audits.pr_correlation_rate(pull_requests, deployments)
    assert values(rate_df) == [(4, 5, -1, Decimal("125.00"), 3)]


def test_incident_link_stats_exclude_unlinked_deployments(deployments, incidents):
    assert values(audits.incident_link_stats(deployments, incidents, NOON)) == [(4, 1)]


def test_mean_restore_time_is_truncated_to_whole_minutes(incidents):
    restore_times_df = restores.restore_time_by_repository(incidents)
    assert values(restore_times_df) == [(API, 2, 45, Decimal("0.75"), 30, 61)]


def test_deployment_restore_time_counts_each_incident_pair(deployments, incidents):
    restore_times_df = restores.deployment_restore_time(
        deployments, incidents, by=["environment"]
    )
    assert values(restore_times_df) == [("production", 3, 181 / 60)]


def test_overlapping_incidents_merge_into_one_outage(incidents):
    episodes_df = restores.outage_episodes(incidents, NOON)
    assert values(
        episodes_df, "repository", "incidents", "ongoing", "duration_minutes"
    ) == [
        (API, 1, True, 1260),
        (API, 2, False, 61),
        (WEB, 1, True, 61),
    ]


def test_overall_summary_counts(tables):
    assert [row["count"] for row in audits.overall_summary(*tables).collect()] == [
        8,
        4,
        4,
        3,
        3,
    ]


def test_scorecard_reports_metrics_and_tiers(tables):
    expected = (8 / 3, "Elite", 24.0, "High", 37.5, "Low", 45.5 / 60, "Elite")
    assert values(dashboard.scorecard(tables)) == [expected]


def test_empty_slicers_select_everything(tables):
    metrics_df = dashboard.sliced_metrics(tables, Slicers())
    assert values(metrics_df, "repository", "total_deployments") == [
        (API, 5),
        (FORK, 1),
        (WEB, 2),
    ]


def test_incident_after_last_date_still_flags_deployment_as_failed(tables):
    slicers = Slicers(
        last_date=date(2024, 1, 8), repositories=[API], environments=["Production"]
    )
    assert values(dashboard.sliced_metrics(tables, slicers)) == [
        (API, 1, 1.0, 100.0, 24.0, None)
    ]


def test_active_only_selects_registered_active_repositories(spark, tables):
    rows = [records.repository(API, is_active=False), records.repository(WEB)]
    repositories_df = create_df(spark, REPOSITORIES, rows)
    slicers = Slicers(active_only=True)
    assert values(
        dashboard.sliced_metrics(tables, slicers, repositories_df), "repository"
    ) == [WEB]
    for rows in dashboard.apply_slicers(tables, slicers, repositories_df):
        assert set(values(rows, "repository")) == {WEB}
    with pytest.raises(ValueError, match="register"):
        dashboard.sliced_metrics(tables, slicers)


def test_rejects_invalid_slicers():
    with pytest.raises(ValueError, match="after"):
        Slicers(first_date=date(2024, 1, 2), last_date=date(2024, 1, 1))
    with pytest.raises(TypeError, match="list"):
        Slicers(environments="production")
