"""Tests for merge policies, record validation and quarantine."""

import pytest

from shipgauge.jobs import quarantine
from shipgauge.jobs.feeds import merge_feed, validate_feeds
from shipgauge.jobs.reporting import read_reports
from shipgauge.operators import merges, validation
from shipgauge.operators.merges import MergePolicy
from shipgauge.operators.repositories import merge_repositories
from shipgauge.operators.sightings import observations_from_feed
from shipgauge.plans.audits import validate_tables
from shipgauge.schemas import (
    DEPLOYMENT_FEED,
    DEPLOYMENTS,
    FEED_BY_TABLE,
    INCIDENTS,
    PULL_REQUEST_FEED,
    PULL_REQUESTS,
    REPOSITORIES,
    TEAM_RESPONSES,
)
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.tables import read_table
from tests.comparing import values
from tests.records import (
    NOON,
    at,
    deployment,
    create_df,
    incident,
    to_observations,
    pull_request,
    repository,
    team_response,
    write_input_tables,
)

EARLY, LATE = at("01-10 08:00"), at("01-10 16:00")


def sightings(spark, spec, *records):
    return observations_from_feed(
        create_df(spark, FEED_BY_TABLE[spec], to_observations(*records))
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            MergePolicy.FIRST_SEEN,
            {"new": "pending", "stored": None, "unfinished": "QUEUED"},
        ),
        (
            MergePolicy.FIRST_TERMINAL,
            {"new": "SUCCESS", "stored": "error ", "unfinished": "QUEUED"},
        ),
    ],
)
def test_deployment_merge_keeps_first_seen_or_first_terminal_version(
    spark, policy, expected
):
    stored_df = create_df(
        spark, DEPLOYMENTS, [deployment("stored", status=None, collected_at=LATE)]
    )
    statuses = {
        "new": ["pending", "SUCCESS", "FAILURE", "INACTIVE"],
        "stored": ["error "],
        "unfinished": ["QUEUED", "INACTIVE"],
    }
    incoming = (
        deployment(name, status=status)
        for name in statuses
        for status in statuses[name]
    )
    merged_df = merges.merge_deployments(
        stored_df, sightings(spark, DEPLOYMENTS, *incoming), policy
    )
    assert values(merged_df, "deployment_id", "status") == list(expected.items())


def test_pull_request_upsert_keeps_latest_values_and_original_created_at(spark):
    rows = [pull_request(1, first_commit_date=EARLY), pull_request(3)]
    stored_df = create_df(spark, PULL_REQUESTS, rows)
    incoming_df = sightings(
        spark,
        PULL_REQUESTS,
        pull_request(1, title="Edited", created_at=EARLY, collected_at=EARLY),
        pull_request(2, title="Newer", created_at=EARLY, collected_at=LATE),
        pull_request(
            2, title="Older, but late to arrive", created_at=LATE, collected_at=EARLY
        ),
    )
    merged_df = merges.merge_pull_requests(stored_df, incoming_df)
    assert values(
        merged_df, "pr_number", "title", "created_at", "first_commit_date"
    ) == [
        (1, "Edited", NOON, None),
        (2, "Newer", LATE, None),
        (3, "Add retries", NOON, None),
    ]


def test_reopening_incident_clears_closed_at(spark):
    stored_df = create_df(spark, INCIDENTS, [incident(closed_at=LATE)])
    merged_df = merges.merge_incidents(
        stored_df, sightings(spark, INCIDENTS, incident())
    )
    assert values(merged_df, "state", "closed_at") == [("open", None)]


def test_repository_merge_inserts_new_rows_and_fills_only_missing_teams(spark):
    repositories = [
        repository("acme/owned", team="Ops"),
        repository("acme/ownerless", product="Shop", is_active=False),
        repository("acme/quiet"),
    ]
    deployments = [
        deployment(repository=f"acme/{name}") for name in ("owned", "ownerless", "new")
    ]
    responses = [
        team_response(number, teams, repository=f"acme/{name}")
        for name in ("owned", "ownerless", "quiet")
        for number, teams in enumerate(
            [[], ["Web", None], ["x" * 256], ["Web", "Core"], ["Late"]]
        )
    ]
    merged_df = merge_repositories(
        create_df(spark, REPOSITORIES, repositories),
        create_df(spark, DEPLOYMENTS, deployments),
        create_df(spark, TEAM_RESPONSES, responses),
        run_at=LATE,
    )
    assert values(merged_df) == [
        ("acme/new", None, None, True, LATE, LATE),
        ("acme/owned", "Ops", None, True, NOON, NOON),
        ("acme/ownerless", "Web, Core", "Shop", False, NOON, LATE),
        ("acme/quiet", None, None, True, NOON, NOON),
    ]


def test_invalid_observations_are_quarantined_once_and_reported(spark, warehouse):
    rows = to_observations(
        pull_request(1, title="\U0001f680" * 500),
        pull_request(2, title="x" * 501),
        pull_request(3, merge_commit_sha=""),
    )
    feed_df = create_df(spark, PULL_REQUEST_FEED, rows * 2)
    assert merge_feed(warehouse, PULL_REQUESTS, feed_df, MergePolicy.LATEST, NOON) == {
        "pull_requests": 1
    }
    assert values(
        read_reports(warehouse, "merge_pull_requests").drop("run", "attempt")
    ) == [
        ("observations", "invalid", 2),
        ("observations", "without_merge_commit", 1),
        ("written", "pull_requests", 1),
    ]
    assert merge_feed(warehouse, PULL_REQUESTS, feed_df, MergePolicy.LATEST, LATE) == {
        "pull_requests": 0
    }
    quarantined_df = warehouse.read(quarantine.invalid_observations_spec(PULL_REQUESTS))
    assert values(quarantined_df, "pr_number", "title", "violations") == [
        (2, "x" * 501, ["too_long:title"]),
        (3, "Add retries", ["null:merge_commit_sha"]),
    ]


@pytest.fixture
def mixed_feed(spark):
    rows = to_observations(
        deployment("twice"),
        deployment("twice"),
        deployment("twice", collected_at=LATE),
        deployment("bad", environment=None, status="x" * 51),
    )
    return {DEPLOYMENTS: create_df(spark, DEPLOYMENT_FEED, [*rows, rows[-1]])}


def test_validation_splits_feed_into_clean_and_quarantined_rows(
    spark, tmp_path, mixed_feed
):
    output = OutputFolder(spark, tmp_path)
    assert values(
        validate_feeds(mixed_feed, output), "observation_id", "violations"
    ) == [
        (1, ["duplicate_key"]),
        (2, ["duplicate_key"]),
        (4, ["null:environment", "too_long:status"]),
    ]
    for folder, expected in {"clean": [1, 2, 3], "quarantine": [4]}.items():
        written_df = read_table(spark, output.path(folder), DEPLOYMENT_FEED)
        assert values(written_df, "observation_id") == expected


def test_strict_validation_fails_without_writing_output(spark, tmp_path, mixed_feed):
    with pytest.raises(
        validation.InvalidRecordsError, match="observation 4 has null:environment"
    ):
        validate_feeds(mixed_feed, OutputFolder(spark, tmp_path), strict=True)
    assert not list(tmp_path.rglob("*.parquet"))


def test_table_validation_reports_violations_per_rule(spark, tmp_path):
    rows = [
        deployment("D1"),
        deployment("D1", creator="x" * 256),
        *[deployment(None)] * 2,
    ]
    validated_df = validation.validate_table(
        create_df(spark, DEPLOYMENTS, rows), DEPLOYMENTS
    )
    assert values(validated_df, "violations") == [
        ["duplicate_key"],
        ["duplicate_key", "too_long:creator"],
        ["null:deployment_id"],
        ["null:deployment_id"],
    ]
    report_df = validate_tables(
        spark, write_input_tables(tmp_path, {DEPLOYMENTS: rows})
    )
    assert values(report_df.filter("violating_rows <> 0")) == [
        ("deployments", "duplicate_key", 2, 4),
        ("deployments", "null:deployment_id", 2, 4),
        ("deployments", "too_long:creator", 1, 4),
    ]
