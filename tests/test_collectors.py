"""Tests for collector and backfill writes, quarantine and reporting, using synthetic pages."""

from datetime import date

import pytest

from shipgauge.jobs import quarantine
from shipgauge.jobs.collectors import CollectorsFailed
from shipgauge.jobs.reporting import read_reports
from shipgauge.plans import collection
from shipgauge.schemas import (
    DAILY_METRICS,
    DEPLOYMENT_PAGES,
    DEPLOYMENTS,
    INCIDENTS,
    ISSUE_PAGES,
    PULL_REQUEST_PAGES,
    PULL_REQUESTS,
    REPOSITORIES,
    TEAM_RESPONSES,
)
from tests.comparing import list_data_files, values
from tests.records import (
    NOON,
    at,
    deployment,
    incident,
    land_file,
    page,
    pull_request,
    team_response,
    write_input_tables,
)

LONG_AGO = at("01-01 12:00")
LATER = at("01-10 13:00")


def report(warehouse, job):
    rows = read_reports(warehouse, job).collect()
    return {(row.dimension, row.name): row["count"] for row in rows}


@pytest.fixture
def deployment_polls(tmp_path):
    """Write a duplicated valid poll, one with a malformed page, and one with an invalid node."""
    valid_page = page(
        1,
        DEPLOYMENTS,
        deployment("stored", status="FAILURE"),
        deployment("new", status="ERROR"),
        deployment("old", created_at=LONG_AGO, environment="staging"),
        deployment("old and invalid", created_at=LONG_AGO, commit_sha=None),
    )
    pages = [
        valid_page,
        valid_page,
        page(2, DEPLOYMENTS, deployment("beside a bad page", repository="acme/web")),
        page(3, DEPLOYMENTS, poll_id=2, body="<html>"),
        page(
            4,
            DEPLOYMENTS,
            deployment("beside a bad node"),
            deployment("bad", commit_sha=None),
        ),
    ]
    tables = {
        DEPLOYMENTS: [deployment("stored")],
        DEPLOYMENT_PAGES: pages,
        TEAM_RESPONSES: [team_response(1, ["Web", "Core"])],
    }
    return write_input_tables(tmp_path / "data", tables)


def test_deployment_collector_end_to_end(spark, warehouse, deployment_polls):
    stored_df = collection.collect_deployments(
        spark, deployment_polls, warehouse.root, run_at=LATER
    )

    assert values(stored_df, "deployment_id", "status") == [
        ("new", "ERROR"),
        ("stored", "SUCCESS"),
    ]
    assert values(warehouse.read(REPOSITORIES), "name", "team") == [
        ("acme/api", "Web, Core")
    ]
    assert values(warehouse.read(DAILY_METRICS)) == [
        (date(2024, 1, 10), "acme/api", "production", 2, 1, 1, LATER)
    ]
    rejected_df = warehouse.read(quarantine.rejected_polls_spec(DEPLOYMENTS))
    assert values(rejected_df, "poll_id", "reason", "violations") == [
        (2, "unreadable", None),
        (4, "invalid_node", ["null:commit_sha"]),
    ]
    assert report(warehouse, "collect_deployments") == {
        ("written", "deployments"): 1,
        ("written", "repositories"): 1,
        ("written", "deployment_metrics_daily"): 1,
        ("polls", "rejected"): 2,
        ("skipped", "too_old"): 2,
        ("repository", "acme/api"): 2,
        ("status", "ERROR"): 1,
        ("status", "FAILURE"): 1,
        ("overall", "total"): 2,
        ("overall", "successful"): 0,
        ("overall", "failed"): 1,
    }


def test_replayed_and_empty_polls_leave_tables_unchanged(
    spark, warehouse, deployment_polls
):
    def list_table_files():
        return list_data_files(warehouse.root) - list_data_files(
            warehouse.path("reports")
        )

    collection.collect_deployments(spark, deployment_polls, warehouse.root)
    files_before = list_table_files()
    land_file(deployment_polls, DEPLOYMENT_PAGES, [page(9, DEPLOYMENTS)])
    collection.collect_deployments(
        spark, deployment_polls, warehouse.root, run_at=LATER
    )
    assert list_table_files() == files_before


@pytest.mark.parametrize(
    ("environments", "expected"),
    [
        (" staging, ,preview", ["old"]),
        (" , ", ["beside a bad node", "beside a bad page", "new", "old"]),
    ],
)
def test_backfill_quarantines_only_invalid_input(
    spark, warehouse, deployment_polls, environments, expected
):
    backfill = collection.backfill_deployments
    for expected_ids in (expected, []):
        inserted_df = backfill(spark, deployment_polls, warehouse.root, environments)
        assert values(inserted_df, "deployment_id") == expected_ids
    assert values(warehouse.read(DEPLOYMENTS), "deployment_id") == [*expected, "stored"]
    report_df = read_reports(warehouse, "backfill_deployments")
    assert values(report_df, "attempt", "deployment_id") == [
        (1, name) for name in expected
    ]
    bad_pages_df = warehouse.read(quarantine.bad_pages(DEPLOYMENTS))
    assert values(bad_pages_df, "page_id", "body", "reason") == [
        (3, "<html>", "unreadable")
    ]
    invalid_nodes_df = warehouse.read(quarantine.invalid_nodes_spec(DEPLOYMENTS))
    assert values(invalid_nodes_df, "record.deployment_id", "violations") == [
        ("bad", ["null:commit_sha"]),
        ("old and invalid", ["null:commit_sha"]),
    ]


def test_pull_requests_are_counted_before_merge_commit_filter(
    spark, warehouse, tmp_path
):
    nodes = [
        pull_request(1),
        pull_request(2, merge_commit_sha=None),
        pull_request(3, base_branch="develop"),
    ]
    tables = {
        PULL_REQUEST_PAGES: [page(1, PULL_REQUESTS, *nodes)],
        DEPLOYMENTS: [deployment("D1"), deployment("D2")],
    }
    data_dir = write_input_tables(tmp_path / "data", tables)
    stored_df = collection.collect_pull_requests(
        spark, data_dir, warehouse.root, run_at=LATER
    )

    assert values(stored_df, "pr_number") == [1]
    assert report(warehouse, "collect_pull_requests") == {
        ("written", "pull_requests"): 1,
        ("polls", "rejected"): 0,
        ("skipped", "other_branch"): 1,
        ("skipped", "no_merge_commit"): 1,
        ("repository", "acme/api"): 2,
        ("overall", "total"): 2,
        ("overall", "repositories"): 1,
    }
    assert report(warehouse, "pull_request_links") == {
        ("links", "pr_count"): 1,
        ("links", "deployment_count"): 2,
        ("links", "unique_commits"): 1,
    }


def test_incident_is_retained_after_labels_are_removed(spark, warehouse, tmp_path):
    pages = [
        page(
            1, INCIDENTS, incident(product="Shop", labels='["Incident", "production"]')
        ),
        page(
            2,
            INCIDENTS,
            incident(title="Not an incident", labels="[]"),
            collected_at=LATER,
        ),
    ]
    data_dir = write_input_tables(
        tmp_path / "data", {ISSUE_PAGES: pages, DEPLOYMENTS: [deployment()]}
    )
    collection.collect_incidents(spark, data_dir, warehouse.root, run_at=LATER)

    assert values(warehouse.read(INCIDENTS), "title", "product", "labels") == [
        ("Checkout is down", "Shop", '["Incident","production"]')
    ]
    assert report(warehouse, "collect_incidents")["state", "open"] == 1
    assert report(warehouse, "incident_links") == {
        ("links", "deployment_count"): 1,
        ("links", "incident_count"): 1,
    }


def test_closure_backfill_updates_rows_without_inserts_or_deletes(
    spark, warehouse, tmp_path
):
    stored = [incident(number, created_at=LONG_AGO) for number in (1, 2)]
    stored.append(incident(3, created_at=LONG_AGO, closed_at=NOON))
    incoming = [
        incident(1, closed_at=NOON, title="Edited", labels="[]"),
        incident(3),
        incident(4),
    ]
    tables = {INCIDENTS: stored, ISSUE_PAGES: [page(1, INCIDENTS, *incoming)]}
    data_dir = write_input_tables(tmp_path / "data", tables)

    updated_df = collection.backfill_incident_closures(spark, data_dir, warehouse.root)
    assert values(updated_df, "issue_number", "restore_minutes") == [
        (1, 9 * 24 * 60),
        (3, None),
    ]
    assert values(
        warehouse.read(INCIDENTS), "issue_number", "title", "state", "closed_at"
    ) == [
        (1, "Checkout is down", "closed", NOON),
        (2, "Checkout is down", "open", None),
        (3, "Checkout is down", "open", None),
    ]


def test_collector_failure_does_not_stop_other_collectors(spark, warehouse, tmp_path):
    pages = {
        PULL_REQUEST_PAGES: [page(1, PULL_REQUESTS, pull_request())],
        ISSUE_PAGES: [page(1, INCIDENTS, incident())],
    }
    data_dir = write_input_tables(tmp_path / "data", pages)
    (tmp_path / "data/deployment_pages.parquet/broken.parquet").write_text(
        "corrupted on purpose"
    )

    with pytest.raises(CollectorsFailed, match="could not collect deployments"):
        collection.collect_all_and_summarize(spark, data_dir, warehouse.root)
    assert (
        warehouse.read(PULL_REQUESTS).count() == warehouse.read(INCIDENTS).count() == 1
    )
    assert report(warehouse, "collect_all") == {
        ("failed", "deployments"): 1,
        ("failed", "pull_requests"): 0,
        ("failed", "incidents"): 0,
    }


def test_missing_input_fails_before_any_write(spark, tmp_path):
    for spec in (
        DEPLOYMENT_PAGES,
        PULL_REQUEST_PAGES,
        ISSUE_PAGES,
        TEAM_RESPONSES,
        DEPLOYMENTS,
    ):
        with pytest.raises(FileNotFoundError, match=spec.name):
            collection.collect_all_and_summarize(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        assert not (tmp_path / "out").exists()
        land_file(tmp_path, spec, [])
