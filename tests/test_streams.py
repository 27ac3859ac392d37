"""Tests that stream output is unaffected by arrival order, duplicates, batching and restarts."""

import os
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest

from shipgauge.jobs import quarantine
from shipgauge.jobs.reporting import read_reports
from shipgauge.plans import streams
from shipgauge.schemas import (
    DEPLOYMENT_FEED,
    DEPLOYMENT_PAGES,
    DEPLOYMENTS,
    FEED_BY_TABLE,
    INCIDENT_FEED,
    PAGES_BY_TABLE,
    PULL_REQUEST_FEED,
)
from shipgauge.sources.tables import read_stream
from shipgauge.streaming.ingestion import ingest_pages
from tests.comparing import assert_matches_sql, list_data_files, values
from tests.faults import stopped_at
from tests.records import (
    at,
    deployment,
    incident,
    land_file,
    to_observations,
    page,
    pull_request,
    write_input_tables,
)

STREAMED_TABLES = (*FEED_BY_TABLE.values(), *PAGES_BY_TABLE.values())


@pytest.mark.parametrize(
    "order",
    list(permutations([DEPLOYMENT_FEED, INCIDENT_FEED])),
    ids=lambda order: order[0].name,
)
@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (streams.stream_change_failure_rate, "cfr_percentage", Decimal("100.00")),
        (streams.stream_incident_links, "minutes_after_deployment", 24 * 60),
    ],
)
def test_links_incident_across_midnight_regardless_of_arrival_order(
    spark, warehouse, tmp_path, order, query, column, expected
):
    data_dir = write_input_tables(tmp_path / "data", {})
    record_by_feed = {
        DEPLOYMENT_FEED: deployment(),
        INCIDENT_FEED: incident(created_at=at("01-11 12:00")),
    }
    results = []
    for feed in order:
        land_file(data_dir, feed, to_observations(record_by_feed[feed]))
        results.append(values(query(spark, data_dir, warehouse.root), column))
    assert expected not in results[0] and results[1] == [expected]


def test_lead_times_update_when_merge_commit_changes(spark, warehouse, tmp_path):
    deployments = to_observations(
        deployment("of a", commit_sha="a"), deployment("of b", commit_sha="b")
    )
    data_dir = write_input_tables(tmp_path / "data", {DEPLOYMENT_FEED: deployments})
    for i, (sha, expected) in enumerate(
        {"a": ["of a"], "b": ["of b"], "c": []}.items()
    ):
        updated_pr = pull_request(merge_commit_sha=sha)
        land_file(data_dir, PULL_REQUEST_FEED, to_observations(updated_pr, first_id=i))
        lead_times_df = streams.stream_lead_times(spark, data_dir, warehouse.root)
        assert values(lead_times_df, "deployment_id") == expected


def test_ingests_file_with_old_modification_time(spark, warehouse, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data", {INCIDENT_FEED: to_observations(incident(1))}
    )
    streams.stream_incident_upserts(spark, data_dir, warehouse.root)
    files_before = list_data_files(data_dir)
    land_file(data_dir, INCIDENT_FEED, to_observations(incident(2), first_id=2))
    (new_file,) = list_data_files(data_dir) - files_before
    one_year_ago = Path(new_file).stat().st_mtime - 365 * 24 * 3600
    os.utime(new_file, (one_year_ago, one_year_ago))
    stored_df = streams.stream_incident_upserts(spark, data_dir, warehouse.root)
    assert values(stored_df, "issue_number") == [1, 2]


def test_running_stream_writes_and_reports_each_micro_batch(spark, warehouse, tmp_path):
    data_dir = str(tmp_path / "data")
    nodes = [
        deployment("D1"),
        deployment("old", created_at=at("01-01")),
        deployment(None),
    ]
    land_file(data_dir, DEPLOYMENT_PAGES, [page(1, DEPLOYMENTS, *nodes)])
    pages_df = read_stream(spark, data_dir, DEPLOYMENT_PAGES)
    query = ingest_pages(warehouse, {DEPLOYMENTS: pages_df}, every="1 second")
    try:
        query.processAllAvailable()
        assert values(warehouse.read(DEPLOYMENTS), "deployment_id") == ["D1"]
        next_batch = [
            page(2, DEPLOYMENTS, deployment("D2")),
            page(3, DEPLOYMENTS, http_status=502),
        ]
        land_file(data_dir, DEPLOYMENT_PAGES, next_batch)
        query.processAllAvailable()
    finally:
        query.stop()

    assert values(warehouse.read(DEPLOYMENTS), "deployment_id") == ["D1", "D2"]
    assert values(warehouse.read(quarantine.bad_pages(DEPLOYMENTS)), "reason") == [
        "http_failure"
    ]
    invalid_df = warehouse.read(quarantine.invalid_nodes_spec(DEPLOYMENTS))
    assert values(invalid_df, "violations") == [["null:deployment_id"]]
    assert values(
        read_reports(warehouse, "stream_deployments"), "run", "name", "count"
    ) == [
        (0, "deployments", 1),
        (0, "too_old", 1),
        (1, "deployments", 1),
    ]


@pytest.mark.parametrize("stop_at", ["deployments", "stream_deployments"])
def test_batch_is_reported_exactly_once_after_successful_write(
    spark, warehouse, tmp_path, stop_at
):
    pages = [page(1, DEPLOYMENTS, deployment())]
    data_dir = write_input_tables(tmp_path / "data", {DEPLOYMENT_PAGES: pages})
    with stopped_at(stop_at):
        streams.stream_deployment_pages(spark, data_dir, warehouse.root)
    assert not list_data_files(warehouse.path("reports"))
    assert streams.stream_deployment_pages(spark, data_dir, warehouse.root).count() == 1
    reports_df = read_reports(warehouse, "stream_deployments")
    assert values(reports_df, "name", "count") == [("deployments", 1)]


def test_read_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="deployment_feed"):
        read_stream(spark, str(tmp_path), DEPLOYMENT_FEED)
