"""Tests that the link report and collection summary reuse one commit overlap (synthetic data)."""

import pytest

from shipgauge.jobs.reporting import read_reports
from shipgauge.operators import audits
from shipgauge.plans.collection import collect_all_and_summarize
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUEST_PAGES, PULL_REQUESTS
from tests.comparing import assert_same_rows, values
from tests.records import (
    NOON,
    at,
    deployment,
    create_df,
    incident,
    page,
    pull_request,
    write_input_tables,
)

LONG_AGO = at("01-01 12:00")


def test_collection_computes_commit_overlap_once(
    spark, warehouse, tmp_path, monkeypatch
):
    calls, original_fn = [], audits.commit_overlap
    monkeypatch.setattr(
        audits, "commit_overlap", lambda *args: calls.append(1) or original_fn(*args)
    )
    tables = {
        DEPLOYMENTS: [
            deployment(f"D{n}", commit_sha=sha) for n, sha in enumerate("abbc")
        ],
        PULL_REQUESTS: [pull_request(1, collected_at=LONG_AGO)],
        PULL_REQUEST_PAGES: [
            page(1, PULL_REQUESTS, pull_request(2, merge_commit_sha="b"))
        ],
    }
    data_dir = write_input_tables(tmp_path / "data", tables)
    summary_df = collect_all_and_summarize(spark, data_dir, warehouse.root, run_at=NOON)

    assert len(calls) == 1
    assert not any("pull_requests.parquet" in path for path in summary_df.inputFiles())
    assert [row["count"] for row in summary_df.collect()] == [4, 2, 0, 2, 0]
    link_counts = values(read_reports(warehouse, "pull_request_links"), "name", "count")
    assert link_counts == [
        ("deployment_count", 2),
        ("pr_count", 1),
        ("unique_commits", 1),
    ]
    link_counts = values(read_reports(warehouse, "incident_links"), "name", "count")
    assert link_counts == [("deployment_count", 4), ("incident_count", 0)]


@pytest.mark.parametrize(
    ("merged", "deployed", "of_all", "of_fresh"),
    [
        ([], [], (0, 0, 0, 0), (0, 0, 0, 0)),
        ([("a", NOON)], [], (1, 1, 0, 0), (1, 1, 0, 0)),
        ([("a", LONG_AGO), ("b", None)], ["a", "b", "c"], (2, 2, 2, 2), (0, 0, 0, 0)),
        (
            [("a", NOON), ("a", NOON), ("a", LONG_AGO)],
            ["a", "a"],
            (3, 1, 3, 2),
            (2, 1, 2, 2),
        ),
        (
            [(None, NOON), ("", NOON), ("b", None)],
            [None, None, "b"],
            (3, 3, 2, 3),
            (2, 2, 1, 2),
        ),
    ],
)
def test_shared_overlap_counts_handle_edge_cases(
    spark, merged, deployed, of_all, of_fresh
):
    pr_rows = [
        pull_request(merge_commit_sha=sha, collected_at=ts) for sha, ts in merged
    ]
    pull_requests_df = create_df(spark, PULL_REQUESTS, pr_rows)
    deployments_df = create_df(
        spark, DEPLOYMENTS, [deployment(commit_sha=sha) for sha in deployed]
    )
    overlap_df, recent_overlap_df = audits.count_overlaps(
        pull_requests_df, deployments_df, NOON
    )
    assert (values(overlap_df), values(recent_overlap_df)) == ([of_all], [of_fresh])

    args = pull_requests_df, deployments_df, NOON
    assert_same_rows(
        audits.pr_link_stats(*args, overlap=recent_overlap_df),
        audits.pr_link_stats(*args),
    )
    dfs = deployments_df, pull_requests_df, create_df(spark, INCIDENTS, [incident()])
    assert_same_rows(
        audits.overall_summary(*dfs, overlap_df), audits.overall_summary(*dfs)
    )
