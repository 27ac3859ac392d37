"""Reading raw pages and filtering their nodes. Bodies are made up, and corrupted on purpose."""

import json
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError

from shipgauge.jobs.landing import landed_page_coverage
from shipgauge.operators import sightings
from shipgauge.plans.polls import polled_deployments
from shipgauge.plans.streams import stream_deployment_pages
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PAGES_BY_TABLE, PULL_REQUESTS
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.pages import API_ERRORS, HTTP_FAILURE, UNREADABLE, parse_pages
from tests.comparing import values
from tests.records import (
    NOON,
    body,
    deployment,
    create_df,
    incident,
    page,
    pull_request,
)

VALID_BODY = body(PULL_REQUESTS, [pull_request()])
SECOND = timedelta(seconds=1)

PAGE_CASES = {
    "good": (200, VALID_BODY, None),
    "padded": (200, f"\n {VALID_BODY} \n", None),
    "null errors": (200, body(PULL_REQUESTS, [], errors=None), None),
    "unknown member": (200, body(PULL_REQUESTS, [], extensions={"cost": 1}), None),
    "timeout": (None, VALID_BODY, HTTP_FAILURE),
    "refused, with errors": (403, '{"errors": []}', HTTP_FAILURE),
    "errors beside data": (
        200,
        body(PULL_REQUESTS, [], errors=[{"message": "x"}]),
        API_ERRORS,
    ),
    "empty errors": (200, body(PULL_REQUESTS, [], errors=[]), API_ERRORS),
    "errors beside misshapen data": (200, '{"data": 1, "errors": [{}]}', API_ERRORS),
    "errors, cut off": (200, '{"errors": [{"message": "x"}], "da', UNREADABLE),
    "cut off": (200, VALID_BODY[:-1], UNREADABLE),
    "text after the value": (200, f"{VALID_BODY} x", UNREADABLE),
    "two values": (200, f"{VALID_BODY},{VALID_BODY}", UNREADABLE),
    "inside a list": (200, f"[{VALID_BODY}]", UNREADABLE),
    "single quotes": (200, VALID_BODY.replace('"', "'"), UNREADABLE),
    "text for a number": (
        200,
        VALID_BODY.replace('"number": 1', '"number": "one"'),
        UNREADABLE,
    ),
    "number for a text": (
        200,
        body(PULL_REQUESTS, [pull_request(title=123)]),
        UNREADABLE,
    ),
    "object for a text": (
        200,
        body(PULL_REQUESTS, [pull_request(author={"x": 1})]),
        UNREADABLE,
    ),
    "list for a text": (
        200,
        body(PULL_REQUESTS, [pull_request(base_branch=["p"])]),
        UNREADABLE,
    ),
    "escaped name": (
        200,
        VALID_BODY.replace('"title": "Add retries"', '"\\u0074itle": 1'),
        UNREADABLE,
    ),
    "known name elsewhere": (
        200,
        body(PULL_REQUESTS, [pull_request()], cost={"name": 1}),
        None,
    ),
    "no repository list": (200, '{"data": {"organization": null}}', UNREADABLE),
    "html": (200, "<html>Bad gateway</html>", UNREADABLE),
    "empty": (200, "", UNREADABLE),
    "null": (200, None, UNREADABLE),
}


def sighted(spark, table, *records, settings=DEFAULT_SETTINGS):
    pages_df = create_df(spark, PAGES_BY_TABLE[table], [page(1, table, *records)])
    return sightings.observations_from_pages(pages_df, table, settings).orderBy(
        "position"
    )


def collect_skip_reasons(spark, table, *records, settings=DEFAULT_SETTINGS):
    reasons_df = sighted(spark, table, *records).select(
        sightings.skip_reason(table, settings)
    )
    return [row[0] for row in reasons_df.collect()]


def test_parse_pages_assigns_first_matching_fault(spark):
    rows = [
        page(1, PULL_REQUESTS, organization=name, http_status=status, body=payload)
        for name, (status, payload, _) in PAGE_CASES.items()
    ]
    parsed = parse_pages(
        create_df(spark, PAGES_BY_TABLE[PULL_REQUESTS], rows), PULL_REQUESTS
    ).collect()
    assert {row.organization: row.fault for row in parsed} == {
        name: fault for name, (*_, fault) in PAGE_CASES.items()
    }
    assert all((row.listings is None) == (row.fault is not None) for row in parsed)


def test_positions_preserve_response_order(spark):
    nodes = [deployment(f"D{n}", repository=f"acme/{9 - n // 3}") for n in range(9)]
    observations = sighted(spark, DEPLOYMENTS, *nodes).collect()
    assert [row.deployment_id for row in observations] == [f"D{n}" for n in range(9)]


def test_missing_fields_use_defaults(spark):
    sparse_node = deployment(creator=None, status=None, repository=None)
    columns = ("creator", "status", "status_updated_at", "repository")
    assert values(sighted(spark, DEPLOYMENTS, sparse_node), *columns) == [
        ("unknown", "pending", None, None)
    ]
    observations_df = sighted(spark, PULL_REQUESTS, pull_request(author=None))
    assert values(observations_df, "author", "first_commit_date") == [("unknown", None)]


def test_issue_preserves_labels_and_extracts_product_from_configured_heading(spark):
    labels = ["Production", "sév-1", "INCIDENT"]
    issue = incident(
        labels=json.dumps(labels), body_text="### Product\n\nShop", state="CLOSED"
    )
    settings = CollectorSettings(product_heading="### Product")
    (row,) = sighted(spark, INCIDENTS, issue, settings=settings).collect()
    assert (json.loads(row.labels), row.product, row.state) == (
        labels,
        "Shop",
        "closed",
    )


def test_lookback_includes_cutoff_and_future_timestamps(spark):
    cutoff = NOON - timedelta(hours=24)
    nodes = [
        deployment(created_at=ts)
        for ts in (cutoff, cutoff - SECOND, NOON + SECOND, None)
    ]
    assert collect_skip_reasons(spark, DEPLOYMENTS, *nodes) == [
        None,
        "too_old",
        None,
        None,
    ]
    no_lookback = DEFAULT_SETTINGS.without_lookback()
    assert (
        collect_skip_reasons(spark, DEPLOYMENTS, *nodes, settings=no_lookback)
        == [None] * 4
    )


@pytest.mark.parametrize(
    ("setting", "expected"),
    [
        (" production, ,staging", ["production", "staging"]),
        (" , ", ["Production", "production", "staging", None]),
    ],
)
def test_environment_filter_matches_exactly_and_keeps_all_when_empty(
    spark, setting, expected
):
    environments = ("production", "Production", "staging", None)
    df = sighted(
        spark, DEPLOYMENTS, *(deployment(environment=name) for name in environments)
    )
    assert values(sightings.filter_environments(df, setting), "environment") == expected


def test_pull_request_gets_first_matching_skip_reason(spark):
    cutoff = NOON - timedelta(hours=48)
    pr_by_reason = {
        "other_branch": pull_request(base_branch="Main", merged_at=None),
        "not_merged": pull_request(merged_at=None, merge_commit_sha=None),
        "too_old": pull_request(merged_at=cutoff - SECOND, merge_commit_sha=None),
        "no_merge_commit": pull_request(merge_commit_sha=""),
        None: pull_request(merged_at=cutoff),
    }
    assert collect_skip_reasons(spark, PULL_REQUESTS, *pr_by_reason.values()) == list(
        pr_by_reason
    )


def test_incident_requires_incident_and_production_labels(spark):
    labels_by_reason = {
        None: ["Incident", None, "ENV:Production"],
        "no_production_label": ["production-incident"],
        "no_incident_label": ["production", "incident "],
    }
    nodes = [
        incident(labels=json.dumps(labels)) for labels in labels_by_reason.values()
    ]
    assert collect_skip_reasons(spark, INCIDENTS, *nodes) == list(labels_by_reason)


@pytest.mark.parametrize(
    "setting",
    [
        {"base_branch": " "},
        {"environments": ["production"]},
        {"incident_lookback_hours": 0},
        {"pull_request_lookback_hours": "48"},
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        CollectorSettings(**setting)


def test_landed_lines_are_counted_or_quarantined(spark, tmp_path):
    full_page = body(DEPLOYMENTS, [deployment(f"D{n}") for n in range(50)])
    partial_page = body(DEPLOYMENTS, [deployment(), deployment(repository=None)])
    for page_spec in PAGES_BY_TABLE.values():
        (tmp_path / page_spec.name).mkdir()
    (tmp_path / "deployment_pages/first.jsonl").write_text(f"{full_page}\n<html>\n")
    (tmp_path / "deployment_pages/second.jsonl").write_text(
        f'{partial_page}\n{{"errors": []}}\n'
    )

    assert values(landed_page_coverage(spark, str(tmp_path), f"{tmp_path}/output")) == [
        ("deployment_pages", "acme/api", 2, 51, 1),
        ("deployment_pages", None, 1, 1, 0),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/output/v1/quarantine"), "reason", "line"
    ) == [
        (API_ERRORS, '{"errors": []}'),
        (UNREADABLE, "<html>"),
    ]


@pytest.mark.parametrize("query", [polled_deployments, stream_deployment_pages])
def test_reads_page_table_from_json_lines(spark, tmp_path, query):
    pages = [
        page(1, DEPLOYMENTS, deployment()),
        page(2, DEPLOYMENTS, http_status=None, body=None),
    ]
    lines = (json.dumps(row, default=datetime.isoformat) for row in pages)
    (tmp_path / "deployment_pages.jsonl").write_text("\n".join(lines))
    assert values(query(spark, str(tmp_path))) == [tuple(deployment().values())]


def test_malformed_json_line_raises(spark, tmp_path):
    (tmp_path / "deployment_pages.jsonl").write_text('{"page_id": 1, "bo')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        polled_deployments(spark, str(tmp_path)).collect()
