"""Columns, keys and constraints of every table that is read or written.

All timestamps are ``timestamp_ntz`` values in UTC, so results are independent of the session
time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


class Default(Enum):
    """Default value for a column that is missing from imported rows."""

    NULL = "null"
    TRUE = "true"
    RUN_TIME = "run time"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Lengths are measured in Unicode code points."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    empty_is_null: bool = False
    default: Default = Default.NULL


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, natural key, and the column used for date partitioning.

    ``fixed_date`` means that rows with the same key always have the same date, so a key lookup
    only needs to scan one partition.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    dated_by: str
    fixed_date: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, *fields: Field, name: str | None = None) -> TableSpec:
        """Return a copy of this spec with additional columns and, optionally, a new name."""
        return replace(self, name=name or self.name, fields=self.fields + fields)


def _text(name: str, max_length: int | None = None, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


def _timestamp(name: str, required: bool = False) -> Field:
    return Field(name, "timestamp_ntz", required)


def _audit_timestamp(name: str) -> Field:
    return Field(name, "timestamp_ntz", required=True, default=Default.RUN_TIME)


def _number(name: str) -> Field:
    return Field(name, "bigint", required=True)


# Stored records.

DEPLOYMENTS = TableSpec(
    "deployments",
    (
        _text("deployment_id", 255, required=True),
        _text("repository", 255, required=True),
        _text("environment", 50, required=True),
        _text("commit_sha", 40, required=True),
        _timestamp("created_at", required=True),
        _text("creator", 255),
        _text("status", 50),
        _timestamp("status_updated_at"),
        _audit_timestamp("collected_at"),
    ),
    key=("deployment_id",),
    dated_by="created_at",
)

PULL_REQUESTS = TableSpec(
    "pull_requests",
    (
        _number("pr_number"),
        _text("repository", 255, required=True),
        _text("title", 500),
        _text("author", 255),
        _timestamp("created_at", required=True),
        _timestamp("merged_at", required=True),
        Field(
            "merge_commit_sha",
            "string",
            required=True,
            max_length=40,
            empty_is_null=True,
        ),
        _text("base_branch", 255, required=True),
        _timestamp("first_commit_date"),
        _audit_timestamp("collected_at"),
    ),
    key=("repository", "pr_number"),
    # The poll lookback window uses merge time, so updates land in the latest partitions.
    dated_by="merged_at",
)

INCIDENTS = TableSpec(
    "incidents",
    (
        _number("issue_number"),
        _text("repository", 255, required=True),
        _text("title", 500),
        _timestamp("created_at", required=True),
        _timestamp("closed_at"),
        _text("state", 50, required=True),
        _text("labels"),
        _text("product", 255),
        _text("creator", 255),
        _text("url", 500),
        _audit_timestamp("collected_at"),
    ),
    key=("repository", "issue_number"),
    dated_by="created_at",
)

REPOSITORIES = TableSpec(
    "repositories",
    (
        _text("name", 255, required=True),
        _text("team", 255),
        _text("product", 255),
        Field("is_active", "boolean", required=True, default=Default.TRUE),
        _audit_timestamp("created_at"),
        _audit_timestamp("updated_at"),
    ),
    key=("name",),
    dated_by="created_at",
)

FACT_TABLES = (DEPLOYMENTS, PULL_REQUESTS, INCIDENTS)
STORED_TABLES = (*FACT_TABLES, REPOSITORIES)

# Warehouse fact rows track which observation supplied their values and which supplied their
# creation time, so that late-arriving observations can be merged in order. Both columns are null
# for imported history, which sorts before all observations.
OBSERVATION_ORDER_TYPE = (
    "struct<collected_at:timestamp_ntz,source_id:bigint,position:bigint>"
)
PROVENANCE = (
    Field("seen", OBSERVATION_ORDER_TYPE),
    Field("first_seen", OBSERVATION_ORDER_TYPE),
)
# An incident's state and close time can come from a later observation than its other values.
STATE_PROVENANCE = Field("state_seen", OBSERVATION_ORDER_TYPE)


def with_provenance(table: TableSpec) -> TableSpec:
    """Extend a fact table's spec with the provenance columns stored in the warehouse."""
    return table.extended(
        *PROVENANCE, *([STATE_PROVENANCE] if table == INCIDENTS else [])
    )


# Tables derived from the stored records.

DAILY_METRICS = TableSpec(
    "deployment_metrics_daily",
    (
        Field("date", "date", required=True),
        _text("repository", 255, required=True),
        _text("environment", 50, required=True),
        _number("total_deployments"),
        _number("successful_deployments"),
        _number("failed_deployments"),
        _timestamp("calculated_at", required=True),
    ),
    key=("date", "repository", "environment"),
    dated_by="date",
    fixed_date=True,
)

DAILY_FAILURE_RATES = TableSpec(
    "change_failure_rate_daily",
    (
        Field("date", "date", required=True),
        _text("repository", required=True),
        _number("total_deployments"),
        _number("deployments_with_incidents"),
        Field("cfr_percentage", "decimal(5,2)", required=True),
    ),
    key=("date", "repository"),
    dated_by="date",
    fixed_date=True,
)

LEAD_TIMES = TableSpec(
    "lead_times",
    (
        _text("repository", required=True),
        _number("pr_number"),
        _text("deployment_id", required=True),
        _text("environment", required=True),
        _timestamp("deployed_at", required=True),
        _number("lead_time_minutes"),
    ),
    key=("repository", "pr_number", "deployment_id"),
    dated_by="deployed_at",
)

INCIDENT_LINKS = TableSpec(
    "incident_links",
    (
        _text("deployment_id", required=True),
        _text("repository", required=True),
        _timestamp("deployment_time", required=True),
        _number("issue_number"),
        _timestamp("incident_time", required=True),
        _number("minutes_after_deployment"),
    ),
    key=(
        "deployment_id",
        "repository",
        "deployment_time",
        "issue_number",
        "incident_time",
    ),
    dated_by="deployment_time",
    fixed_date=True,
)


# Feeds contain one flattened row per observation, i.e. each time a poll returned a record.


def _build_feed_spec(table: TableSpec, name: str) -> TableSpec:
    fields = (_number("observation_id"), *table.fields)
    return TableSpec(name, fields, ("observation_id",), "collected_at", fixed_date=True)


DEPLOYMENT_FEED = _build_feed_spec(DEPLOYMENTS, "deployment_feed")
PULL_REQUEST_FEED = _build_feed_spec(PULL_REQUESTS, "pull_request_feed")
INCIDENT_FEED = _build_feed_spec(INCIDENTS, "incident_feed")

FEED_BY_TABLE = {
    DEPLOYMENTS: DEPLOYMENT_FEED,
    PULL_REQUESTS: PULL_REQUEST_FEED,
    INCIDENTS: INCIDENT_FEED,
}

# Raw API responses from the code host.

_PAGE_FIELDS = (
    _number("page_id"),
    _number("poll_id"),
    _text("organization", required=True),
    Field("page_number", "int", required=True),
    Field("http_status", "int"),
    _text("body"),
    _timestamp("collected_at", required=True),
)

DEPLOYMENT_PAGES, PULL_REQUEST_PAGES, ISSUE_PAGES = (
    TableSpec(name, _PAGE_FIELDS, ("page_id",), "collected_at", fixed_date=True)
    for name in ("deployment_pages", "pull_request_pages", "issue_pages")
)

PAGES_BY_TABLE = {
    DEPLOYMENTS: DEPLOYMENT_PAGES,
    PULL_REQUESTS: PULL_REQUEST_PAGES,
    INCIDENTS: ISSUE_PAGES,
}

TEAM_RESPONSES = TableSpec(
    "team_responses",
    (
        _number("response_id"),
        _text("repository", required=True),
        Field("status_code", "int"),
        Field("teams", "array<struct<name:string>>"),
        _timestamp("collected_at", required=True),
    ),
    key=("response_id",),
    dated_by="collected_at",
    fixed_date=True,
)

RAW_TABLES = (*PAGES_BY_TABLE.values(), TEAM_RESPONSES)
