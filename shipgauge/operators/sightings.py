"""Flatten API page nodes into records and apply the collectors' filters.

An observation is a snapshot of one record in one poll. The row-level transformations work in both
batch and streaming. ``seen`` orders observations by poll time, then page or observation ID, then
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    struct,
    to_json,
    when,
)

from shipgauge.functions.issues import (
    INCIDENT_LABELS,
    PRODUCT_HEADING,
    PRODUCTION_LABELS,
    extract_form_field,
    has_label,
)
from shipgauge.functions.times import parse_time, span
from shipgauge.operators.validation import is_valid, violations
from shipgauge.schemas import (
    DEPLOYMENTS,
    INCIDENTS,
    PAGES_BY_TABLE,
    PULL_REQUESTS,
    OBSERVATION_ORDER_TYPE,
    TableSpec,
)
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.pages import explode_page_nodes, parse_pages

# Default values for a deleted account and for a deployment that has no status yet.
UNKNOWN_USER = "unknown"
NO_STATUS = "pending"

TOO_OLD = "too_old"
NO_MERGE_COMMIT = "no_merge_commit"
INVALID_NODE = "invalid_node"


def _login_or_unknown(field: str) -> Column:
    return coalesce(col(f"node.{field}.login"), lit(UNKNOWN_USER))


def _parse_node_time(field: str) -> Column:
    return parse_time(col(f"node.{field}"))


def normalize_deployments(nodes: DataFrame) -> DataFrame:
    """Flatten ``node`` into deployment columns."""
    latest_status = col("node.latestStatus")
    columns = {
        "deployment_id": col("node.id"),
        "environment": col("node.environment"),
        "commit_sha": col("node.commit.oid"),
        "created_at": _parse_node_time("createdAt"),
        "creator": _login_or_unknown("creator"),
        "status": when(latest_status.isNull(), NO_STATUS).otherwise(
            latest_status["state"]
        ),
        "status_updated_at": _parse_node_time("latestStatus.createdAt"),
    }
    return nodes.withColumns(columns).drop("node")


def normalize_pull_requests(nodes: DataFrame) -> DataFrame:
    """Flatten ``node`` into pull request columns."""
    columns = {
        "pr_number": col("node.number"),
        "title": col("node.title"),
        "author": _login_or_unknown("author"),
        "created_at": _parse_node_time("createdAt"),
        "merged_at": _parse_node_time("mergedAt"),
        "merge_commit_sha": col("node.mergeCommit.oid"),
        "base_branch": col("node.baseRefName"),
        "first_commit_date": parse_time(
            get("node.commits.nodes", 0)["commit"]["authoredDate"]
        ),
    }
    return nodes.withColumns(columns).drop("node")


def extract_product(issues: DataFrame, heading: str = PRODUCT_HEADING) -> DataFrame:
    """Add ``product``, extracted from the form field under ``heading`` in ``body_text``."""
    return issues.withColumn("product", extract_form_field("body_text", heading))


def normalize_incidents(
    nodes: DataFrame, product_heading: str = PRODUCT_HEADING
) -> DataFrame:
    """Flatten ``node`` into incident columns, plus ``label_names`` and ``body_text``."""
    label_names = coalesce(col("node.labels.nodes.name"), array().cast("array<string>"))
    columns = {
        "issue_number": col("node.number"),
        "title": col("node.title"),
        "created_at": _parse_node_time("createdAt"),
        "closed_at": _parse_node_time("closedAt"),
        "state": lower("node.state"),
        "labels": to_json(label_names),
        "creator": _login_or_unknown("author"),
        "url": col("node.url"),
        "label_names": label_names,
        "body_text": col("node.bodyText"),
    }
    return extract_product(nodes.withColumns(columns).drop("node"), product_heading)


def observations_from_pages(
    pages: DataFrame,
    table: TableSpec,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    keep_bad_pages: bool = False,
) -> DataFrame:
    """Normalize every node of the valid pages to a ``table`` record with ``seen``, unfiltered."""
    order_key = struct("collected_at", "page_id", "position").cast(
        OBSERVATION_ORDER_TYPE
    )
    nodes = explode_page_nodes(parse_pages(pages, table), keep_bad_pages).withColumn(
        "seen", order_key
    )
    if table == DEPLOYMENTS:
        return normalize_deployments(nodes)
    if table == PULL_REQUESTS:
        return normalize_pull_requests(nodes)
    return normalize_incidents(nodes, settings.product_heading)


def observations_from_feed(feed: DataFrame) -> DataFrame:
    """Add the ``seen`` ordering key to a feed's observations."""
    order_key = struct("collected_at", "observation_id", lit(0)).cast(
        OBSERVATION_ORDER_TYPE
    )
    return feed.withColumn("seen", order_key)


def _in_environments(environments: str) -> Column:
    names = [name for name in map(str.strip, environments.split(",")) if name]
    return coalesce(col("environment").isin(names), lit(False)) if names else lit(True)


def _is_too_old(time_col: str, hours: int | None) -> Column:
    if hours is None:
        return lit(False)
    return coalesce(col(time_col) < col("collected_at") - span(hours=hours), lit(False))


def lacks_merge_commit() -> Column:
    return coalesce("merge_commit_sha", lit("")) == ""


def filter_environments(deployments: DataFrame, environments: str) -> DataFrame:
    """Keep deployments in the comma-separated ``environments``, or all if the list is empty."""
    return deployments.filter(_in_environments(environments))


def filter_lookback_window(
    observations: DataFrame, time_col: str, hours: int | None
) -> DataFrame:
    """Drop observations whose ``time_col`` is more than ``hours`` before their poll time."""
    return observations.filter(~_is_too_old(time_col, hours))


def filter_merged_to_branch(
    pull_requests: DataFrame, base_branch: str = "main"
) -> DataFrame:
    """Keep pull requests that have a merge time and match ``base_branch`` exactly."""
    return pull_requests.filter(col("base_branch") == base_branch).dropna(
        subset=["merged_at"]
    )


def require_merge_sha(pull_requests: DataFrame) -> DataFrame:
    """Drop pull requests without a merge commit, since they cannot be joined to a deployment."""
    return pull_requests.filter(~lacks_merge_commit())


def filter_production_incidents(issues: DataFrame) -> DataFrame:
    """Keep issues whose ``label_names`` include both an incident label and a production label."""
    labels = col("label_names")
    return issues.filter(
        has_label(labels, INCIDENT_LABELS) & has_label(labels, PRODUCTION_LABELS)
    )


def _skip_conditions(
    table: TableSpec, settings: CollectorSettings
) -> dict[str, Column]:
    """Map each of a collector's skip reasons to its condition, in priority order."""
    if table == DEPLOYMENTS:
        conditions = {
            "other_environment": ~_in_environments(settings.environments),
            TOO_OLD: _is_too_old("created_at", settings.deployment_lookback_hours),
        }
    elif table == PULL_REQUESTS:
        conditions = {
            "other_branch": ~col("base_branch").eqNullSafe(settings.base_branch),
            "not_merged": col("merged_at").isNull(),
            TOO_OLD: _is_too_old("merged_at", settings.pull_request_lookback_hours),
            NO_MERGE_COMMIT: lacks_merge_commit(),
        }
    elif table == INCIDENTS:
        conditions = {
            TOO_OLD: _is_too_old("created_at", settings.incident_lookback_hours),
            "no_incident_label": ~has_label("label_names", INCIDENT_LABELS),
            "no_production_label": ~has_label("label_names", PRODUCTION_LABELS),
        }
    else:
        raise ValueError(f"no collector fills {table.name}")
    return conditions


def skip_reason(table: TableSpec, settings: CollectorSettings) -> Column:
    """Return an observation's first matching skip reason, or null if it passes all filters."""
    conditions = _skip_conditions(table, settings)
    return coalesce(
        *(when(condition, reason) for reason, condition in conditions.items())
    )


def skip_counts(table: TableSpec, reason_col: Column) -> dict[str, Column]:
    """Build a count aggregate over ``reason_col`` for each skip reason of a table's collector."""
    return {
        reason: count_if(reason_col == reason)
        for reason in _skip_conditions(table, DEFAULT_SETTINGS)
    }


def assess_pages(
    pages: DataFrame, table: TableSpec, settings: CollectorSettings
) -> DataFrame:
    """Parse pages and evaluate filters and validation rules in a single pass over the bodies.

    A bad page yields a row with its ``fault`` and ``body``. A node yields a row with its
    ``position``, ``repository``, ``skipped`` reason, ``violations`` and ``record``. Most nodes in a
    poll are stale; ``record`` is null for valid skipped nodes, which keeps the result small.
    """
    is_node = col("position").isNotNull()
    assessed = observations_from_pages(
        pages, table, settings, keep_bad_pages=True
    ).withColumns(
        {
            "skipped": when(is_node, skip_reason(table, settings)),
            "violations": when(is_node, violations(table)),
        }
    )
    include_record = is_node & (col("skipped").isNull() | ~is_valid())
    return assessed.select(
        *PAGES_BY_TABLE[table].columns,
        "fault",
        "position",
        "repository",
        "skipped",
        "violations",
        when(include_record, struct(*table.columns, "seen")).alias("record"),
    )


def passes_filters() -> Column:
    """Check whether a row of :func:`assess_pages` is a node that passes the collector's filters."""
    return col("position").isNotNull() & col("skipped").isNull()


def filter_valid_records(assessed: DataFrame) -> DataFrame:
    """Return the records from :func:`assess_pages` that pass both filtering and validation."""
    return assessed.filter(passes_filters() & is_valid()).select("record.*")


def rejected_polls(assessed: DataFrame) -> DataFrame:
    """Return the first error of each poll with a bad page or an invalid node that was not skipped.

    The ``reason`` is the page's fault or ``invalid_node``, in which case ``violations`` is set.
    """
    reason = coalesce("fault", lit(INVALID_NODE)).alias("reason")
    error = struct(
        "collected_at", "page_id", "position", "organization", reason, "violations"
    )
    return (
        assessed.filter(col("fault").isNotNull() | (passes_filters() & ~is_valid()))
        .groupBy("poll_id")
        .agg(F.min(error).alias("first"))
        .select("poll_id", "first.*")
        .drop("position")
    )
