"""Data quality checks that show whether all four metrics are being collected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from shipgauge.functions.ratios import rounded_percent
from shipgauge.functions.times import is_recent
from shipgauge.operators.failure_rates import failure_counts
from shipgauge.operators.frames import (
    unpivot_values,
    outer_join_all,
    union_all_by_name,
    top_n,
    top_n_per_group,
)
from shipgauge.operators.incident_links import WINDOW_HOURS, linked_incidents
from shipgauge.operators.lead_times import commit_overlap
from shipgauge.operators.skew import prefilter_by_keys
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, TableSpec

_FRESHNESS_HOURS = 1

# Columns shown between the key and ``collected_at`` when listing a table's latest records.
_DISPLAY_COLUMNS = {
    DEPLOYMENTS: (
        "repository",
        "environment",
        "commit_sha",
        "status",
        "creator",
        "created_at",
    ),
    PULL_REQUESTS: (
        "title",
        "author",
        "created_at",
        "merged_at",
        "merge_commit_sha",
        "base_branch",
    ),
    INCIDENTS: ("title", "product", "state", "created_at", "closed_at"),
}


def collection_profile(
    tables: Mapping[str, DataFrame], as_of: datetime, recent_minutes: int = 5
) -> DataFrame:
    """Return one row per table with its row count, repository count and freshness."""
    is_fresh = is_recent("collected_at", as_of, minutes=recent_minutes)
    return union_all_by_name(
        df.agg(
            lit(name).alias("source"),
            count("*").alias("row_count"),
            count_distinct("repository").alias("unique_repos"),
            F.min("collected_at").alias("first_collection"),
            F.max("collected_at").alias("last_collection"),
            count_if(is_fresh).alias("recent_writes"),
        )
        for name, df in tables.items()
    )


def incidents_by_state(incidents: DataFrame) -> DataFrame:
    """Count incidents by raw state value, without normalizing it."""
    return incidents.groupBy("state").count()


def count_overlaps(
    pull_requests: DataFrame,
    deployments: DataFrame,
    as_of: datetime,
    hours: int = _FRESHNESS_HOURS,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``commit_overlap`` for all pull requests and for recently collected ones.

    Both are computed in one pass, whose single-row result is materialized in the session.
    """
    is_fresh = is_recent("collected_at", as_of, hours=hours)
    overlap = commit_overlap(pull_requests, deployments, {"fresh": is_fresh})
    materialized = overlap.sparkSession.createDataFrame(
        overlap.toArrow(), overlap.schema
    )
    return materialized.drop("fresh"), materialized.select("fresh.*")


def pr_link_stats(
    pull_requests: DataFrame,
    deployments: DataFrame,
    as_of: datetime,
    hours: int = _FRESHNESS_HOURS,
    overlap: DataFrame | None = None,
) -> DataFrame:
    """Return one row counting recently collected pull requests, their deployments and commits.

    If the ``overlap`` for those pull requests is provided, neither table is read.
    """
    if overlap is None:
        recent_prs = pull_requests.filter(is_recent("collected_at", as_of, hours=hours))
        commits = recent_prs.select(col("merge_commit_sha").alias("commit_sha"))
        overlap = commit_overlap(
            recent_prs, prefilter_by_keys(deployments, commits, ["commit_sha"])
        )
    return overlap.select(
        col("pull_requests").alias("pr_count"),
        col("matched_deployments").alias("deployment_count"),
        col("merge_commits").alias("unique_commits"),
    )


def pr_correlation_rate(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return one row of match statistics for pull requests and deployments joined by commit.

    ``prs_with_deployments`` counts the *deployments* that match a pull request, so the rate can
    exceed 100 and ``undeployed_prs`` can be negative. ``linked_prs`` counts the pull requests that
    match.
    """
    return correlation_rate(commit_overlap(pull_requests, deployments))


def correlation_rate(overlap: DataFrame) -> DataFrame:
    """Compute :func:`pr_correlation_rate` from an existing ``commit_overlap``."""
    total = col("pull_requests")
    matched = col("matched_deployments")
    return overlap.select(
        total.alias("total_prs"),
        matched.alias("prs_with_deployments"),
        (total - matched).alias("undeployed_prs"),
        rounded_percent(matched, total, precision=10).alias("correlation_rate"),
        col("deployed_pull_requests").alias("linked_prs"),
    )


def incident_link_stats(
    deployments: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    hours: int = 24,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return one row counting all recent deployments and the incidents linked to any of them."""
    recently_created = is_recent("created_at", as_of, hours=hours)
    deployments = deployments.filter(recently_created)
    linked = linked_incidents(
        incidents.filter(recently_created), deployments, window_hours
    )
    counts = [
        deployments.agg(count("*").alias("deployment_count")),
        linked.agg(count("*").alias("incident_count")),
    ]
    return outer_join_all(counts, [])


def overall_summary(
    deployments: DataFrame,
    pull_requests: DataFrame,
    incidents: DataFrame,
    overlap: DataFrame | None = None,
) -> DataFrame:
    """Return five ``(metric, count)`` rows: the table sizes and the counts of linked rows.

    If ``overlap`` is provided, the commit overlap is not recomputed.
    """
    if overlap is None:
        overlap = commit_overlap(pull_requests, deployments)
    return summary_from_counts(
        overlap, failure_counts(deployments, incidents), incidents
    )


def summary_from_counts(
    overlap: DataFrame, failures: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Build :func:`overall_summary` from a ``commit_overlap`` and one row of ``failure_counts``."""
    counts = [failures, overlap, incidents.agg(count("*").alias("incidents"))]
    metrics = {
        "Deployments": col("total_deployments"),
        "Pull Requests": col("pull_requests"),
        "Incidents": col("incidents"),
        "Correlated PR-Deployments": col("deployed_pull_requests"),
        "Deployments with Incidents (24h)": col("deployments_with_incidents"),
    }
    return outer_join_all(counts, []).select(unpivot_values(metrics, "metric", "count"))


def _get_latest_records(
    rows: DataFrame, table: TableSpec, order_by: Sequence[str], n: int
) -> DataFrame:
    projected = rows.select(*table.key, *_DISPLAY_COLUMNS[table], "collected_at")
    return union_all_by_name(
        top_n(projected, [desc(time_col), *table.key], n).select(
            lit(time_col).alias("ordering"), "*"
        )
        for time_col in order_by
    )


def recent_deployments(
    deployments: DataFrame,
    order_by: Sequence[str] = ("collected_at", "created_at"),
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` latest deployments by each timestamp column in ``order_by``."""
    return _get_latest_records(deployments, DEPLOYMENTS, order_by, n)


def recent_pull_requests(
    pull_requests: DataFrame,
    order_by: Sequence[str] = ("collected_at", "merged_at"),
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` latest pull requests by each timestamp column in ``order_by``."""
    return _get_latest_records(pull_requests, PULL_REQUESTS, order_by, n)


def recent_incidents(
    incidents: DataFrame,
    order_by: Sequence[str] = ("collected_at", "created_at"),
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` latest incidents by each timestamp column in ``order_by``."""
    return _get_latest_records(incidents, INCIDENTS, order_by, n)


def latest_per_repository(
    rows: DataFrame, order_by: str, tie_break: str, n: int = 50
) -> DataFrame:
    """Return each repository's ``n`` latest rows with their ``position``, as one poll would fetch."""
    return top_n_per_group(rows, ["repository"], [desc(order_by), tie_break], n)
