"""DuckDB SQL reference queries for the stored table audits."""

from shipgauge.plans.terms_sql import (
    AS_OF,
    FAILED,
    IN_PRODUCTION,
    INCIDENT_JOIN_CONDITION,
    RESTORED,
    SUCCEEDED,
    overall_summary,
    rounded_quotient,
)


def _profile(table: str) -> str:
    return f"""
        SELECT '{table}' AS source, count(*) AS row_count,
            count(DISTINCT repository) AS unique_repos,
            min(collected_at) AS first_collection, max(collected_at) AS last_collection,
            count(*) FILTER (collected_at >= {AS_OF} - INTERVAL 5 MINUTE) AS recent_writes
        FROM {table}"""


def _latest_records_sql(
    table: str, time_cols: tuple[str, str], key_cols: str, output_cols: str
) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{time_col}' AS ordering,
            CAST(row_number() OVER (ORDER BY {time_col} DESC, {key_cols}) AS INTEGER) AS position,
            {key_cols}, {output_cols}
        FROM {table}
        QUALIFY position <= 10""" for time_col in time_cols)


COLLECTION_PROFILE = " UNION ALL ".join(
    map(_profile, ("deployments", "pull_requests", "incidents"))
)

OVERALL_SUMMARY = overall_summary("deployments", "pull_requests", "incidents")

METRIC_BLIND_SPOTS = f"""
SELECT repository, coalesce(COLUMNS(* EXCLUDE (repository)), 0)
FROM (
    SELECT repository, count(*) AS deployments,
        count(*) FILTER (trim(environment, ' ') ILIKE 'prod%' AND NOT {IN_PRODUCTION})
            AS misnamed_production,
        count(*) FILTER ({IN_PRODUCTION} AND ({SUCCEEDED} OR {FAILED}) IS NOT TRUE)
            AS production_without_outcome
    FROM deployments d GROUP BY ALL
) FULL JOIN (
    SELECT repository, count(*) AS pull_requests,
        count(*) FILTER (merge_commit_sha NOT IN (SELECT commit_sha FROM deployments))
            AS undeployed_pull_requests,
        count(*) - count(first_commit_date) AS without_first_commit
    FROM pull_requests GROUP BY repository
) USING (repository) FULL JOIN (
    SELECT repository, count(*) AS incidents,
        count(*) FILTER (NOT {RESTORED}) AS unrestored_incidents,
        count(*) FILTER (lower(rtrim(state, ' ')) = 'closed' AND closed_at IS NULL)
            AS closed_without_time
    FROM incidents i GROUP BY ALL
) USING (repository)
"""

INCIDENTS_BY_STATE = "SELECT state, count(*) AS count FROM incidents GROUP BY ALL"

PR_LINK_STATS = f"""
WITH fresh AS (SELECT * FROM pull_requests WHERE collected_at >= {AS_OF} - INTERVAL 1 HOUR)
SELECT count(*) AS pr_count,
    (SELECT count(*) FROM deployments WHERE commit_sha IN (SELECT merge_commit_sha FROM fresh))
        AS deployment_count,
    count(DISTINCT merge_commit_sha) AS unique_commits
FROM fresh
"""

PR_CORRELATION_RATE = f"""
SELECT total_prs, prs_with_deployments, total_prs - prs_with_deployments AS undeployed_prs,
    {rounded_quotient("100 * prs_with_deployments", "total_prs", 10)} AS correlation_rate, linked_prs
FROM (
    SELECT count(*) AS total_prs,
        count(*) FILTER (merge_commit_sha IN (SELECT commit_sha FROM deployments)) AS linked_prs,
        (SELECT count(*) FROM deployments
            WHERE commit_sha IN (SELECT merge_commit_sha FROM pull_requests))
            AS prs_with_deployments
    FROM pull_requests
)
"""

INCIDENT_LINK_STATS = f"""
WITH d AS (SELECT * FROM deployments WHERE created_at >= {AS_OF} - INTERVAL 24 HOUR)
SELECT (SELECT count(*) FROM d) AS deployment_count, count(*) AS incident_count
FROM incidents i
WHERE EXISTS (SELECT 1 FROM d WHERE {INCIDENT_JOIN_CONDITION})
"""

RECENT_DEPLOYMENTS = _latest_records_sql(
    "deployments",
    ("collected_at", "created_at"),
    "deployment_id",
    "repository, environment, commit_sha, status, creator, created_at, collected_at",
)

RECENT_PULL_REQUESTS = _latest_records_sql(
    "pull_requests",
    ("collected_at", "merged_at"),
    "repository, pr_number",
    "title, author, created_at, merged_at, merge_commit_sha, base_branch, collected_at",
)

RECENT_INCIDENTS = _latest_records_sql(
    "incidents",
    ("collected_at", "created_at"),
    "repository, issue_number",
    "title, product, state, created_at, closed_at, collected_at",
)

LATEST_PER_REPOSITORY = """
SELECT repository,
    CAST(row_number() OVER (PARTITION BY repository ORDER BY created_at DESC, deployment_id)
        AS INTEGER) AS position,
    deployment_id, environment, status, created_at
FROM deployments
QUALIFY position <= 50
"""
