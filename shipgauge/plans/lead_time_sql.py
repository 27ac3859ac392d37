"""The lead time queries in DuckDB SQL."""

from shipgauge.plans.terms_sql import (
    IN_PRODUCTION,
    LEAD_MINUTES,
    RELEASED,
    SAME_COMMIT,
    minutes,
    rounded_quotient,
)

_LEAD_HOURS = rounded_quotient(LEAD_MINUTES, "60", 10)
_MINUTES_SINCE_OPENING = minutes("p.created_at", "d.created_at")

LEAD_TIME_ANALYSIS = f"""
SELECT p.repository || '#' || pr_number AS pr_id, pr_number, p.repository, title AS pr_title,
    author, p.created_at AS pr_created_at, merged_at AS pr_merged_at, first_commit_date,
    merge_commit_sha, base_branch, deployment_id, environment, d.created_at AS deployed_at,
    status AS deployment_status, {LEAD_MINUTES} AS lead_time_minutes,
    {_LEAD_HOURS} AS lead_time_hours, {_MINUTES_SINCE_OPENING} AS lead_time_from_pr_minutes
FROM pull_requests p LEFT JOIN deployments d ON {SAME_COMMIT}
"""

PRODUCTION_LEAD_TIMES = f"""
SELECT p.repository, pr_number, p.created_at AS pr_created, d.created_at AS deployed,
    {_MINUTES_SINCE_OPENING} AS lead_time_minutes
FROM pull_requests p JOIN deployments d ON {SAME_COMMIT}
WHERE {IN_PRODUCTION}
"""

FIRST_PRODUCTION_LEAD_TIME = f"""
SELECT p.repository, pr_number, deployment_id, d.created_at AS deployed_at,
    {minutes("coalesce(first_commit_date, p.created_at)", "p.created_at")} AS coding_minutes,
    {minutes("p.created_at", "merged_at")} AS review_minutes,
    {minutes("merged_at", "d.created_at")} AS release_minutes,
    {LEAD_MINUTES} AS lead_time_minutes
FROM pull_requests p JOIN deployments d ON {SAME_COMMIT} AND d.repository = p.repository
WHERE {RELEASED}
QUALIFY row_number() OVER (
    PARTITION BY p.repository, pr_number ORDER BY d.created_at, deployment_id
) = 1
"""

LEAD_TIME_TO_NEXT_RELEASE = f"""
WITH releases AS (
    SELECT * FROM deployments d WHERE {RELEASED}
    QUALIFY row_number() OVER (PARTITION BY repository, created_at ORDER BY deployment_id) = 1
)
SELECT p.repository, pr_number, merged_at, deployment_id, d.created_at AS deployed_at,
    {SAME_COMMIT} AS same_commit, {LEAD_MINUTES} AS lead_time_minutes
FROM pull_requests p
ASOF LEFT JOIN releases d ON d.repository = p.repository AND p.merged_at <= d.created_at
"""

LEAD_TIME_SAMPLES = f"""
SELECT CAST(row_number() OVER (ORDER BY d.created_at DESC, p.repository, pr_number, deployment_id)
        AS INTEGER) AS position,
    p.repository, pr_number, title, p.created_at AS pr_created, merged_at AS pr_merged,
    deployment_id, d.created_at AS deployed_at, environment, status,
    {LEAD_MINUTES} AS lead_time_minutes, {_LEAD_HOURS} AS lead_time_hours
FROM pull_requests p JOIN deployments d ON {SAME_COMMIT}
QUALIFY position <= 10
"""

LEAD_TIME_HISTOGRAM = f"""
WITH leads AS (
    SELECT {LEAD_MINUTES} / 60 AS lead_hours
    FROM pull_requests p JOIN deployments d ON {SAME_COMMIT}
)
SELECT *, (
    SELECT count(*) FROM leads
    WHERE coalesce(lead_hours >= from_hours, true) AND coalesce(lead_hours < to_hours, true)
) AS pairs
FROM (VALUES (0, NULL, 0), (1, 0, 1), (2, 1, 24), (3, 24, 168), (4, 168, 720), (5, 720, NULL))
    AS buckets(bucket, from_hours, to_hours)
"""

LEAD_TIME_TIER = f"""
SELECT p.repository, count(deployment_id) AS pairs,
    median({LEAD_MINUTES}) / 60 AS median_lead_hours,
    CASE WHEN median_lead_hours IS NULL THEN 'No Data'
        WHEN median_lead_hours < 24 THEN 'Elite (<1 day)'
        WHEN median_lead_hours < 168 THEN 'High (1-7 days)'
        WHEN median_lead_hours < 720 THEN 'Medium (1 week-1 month)'
        ELSE 'Low (>1 month)' END AS tier
FROM pull_requests p LEFT JOIN deployments d ON {SAME_COMMIT}
GROUP BY p.repository
"""
