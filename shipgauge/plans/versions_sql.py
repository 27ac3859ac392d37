"""DuckDB SQL for the version history and staging promotion queries."""

from shipgauge.plans.terms_sql import IN_PRODUCTION, SUCCEEDED, minutes

_IN_STAGING = "lower(rtrim(d.environment, ' ')) = 'staging'"

LIVE_VERSION_HISTORY = f"""
WITH marked AS (
    SELECT *, row_number() OVER timeline AS number,
        commit_sha IS DISTINCT FROM lag(commit_sha) OVER timeline AS begins
    FROM deployments d WHERE {SUCCEEDED}
    WINDOW timeline AS (PARTITION BY repository, environment ORDER BY created_at, deployment_id)
), runs AS (
    SELECT repository, environment, run, commit_sha, min(created_at) AS live_from,
        arg_min(deployment_id, number) AS deployment_id, count(*) AS deployments,
        min(run) OVER (PARTITION BY repository, environment, commit_sha) AS debut
    FROM (
        SELECT *,
            count_if(begins) OVER (PARTITION BY repository, environment ORDER BY number) AS run
        FROM marked
    )
    GROUP BY 1, 2, 3, 4
)
SELECT repository, environment, deployment_id, commit_sha, live_from,
    lead(live_from) OVER timeline AS live_until, deployments,
    lag(commit_sha) OVER timeline AS previous_commit_sha,
    coalesce(debut < lag(debut) OVER timeline, false) AS rollback
FROM runs
WINDOW timeline AS (PARTITION BY repository, environment ORDER BY run)
"""

STAGING_PROMOTIONS = f"""
WITH commits AS (
    SELECT repository, commit_sha,
        min(created_at) FILTER ({_IN_STAGING}) AS staged_at,
        min(created_at) FILTER ({IN_PRODUCTION}) AS released_at
    FROM deployments d WHERE {SUCCEEDED} AND ({_IN_STAGING} OR {IN_PRODUCTION})
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN staged_at <= released_at THEN 'promoted'
        WHEN released_at IS NOT NULL THEN 'skipped_staging'
        WHEN EXISTS (
            FROM commits later
            WHERE later.repository = c.repository AND later.staged_at > c.staged_at
                AND later.staged_at <= later.released_at
        ) THEN 'overtaken'
        ELSE 'waiting'
    END AS outcome,
    if(staged_at <= released_at, {minutes("staged_at", "released_at")}, NULL) AS promotion_minutes
FROM commits c
"""
