"""The time-to-restore queries in DuckDB SQL."""

from shipgauge.plans.terms_sql import (
    AS_OF,
    FAILED,
    INCIDENT_JOIN_CONDITION,
    RESTORE_MINUTES,
    RESTORED,
    SUCCEEDED,
    label_list,
    minutes,
    rounded_quotient,
)

_ENDED = f"CASE WHEN {RESTORED} THEN closed_at ELSE {AS_OF} END"

RESTORE_TIMES = (
    f"SELECT *, {RESTORE_MINUTES} AS restore_minutes FROM incidents i WHERE {RESTORED}"
)

RESTORE_TIME_BY_REPOSITORY = f"""
SELECT repository, count(*) AS closed_incidents,
    CAST(trunc(avg(restore_minutes)) AS BIGINT) AS avg_restore_minutes,
    {rounded_quotient("avg_restore_minutes", "60", 10)} AS avg_restore_hours,
    min(restore_minutes) AS min_restore_minutes, max(restore_minutes) AS max_restore_minutes
FROM ({RESTORE_TIMES})
GROUP BY repository
"""

RESTORE_TIME_TIER = f"""
SELECT repository, count(*) FILTER ({RESTORED}) AS closed_incidents,
    median({RESTORE_MINUTES}) FILTER ({RESTORED}) / 60 AS median_restore_hours,
    avg({RESTORE_MINUTES}) FILTER ({RESTORED}) / 60 AS mean_restore_hours,
    CASE WHEN closed_incidents = 0 THEN 'No Data'
        WHEN median_restore_hours < 1 THEN 'Elite'
        WHEN median_restore_hours < 24 THEN 'High'
        WHEN median_restore_hours < 168 THEN 'Medium'
        ELSE 'Low' END AS tier
FROM incidents i
GROUP BY repository
"""

RESTORE_TIME_BY_LABEL = f"""
SELECT label, count(*) AS incidents, count(*) FILTER ({RESTORED}) AS closed_incidents,
    median({RESTORE_MINUTES}) FILTER ({RESTORED}) / 60 AS median_restore_hours
FROM (
    SELECT *, unnest(list_distinct([lower(name) FOR name IN ({label_list("labels")})])) AS label
    FROM incidents
) i
GROUP BY label
"""

DEPLOYMENT_RESTORE_TIME = f"""
SELECT d.repository, count(*) AS pairs,
    median({minutes("d.created_at", "i.closed_at")}) / 60 AS median_restore_hours
FROM deployments d JOIN incidents i ON {INCIDENT_JOIN_CONDITION}
WHERE {RESTORED}
GROUP BY d.repository
"""

INCIDENT_TIMELINE = f"""
SELECT repository, issue_number, title, product, state, url, created_at, closed_at,
    {RESTORED} AS restored, {minutes("created_at", _ENDED)} AS duration_minutes
FROM incidents i
"""

OUTAGE_EPISODES = f"""
WITH spans AS (
    SELECT repository, issue_number, created_at, greatest(created_at, {_ENDED}) AS ended,
        NOT {RESTORED} AS unrestored
    FROM incidents i
), marked AS (
    SELECT *, coalesce(created_at > max(ended) OVER (
        PARTITION BY repository ORDER BY created_at, issue_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS begins
    FROM spans
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY repository ORDER BY created_at, issue_number)
        AS episode
    FROM marked
)
SELECT repository, min(created_at) AS started_at, max(ended) AS ended_at, count(*) AS incidents,
    bool_or(unrestored) AS ongoing, {minutes("started_at", "ended_at")} AS duration_minutes
FROM numbered
GROUP BY repository, episode
"""

FAILED_DEPLOYMENT_RECOVERY = f"""
WITH finished AS (
    SELECT *, {FAILED} AS failed, count(*) FILTER ({SUCCEEDED}) OVER (
        PARTITION BY repository, environment ORDER BY created_at, deployment_id
    ) AS successes
    FROM deployments d WHERE {FAILED} OR {SUCCEEDED}
), runs AS (
    SELECT repository, environment, successes + 1 AS successes,
        first(deployment_id ORDER BY created_at, deployment_id) AS failed_deployment_id,
        min(created_at) AS failed_at, count(*) AS failures
    FROM finished WHERE failed GROUP BY 1, 2, 3
)
SELECT repository, environment, failed_deployment_id, failed_at, failures,
    deployment_id AS recovery_deployment_id, created_at AS recovered_at,
    {minutes("failed_at", "created_at")} AS recovery_minutes
FROM runs LEFT JOIN (FROM finished WHERE NOT failed) USING (repository, environment, successes)
"""

INCIDENT_BACKLOG = f"""
WITH lives AS (
    SELECT repository, created_at, CAST(created_at AS DATE) AS starts_on,
        CAST(if({RESTORED}, greatest(created_at, closed_at), NULL) AS DATE) AS ends_on
    FROM incidents i
), days AS (
    SELECT *, starts_on + CAST(unnest(
        generate_series(0, least(ends_on, CAST({AS_OF} AS DATE) - 1) - starts_on)
    ) AS INTEGER) AS date
    FROM lives
)
SELECT repository, date, count(*) FILTER (date = starts_on) AS opened,
    count(*) FILTER (date = ends_on) AS restored, count(*) - restored AS backlog,
    min(created_at) FILTER (date IS DISTINCT FROM ends_on) AS oldest_open_at
FROM days
GROUP BY repository, date
"""
