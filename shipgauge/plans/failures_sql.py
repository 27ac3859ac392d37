"""DuckDB SQL equivalents of the change failure rate queries."""

from shipgauge.plans.terms_sql import (
    AS_OF,
    IN_PRODUCTION,
    INCIDENT_JOIN_CONDITION,
    MINUTES_AFTER,
    RELEASED,
    daily_failure_rates,
    flagged_deployments,
    rounded_quotient,
)

DAILY_CHANGE_FAILURE_RATE = daily_failure_rates(
    f"(SELECT * FROM deployments WHERE created_at >= {AS_OF} - INTERVAL 30 DAY)",
    "incidents",
)

ROLLING_CHANGE_FAILURE_RATE = f"""
WITH releases AS (
    SELECT repository, CAST(created_at AS DATE) AS date, has_incident
    FROM {flagged_deployments()} d WHERE {RELEASED}
)
SELECT today.repository, today.date, count(*) AS total_deployments,
    count(*) FILTER (has_incident = 1) AS deployments_with_incidents,
    {rounded_quotient("100 * sum(has_incident)", "count(*)", 5)} AS cfr_percentage
FROM (SELECT DISTINCT repository, date FROM releases) today
JOIN releases r ON r.repository = today.repository AND r.date BETWEEN today.date - 29 AND today.date
GROUP BY 1, 2
"""

CFR_TIER = f"""
SELECT repository, environment, count(*) AS total_deployments,
    count(*) FILTER (has_incident = 1) AS deployments_with_incidents,
    100 * deployments_with_incidents / total_deployments AS cfr_percent,
    CASE WHEN 100 * deployments_with_incidents <= 5 * total_deployments THEN 'Elite (0-5%)'
        WHEN 100 * deployments_with_incidents <= 10 * total_deployments THEN 'High (5-10%)'
        WHEN 100 * deployments_with_incidents <= 15 * total_deployments THEN 'Medium (10-15%)'
        ELSE 'Low (>15%)' END AS tier
FROM {flagged_deployments()}
GROUP BY 1, 2
"""

CFR_BY_PRODUCT = f"""
SELECT *, 100 * deployments_with_incidents / total_deployments AS cfr_percent
FROM (
    SELECT product, count(DISTINCT deployment_id) AS deployments_with_incidents,
        (SELECT count(*) FROM deployments) AS total_deployments
    FROM deployments d JOIN incidents i ON {INCIDENT_JOIN_CONDITION}
    GROUP BY product
)
"""

CFR_ANALYSIS = f"""
SELECT deployment_id, d.repository, environment, d.created_at AS deployment_time, status,
    d.creator AS deployer, i.repository || '#' || issue_number AS incident_id, issue_number,
    title AS incident_title, product AS incident_product, i.created_at AS incident_time,
    state AS incident_state, labels AS incident_labels, i.creator AS incident_creator,
    {MINUTES_AFTER} AS minutes_after_deployment,
    {rounded_quotient(MINUTES_AFTER, "60", 10)} AS hours_after_deployment
FROM deployments d LEFT JOIN incidents i ON {INCIDENT_JOIN_CONDITION}
WHERE {RELEASED}
"""

FLAG_FAILED_DEPLOYMENTS = f"""
SELECT deployment_id, repository, environment, status, created_at, has_incident FROM {flagged_deployments()}
"""

PRODUCTION_INCIDENT_LINKS = f"""
SELECT d.repository, d.created_at AS deployment_time, issue_number, title AS incident_title,
    i.created_at AS incident_time,
    date_diff('hour', date_trunc('hour', d.created_at), date_trunc('hour', i.created_at))
        AS hours_after_deploy
FROM deployments d LEFT JOIN incidents i ON {INCIDENT_JOIN_CONDITION}
WHERE {IN_PRODUCTION}
"""

RECENT_INCIDENT_PAIRS = f"""
SELECT CAST(row_number() OVER (
        ORDER BY d.created_at DESC, i.created_at, deployment_id, issue_number
    ) AS INTEGER) AS position,
    d.repository, deployment_id, environment, d.created_at AS deployment_time, issue_number,
    title AS incident_title, product, i.created_at AS incident_time,
    {MINUTES_AFTER} AS minutes_after_deployment
FROM deployments d JOIN incidents i ON {INCIDENT_JOIN_CONDITION}
WHERE d.created_at >= {AS_OF} - INTERVAL 7 DAY
QUALIFY position <= 10
"""

INCIDENT_PRECEDING_DEPLOYMENT = f"""
SELECT i.repository, issue_number, i.created_at AS incident_time,
    count(deployment_id) OVER (PARTITION BY i.repository, issue_number) AS candidates,
    deployment_id, d.created_at AS deployment_time, {MINUTES_AFTER} AS minutes_after_deployment
FROM incidents i LEFT JOIN (SELECT * FROM deployments d WHERE {RELEASED}) d ON {INCIDENT_JOIN_CONDITION}
QUALIFY row_number() OVER (
    PARTITION BY i.repository, issue_number ORDER BY d.created_at DESC, deployment_id
) = 1
"""

DEPLOYMENT_INCIDENTS = f"""
SELECT deployment_id, d.repository, environment, status, d.created_at AS deployment_time,
    issue_number, title AS incident_title, product, state AS incident_state,
    i.created_at AS incident_time, closed_at AS incident_closed_at,
    {MINUTES_AFTER} AS minutes_after_deployment
FROM deployments d JOIN incidents i ON {INCIDENT_JOIN_CONDITION}
"""
