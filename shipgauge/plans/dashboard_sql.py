"""DuckDB SQL equivalents of the dashboard queries."""

from shipgauge.plans.terms_sql import (
    FAILED,
    LEAD_MINUTES,
    INCIDENT_JOIN_CONDITION,
    RELEASED,
    RESTORE_MINUTES,
    RESTORED,
    SAME_COMMIT,
    SUCCEEDED,
    flagged_deployments,
    minutes,
)

# Aggregates over the union of deployments, pull request/deployment pairs and incidents (_facts).
_TOTAL = "count(has_incident) AS total_deployments"
_DAILY_RATE = (
    "coalesce(count(has_incident) / nullif(count(DISTINCT day), 0), 0) AS daily_rate"
)
_CFR = "coalesce(100 * sum(has_incident) / count(has_incident), 0) AS cfr_percent"
_LEAD = "median(lead_minutes) / 60 AS median_lead_hours"
_RESTORE = "median(restore_minutes) / 60 AS median_restore_hours"


def _facts(
    deployments: str = flagged_deployments(), incidents: str = "incidents"
) -> str:
    return f"""(
        SELECT repository, repository AS home, environment, created_at,
            CAST(created_at AS DATE) AS day, has_incident
        FROM {deployments}
        UNION ALL BY NAME
        SELECT d.repository, p.repository AS home, environment, d.created_at,
            {LEAD_MINUTES} AS lead_minutes
        FROM pull_requests p LEFT JOIN {deployments} d ON {SAME_COMMIT}
        UNION ALL BY NAME
        SELECT repository, repository AS home, created_at,
            CASE WHEN {RESTORED} THEN {RESTORE_MINUTES} END AS restore_minutes
        FROM {incidents} i
    )"""


def _tier(is_empty: str, is_elite: str, is_high: str, is_medium: str) -> str:
    return f"""CASE WHEN {is_empty} THEN 'No Data' WHEN {is_elite} THEN 'Elite' WHEN {is_high} THEN 'High'
        WHEN {is_medium} THEN 'Medium' ELSE 'Low' END"""


def _tier_below(metric: str, *thresholds: int) -> str:
    return _tier(
        f"{metric} IS NULL", *(f"{metric} < {threshold}" for threshold in thresholds)
    )


_SCORECARD_COLUMNS = f"""daily_rate,
    {_tier("n = 0", "n > days", "30 * n >= days", "180 * n >= days")} AS frequency_tier,
    median_lead_hours, {_tier_below("median_lead_hours", 24, 168, 720)} AS lead_tier,
    cfr_percent,
    {_tier("n = 0", "20 * hit <= n", "10 * hit <= n", "20 * hit <= 3 * n")} AS cfr_tier,
    median_restore_hours, {_tier_below("median_restore_hours", 1, 24, 168)} AS restore_tier"""
_SCORECARD_AGGREGATES = f"""count(has_incident) AS n, sum(has_incident) AS hit, max(day) - min(day) + 1 AS days,
    {_DAILY_RATE}, {_CFR}, {_LEAD}, {_RESTORE}"""

SCORECARD = (
    f"SELECT {_SCORECARD_COLUMNS} FROM (SELECT {_SCORECARD_AGGREGATES} FROM {_facts()})"
)

SCORECARD_BY_ORGANIZATION = f"""
SELECT organization, {_SCORECARD_COLUMNS}
FROM (SELECT split_part(home, '/', 1) AS organization, {_SCORECARD_AGGREGATES} FROM {_facts()} GROUP BY 1)
"""

METRIC_TRENDS = f"""
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week,
    {_TOTAL}, {_DAILY_RATE}, {_LEAD}, {_CFR}, {_RESTORE}
FROM {_facts()}
WHERE created_at IS NOT NULL
GROUP BY 1
"""

METRICS_BY_REPOSITORY = f"""
SELECT home AS repository, {_TOTAL}, {_CFR}, {_LEAD}, {_RESTORE} FROM {_facts()} GROUP BY home
"""

METRICS_BY_TEAM = f"""
WITH owners AS (
    SELECT DISTINCT * FROM (SELECT name, unnest(string_split(team, ', ')) AS team FROM repositories)
    WHERE team <> ''
)
SELECT team, {_TOTAL}, {_DAILY_RATE}, {_CFR}, {_LEAD}, {_RESTORE}
FROM {_facts()} LEFT JOIN owners ON name = home
GROUP BY team
"""

SLICER_TOTALS = f"""
SELECT month, repository, environment, {_TOTAL}, count(DISTINCT day) AS active_days,
    {_CFR}, {_LEAD}
FROM (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month
    FROM {_facts()} WHERE environment IS NOT NULL
)
GROUP BY CUBE (month, repository, environment)
HAVING count(*) > 0
"""

_IS_ACTIVE = "repository IN (SELECT name FROM repositories WHERE is_active)"
_IN_DATES = "CAST(created_at AS DATE) BETWEEN DATE '2023-11-01' AND DATE '2024-01-30'"

REFRESH_SLICED_DASHBOARD = f"""
WITH of_products AS (
    SELECT * FROM incidents WHERE {_IS_ACTIVE} AND product IN ('Basket', 'Ledger', 'Finder')
), selected AS (
    SELECT * FROM {flagged_deployments("deployments", "of_products")}
    WHERE {_IS_ACTIVE} AND {_IN_DATES}
        AND lower(rtrim(environment, ' ')) IN ('production', 'staging')
)
SELECT repository, {_TOTAL}, {_DAILY_RATE}, {_CFR}, {_LEAD}, {_RESTORE}
FROM {_facts("selected", f"(SELECT * FROM of_products WHERE {_IN_DATES})")}
WHERE repository IS NOT NULL
GROUP BY repository
"""

_IN_QUARTER = "CAST(created_at AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'"

REFRESH_DASHBOARD_PAGES = f"""
WITH of_products AS (
    SELECT * FROM incidents WHERE {_IS_ACTIVE} AND product IN ('Basket', 'Ledger', 'Finder')
), selected AS (
    SELECT * FROM {flagged_deployments("deployments", "of_products")}
    WHERE {_IS_ACTIVE} AND {_IN_QUARTER} AND lower(rtrim(environment, ' ')) = 'production'
), facts AS (
    SELECT * FROM {_facts("selected", f"(SELECT * FROM of_products WHERE {_IN_QUARTER})")}
    WHERE created_at IS NOT NULL
)
SELECT CAST(NULL AS DATE) AS week, n AS total_deployments, {_SCORECARD_COLUMNS}
FROM (SELECT {_SCORECARD_AGGREGATES} FROM facts)
UNION ALL BY NAME
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week,
    {_TOTAL}, {_DAILY_RATE}, {_LEAD}, {_CFR}, {_RESTORE}
FROM facts GROUP BY 1
"""

_CARDS = f"""
WITH card AS ({SCORECARD}), d AS {flagged_deployments()}, facts AS {_facts()},
    releases AS (SELECT * FROM d WHERE {RELEASED}),
    changes AS (
        SELECT merge_commit_sha IN (SELECT commit_sha FROM d) AS deployed FROM pull_requests
    )
SELECT 'Deployment Frequency' AS page, measure, CAST(value AS DOUBLE) AS value, label FROM (
    SELECT 'Total Deployments' AS measure, count(*) AS value, NULL AS label FROM d
    UNION ALL SELECT 'Successful Deployments', count(*), NULL FROM d WHERE {SUCCEEDED}
    UNION ALL SELECT 'Failed Deployments', count(*), NULL FROM d WHERE {FAILED}
    UNION ALL SELECT 'Success Rate %', coalesce(avg(if({SUCCEEDED}, 100, 0)), 0), NULL FROM d
    UNION ALL SELECT 'Active Days', count(DISTINCT day), NULL FROM facts
    UNION ALL SELECT 'Daily Deployment Rate', daily_rate, NULL FROM card
    UNION ALL SELECT 'Frequency Level', NULL, frequency_tier FROM card
)
UNION ALL SELECT 'Lead Time for Changes', * FROM (
    SELECT 'Total Pull Requests', count(*), NULL FROM changes
    UNION ALL SELECT 'Deployed Pull Requests', count(*), NULL FROM changes WHERE deployed
    UNION ALL SELECT 'Deployed Pull Requests %', coalesce(avg(if(deployed, 100, 0)), 0), NULL
        FROM changes
    UNION ALL SELECT 'Median Lead Time (Hours)', median_lead_hours, NULL FROM card
    UNION ALL SELECT 'P75 Lead Time (Hours)', quantile_cont(lead_minutes, 0.75) / 60, NULL
        FROM facts
    UNION ALL SELECT 'P90 Lead Time (Hours)', quantile_cont(lead_minutes, 0.9) / 60, NULL FROM facts
    UNION ALL SELECT 'Performance Level', NULL, lead_tier || CASE lead_tier
        WHEN 'Elite' THEN ' (<1 day)' WHEN 'High' THEN ' (1-7 days)'
        WHEN 'Medium' THEN ' (1 week-1 month)' WHEN 'Low' THEN ' (>1 month)' ELSE '' END FROM card
)
UNION ALL SELECT 'Change Failure Rate', * FROM (
    SELECT 'Deployments With Incidents', count(*), NULL FROM d WHERE has_incident = 1
    UNION ALL SELECT 'CFR %', cfr_percent, NULL FROM card
    UNION ALL SELECT 'Releases', count(*), NULL FROM releases
    UNION ALL SELECT 'Releases With Incidents', count(*), NULL FROM releases WHERE has_incident = 1
    UNION ALL SELECT 'Release CFR %', coalesce(100 * avg(has_incident), 0), NULL FROM releases
    UNION ALL SELECT 'Linked Incidents', count(*), NULL FROM incidents i
        WHERE EXISTS (SELECT 1 FROM d WHERE {INCIDENT_JOIN_CONDITION})
    UNION ALL SELECT 'CFR Category', NULL, cfr_tier || CASE cfr_tier
        WHEN 'Elite' THEN ' (0-5%)' WHEN 'High' THEN ' (5-10%)'
        WHEN 'Medium' THEN ' (10-15%)' WHEN 'Low' THEN ' (>15%)' ELSE '' END FROM card
)
UNION ALL SELECT 'Time to Restore', * FROM (
    SELECT 'Total Incidents', count(*), NULL FROM incidents
    UNION ALL SELECT 'Restored Incidents', count(*), NULL FROM incidents i WHERE {RESTORED}
    UNION ALL SELECT 'Unrestored Incidents', count(*), NULL FROM incidents i WHERE NOT {RESTORED}
    UNION ALL SELECT 'Median MTTR (Hours)', median_restore_hours, NULL FROM card
    UNION ALL SELECT 'Mean MTTR (Hours)', avg(restore_minutes) / 60, NULL FROM facts
    UNION ALL SELECT 'Median Deployment MTTR (Hours)',
        median({minutes("d.created_at", "i.closed_at")}) / 60, NULL
        FROM d JOIN incidents i ON {INCIDENT_JOIN_CONDITION} WHERE {RESTORED}
    UNION ALL SELECT 'MTTR Level', NULL, restore_tier FROM card
)
"""

DASHBOARD_TEMPLATE_MEASURES = f"""
SELECT *, measure IN (
    'Total Deployments', 'Daily Deployment Rate', 'Median Lead Time (Hours)', 'Performance Level',
    'Deployments With Incidents', 'CFR %', 'CFR Category', 'Median MTTR (Hours)'
) AS is_standard
FROM ({_CARDS})
"""
