"""DuckDB SQL equivalents of the deployment frequency queries."""

from shipgauge.plans.terms_sql import AS_OF, FAILED, SUCCEEDED, rollup, rounded_quotient

DAILY_DEPLOYMENT_METRICS = rollup("deployments")

DEPLOYMENT_COUNTS = f"""
SELECT repository, environment, CAST(sum(total_deployments) AS BIGINT) AS total_deployments
FROM ({DAILY_DEPLOYMENT_METRICS})
GROUP BY ALL
"""

DEPLOYMENT_OUTCOMES = f"""
SELECT repository, environment, count(*) AS deployment_count,
    count(*) FILTER ({SUCCEEDED}) AS successful, count(*) FILTER ({FAILED}) AS failed
FROM deployments d
WHERE created_at >= {AS_OF} - INTERVAL 7 DAY
GROUP BY ALL
"""

DEPLOYMENT_SUCCESS_RATE = f"""
SELECT *,
    {rounded_quotient("100 * successful", "total_deployments", 5)} AS success_percent,
    {rounded_quotient("100 * failed", "total_deployments", 5)} AS failure_percent
FROM (
    SELECT repository, count(*) AS total_deployments,
        count(*) FILTER ({SUCCEEDED}) AS successful, count(*) FILTER ({FAILED}) AS failed
    FROM deployments d
    GROUP BY ALL
)
"""

DEPLOYMENT_TREND = """
SELECT 'day' AS grain, CAST(created_at AS DATE) AS period_start, count(*) AS deployments
FROM deployments GROUP BY ALL
UNION ALL
SELECT 'week', CAST(date_trunc('week', created_at) AS DATE), count(*)
FROM deployments GROUP BY ALL
"""

DEPLOYMENT_SHARE = """
SELECT *, 100 * deployments / (SELECT count(*) FROM deployments) AS share_percent
FROM (
    SELECT 'repository' AS dimension, repository AS name, count(*) AS deployments
    FROM deployments GROUP BY ALL
    UNION ALL
    SELECT 'environment', environment, count(*) FROM deployments GROUP BY ALL
)
"""

DEPLOYMENT_FREQUENCY_TIER = """
SELECT repository, total_deployments, active_days,
    total_deployments / active_days AS daily_rate,
    total_deployments / calendar_days AS calendar_rate,
    CASE WHEN total_deployments > calendar_days THEN 'Elite'
        WHEN 30 * total_deployments >= calendar_days THEN 'High'
        WHEN 180 * total_deployments >= calendar_days THEN 'Medium'
        ELSE 'Low' END AS tier
FROM (
    SELECT repository, count(*) AS total_deployments,
        count(DISTINCT CAST(created_at AS DATE)) AS active_days,
        (SELECT CAST(max(created_at) AS DATE) - CAST(min(created_at) AS DATE) + 1 FROM deployments)
            AS calendar_days
    FROM deployments
    GROUP BY repository
)
"""
