"""DuckDB SQL equivalents of the publishing job results."""

from shipgauge.plans import audits_sql, failures_sql, frequency_sql, lead_time_sql

_LEAD_TIME_VIEW = f"({lead_time_sql.LEAD_TIME_ANALYSIS})"
_CFR_VIEW = f"({failures_sql.CFR_ANALYSIS})"

CREATE_TABLES_AND_VIEWS = f"""
SELECT 'deployments' AS name, 'table' AS kind, count(*) AS row_count FROM deployments
UNION ALL SELECT 'pull_requests', 'table', count(*) FROM pull_requests
UNION ALL SELECT 'incidents', 'table', count(*) FROM incidents
UNION ALL SELECT 'repositories', 'table', count(*) FROM repositories
UNION ALL SELECT 'deployment_metrics_daily', 'table', count(*)
    FROM ({frequency_sql.DAILY_DEPLOYMENT_METRICS})
UNION ALL SELECT 'vw_lead_time_analysis', 'view', count(*) FROM {_LEAD_TIME_VIEW}
UNION ALL SELECT 'vw_cfr_analysis', 'view', count(*) FROM {_CFR_VIEW}
"""

VERIFY_COLLECTION = audits_sql.OVERALL_SUMMARY

PUBLISH_DASHBOARD_MODEL = f"""
SELECT dataset, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS row_count,
    count(DISTINCT repository) AS repositories
FROM (
    SELECT 'deployments' AS dataset, repository, created_at FROM deployments
    UNION ALL SELECT 'pull_requests', repository, created_at FROM pull_requests
    UNION ALL SELECT 'incidents', repository, created_at FROM incidents
    UNION ALL SELECT 'vw_lead_time_analysis', repository, pr_created_at FROM {_LEAD_TIME_VIEW}
    UNION ALL SELECT 'vw_cfr_analysis', repository, deployment_time FROM {_CFR_VIEW}
)
GROUP BY ALL
"""
