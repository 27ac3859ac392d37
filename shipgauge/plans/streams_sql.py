"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from shipgauge.plans import merges_sql
from shipgauge.plans import terms_sql as terms

_DEPLOYMENTS = terms.first_deployments(terms.OBSERVED_DEPLOYMENTS)

STREAM_DEPLOYMENT_PAGES = terms.first_deployments(terms.VALIDATED_DEPLOYMENTS)

STREAM_ALL_PAGES = f"""
WITH deployment_versions AS {terms.union_with_stored("deployments", terms.VALIDATED_DEPLOYMENTS)},
    change_versions AS {terms.union_with_stored("pull_requests", terms.VALIDATED_PULL_REQUESTS)},
    incident_versions AS {terms.union_with_stored("incidents", terms.VALIDATED_INCIDENTS)},
    deployed AS {terms.first_deployments("deployment_versions")},
    merged AS {terms.latest_pull_requests("change_versions")},
    reported AS {terms.latest_incidents("incident_versions")}
{terms.overall_summary("deployed", "merged", "reported")}
"""

STREAM_PULL_REQUEST_UPSERTS = f"""
SELECT * FROM {merges_sql.MERGE_PULL_REQUESTS}
SEMI JOIN {terms.OBSERVED_PULL_REQUESTS} USING (repository, pr_number)
"""

STREAM_INCIDENT_UPSERTS = f"""
SELECT * FROM {merges_sql.MERGE_INCIDENTS}
SEMI JOIN {terms.OBSERVED_INCIDENTS} USING (repository, issue_number)
"""

STREAM_DAILY_METRICS = terms.rollup(_DEPLOYMENTS)

STREAM_CHANGE_FAILURE_RATE = terms.daily_failure_rates(
    _DEPLOYMENTS, terms.latest_incidents(terms.OBSERVED_INCIDENTS)
)

STREAM_LEAD_TIMES = f"""
SELECT p.repository, pr_number, deployment_id, environment, d.created_at AS deployed_at,
    {terms.LEAD_MINUTES} AS lead_time_minutes
FROM {terms.latest_pull_requests(terms.OBSERVED_PULL_REQUESTS)} p
JOIN {_DEPLOYMENTS} d ON {terms.SAME_COMMIT}
"""

STREAM_INCIDENT_LINKS = f"""
WITH d AS (SELECT DISTINCT deployment_id, repository, created_at FROM deployment_feed),
    i AS (SELECT DISTINCT repository, issue_number, created_at FROM incident_feed)
SELECT deployment_id, d.repository, d.created_at AS deployment_time, issue_number,
    i.created_at AS incident_time, {terms.MINUTES_AFTER} AS minutes_after_deployment
FROM d JOIN i ON {terms.INCIDENT_JOIN_CONDITION}
"""
