"""DuckDB SQL equivalents of the feed validation and merge results."""

from shipgauge.plans import terms_sql as terms


def _feed_violations_sql(
    feed: str, key: str, null_checks: dict[str, str], **max_lengths: int
) -> str:
    checks = {f"null:{name}": condition for name, condition in null_checks.items()}
    checks |= {
        f"too_long:{name}": f"length({name}) > {limit}"
        for name, limit in max_lengths.items()
    }
    checks["duplicate_key"] = f"count(*) OVER (PARTITION BY collected_at, {key}) > 1"
    violation_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in checks.items()
    )
    return f"""
        SELECT '{feed}' AS source, observation_id, list_sort(list_distinct([{violation_exprs}])) AS violations
        FROM (SELECT DISTINCT * FROM {feed})
        QUALIFY len(violations) > 0"""


VALIDATE_FEEDS = " UNION ALL ".join(
    [
        _feed_violations_sql(
            "deployment_feed",
            "deployment_id",
            {"environment": "environment IS NULL", "commit_sha": "commit_sha IS NULL"},
            deployment_id=255,
            repository=255,
            environment=50,
            commit_sha=40,
            creator=255,
            status=50,
        ),
        _feed_violations_sql(
            "pull_request_feed",
            "repository, pr_number",
            {"merge_commit_sha": "coalesce(merge_commit_sha, '') = ''"},
            repository=255,
            title=500,
            author=255,
            merge_commit_sha=40,
            base_branch=255,
        ),
        _feed_violations_sql(
            "incident_feed",
            "repository, issue_number",
            {},
            repository=255,
            title=500,
            state=50,
            product=255,
            creator=255,
            url=500,
        ),
    ]
)

_DEPLOYMENT_VERSIONS = terms.union_with_stored(
    "deployments", terms.OBSERVED_DEPLOYMENTS
)

MERGE_DEPLOYMENTS = terms.first_deployments(_DEPLOYMENT_VERSIONS)

MERGE_DEPLOYMENTS_FIRST_TERMINAL = terms.first_deployments(
    _DEPLOYMENT_VERSIONS,
    order=f"coalesce({terms.SUCCEEDED} OR {terms.FAILED}, false) DESC, place NULLS FIRST",
)

MERGE_PULL_REQUESTS = terms.latest_pull_requests(
    terms.union_with_stored("pull_requests", terms.OBSERVED_PULL_REQUESTS)
)

MERGE_INCIDENTS = terms.latest_incidents(
    terms.union_with_stored("incidents", terms.OBSERVED_INCIDENTS)
)

MERGE_REPOSITORIES = f"""
WITH first_teams AS (
    SELECT repository AS name, array_to_string(team_names, ', ') AS found
    FROM {terms.PARSED_TEAM_RESPONSES}
    WHERE length(array_to_string(team_names, ', ')) <= 255
    QUALIFY row_number() OVER (PARTITION BY repository ORDER BY collected_at, response_id) = 1
), deploying AS (
    SELECT * FROM (SELECT DISTINCT repository AS name FROM deployment_feed)
    LEFT JOIN first_teams USING (name)
)
SELECT name, coalesce(team, found) AS team, product, is_active, created_at,
    if(r.team IS NULL AND found IS NOT NULL, {terms.RUN_AT}, updated_at) AS updated_at
FROM repositories r LEFT JOIN deploying USING (name)
UNION ALL
SELECT name, found, NULL, true, {terms.RUN_AT}, {terms.RUN_AT}
FROM deploying WHERE name NOT IN (SELECT name FROM repositories)
"""

MERGE_DAILY_METRICS = f"""
SELECT later.*,
    if(later.total_deployments = earlier.total_deployments, {terms.AS_OF}, {terms.RUN_AT})
        AS calculated_at
FROM ({terms.rollup(MERGE_DEPLOYMENTS)}) later
LEFT JOIN ({terms.rollup("deployments")}) earlier USING (date, repository, environment)
"""
