"""The repository queries in DuckDB SQL."""

from shipgauge.plans.terms_sql import PARSED_TEAM_RESPONSES

_LATEST_RESPONSES = f"""(
    SELECT * FROM {PARSED_TEAM_RESPONSES}
    QUALIFY row_number() OVER (
        PARTITION BY repository ORDER BY collected_at DESC, response_id DESC
    ) = 1
)"""

READ_REPOSITORY_TEAMS = f"""
SELECT repository, CAST(generate_subscripts(team_names, 1) AS INTEGER) AS position,
    unnest(team_names) AS team
FROM {_LATEST_RESPONSES}
UNION ALL
SELECT repository, NULL, NULL FROM {_LATEST_RESPONSES} WHERE team_names IS NULL
"""

REPOSITORY_TEAM_NAMES = f"""
SELECT repository, status_code, array_to_string(team_names, ', ') AS team,
    CAST(coalesce(len(team_names), 0) AS INTEGER) AS team_count, collected_at
FROM {_LATEST_RESPONSES}
"""

ENRICH_WITH_REPOSITORY = """
SELECT deployment_id, repository, environment, status, d.created_at, team,
    product AS repository_product, name IS NOT NULL AS registered
FROM deployments d LEFT JOIN repositories ON name = repository
"""

REPOSITORY_FAMILIES = """
WITH RECURSIVE holdings AS (
    SELECT repository, commit_sha FROM deployments
    UNION SELECT repository, merge_commit_sha FROM pull_requests
), related AS (
    SELECT DISTINCT a.repository, b.repository AS relative
    FROM holdings a JOIN holdings b USING (commit_sha)
), reachable AS (
    SELECT * FROM related
    UNION
    SELECT reachable.repository, related.relative
    FROM reachable JOIN related ON related.repository = reachable.relative
)
SELECT repository, min(relative) AS family, count(*) AS family_size FROM reachable GROUP BY ALL
"""
