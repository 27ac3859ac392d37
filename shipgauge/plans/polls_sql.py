"""The queries on raw pages and feeds in DuckDB SQL."""

from shipgauge.plans.terms_sql import (
    DEPLOYMENT_COLUMNS,
    INCIDENT_COLUMNS,
    FILTERED_DEPLOYMENTS,
    FILTERED_INCIDENTS,
    FILTERED_PULL_REQUESTS,
    PULL_REQUEST_COLUMNS,
    PARSED_DEPLOYMENTS,
    PARSED_ISSUES,
    PARSED_PULL_REQUESTS,
    VALIDATED_DEPLOYMENTS,
    VALIDATED_INCIDENTS,
    VALIDATED_PULL_REQUESTS,
    VALID_DEPLOYMENT,
    VALID_INCIDENT,
    VALID_PULL_REQUEST,
    first_deployments,
    extract_form_field,
    validated_pages,
    latest_incidents,
    latest_pull_requests,
)

READ_DEPLOYMENT_PAGES = (
    f"SELECT page_id, poll_id, {DEPLOYMENT_COLUMNS} FROM {PARSED_DEPLOYMENTS}"
)
READ_PULL_REQUEST_PAGES = f"""
SELECT page_id, poll_id, {PULL_REQUEST_COLUMNS} FROM {PARSED_PULL_REQUESTS}
"""
READ_ISSUE_PAGES = f"SELECT page_id, poll_id, {INCIDENT_COLUMNS} FROM {PARSED_ISSUES}"

POLLED_DEPLOYMENTS = first_deployments(VALIDATED_DEPLOYMENTS)
POLLED_PULL_REQUESTS = latest_pull_requests(VALIDATED_PULL_REQUESTS)
POLLED_INCIDENTS = latest_incidents(VALIDATED_INCIDENTS)

_ALL_PAGES = " UNION ALL ".join(
    f"SELECT '{source}' AS source, * FROM {validated_pages(source)}"
    for source in ("deployment_pages", "pull_request_pages", "issue_pages")
)

POLL_HEALTH = f"""
WITH screened AS ({_ALL_PAGES}), good_polls AS (
    SELECT source, organization, min(collected_at) AS polled_at
    FROM screened GROUP BY source, organization, poll_id HAVING count(fault) = 0
), waits AS (
    SELECT source, organization, max(polled_at) AS last_good_poll,
        max(gap) // 1000000 AS longest_gap_seconds
    FROM (
        SELECT *, epoch_us(polled_at)
            - lag(epoch_us(polled_at)) OVER (PARTITION BY source, organization ORDER BY polled_at)
            AS gap
        FROM good_polls
    )
    GROUP BY ALL
)
SELECT * FROM (
    SELECT source, organization, count(*) AS pages,
        count(*) FILTER (fault = 'http_failure') AS http_failures,
        count(*) FILTER (fault = 'api_errors') AS error_pages,
        count(*) FILTER (fault = 'unreadable') AS unreadable_pages,
        count(DISTINCT poll_id) AS polls,
        count(DISTINCT poll_id) FILTER (fault IS NOT NULL) AS failed_polls
    FROM screened GROUP BY ALL
) LEFT JOIN waits USING (source, organization)
"""

INCOMPLETE_POLLS = f"""
WITH screened AS (
    SELECT *,
        CAST(doc ->> '$.data.organization.repositories.pageInfo.hasNextPage' AS BOOLEAN) AS more
    FROM ({_ALL_PAGES})
), polls AS (
    SELECT source, poll_id, first(organization ORDER BY page_number, page_id) AS organization,
        first(collected_at ORDER BY page_number, page_id) AS collected_at,
        count(DISTINCT page_id) FILTER (fault IS NULL) AS good_pages,
        count(DISTINCT page_id) FILTER (fault IS NOT NULL) AS bad_pages,
        max(page_number) FILTER (fault IS NULL) AS last_page,
        last(more ORDER BY page_number, page_id) FILTER (fault IS NULL) AS has_next_page,
        list(page_number) FILTER (fault IS NULL) AS numbers
    FROM screened GROUP BY source, poll_id
), gaps AS (
    SELECT *, len([n FOR n IN generate_series(1, last_page) IF NOT list_contains(numbers, n)])
        AS missing_pages
    FROM polls
)
SELECT source, poll_id, organization, collected_at,
    CASE WHEN good_pages = 0 THEN 'no_good_page' WHEN missing_pages > 0 THEN 'gap'
        WHEN has_next_page IS NOT false THEN 'unfinished' END AS reason,
    good_pages, bad_pages, last_page, has_next_page, missing_pages
FROM gaps WHERE reason IS NOT NULL
"""


def _rejected_polls_sql(source: str, filtered_sql: str, valid_condition: str) -> str:
    return f"""
        SELECT '{source}' AS source, poll_id, collected_at, page_id, organization,
            coalesce(fault, 'invalid_node') AS reason
        FROM {validated_pages(source)}
        WHERE fault IS NOT NULL OR page_id IN (SELECT page_id FROM {filtered_sql} WHERE NOT {valid_condition})
        QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY collected_at, page_id) = 1"""


REJECTED_POLLS = " UNION ALL ".join(
    [
        _rejected_polls_sql("deployment_pages", FILTERED_DEPLOYMENTS, VALID_DEPLOYMENT),
        _rejected_polls_sql(
            "pull_request_pages", FILTERED_PULL_REQUESTS, VALID_PULL_REQUEST
        ),
        _rejected_polls_sql("issue_pages", FILTERED_INCIDENTS, VALID_INCIDENT),
    ]
)

DEPLOYMENT_SKIP_REASONS = f"""
SELECT repository,
    if(created_at < collected_at - INTERVAL 24 HOUR, 'too_old', 'kept') AS outcome,
    count(*) AS sightings, count(DISTINCT deployment_id) AS deployments
FROM {PARSED_DEPLOYMENTS}
GROUP BY ALL
"""

PULL_REQUEST_SKIP_REASONS = f"""
SELECT repository,
    CASE WHEN base_branch IS DISTINCT FROM 'main' THEN 'other_branch'
        WHEN merged_at IS NULL THEN 'not_merged'
        WHEN merged_at < collected_at - INTERVAL 48 HOUR THEN 'too_old'
        WHEN coalesce(merge_commit_sha, '') = '' THEN 'no_merge_commit'
        ELSE 'kept' END AS outcome,
    count(*) AS sightings, count(DISTINCT pr_number) AS pull_requests
FROM {PARSED_PULL_REQUESTS}
GROUP BY ALL
"""

ISSUE_SKIP_REASONS = f"""
SELECT repository,
    CASE WHEN created_at IS NULL THEN 'no_time'
        WHEN created_at < collected_at - INTERVAL 24 HOUR THEN 'too_old'
        WHEN NOT is_incident THEN 'no_incident_label'
        WHEN NOT hit_production THEN 'no_production_label'
        ELSE 'kept' END AS outcome,
    count(*) AS sightings, count(DISTINCT issue_number) AS issues
FROM {PARSED_ISSUES}
GROUP BY ALL
"""

EXTRACT_INCIDENT_FORM_FIELDS = f"""
SELECT repository, issue_number, product, {extract_form_field("### Product")} AS older_product,
    {extract_form_field("### Severity")} AS severity
FROM {PARSED_ISSUES}
WHERE repository IS NOT NULL AND issue_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repository, issue_number ORDER BY place DESC) = 1
"""

DEPLOYMENT_BATCH_SUMMARY = """
WITH seen AS (SELECT DISTINCT * FROM deployment_feed)
SELECT collected_at, 'repository' AS dimension, repository AS name, count(*) AS count
    FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'status', status, count(*) FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'overall', 'total', count(*) FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'overall', 'successful', count(*) FILTER (upper(status) = 'SUCCESS')
    FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'overall', 'failed', count(*) FILTER (upper(status) = 'FAILURE')
    FROM seen GROUP BY ALL
"""

PULL_REQUEST_BATCH_SUMMARY = """
SELECT collected_at, repository, count(*) AS pull_requests,
    count(*) FILTER (coalesce(merge_commit_sha, '') = '') AS without_merge_commit,
    CAST(sum(count(*)) OVER (PARTITION BY collected_at) AS BIGINT) AS batch_total,
    count(*) OVER (PARTITION BY collected_at) AS batch_repositories
FROM (SELECT DISTINCT * FROM pull_request_feed)
GROUP BY collected_at, repository
"""

INCIDENT_BATCH_SUMMARY = """
WITH seen AS (SELECT DISTINCT * FROM incident_feed)
SELECT collected_at, 'repository' AS dimension, repository AS name, count(*) AS count
    FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'state', state, count(*) FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'overall', 'total', count(*) FROM seen GROUP BY ALL
UNION ALL SELECT collected_at, 'overall', 'repositories', count(DISTINCT repository)
    FROM seen GROUP BY ALL
"""

INCIDENT_STATE_HISTORY = """
WITH seen AS (
    SELECT DISTINCT repository, issue_number, collected_at, observation_id,
        lower(rtrim(state, ' ')) AS state
    FROM incident_feed
), placed AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY repository, issue_number ORDER BY collected_at, observation_id
        ) AS place,
        row_number() OVER (
            PARTITION BY repository, issue_number, state ORDER BY collected_at, observation_id
        ) AS place_in_state
    FROM seen
), runs AS (
    SELECT repository, issue_number, state, min(place) AS first_place,
        min(collected_at) AS valid_from, count(*) AS observations
    FROM placed GROUP BY repository, issue_number, state, place - place_in_state
)
SELECT repository, issue_number, CAST(row_number() OVER history AS INTEGER) AS version, state,
    valid_from, lead(valid_from) OVER history AS valid_to, observations,
    state = 'open' AND lag(state, 1, '') OVER history = 'closed' AS reopened
FROM runs
WINDOW history AS (PARTITION BY repository, issue_number ORDER BY first_place)
"""
