"""DuckDB SQL equivalents of the collector and backfill results."""

from shipgauge.plans import terms_sql as terms


def _accepted_records_sql(records: str, valid_condition: str, pages_table: str) -> str:
    return f"""(
        SELECT * FROM {records}
        WHERE poll_id NOT IN (
            SELECT poll_id FROM {terms.validated_pages(pages_table)} WHERE fault IS NOT NULL
        )
        QUALIFY bool_and({valid_condition}) OVER (PARTITION BY poll_id)
    )"""


_DEPLOYMENTS = _accepted_records_sql(
    terms.FILTERED_DEPLOYMENTS, terms.VALID_DEPLOYMENT, "deployment_pages"
)
_PULL_REQUESTS = _accepted_records_sql(
    terms.FILTERED_PULL_REQUESTS, terms.VALID_PULL_REQUEST, "pull_request_pages"
)
_INCIDENTS = _accepted_records_sql(
    terms.FILTERED_INCIDENTS, terms.VALID_INCIDENT, "issue_pages"
)

COLLECT_DEPLOYMENTS = terms.first_deployments(
    terms.union_with_stored("deployments", _DEPLOYMENTS)
)

COLLECT_PULL_REQUESTS = terms.latest_pull_requests(
    terms.union_with_stored("pull_requests", _PULL_REQUESTS)
)

COLLECT_INCIDENTS = f"""
SELECT * REPLACE ({terms.label_list("labels")} AS labels)
FROM {terms.latest_incidents(terms.union_with_stored("incidents", _INCIDENTS))}
"""

COLLECT_ALL_AND_SUMMARIZE = f"""
WITH deployed AS ({COLLECT_DEPLOYMENTS}), merged AS ({COLLECT_PULL_REQUESTS}),
    reported AS ({COLLECT_INCIDENTS})
{terms.overall_summary("deployed", "merged", "reported")}
"""

UNLINKED_DEPLOYMENT_REASONS = f"""
WITH evidence AS (
    SELECT merge_commit_sha AS commit_sha, count(*) FILTER (base_branch = 'main') AS on_main,
        min((greatest(epoch_us(collected_at) - epoch_us(merged_at), 0) + 3599999999) // 3600000000)
            FILTER (base_branch = 'main' AND merged_at IS NOT NULL) AS lookback_hours
    FROM {terms.PARSED_PULL_REQUESTS} WHERE merge_commit_sha <> ''
    GROUP BY ALL
)
SELECT deployment_id, repository, environment, commit_sha,
    CASE
        WHEN on_main IS NULL THEN 'not_seen'
        WHEN on_main = 0 THEN 'other_branch'
        WHEN lookback_hours IS NULL THEN 'not_merged'
        WHEN lookback_hours > 48 THEN 'too_old'
        ELSE 'not_stored'
    END AS reason,
    lookback_hours
FROM {COLLECT_DEPLOYMENTS} LEFT JOIN evidence USING (commit_sha)
WHERE commit_sha NOT IN (SELECT merge_commit_sha FROM {COLLECT_PULL_REQUESTS})
"""

BACKFILL_DEPLOYMENTS = terms.first_deployments(f"""(
    SELECT * FROM {terms.PARSED_DEPLOYMENTS}
    WHERE environment IN ('production', 'staging') AND {terms.VALID_DEPLOYMENT}
        AND deployment_id NOT IN (SELECT deployment_id FROM deployments)
)""")

BACKFILL_PULL_REQUESTS = f"""
WITH kept AS (
    SELECT * FROM {terms.PARSED_PULL_REQUESTS}
    WHERE base_branch = 'main' AND {terms.VALID_PULL_REQUEST}
)
SELECT sighted.* REPLACE (coalesce(p.created_at, sighted.created_at) AS created_at),
    if(p.pr_number IS NULL, 'inserted', 'updated') AS action
FROM {terms.latest_pull_requests("kept")} sighted
LEFT JOIN pull_requests p ON p.repository = sighted.repository AND p.pr_number = sighted.pr_number
"""

BACKFILL_INCIDENT_CLOSURES = f"""
WITH sighted AS (
    SELECT * FROM {terms.PARSED_ISSUES} WHERE state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repository, issue_number ORDER BY place DESC) = 1
)
SELECT repository, issue_number, i.state AS old_state, s.state AS new_state,
    i.closed_at AS old_closed_at, s.closed_at AS new_closed_at,
    CASE WHEN s.state = 'closed' THEN {terms.minutes("i.created_at", "s.closed_at")} END
        AS restore_minutes
FROM incidents i JOIN sighted s USING (repository, issue_number)
WHERE lower(rtrim(i.state, ' ')) <> rtrim(s.state, ' ') OR i.closed_at IS DISTINCT FROM s.closed_at
"""
