"""Shared DuckDB SQL fragments used to build the queries in the ``*_sql`` modules.

Table aliases: ``d`` for deployments, ``p`` for pull requests and ``i`` for incidents.
"""

AS_OF = "TIMESTAMP '2024-01-31 00:00:00'"
RUN_AT = "TIMESTAMP '2024-03-01 00:00:00'"

IN_PRODUCTION = "lower(rtrim(d.environment, ' ')) = 'production'"
SUCCEEDED = "upper(rtrim(d.status, ' ')) = 'SUCCESS'"
FAILED = "upper(rtrim(d.status, ' ')) IN ('FAILURE', 'ERROR')"
RELEASED = f"{IN_PRODUCTION} AND {SUCCEEDED}"
RESTORED = "(lower(rtrim(i.state, ' ')) = 'closed' AND i.closed_at IS NOT NULL)"

SAME_COMMIT = "d.commit_sha = p.merge_commit_sha"
INCIDENT_JOIN_CONDITION = """i.repository = d.repository
    AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR"""


def minutes(start: str, end: str) -> str:
    return f"date_diff('minute', date_trunc('minute', {start}), date_trunc('minute', {end}))"


def rounded_quotient(numerator: str, denominator: str, precision: int) -> str:
    """Divide and round half away from zero, using integers because DuckDB divides in doubles."""
    hundredths = (
        f"(200 * abs({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0))"
    )
    signed = f"CAST(sign({numerator}) * ({hundredths}) AS BIGINT)"
    return f"CAST({signed} * 0.01 AS DECIMAL({precision}, 2))"


LEAD_MINUTES = minutes("coalesce(p.first_commit_date, p.created_at)", "d.created_at")
RESTORE_MINUTES = minutes("i.created_at", "i.closed_at")
MINUTES_AFTER = minutes("d.created_at", "i.created_at")


def flagged_deployments(
    deployments: str = "deployments", incidents: str = "incidents"
) -> str:
    return f"""(
        SELECT d.*,
            CAST(EXISTS (SELECT 1 FROM {incidents} i WHERE {INCIDENT_JOIN_CONDITION}) AS INTEGER) AS has_incident
        FROM {deployments} d
    )"""


def rollup(deployments: str) -> str:
    return f"""
        SELECT CAST(created_at AS DATE) AS date, repository, environment,
            count(*) AS total_deployments,
            count(*) FILTER ({SUCCEEDED}) AS successful_deployments,
            count(*) FILTER ({FAILED}) AS failed_deployments
        FROM {deployments} d
        GROUP BY ALL"""


def daily_failure_rates(deployments: str, incidents: str) -> str:
    return f"""
        SELECT CAST(created_at AS DATE) AS date, repository, count(*) AS total_deployments,
            count(*) FILTER (has_incident = 1) AS deployments_with_incidents,
            {rounded_quotient("100 * sum(has_incident)", "count(*)", 5)} AS cfr_percentage
        FROM {flagged_deployments(deployments, incidents)} d
        WHERE {RELEASED}
        GROUP BY 1, 2"""


def overall_summary(deployments: str, pull_requests: str, incidents: str) -> str:
    return f"""
        SELECT 'Deployments' AS metric, count(*) AS count FROM {deployments}
        UNION ALL SELECT 'Pull Requests', count(*) FROM {pull_requests}
        UNION ALL SELECT 'Incidents', count(*) FROM {incidents}
        UNION ALL SELECT 'Correlated PR-Deployments', count(*) FROM {pull_requests}
            WHERE merge_commit_sha IN (SELECT commit_sha FROM {deployments})
        UNION ALL SELECT 'Deployments with Incidents (24h)', count(*)
            FROM {flagged_deployments(deployments, incidents)} WHERE has_incident = 1"""


def label_list(labels_json: str) -> str:
    return f"""CASE WHEN json_valid({labels_json}) THEN CASE
        WHEN json_type({labels_json}) = 'ARRAY'
            AND list_has_all(['VARCHAR', 'NULL'], json_type({labels_json}, '$[*]'))
        THEN json_extract_string({labels_json}, '$[*]') END END"""


# Record validation and deduplication. The `place` column is an observation's sort key.

DEPLOYMENT_COLUMNS = """deployment_id, repository, environment, commit_sha, created_at, creator,
    status, status_updated_at, collected_at"""
PULL_REQUEST_COLUMNS = """pr_number, repository, title, author, created_at, merged_at,
    merge_commit_sha, base_branch, first_commit_date, collected_at"""
INCIDENT_COLUMNS = """issue_number, repository, title, created_at, closed_at, state, labels,
    product, creator, url, collected_at"""

VALID_DEPLOYMENT = """coalesce(length(deployment_id) <= 255 AND length(repository) <= 255
    AND length(environment) <= 50 AND length(commit_sha) <= 40 AND created_at IS NOT NULL
    AND length(coalesce(creator, '')) <= 255 AND length(coalesce(status, '')) <= 50, false)"""
VALID_PULL_REQUEST = """coalesce(pr_number IS NOT NULL AND length(repository) <= 255
    AND length(coalesce(title, '')) <= 500 AND length(coalesce(author, '')) <= 255
    AND created_at IS NOT NULL AND merged_at IS NOT NULL
    AND length(merge_commit_sha) BETWEEN 1 AND 40 AND length(base_branch) <= 255, false)"""
VALID_INCIDENT = """coalesce(issue_number IS NOT NULL AND length(repository) <= 255
    AND length(coalesce(title, '')) <= 500 AND created_at IS NOT NULL AND length(state) <= 50
    AND length(coalesce(product, '')) <= 255 AND length(coalesce(creator, '')) <= 255
    AND length(coalesce(url, '')) <= 500, false)"""


def _valid_observations(feed: str, predicate: str) -> str:
    sort_key = "[epoch_us(collected_at), observation_id]"
    return f"(SELECT *, {sort_key} AS place FROM {feed} WHERE {predicate})"


OBSERVED_DEPLOYMENTS = _valid_observations("deployment_feed", VALID_DEPLOYMENT)
OBSERVED_PULL_REQUESTS = _valid_observations("pull_request_feed", VALID_PULL_REQUEST)
OBSERVED_INCIDENTS = _valid_observations("incident_feed", VALID_INCIDENT)


def union_with_stored(table: str, observations: str) -> str:
    """Union a table with ``observations``. Stored rows have a null ``place`` and sort first."""
    return f"(SELECT * FROM {table} UNION ALL BY NAME SELECT * FROM {observations})"


def first_deployments(versions: str, order: str = "place NULLS FIRST") -> str:
    return f"""(
        SELECT {DEPLOYMENT_COLUMNS} FROM {versions} d
        QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY {order}) = 1
    )"""


def _latest_records(versions: str, columns: str, key: str) -> str:
    return f"""(
        SELECT {columns} FROM (
            SELECT * REPLACE (
                first_value(created_at) OVER (PARTITION BY {key} ORDER BY place NULLS FIRST)
                    AS created_at
            )
            FROM {versions}
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY place DESC NULLS LAST) = 1
        )
    )"""


def latest_pull_requests(versions: str) -> str:
    return _latest_records(versions, PULL_REQUEST_COLUMNS, "repository, pr_number")


def latest_incidents(versions: str) -> str:
    return _latest_records(versions, INCIDENT_COLUMNS, "repository, issue_number")


PARSED_TEAM_RESPONSES = """(
    SELECT *, CASE WHEN status_code = 200 AND len(teams) > 0
            AND list_count([team.name FOR team IN teams]) = len(teams)
        THEN [team.name FOR team IN teams] END AS team_names
    FROM team_responses
)"""

# Raw API pages. These fragments assume that a complete response body has correctly typed fields.

_REPOSITORY_NODES_PATH = "$.data.organization.repositories.nodes"
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def validated_pages(pages: str) -> str:
    return f"""(
        SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_failure'
            WHEN json_type(doc, '$.errors') <> 'NULL' THEN 'api_errors'
            WHEN json_type(doc, '{_REPOSITORY_NODES_PATH}') IS DISTINCT FROM 'ARRAY' THEN 'unreadable'
        END AS fault
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {pages})
    )"""


def listings(pages: str, child_field: str) -> str:
    return f"""(
        SELECT * EXCLUDE (listing),
            (listing ->> '$.owner.login') || '/' || (listing ->> '$.name') AS repository,
            json_extract(listing, '$.{child_field}.nodes[*]') AS nodes
        FROM (
            SELECT page_id, poll_id, collected_at,
                unnest(listed) AS listing, generate_subscripts(listed, 1) AS listing_index
            FROM (
                SELECT *, json_extract(doc, '{_REPOSITORY_NODES_PATH}[*]') AS listed
                FROM {validated_pages(pages)} WHERE fault IS NULL
            )
        )
    )"""


def _nodes(pages: str, child_field: str) -> str:
    return f"""(
        SELECT page_id, poll_id, collected_at, repository, unnest(nodes) AS node,
            [epoch_us(collected_at), page_id, listing_index, generate_subscripts(nodes, 1)] AS place
        FROM {listings(pages, child_field)}
    )"""


def _parse_timestamp(path: str) -> str:
    return f"try_strptime(node ->> '$.{path}', '%Y-%m-%dT%H:%M:%SZ')"


def extract_form_field(heading: str) -> str:
    """Extract the value under a heading from an issue body's trimmed, non-empty `lines`."""
    return f"lines[list_position([ends_with(line, '{heading}') FOR line IN lines], true) + 1]"


PARSED_DEPLOYMENTS = f"""(
    SELECT * EXCLUDE (node),
        node ->> '$.id' AS deployment_id,
        node ->> '$.environment' AS environment,
        node ->> '$.commit.oid' AS commit_sha,
        {_parse_timestamp("createdAt")} AS created_at,
        coalesce(node ->> '$.creator.login', 'unknown') AS creator,
        if((node ->> '$.latestStatus') IS NULL, 'pending', node ->> '$.latestStatus.state')
            AS status,
        {_parse_timestamp("latestStatus.createdAt")} AS status_updated_at
    FROM {_nodes("deployment_pages", "deployments")}
)"""

PARSED_PULL_REQUESTS = f"""(
    SELECT * EXCLUDE (node),
        CAST(node ->> '$.number' AS BIGINT) AS pr_number,
        node ->> '$.title' AS title,
        coalesce(node ->> '$.author.login', 'unknown') AS author,
        {_parse_timestamp("createdAt")} AS created_at,
        {_parse_timestamp("mergedAt")} AS merged_at,
        node ->> '$.mergeCommit.oid' AS merge_commit_sha,
        node ->> '$.baseRefName' AS base_branch,
        {_parse_timestamp("commits.nodes[0].commit.authoredDate")} AS first_commit_date
    FROM {_nodes("pull_request_pages", "pullRequests")}
)"""

PARSED_ISSUES = f"""(
    SELECT *, CAST(to_json(label_names) AS VARCHAR) AS labels,
        {extract_form_field("### Product Affected")} AS product,
        list_has_any([lower(name) FOR name IN label_names], ['incident', 'production-incident'])
            AS is_incident,
        list_has_any([lower(name) FOR name IN label_names],
            ['production', 'environment:production', 'env:production']) AS hit_production
    FROM (
        SELECT * EXCLUDE (node),
            CAST(node ->> '$.number' AS BIGINT) AS issue_number,
            node ->> '$.title' AS title,
            {_parse_timestamp("createdAt")} AS created_at,
            {_parse_timestamp("closedAt")} AS closed_at,
            lower(node ->> '$.state') AS state,
            coalesce(node ->> '$.author.login', 'unknown') AS creator,
            node ->> '$.url' AS url,
            coalesce([json_extract_string(label, '$.name')
                FOR label IN json_extract(node, '$.labels.nodes[*]')], []) AS label_names,
            list_filter(
                [regexp_replace(line, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')
                    FOR line IN string_split(node ->> '$.bodyText', chr(10))],
                lambda line: line <> ''
            ) AS lines
        FROM {_nodes("issue_pages", "issues")}
    )
)"""

_CREATED_WITHIN_LOOKBACK = (
    "coalesce(created_at >= collected_at - INTERVAL 24 HOUR, true)"
)

FILTERED_DEPLOYMENTS = (
    f"(SELECT * FROM {PARSED_DEPLOYMENTS} WHERE {_CREATED_WITHIN_LOOKBACK})"
)
FILTERED_PULL_REQUESTS = f"""(
    SELECT * FROM {PARSED_PULL_REQUESTS}
    WHERE base_branch = 'main' AND merged_at >= collected_at - INTERVAL 48 HOUR
        AND merge_commit_sha <> ''
)"""
FILTERED_INCIDENTS = f"""(
    SELECT * FROM {PARSED_ISSUES} WHERE is_incident AND hit_production AND {_CREATED_WITHIN_LOOKBACK}
)"""

VALIDATED_DEPLOYMENTS = (
    f"(SELECT * FROM {FILTERED_DEPLOYMENTS} WHERE {VALID_DEPLOYMENT})"
)
VALIDATED_PULL_REQUESTS = (
    f"(SELECT * FROM {FILTERED_PULL_REQUESTS} WHERE {VALID_PULL_REQUEST})"
)
VALIDATED_INCIDENTS = f"(SELECT * FROM {FILTERED_INCIDENTS} WHERE {VALID_INCIDENT})"
