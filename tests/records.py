"""Builders for test records, API pages and data directories. All names and texts are synthetic.

Each builder defaults every column to a valid value, so tests override only the fields they need.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shipgauge.schemas import (
    DEPLOYMENTS,
    FEED_BY_TABLE,
    INCIDENTS,
    PULL_REQUESTS,
    RAW_TABLES,
    STORED_TABLES,
    Field,
    TableSpec,
)

INPUT_TABLES = (*STORED_TABLES, *FEED_BY_TABLE.values(), *RAW_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<name:string>>": pa.list_(pa.struct([("name", pa.string())])),
}


def at(text: str) -> datetime:
    """Parse a string such as ``01-08 10:00`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


NOON = at("01-10 12:00")


def deployment(deployment_id: str | None = "D1", **values: object) -> dict:
    return {
        "deployment_id": deployment_id,
        "repository": "acme/api",
        "environment": "production",
        "commit_sha": "a",
        "created_at": NOON,
        "creator": "kim",
        "status": "SUCCESS",
        "status_updated_at": NOON,
        "collected_at": NOON,
    } | values


def pull_request(pr_number: int | None = 1, **values: object) -> dict:
    return {
        "pr_number": pr_number,
        "repository": "acme/api",
        "title": "Add retries",
        "author": "kim",
        "created_at": NOON,
        "merged_at": NOON,
        "merge_commit_sha": "a",
        "base_branch": "main",
        "first_commit_date": None,
        "collected_at": NOON,
    } | values


def incident(issue_number: int | None = 1, **values: object) -> dict:
    return {
        "issue_number": issue_number,
        "repository": "acme/api",
        "title": "Checkout is down",
        "created_at": NOON,
        "closed_at": None,
        "state": "closed" if values.get("closed_at") else "open",
        "labels": '["incident","production"]',
        "product": None,
        "creator": "kim",
        "url": None,
        "collected_at": NOON,
    } | values


def repository(name: str = "acme/api", **values: object) -> dict:
    defaults = {"team": None, "product": None, "is_active": True}
    return {"name": name, **defaults, "created_at": NOON, "updated_at": NOON} | values


def team_response(response_id: int, team_names: list | None, **values: object) -> dict:
    return {
        "response_id": response_id,
        "repository": "acme/api",
        "status_code": 200,
        "teams": team_names and [{"name": name} for name in team_names],
        "collected_at": NOON,
    } | values


def to_observations(*records: dict, first_id: int = 1) -> list[dict]:
    """Convert records to feed rows, assigning observation IDs in arrival order."""
    return [
        {"observation_id": n} | record for n, record in enumerate(records, first_id)
    ]


def _format_iso(time: datetime | str | None) -> str | None:
    return (
        time.isoformat(timespec="seconds") + "Z" if isinstance(time, datetime) else time
    )


def _optional_object(name: str, value: object) -> dict | None:
    return None if value is None else {name: value}


def _deployment_node(record: dict) -> dict:
    status = {
        "state": record["status"],
        "createdAt": _format_iso(record["status_updated_at"]),
    }
    return {
        "id": record["deployment_id"],
        "createdAt": _format_iso(record["created_at"]),
        "environment": record["environment"],
        "commit": _optional_object("oid", record["commit_sha"]),
        "creator": _optional_object("login", record["creator"]),
        "latestStatus": record["status"] and status,
    }


def _pull_request_node(record: dict) -> dict:
    authored_at = _format_iso(record["first_commit_date"])
    return {
        "number": record["pr_number"],
        "title": record["title"],
        "createdAt": _format_iso(record["created_at"]),
        "mergedAt": _format_iso(record["merged_at"]),
        "baseRefName": record["base_branch"],
        "mergeCommit": _optional_object("oid", record["merge_commit_sha"]),
        "author": _optional_object("login", record["author"]),
        "commits": {
            "nodes": [{"commit": {"authoredDate": authored_at}}] if authored_at else []
        },
    }


def _issue_node(record: dict) -> dict:
    default_body = record["product"] and f"### Product Affected\n\n{record['product']}"
    return {
        "number": record["issue_number"],
        "title": record["title"],
        "bodyText": record.get("body_text", default_body),
        "createdAt": _format_iso(record["created_at"]),
        "closedAt": _format_iso(record["closed_at"]),
        "state": record["state"] and record["state"].upper(),
        "labels": {"nodes": [{"name": name} for name in json.loads(record["labels"])]},
        "author": _optional_object("login", record["creator"]),
        "url": record["url"],
    }


_NODE_BUILDERS = {
    DEPLOYMENTS: ("deployments", _deployment_node),
    PULL_REQUESTS: ("pullRequests", _pull_request_node),
    INCIDENTS: ("issues", _issue_node),
}


def body(spec: TableSpec, records: Iterable[dict], **extra_fields: object) -> str:
    """Serialize the records as a GraphQL response body, grouped by repository."""
    connection, build_node = _NODE_BUILDERS[spec]
    nodes_by_repo: dict[str | None, list[dict]] = {}
    for record in records:
        nodes_by_repo.setdefault(record["repository"], []).append(build_node(record))
    repos = []
    for full_name, nodes in nodes_by_repo.items():
        owner, name = full_name.split("/") if full_name else (None, "orphan")
        repos.append(
            {
                "name": name,
                "owner": _optional_object("login", owner),
                connection: {"nodes": nodes},
            }
        )
    return json.dumps(
        {"data": {"organization": {"repositories": {"nodes": repos}}}} | extra_fields
    )


def page(page_id: int, spec: TableSpec, *records: dict, **values: object) -> dict:
    """Build an API page containing the records. By default, each page has its own poll ID."""
    return {
        "page_id": page_id,
        "poll_id": page_id,
        "organization": "acme",
        "page_number": 1,
        "http_status": 200,
        "body": body(spec, records),
        "collected_at": NOON,
    } | values


def _to_arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema((field.name, _ARROW_TYPES[field.type]) for field in spec.fields)
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"a string, b int"``."""
    fields = tuple(Field(*column.split()) for column in schema.split(", "))
    spec = TableSpec("table", fields, key=(), dated_by="")
    return create_df(
        spark, spec, (dict(zip(spec.columns, row, strict=True)) for row in rows)
    )


def land_file(data_dir: Path | str, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table so that streams never read a partial file."""
    staging_path = Path(data_dir, f"{spec.name}.parquet", "_landing")
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec, rows), staging_path)
    staging_path.rename(staging_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def write_input_tables(
    data_dir: Path, tables: Mapping[TableSpec, Iterable[dict]]
) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are empty."""
    for spec in INPUT_TABLES:
        land_file(data_dir, spec, tables.get(spec, ()))
    return str(data_dir)
