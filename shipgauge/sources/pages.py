"""Parse the code host's API response pages into repository listings and their nodes.

All transformations are stateless and row-level, so they work on both batch and streaming data.
"""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    shiftleft,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, TableSpec

# Page failure reasons, in the order they are checked.
HTTP_FAILURE = "http_failure"
API_ERRORS = "api_errors"
UNREADABLE = "unreadable"

# Maximum number of nodes per repository in one response.
NODES_PER_LISTING = 50

# Maps each target table to its API field name and node schema.
_NODE_SCHEMAS = {
    DEPLOYMENTS: (
        "deployments",
        """id string, createdAt string, environment string,
        commit struct<oid string, author struct<user struct<login string>>>,
        creator struct<login string>, latestStatus struct<state string, createdAt string>""",
    ),
    PULL_REQUESTS: (
        "pullRequests",
        """number bigint, title string, createdAt string, mergedAt string, baseRefName string,
        mergeCommit struct<oid string>, author struct<login string>,
        commits struct<nodes array<struct<commit struct<authoredDate string>>>>""",
    ),
    INCIDENTS: (
        "issues",
        """number bigint, title string, bodyText string, createdAt string, closedAt string,
        state string, labels struct<nodes array<struct<name string>>>,
        author struct<login string>, url string""",
    ),
}

_DATA_SCHEMA = """struct<organization struct<repositories struct<
    pageInfo struct<hasNextPage boolean, endCursor string>,
    nodes array<struct<name string, owner struct<login string>,
        {child} struct<nodes array<struct<{node}>>>>>>>>"""

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_wrapped_json(body: Column, body_ddl: str) -> Column:
    """Parse ``body`` inside a wrapper object, since the JSON reader ignores trailing content."""
    wrapped = concat(lit('{"bodies":['), body, lit('],"closed":true}'))
    schema = f"bodies array<struct<{body_ddl}>>, closed boolean, corrupt string"
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _unwrap_json(wrapped: Column) -> Column:
    """Return the body if it was exactly one JSON value matching the schema, otherwise null."""
    is_valid = (
        wrapped["corrupt"].isNull() & wrapped["closed"] & (size(wrapped["bodies"]) == 1)
    )
    return when(is_valid, get(wrapped["bodies"], 0))


def _has_non_string_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_checks = (
            _has_non_string_value(value[field.name], field.dataType)
            for field in data_type
        )
        return reduce(operator.or_, field_checks)
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda item: _has_non_string_value(item, data_type.elementType)
        )
    if isinstance(data_type, VariantType):
        return ~schema_of_variant(value).isin("STRING", "VOID")
    return lit(False)


def _has_type_mismatch(body: Column, data_ddl: str) -> Column:
    """Check for non-string values in string fields, which the JSON reader would silently coerce.

    A body is parsed for this check only if a regex prefilter finds a string field's name followed
    by a non-string value, or a Unicode escape that could be part of such a name.
    """
    field_pattern = "|".join(sorted(set(re.findall(r"(\w+) string", data_ddl))))
    needs_check = body.rlike(rf'"(?:{field_pattern})"\s*+:\s*+[^"n]') | body.rlike(
        r"\\u00[4-7]"
    )
    variant_ddl = re.sub(r"\bstring\b", "variant", data_ddl)
    parsed_data = try_variant_get(try_parse_json(body), "$.data", variant_ddl)
    has_mismatch = _has_non_string_value(
        array(parsed_data), ArrayType(DataType.fromDDL(variant_ddl))
    )
    return coalesce(when(needs_check, has_mismatch), lit(False))


def parse_pages(pages_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse response bodies, adding ``fault``, ``has_next_page`` and a valid page's ``listings``.

    ``fault`` is null for a valid page. ``spec`` is the target table for the pages' records.
    """
    api_field, node_ddl = _NODE_SCHEMAS[spec]
    is_http_ok = col("http_status").eqNullSafe(200)
    raw_body = when(is_http_ok, col("body"))
    data_ddl = _DATA_SCHEMA.format(child=api_field, node=node_ddl)
    type_checked_body = when(~_has_type_mismatch(raw_body, data_ddl), raw_body)
    # A generator keeps the optimizer from inlining the parse into every filter and projection.
    wrapped = explode(
        array(_parse_wrapped_json(type_checked_body, f"errors string, data {data_ddl}"))
    )
    body = _unwrap_json(col("_framed"))
    # API errors take precedence over a schema mismatch, so reparse such a body for its errors only.
    errors = when(body.isNotNull(), body["errors"]).otherwise(
        _unwrap_json(_parse_wrapped_json(raw_body, "errors string"))["errors"]
    )
    repositories = body["data"]["organization"]["repositories"]
    repo_nodes = repositories["nodes"]
    has_next_page = repositories["pageInfo"]["hasNextPage"]
    fault = (
        when(~is_http_ok, HTTP_FAILURE)
        .when(errors.isNotNull(), API_ERRORS)
        .when(repo_nodes.isNull(), UNREADABLE)
    )
    listings = transform(
        when(body["errors"].isNull(), repo_nodes),
        lambda repo: struct(
            concat(repo["owner"]["login"], lit("/"), repo["name"]).alias("repository"),
            repo[api_field]["nodes"].alias("nodes"),
        ),
    )
    new_columns = {"fault": fault, "has_next_page": has_next_page, "listings": listings}
    return (
        pages_df.withColumn("_framed", wrapped).withColumns(new_columns).drop("_framed")
    )


def explode_page_nodes(parsed_df: DataFrame, keep_bad_pages: bool = False) -> DataFrame:
    """Explode valid pages into one row per ``node``, with its ``repository`` and ``position``.

    ``position`` preserves the node order of the response body. With ``keep_bad_pages``, each invalid
    page adds a row with a null position, and only those rows keep their ``body``.
    """
    page_columns = [
        name for name in parsed_df.columns if name not in ("has_next_page", "listings")
    ]
    nodes_df = (
        parsed_df.withColumn("body", when(col("listings").isNull(), col("body")))
        .select(
            *page_columns,
            posexplode_outer("listings").alias("listing_index", "listing"),
        )
        .select(
            *page_columns,
            "listing_index",
            "listing.repository",
            posexplode_outer("listing.nodes").alias("node_index", "node"),
        )
    )
    position = shiftleft(col("listing_index").cast("bigint"), 32) + col("node_index")
    nodes_df = nodes_df.select(
        *page_columns, "repository", position.alias("position"), "node"
    )
    if keep_bad_pages:
        return nodes_df.filter(col("position").isNotNull() | col("fault").isNotNull())
    return nodes_df.filter(col("position").isNotNull()).drop("fault", "body")


def read_landed_pages(
    spark: SparkSession, landing_dir: str, spec: TableSpec
) -> DataFrame:
    """Parse a directory of JSON Lines files as pages, one successful response body per line."""
    lines_df = spark.read.text(landing_dir).select(
        col("_metadata.file_path").alias("file"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )
    return parse_pages(lines_df, spec)
