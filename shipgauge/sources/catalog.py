"""Register a warehouse's tables, views and table-valued functions in the Spark SQL catalog.

The five tables expose only their declared columns, none of which allows partition pruning. Each is
therefore also registered as a partitioned table, ``<table>_by_period``. The function
``<table>_between(first_date, last_date)`` selects the declared columns from that table without
listing or scanning partitions outside the date range. Spark resolves these functions only in the
current database, so run ``USE`` first.

The views are stored as SQL text, so they are resolved on every query and include rows that are
added later. They are equivalent to ``lead_time_analysis`` and ``cfr_analysis``. The function
``<view>_between(first_date, last_date)`` returns a view's rows for deployments in the date range,
pruning to the partitions of those deployments and of the incidents that can follow them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators.skew import with_skew_info_sql, with_salt_count_sql
from shipgauge.schemas import (
    DAILY_METRICS,
    DEPLOYMENTS,
    FACT_TABLES,
    INCIDENTS,
    STORED_TABLES,
    TableSpec,
)
from shipgauge.sources import files
from shipgauge.sources.warehouse import DAY_COLUMN, Table, Warehouse

TABLES = (*STORED_TABLES, DAILY_METRICS)
VIEWS = ("vw_lead_time_analysis", "vw_cfr_analysis")


def _minutes_between(start: str, end: str) -> str:
    day_minutes = f"1440L * datediff(date({end}), date({start}))"
    return f"{day_minutes} + 60 * (hour({end}) - hour({start})) + minute({end}) - minute({start})"


# Both views are left joins salted on both sides, as in ``skew.salted_conditional_left_join``.
# They avoid scalar subqueries, which cannot resolve a SQL function's parameters.
_ROW_SALT_SQL = """CASE WHEN NOT array_contains(crowd.witnesses, identity)
    THEN pmod(identity, crowd.pieces) ELSE 0 END"""


def _lead_time_analysis(pull_requests: str, deployments: str) -> str:
    def add_salt_info(relation: str, join_key: str) -> str:
        relation = with_salt_count_sql(
            relation, join_key, pull_requests, "merge_commit_sha"
        )
        representative_id = "min(xxhash64(deployment_id))"
        return with_skew_info_sql(
            relation, [join_key], deployments, ["commit_sha"], representative_id
        )

    return f"""
    WITH merged AS (
        SELECT *, explode(sequence(0, coalesce(crowd.pieces, 1) - 1)) AS deployed_piece
        FROM (
            SELECT *, coalesce(first_commit_date, created_at) AS started_at,
                pmod(xxhash64(repository, pr_number), pieces) AS piece
            FROM {add_salt_info(pull_requests, "merge_commit_sha")}
        )
    ), deployed AS (
        SELECT *, explode(sequence(0, pieces - 1)) AS merged_piece, {_ROW_SALT_SQL} AS piece
        FROM (SELECT *, xxhash64(deployment_id) AS identity FROM {add_salt_info(deployments, "commit_sha")})
    )
    SELECT
        p.repository || '#' || pr_number AS pr_id, pr_number, p.repository, title AS pr_title,
        author, p.created_at AS pr_created_at, merged_at AS pr_merged_at, first_commit_date,
        merge_commit_sha, base_branch, deployment_id, environment, d.created_at AS deployed_at,
        status AS deployment_status,
        {_minutes_between("started_at", "d.created_at")} AS lead_time_minutes,
        CAST(lead_time_minutes / 60.0 AS DECIMAL(10, 2)) AS lead_time_hours,
        {_minutes_between("p.created_at", "d.created_at")} AS lead_time_from_pr_minutes
    FROM merged p
    LEFT JOIN deployed d ON d.commit_sha = p.merge_commit_sha
        AND d.piece <=> p.deployed_piece AND d.merged_piece <=> p.piece
    WHERE p.deployed_piece = 0 OR d.identity IS NOT NULL
    """


def _cfr_analysis(deployments: str, incidents: str) -> str:
    """Build the CFR query, joining incidents to releases from the same or the previous date."""
    exploded_incidents = f"""(
        SELECT *, xxhash64(issue_number) AS identity,
            explode(array(date(created_at), date_sub(date(created_at), 1))) AS release_date
        FROM {incidents}
    )"""
    representative_ids = """max_by(identity, if(date(created_at) = release_date, created_at, NULL)),
        min_by(identity, if(date(created_at) > release_date, created_at, NULL))"""

    def add_salt_info(relation: str, date_expr: str) -> str:
        join_keys = ["repository", date_expr]
        relation = with_salt_count_sql(
            relation, ", ".join(join_keys), deployments, "repository, date(created_at)"
        )
        return with_skew_info_sql(
            relation,
            join_keys,
            exploded_incidents,
            ["repository", "release_date"],
            representative_ids,
        )

    return f"""
    WITH released AS (
        SELECT *, explode(sequence(0, coalesce(crowd.pieces, 1) - 1)) AS offered_piece
        FROM (
            SELECT *, pmod(xxhash64(deployment_id), pieces) AS piece
            FROM {add_salt_info(deployments, "date(created_at)")}
            WHERE lower(rtrim(environment)) = 'production' AND lower(rtrim(status)) = 'success'
        )
    ), offered AS (
        SELECT *, explode(sequence(0, pieces - 1)) AS released_piece, {_ROW_SALT_SQL} AS piece
        FROM {add_salt_info(exploded_incidents, "release_date")}
    )
    SELECT
        d.deployment_id, d.repository, d.environment, d.created_at AS deployment_time, d.status,
        d.creator AS deployer, i.repository || '#' || i.issue_number AS incident_id, i.issue_number,
        i.title AS incident_title, i.product AS incident_product, i.created_at AS incident_time,
        i.state AS incident_state, i.labels AS incident_labels, i.creator AS incident_creator,
        {_minutes_between("d.created_at", "i.created_at")} AS minutes_after_deployment,
        CAST(minutes_after_deployment / 60.0 AS DECIMAL(10, 2)) AS hours_after_deployment
    FROM released d
    LEFT JOIN offered i ON i.repository = d.repository AND i.release_date = date(d.created_at)
        AND i.piece <=> d.offered_piece AND i.released_piece <=> d.piece
        AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOURS
    WHERE d.offered_piece = 0 OR i.identity IS NOT NULL
    """


def _rows_between(
    table: Table, database: str, spec: TableSpec, end_date: str = "last_date"
) -> str:
    """Build a subquery for ``first_date`` through ``end_date`` that allows partition pruning."""
    pruning_filter = f"{DAY_COLUMN} BETWEEN first_date AND {end_date}"
    if table.partition_column != DAY_COLUMN:
        month_filter = f"{table.partition_column} BETWEEN trunc(first_date, 'month') AND {end_date}"
        pruning_filter = (
            f"{month_filter} AND ({DAY_COLUMN} IS NULL OR {pruning_filter})"
        )
    return f"""(
        SELECT {", ".join(spec.columns)} FROM `{database}`.{table.partitioned_name}
        WHERE {pruning_filter} AND date({spec.dated_by}) BETWEEN first_date AND {end_date}
    )"""


def _create_date_range_function(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {name}_between(first_date DATE, last_date DATE) "
        f"RETURNS TABLE RETURN {query}"
    )


def register(warehouse: Warehouse, database: str) -> None:
    """Register the tables, views and functions in ``database``. This operation is idempotent.

    A session that writes to the warehouse adds new partitions to its own catalog. If SQL users do
    not share that catalog, register again to make the new partitions visible to them.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
        raise ValueError(f"not a plain database name: {database!r}")
    spark = warehouse.spark
    # Give the database its own directory so that dropping it leaves the warehouse intact.
    location = _quote_literal(files.qualify_path(spark, warehouse.path("catalog")))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")
    for spec in TABLES:
        _register_table(warehouse.table(spec), database, spec)
    _register_views(warehouse, database)
    warehouse.remember_database(database)


def _register_views(warehouse: Warehouse, database: str) -> None:
    def build_queries(deployments_sql: str, incidents_sql: str) -> tuple[str, str]:
        return _lead_time_analysis(pull_requests, deployments_sql), _cfr_analysis(
            deployments_sql, incidents_sql
        )

    def filter_by_date(spec: TableSpec, end_date: str) -> str:
        return _rows_between(warehouse.table(spec), database, spec, end_date)

    deployments, pull_requests, incidents = (
        f"`{database}`.{spec.name}" for spec in FACT_TABLES
    )
    view_queries = build_queries(deployments, incidents)
    range_queries = build_queries(
        filter_by_date(DEPLOYMENTS, "last_date"),
        filter_by_date(INCIDENTS, "date_add(last_date, 1)"),
    )
    for name, view_query, range_query in zip(
        VIEWS, view_queries, range_queries, strict=True
    ):
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {view_query}"
        )
        deployed_only = f"SELECT * FROM ({range_query}) WHERE deployment_id IS NOT NULL"
        _create_date_range_function(
            warehouse.spark, f"`{database}`.{name}", deployed_only
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", r"\'") + "'"


def _register_table(table: Table, database: str, spec: TableSpec) -> None:
    spark = table.spark
    partition_column = table.partition_column
    table_name = f"`{database}`.{spec.name}"
    partitioned_name = f"`{database}`.{table.partitioned_name}"
    columns_ddl = ", ".join(
        [spec.ddl, *(f"{name} date" for name in sorted({DAY_COLUMN, partition_column}))]
    )
    # recursiveFileLookup disables partition discovery, so this table has no partition column.
    _create_table(
        table,
        table_name,
        f"({spec.ddl}) USING parquet OPTIONS (recursiveFileLookup true)",
    )
    _create_table(
        table,
        partitioned_name,
        f"({columns_ddl}) USING parquet PARTITIONED BY ({partition_column})",
    )
    spark.sql(f"REPAIR TABLE {partitioned_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table_name)
    _create_date_range_function(
        spark, table_name, f"SELECT * FROM {_rows_between(table, database, spec)}"
    )


def _create_table(table: Table, name: str, definition: str) -> None:
    spark = table.spark
    location = files.qualify_path(table.spark, table.path)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} {definition} LOCATION {_quote_literal(location)}"
        )
        return
    location_row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .filter("col_name = 'Location'")
        .first()
    )
    if (
        location_row is None
        or files.qualify_path(spark, location_row["data_type"]) != location
    ):
        raise ValueError(f"{name} exists already and is not this warehouse's table")


def object_sizes(spark: SparkSession, database: str) -> DataFrame:
    """Return the ``name``, ``kind`` and ``row_count`` of the five tables and both views."""
    kinds = {spec.name: "table" for spec in TABLES} | dict.fromkeys(VIEWS, "view")
    count_queries = (
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS row_count FROM `{database}`.{name}"
        for name, kind in kinds.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))
