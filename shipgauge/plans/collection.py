"""Collector and backfill entry points that load raw pages into a warehouse.

On first use, the warehouse imports the historical tables from ``data_dir``, which is read-only.
If ``warehouse_dir`` is omitted, each call creates a new warehouse under ``spark.checkpoint.dir``.
If ``polled_since`` is set, collectors skip reading and parsing pages from earlier polls.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipgauge.functions.issues import parse_labels
from shipgauge.functions.times import timestamp_literal
from shipgauge.jobs import backfills, collectors
from shipgauge.operators import unlinked
from shipgauge.operators.audits import count_overlaps, overall_summary
from shipgauge.operators.sightings import observations_from_pages
from shipgauge.parallel import run_in_parallel
from shipgauge.plans.inputs import RUN_AT, open_warehouse
from shipgauge.schemas import (
    DEPLOYMENT_PAGES,
    DEPLOYMENTS,
    FACT_TABLES,
    INCIDENTS,
    ISSUE_PAGES,
    PAGES_BY_TABLE,
    PULL_REQUEST_PAGES,
    PULL_REQUESTS,
    RAW_TABLES,
    REPOSITORIES,
    STORED_TABLES,
    TEAM_RESPONSES,
    TableSpec,
)
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.tables import read_table, read_tables, require_tables
from shipgauge.sources.warehouse import Warehouse


def _read_pages(
    spark: SparkSession, data_dir: str, spec: TableSpec, since: datetime | None
) -> DataFrame:
    pages = read_table(spark, data_dir, spec, since)
    return (
        pages
        if since is None
        else pages.filter(col("collected_at") >= timestamp_literal(since))
    )


def _read_fallback_deployments(warehouse: Warehouse, data_dir: str) -> DataFrame | None:
    """Read deployments from ``data_dir`` for link checks if the warehouse lacks that table."""
    if warehouse.has(DEPLOYMENTS):
        return None
    return read_table(warehouse.spark, data_dir, DEPLOYMENTS)


def collect_deployments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    run_at: datetime = RUN_AT,
    polled_since: datetime | None = None,
) -> DataFrame:
    """Collect deployments, update repositories and the daily rollup, and return all deployments."""
    pages = _read_pages(spark, data_dir, DEPLOYMENT_PAGES, polled_since)
    teams = read_table(spark, data_dir, TEAM_RESPONSES)
    warehouse = open_warehouse(
        spark, data_dir, warehouse_dir, DEPLOYMENTS, REPOSITORIES
    )
    collectors.collect_deployments(warehouse, pages, teams, run_at, settings)
    return warehouse.read(DEPLOYMENTS)


def collect_pull_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    run_at: datetime = RUN_AT,
    polled_since: datetime | None = None,
) -> DataFrame:
    """Collect merged pull requests, check their deployment links, and return the updated table."""
    pages = _read_pages(spark, data_dir, PULL_REQUEST_PAGES, polled_since)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, PULL_REQUESTS)
    deployments = _read_fallback_deployments(warehouse, data_dir)
    collectors.collect_pull_requests(warehouse, pages, run_at, settings)
    collectors.report_pull_request_links(warehouse, run_at, deployments)
    return warehouse.read(PULL_REQUESTS)


def collect_incidents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    run_at: datetime = RUN_AT,
    polled_since: datetime | None = None,
) -> DataFrame:
    """Collect production incidents, check their links, and return the table with parsed labels."""
    pages = _read_pages(spark, data_dir, ISSUE_PAGES, polled_since)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, INCIDENTS)
    deployments = _read_fallback_deployments(warehouse, data_dir)
    collectors.collect_incidents(warehouse, pages, run_at, settings)
    collectors.report_incident_links(warehouse, run_at, deployments)
    return warehouse.read(INCIDENTS).withColumn("labels", parse_labels("labels"))


def collect_all_and_summarize(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    run_at: datetime = RUN_AT,
    polled_since: datetime | None = None,
) -> DataFrame:
    """Run all three collectors with the same settings, then summarize the fact tables."""
    require_tables(spark, data_dir, RAW_TABLES)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, *STORED_TABLES)
    pages = {
        table: _read_pages(spark, data_dir, spec, polled_since)
        for table, spec in PAGES_BY_TABLE.items()
    }
    teams = read_table(spark, data_dir, TEAM_RESPONSES)
    collectors.collect_all(warehouse, pages, teams, run_at, settings, check_links=False)
    deployments, pull_requests, incidents = map(warehouse.read, FACT_TABLES)
    overlap, recent_overlap = count_overlaps(pull_requests, deployments, run_at)
    collectors.report_links(warehouse, run_at, recent_overlap)
    return overall_summary(deployments, pull_requests, incidents, overlap)


def unlinked_deployment_reasons(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Collect deployments and pull requests, then return a reason for each unmatched deployment.

    The result includes the lookback window, if any, that would have captured the pull request.
    """
    inputs = read_tables(
        spark, data_dir, DEPLOYMENT_PAGES, PULL_REQUEST_PAGES, TEAM_RESPONSES
    )
    deployment_pages, pr_pages, teams = inputs
    history_tables = (DEPLOYMENTS, PULL_REQUESTS, REPOSITORIES)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, *history_tables)
    run_in_parallel(
        spark,
        lambda: collectors.collect_deployments(
            warehouse, deployment_pages, teams, run_at, settings
        ),
        lambda: collectors.collect_pull_requests(warehouse, pr_pages, run_at, settings),
    )
    stored_tables = warehouse.read(DEPLOYMENTS), warehouse.read(PULL_REQUESTS)
    observations = observations_from_pages(pr_pages, PULL_REQUESTS)
    return unlinked.unlinked_deployment_reasons(*stored_tables, observations, settings)


def backfill_deployments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    environments: str = "production,staging",
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Backfill deployments that polling missed in ``environments`` and return the inserted rows."""
    settings = CollectorSettings(environments=environments)
    pages = read_table(spark, data_dir, DEPLOYMENT_PAGES)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, DEPLOYMENTS)
    return backfills.backfill_deployments(warehouse, pages, run_at, settings)


def backfill_pull_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    base_branch: str = DEFAULT_SETTINGS.base_branch,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert pull requests, ignoring the lookback window, and return each with its merge action."""
    settings = CollectorSettings(base_branch=base_branch)
    pages = read_table(spark, data_dir, PULL_REQUEST_PAGES)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, PULL_REQUESTS)
    return backfills.backfill_pull_requests(warehouse, pages, run_at, settings)


def backfill_incident_closures(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Update incidents closed or reopened outside the lookback window and return the changes."""
    pages = read_table(spark, data_dir, ISSUE_PAGES)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, INCIDENTS)
    return backfills.backfill_incident_closures(warehouse, pages, run_at)
