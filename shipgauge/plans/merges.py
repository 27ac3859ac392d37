"""Merge feeds into a warehouse. Each merge reads back and returns the full target table.

On first use the warehouse imports the stored tables of ``data_dir``, which is never written to.
Without ``warehouse_dir`` each call creates a new warehouse under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shipgauge.jobs import derived, feeds
from shipgauge.jobs.storing import ensure_derived_table
from shipgauge.operators.merges import MergePolicy
from shipgauge.plans.inputs import AS_OF, RUN_AT, open_warehouse, output_folder
from shipgauge.schemas import (
    DAILY_METRICS,
    DEPLOYMENT_FEED,
    DEPLOYMENTS,
    FEED_BY_TABLE,
    INCIDENTS,
    PULL_REQUESTS,
    REPOSITORIES,
    TEAM_RESPONSES,
    TableSpec,
)
from shipgauge.sources.tables import read_table, read_tables


def _merge_and_read(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: TableSpec,
    policy: MergePolicy,
    run_at: datetime,
) -> DataFrame:
    feed = read_table(spark, data_dir, FEED_BY_TABLE[table])
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, table)
    feeds.merge_feed(warehouse, table, feed, policy, run_at)
    return warehouse.read(table)


def validate_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate feed records against the table constraints and quarantine invalid rows.

    The ``clean`` feeds and the ``quarantine`` are written to a new version under ``output_dir``.
    With ``strict``, a null or length violation fails the job instead.
    """
    observations = {
        table: read_table(spark, data_dir, feed)
        for table, feed in FEED_BY_TABLE.items()
    }
    output = output_folder(spark, output_dir, "feeds").next_version()
    return feeds.validate_feeds(observations, output, strict)


def merge_deployments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Insert new deployments, keeping only the first observation of each."""
    return _merge_and_read(
        spark, data_dir, warehouse_dir, DEPLOYMENTS, MergePolicy.FIRST_SEEN, run_at
    )


def merge_deployments_first_terminal(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert deployments, updating unfinished ones to their first terminal status."""
    return _merge_and_read(
        spark, data_dir, warehouse_dir, DEPLOYMENTS, MergePolicy.FIRST_TERMINAL, run_at
    )


def merge_pull_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert observed pull requests, preserving the original creation time."""
    return _merge_and_read(
        spark, data_dir, warehouse_dir, PULL_REQUESTS, MergePolicy.LATEST, run_at
    )


def merge_incidents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Upsert observed incidents, updating their state when they are closed or reopened."""
    return _merge_and_read(
        spark, data_dir, warehouse_dir, INCIDENTS, MergePolicy.LATEST, run_at
    )


def merge_repositories(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Register every repository in the deployment feed and backfill missing teams."""
    feed, teams = read_tables(spark, data_dir, DEPLOYMENT_FEED, TEAM_RESPONSES)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, REPOSITORIES)
    feeds.register_repositories(warehouse, feed, teams, run_at)
    return warehouse.read(REPOSITORIES)


def merge_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Update the daily rollup with new deployments, leaving unaffected rows unchanged.

    If the rollup must first be backfilled from history, those rows are timestamped ``as_of``.
    """
    feed = read_table(spark, data_dir, DEPLOYMENT_FEED)
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, DEPLOYMENTS)
    ensure_derived_table(warehouse, derived.DAILY_METRICS, as_of)
    feeds.merge_feed(warehouse, DEPLOYMENTS, feed, MergePolicy.FIRST_SEEN, run_at)
    return warehouse.read(DAILY_METRICS)
