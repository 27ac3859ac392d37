"""Streaming jobs over the feeds and pages of a data folder.

Each job processes all available data once and returns its table. With a trigger interval in
``every``, such as ``"5 minutes"``, it keeps running instead. Restarting a job on the same
warehouse resumes from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipgauge.functions.times import utc_now
from shipgauge.jobs import derived
from shipgauge.jobs.storing import ensure_derived_table
from shipgauge.operators.audits import overall_summary
from shipgauge.plans.inputs import open_warehouse
from shipgauge.schemas import (
    DEPLOYMENT_FEED,
    DEPLOYMENT_PAGES,
    DEPLOYMENTS,
    FACT_TABLES,
    FEED_BY_TABLE,
    INCIDENT_FEED,
    INCIDENT_LINKS,
    INCIDENTS,
    PAGES_BY_TABLE,
    PULL_REQUESTS,
    STORED_TABLES,
    TEAM_RESPONSES,
    TableSpec,
)
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.tables import read_stream, read_table
from shipgauge.sources.warehouse import Warehouse
from shipgauge.streaming.ingestion import ingest_feeds, ingest_pages
from shipgauge.streaming.links import link_incidents


def _ingest(
    warehouse: Warehouse, data_dir: str, every: str | None, *tables: TableSpec
) -> None:
    feeds = {
        table: read_stream(warehouse.spark, data_dir, FEED_BY_TABLE[table])
        for table in tables
    }
    ingest_feeds(warehouse, feeds, every).awaitTermination()


def _ingest_and_read_upserts(
    warehouse: Warehouse, data_dir: str, table: TableSpec, every: str | None
) -> DataFrame:
    _ingest(warehouse, data_dir, every, table)
    return (
        warehouse.table(table)
        .read()
        .filter(col("seen").isNotNull())
        .select(table.columns)
    )


def _ingest_and_read_derived(
    warehouse: Warehouse, data_dir: str, table: derived.DerivedTable, every: str | None
) -> DataFrame:
    ensure_derived_table(warehouse, table, utc_now())
    _ingest(warehouse, data_dir, every, *table.sources)
    return warehouse.read(table.spec)


def stream_deployment_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Ingest deployment pages as they arrive, quarantining invalid input instead of failing."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    pages = {DEPLOYMENTS: read_stream(spark, data_dir, DEPLOYMENT_PAGES)}
    ingest_pages(warehouse, pages, settings, every).awaitTermination()
    return warehouse.read(DEPLOYMENTS)


def stream_all_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> DataFrame:
    """Update all five tables from the three page streams and summarize the stored data."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, *STORED_TABLES)
    ensure_derived_table(warehouse, derived.DAILY_METRICS, utc_now())
    pages = {
        table: read_stream(spark, data_dir, spec)
        for table, spec in PAGES_BY_TABLE.items()
    }
    read_team_responses = partial(read_table, spark, data_dir, TEAM_RESPONSES)
    ingest_pages(
        warehouse, pages, settings, every, read_team_responses
    ).awaitTermination()
    return overall_summary(*map(warehouse.read, FACT_TABLES))


def stream_pull_request_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert pull requests from the feed and return the rows that the stream has observed."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, PULL_REQUESTS)
    return _ingest_and_read_upserts(warehouse, data_dir, PULL_REQUESTS, every)


def stream_incident_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incidents from the feed and return the rows that the stream has observed."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, INCIDENTS)
    return _ingest_and_read_upserts(warehouse, data_dir, INCIDENTS, every)


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily deployment rollup as observations arrive."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return _ingest_and_read_derived(
        warehouse, data_dir, derived.DAILY_METRICS, every
    ).drop("calculated_at")


def stream_change_failure_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the daily change failure rate, recomputing a day when its incidents arrive."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return _ingest_and_read_derived(
        warehouse, data_dir, derived.DAILY_FAILURE_RATES, every
    )


def stream_lead_times(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update lead times as pull requests and deployments arrive, in either order."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    return _ingest_and_read_derived(warehouse, data_dir, derived.LEAD_TIMES, every)


def stream_incident_links(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record each deployment-incident pair as soon as both sides have arrived, however late."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    feeds = (
        read_stream(spark, data_dir, spec) for spec in (DEPLOYMENT_FEED, INCIDENT_FEED)
    )
    link_incidents(warehouse, *feeds, every).awaitTermination()
    return warehouse.read(INCIDENT_LINKS)
