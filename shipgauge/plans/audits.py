"""Data quality audits for the stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import audits, blind_spots, validation
from shipgauge.operators.frames import union_all_by_name
from shipgauge.plans.inputs import AS_OF, delivery_tables
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, STORED_TABLES
from shipgauge.sources.pages import NODES_PER_LISTING
from shipgauge.sources.tables import read_table, read_tables


def collection_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Profile each fact table's size, coverage, freshness and writes in the last five minutes."""
    return audits.collection_profile(delivery_tables(spark, data_dir)._asdict(), as_of)


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each fact table and the rows matched by the two joins between them."""
    return audits.overall_summary(*delivery_tables(spark, data_dir))


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored table's violations of each constraint that Parquet cannot enforce."""
    return union_all_by_name(
        validation.rule_report(read_table(spark, data_dir, spec), spec)
        for spec in STORED_TABLES
    )


def metric_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored records that a metric cannot use, by repository and cause."""
    return blind_spots.metric_blind_spots(*delivery_tables(spark, data_dir))


def incidents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and closed incidents."""
    return audits.incidents_by_state(read_table(spark, data_dir, INCIDENTS))


def pr_link_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the deployments that match pull requests collected in the last hour."""
    return audits.pr_link_stats(
        *read_tables(spark, data_dir, PULL_REQUESTS, DEPLOYMENTS), as_of
    )


def pr_correlation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PR-to-deployment correlation rate and the actual number of linked PRs."""
    return audits.pr_correlation_rate(
        *read_tables(spark, data_dir, PULL_REQUESTS, DEPLOYMENTS)
    )


def incident_link_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the incidents linked to deployments from the last 24 hours."""
    recent_tables = read_tables(
        spark, data_dir, DEPLOYMENTS, INCIDENTS, since=as_of - timedelta(days=1)
    )
    return audits.incident_link_stats(*recent_tables, as_of)


def recent_deployments(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently collected and ``n`` most recently created deployments."""
    return audits.recent_deployments(read_table(spark, data_dir, DEPLOYMENTS), n=n)


def recent_pull_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently collected and ``n`` most recently merged pull requests."""
    return audits.recent_pull_requests(read_table(spark, data_dir, PULL_REQUESTS), n=n)


def recent_incidents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently collected and ``n`` most recently opened incidents."""
    return audits.recent_incidents(read_table(spark, data_dir, INCIDENTS), n=n)


def latest_per_repository(
    spark: SparkSession, data_dir: str, n: int = NODES_PER_LISTING
) -> DataFrame:
    """Return the latest ``n`` deployments per repository, defaulting to the limit for one poll."""
    deployments = read_table(spark, data_dir, DEPLOYMENTS)
    return audits.latest_per_repository(
        deployments, "created_at", "deployment_id", n
    ).select(
        "repository", "position", "deployment_id", "environment", "status", "created_at"
    )
