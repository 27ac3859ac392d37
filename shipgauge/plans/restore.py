"""Queries for time to restore service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import restores
from shipgauge.operators.dashboard import Slicers
from shipgauge.plans.inputs import AS_OF, NO_SLICERS, selected_incidents
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS
from shipgauge.sources.tables import read_table, read_tables


def restore_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restored incident with its time to restore in minutes."""
    return restores.restore_times(read_table(spark, data_dir, INCIDENTS))


def restore_time_by_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum time to restore per repository, slowest first."""
    return restores.restore_time_by_repository(read_table(spark, data_dir, INCIDENTS))


def restore_time_tier(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each repository's median and mean time to restore, with its performance tier."""
    incidents = selected_incidents(spark, data_dir, slicers)
    medians = restores.median_restore_time(incidents, ["repository"])
    return restores.restore_time_tier(medians).drop("incidents")


def restore_time_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts and median time to restore per issue label, e.g. severity or cause."""
    return restores.restore_time_by_label(read_table(spark, data_dir, INCIDENTS))


def deployment_restore_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median time from a deployment to the closure of its incidents, per repository."""
    deployments, incidents = read_tables(spark, data_dir, DEPLOYMENTS, INCIDENTS)
    return restores.deployment_restore_time(deployments, incidents, ["repository"])


def incident_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return each incident with its open and close times, and its duration or current age."""
    return restores.incident_timeline(
        selected_incidents(spark, data_dir, slicers), as_of
    )


def outage_episodes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge overlapping incidents into outages to avoid double-counting downtime."""
    return restores.outage_episodes(read_table(spark, data_dir, INCIDENTS), as_of)


def failed_deployment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery time per streak of failed deployments, even if no incident was opened."""
    return restores.failed_deployment_recovery(read_table(spark, data_dir, DEPLOYMENTS))


def incident_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily unresolved incident counts per repository, with the oldest one's open time."""
    return restores.incident_backlog(read_table(spark, data_dir, INCIDENTS), as_of)
