"""Change failure rate queries.

By default, an incident is linked to deployments in the same repository from the previous 24 hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import failure_rates, incident_links
from shipgauge.operators.dashboard import Slicers
from shipgauge.operators.incident_links import WINDOW_HOURS
from shipgauge.plans.inputs import (
    AS_OF,
    NO_SLICERS,
    linkable_incidents,
    selected_deployments,
)
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS
from shipgauge.sources.tables import read_tables


def _read_deployments_and_incidents(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> list[DataFrame]:
    return read_tables(spark, data_dir, DEPLOYMENTS, INCIDENTS, since=since)


def _read_sliced_events(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> list[DataFrame]:
    return [
        reader(spark, data_dir, slicers)
        for reader in (selected_deployments, linkable_incidents)
    ]


def daily_change_failure_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 30,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return the percentage of recent releases with a linked incident, per repository and day."""
    recent_events = _read_deployments_and_incidents(
        spark, data_dir, since=as_of - timedelta(days=days)
    )
    return failure_rates.daily_change_failure_rate(
        *recent_events, as_of, days, window_hours
    )


def rolling_change_failure_rate(
    spark: SparkSession, data_dir: str, days: int = 30, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return the change failure rate over the trailing ``days`` per repository and release date."""
    return failure_rates.rolling_change_failure_rate(
        *_read_deployments_and_incidents(spark, data_dir), days, window_hours
    )


def cfr_tier(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = NO_SLICERS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return the change failure rate and performance tier per repository and environment."""
    events = _read_sliced_events(spark, data_dir, slicers)
    group_cols = ["repository", "environment"]
    return failure_rates.cfr_tier(
        failure_rates.change_failure_rate(*events, group_cols, window_hours)
    )


def cfr_by_product(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = NO_SLICERS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return the change failure rate grouped by incident product."""
    return incident_links.cfr_by_product(
        *_read_sliced_events(spark, data_dir, slicers), window_hours
    )


def cfr_analysis(
    spark: SparkSession, data_dir: str, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Left join releases to their linked incidents."""
    return incident_links.cfr_analysis(
        *_read_deployments_and_incidents(spark, data_dir), window_hours
    )


def deployment_incidents(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = NO_SLICERS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Join deployments of any environment and status to their linked incidents."""
    return incident_links.deployment_incidents(
        *_read_sliced_events(spark, data_dir, slicers), window_hours
    )


def flag_failed_deployments(
    spark: SparkSession, data_dir: str, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return all deployments, flagging those with a linked incident in ``has_incident``."""
    return incident_links.flag_failed_deployments(
        *_read_deployments_and_incidents(spark, data_dir), window_hours
    ).select(
        "deployment_id",
        "repository",
        "environment",
        "status",
        "created_at",
        "has_incident",
    )


def production_incident_links(
    spark: SparkSession, data_dir: str, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Left join production deployments of any status to their linked incidents."""
    return incident_links.production_incident_links(
        *_read_deployments_and_incidents(spark, data_dir), window_hours
    )


def recent_incident_pairs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 7,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` latest deployment/incident pairs from the last ``days`` days."""
    recent_events = _read_deployments_and_incidents(
        spark, data_dir, since=as_of - timedelta(days=days)
    )
    return incident_links.recent_incident_pairs(*recent_events, as_of, days, n)


def incident_preceding_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with its latest preceding release and the candidate release count."""
    deployments, incidents = _read_deployments_and_incidents(spark, data_dir)
    return incident_links.incident_preceding_deployment(incidents, deployments)
