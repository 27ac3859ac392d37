"""Deployment frequency queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import frequency
from shipgauge.operators.dashboard import Slicers
from shipgauge.plans.inputs import AS_OF, NO_SLICERS, selected_deployments
from shipgauge.schemas import DEPLOYMENTS
from shipgauge.sources.tables import read_table


def daily_deployment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed deployments per day, repository and environment."""
    return frequency.daily_deployment_metrics(read_table(spark, data_dir, DEPLOYMENTS))


def deployment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time deployment counts per repository and environment, in descending order."""
    return frequency.deployment_counts(read_table(spark, data_dir, DEPLOYMENTS))


def deployment_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Count recent deployments, successes and failures per repository and environment."""
    recent_deployments = read_table(
        spark, data_dir, DEPLOYMENTS, since=as_of - timedelta(days=days)
    )
    return frequency.deployment_outcomes(recent_deployments, as_of, days)


def deployment_success_rate(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return deployment success and failure percentages per repository."""
    deployments = selected_deployments(spark, data_dir, slicers)
    return frequency.deployment_success_rate(deployments, ["repository"])


def deployment_trend(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Count deployments per day and per week."""
    return frequency.deployment_trend(selected_deployments(spark, data_dir, slicers))


def deployment_share(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the percentage of total deployments for each repository and each environment."""
    return frequency.deployment_share(selected_deployments(spark, data_dir, slicers))


def deployment_frequency_tier(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each repository's deployments per active and calendar day, and performance tier."""
    deployments = selected_deployments(spark, data_dir, slicers)
    rates = frequency.daily_deployment_rate(deployments, ["repository"])
    return frequency.deployment_frequency_tier(rates).drop("calendar_days")


def approx_deployment_reach(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate distinct repositories, commits and deployers over each date's trailing window."""
    return frequency.approx_deployment_reach(
        read_table(spark, data_dir, DEPLOYMENTS), days
    )
