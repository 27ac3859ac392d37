"""Queries that measure lead time for changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import lead_statistics, lead_times
from shipgauge.operators.dashboard import Slicers
from shipgauge.plans.inputs import NO_SLICERS, selected_deployments
from shipgauge.schemas import PULL_REQUESTS
from shipgauge.sources.tables import read_table


def _read_lead_time_inputs(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> list[DataFrame]:
    pull_requests = read_table(spark, data_dir, PULL_REQUESTS)
    return [pull_requests, selected_deployments(spark, data_dir, slicers)]


def lead_time_analysis(
    spark: SparkSession,
    data_dir: str,
    same_repository: bool = False,
    first_success_only: bool = False,
) -> DataFrame:
    """Join merged pull requests to deployments on the merge commit.

    ``same_repository`` excludes deployments in forks. ``first_success_only`` keeps only the first
    successful deployment of each change.
    """
    inputs = _read_lead_time_inputs(spark, data_dir)
    return lead_times.lead_time_analysis(*inputs, same_repository, first_success_only)


def production_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from PR creation to each production deployment of its merge commit."""
    return lead_times.production_lead_times(*_read_lead_time_inputs(spark, data_dir))


def first_production_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's lead time to first release, split into coding, review and release."""
    return lead_times.first_production_lead_time(
        *_read_lead_time_inputs(spark, data_dir)
    )


def lead_time_to_next_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's lead time to the next release, even if it shipped in a later commit."""
    return lead_times.lead_time_to_next_release(
        *_read_lead_time_inputs(spark, data_dir)
    )


def lead_time_samples(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently deployed changes with their lead times."""
    return lead_times.lead_time_samples(*_read_lead_time_inputs(spark, data_dir), n)


def lead_time_histogram(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return a histogram of lead times in hours."""
    commit_counts = lead_statistics.count_commits(
        *_read_lead_time_inputs(spark, data_dir, slicers)
    )
    return lead_statistics.lead_time_histogram(commit_counts)


def lead_time_tier(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the median lead time and performance tier per repository."""
    commit_counts = lead_statistics.count_commits(
        *_read_lead_time_inputs(spark, data_dir, slicers), ["repository"]
    )
    return lead_statistics.lead_time_tier(
        lead_statistics.median_lead_time(commit_counts, ["repository"])
    )


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lead time percentiles per month and environment."""
    return lead_statistics.approx_lead_time_percentiles(
        *_read_lead_time_inputs(spark, data_dir)
    )
