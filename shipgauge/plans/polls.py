"""Read-only queries over the raw pages and flat feeds collected by polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shipgauge.operators import batches, polls, sightings
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.merges import MergePolicy, deduplicate_observations
from shipgauge.operators.validation import is_valid, with_violations
from shipgauge.plans.inputs import distinct_observations
from shipgauge.schemas import (
    DEPLOYMENT_PAGES,
    DEPLOYMENTS,
    INCIDENTS,
    ISSUE_PAGES,
    PAGES_BY_TABLE,
    PULL_REQUEST_PAGES,
    PULL_REQUESTS,
    TableSpec,
)
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.pages import parse_pages
from shipgauge.sources.tables import read_table


def _read_page_observations(
    spark: SparkSession, data_dir: str, table: TableSpec, settings: CollectorSettings
) -> DataFrame:
    return sightings.observations_from_pages(
        read_table(spark, data_dir, PAGES_BY_TABLE[table]), table, settings
    )


def _records(
    observations: DataFrame, table: TableSpec, policy: MergePolicy
) -> DataFrame:
    valid = with_violations(observations, table).filter(is_valid())
    return deduplicate_observations(valid, table, policy).select(table.columns)


def read_deployment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every deployment observation from valid pages, for tracing lineage."""
    return polls.flatten_pages(
        read_table(spark, data_dir, DEPLOYMENT_PAGES), DEPLOYMENTS
    )


def read_pull_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pull request observation from valid pages, for tracing lineage."""
    return polls.flatten_pages(
        read_table(spark, data_dir, PULL_REQUEST_PAGES), PULL_REQUESTS
    )


def read_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every issue observation from valid pages, for tracing lineage."""
    return polls.flatten_pages(read_table(spark, data_dir, ISSUE_PAGES), INCIDENTS)


def polled_deployments(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run ``settings`` on valid pages and return the validated, deduplicated deployments."""
    observations = _read_page_observations(spark, data_dir, DEPLOYMENTS, settings)
    observations = sightings.filter_environments(observations, settings.environments)
    observations = sightings.filter_lookback_window(
        observations, "created_at", settings.deployment_lookback_hours
    )
    return _records(observations, DEPLOYMENTS, MergePolicy.FIRST_SEEN)


def polled_pull_requests(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run ``settings`` on valid pages and return the validated, deduplicated pull requests."""
    observations = _read_page_observations(spark, data_dir, PULL_REQUESTS, settings)
    observations = sightings.filter_merged_to_branch(observations, settings.base_branch)
    observations = sightings.filter_lookback_window(
        observations, "merged_at", settings.pull_request_lookback_hours
    )
    return _records(
        sightings.require_merge_sha(observations), PULL_REQUESTS, MergePolicy.LATEST
    )


def polled_incidents(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dry-run ``settings`` on valid pages and return the validated, deduplicated incidents."""
    observations = sightings.filter_production_incidents(
        _read_page_observations(spark, data_dir, INCIDENTS, settings)
    )
    observations = sightings.filter_lookback_window(
        observations, "created_at", settings.incident_lookback_hours
    )
    return _records(observations, INCIDENTS, MergePolicy.LATEST)


def _parse_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all_by_name(
        parse_pages(read_table(spark, data_dir, pages_spec), table)
        .drop("listings")
        .withColumn("source", lit(pages_spec.name))
        for table, pages_spec in PAGES_BY_TABLE.items()
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll failures, their causes and the longest gap per collector and organization."""
    return polls.poll_health(polls.poll_outcomes(_parse_all_pages(spark, data_dir)))


def incomplete_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polls with a missing page or unfinished pagination."""
    return polls.incomplete_polls(_parse_all_pages(spark, data_dir))


def rejected_polls(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each poll its collector would reject, with the first failing page and the reason."""
    rejected = []
    for table, pages_spec in PAGES_BY_TABLE.items():
        assessed_pages = sightings.assess_pages(
            read_table(spark, data_dir, pages_spec), table, settings
        )
        source = lit(pages_spec.name).alias("source")
        rejected.append(sightings.rejected_polls(assessed_pages).select(source, "*"))
    return union_all_by_name(rejected).drop("violations")


def deployment_skip_reasons(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the deployments dropped by each collector filter, per repository."""
    return polls.deployment_skip_reasons(
        read_table(spark, data_dir, DEPLOYMENT_PAGES), settings
    )


def pull_request_skip_reasons(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the pull requests dropped by each collector filter, per repository."""
    pages = read_table(spark, data_dir, PULL_REQUEST_PAGES)
    return polls.pull_request_skip_reasons(pages, settings)


def issue_skip_reasons(
    spark: SparkSession, data_dir: str, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the issues dropped by each incident collector filter, per repository."""
    return polls.issue_skip_reasons(read_table(spark, data_dir, ISSUE_PAGES), settings)


def extract_incident_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product and severity from issue bodies, including the legacy product heading."""
    return polls.incident_form_fields(read_table(spark, data_dir, ISSUE_PAGES))


def deployment_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's deployments: total, successful, failed, by repository and by status."""
    observations = distinct_observations(
        spark, data_dir, DEPLOYMENTS, "repository", "status"
    )
    return batches.deployment_summary(observations, ["collected_at"])


def pull_request_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull requests per poll and repository, and how many lack a merge commit."""
    required_columns = ("repository", "merge_commit_sha")
    observations = distinct_observations(
        spark, data_dir, PULL_REQUESTS, *required_columns
    )
    return batches.pull_request_summary(observations)


def incident_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's incidents: total, by repository and by state."""
    observations = distinct_observations(
        spark, data_dir, INCIDENTS, "repository", "state"
    )
    return batches.incident_summary(observations, ["collected_at"])


def incident_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the incident open, close and reopen history that the upsert overwrites."""
    observations = distinct_observations(
        spark, data_dir, INCIDENTS, *INCIDENTS.key, "state"
    )
    return batches.incident_state_history(observations)
