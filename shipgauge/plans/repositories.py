"""Queries for repositories, their teams and their forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import repositories
from shipgauge.plans.inputs import output_folder
from shipgauge.schemas import DEPLOYMENTS, PULL_REQUESTS, REPOSITORIES, TEAM_RESPONSES
from shipgauge.sources.files import scratch_space
from shipgauge.sources.tables import read_table, read_tables


def read_repository_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per repository and owning team, from each repository's latest response."""
    return repositories.repository_teams(read_table(spark, data_dir, TEAM_RESPONSES))


def repository_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's current list of owning teams, from the raw team responses."""
    return repositories.repository_team_names(
        read_table(spark, data_dir, TEAM_RESPONSES)
    )


def enrich_with_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each deployment with its repository's teams and product."""
    deployments, repository_dim = read_tables(
        spark, data_dir, DEPLOYMENTS, REPOSITORIES
    )
    projected = deployments.select(
        "deployment_id", "repository", "environment", "status", "created_at"
    )
    return repositories.enrich_with_repository(
        projected, repository_dim, spread_by=DEPLOYMENTS.key
    )


def repository_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group forks and mirrors, whose shared commits mix up lead times across repositories.

    Computing these connected components is iterative, so the result is written to a new version
    under ``output_dir``.
    """
    deployments, pull_requests = read_tables(
        spark, data_dir, DEPLOYMENTS, PULL_REQUESTS
    )
    output = output_folder(spark, output_dir, "repositories").next_version()
    with scratch_space(spark) as scratch:
        families = repositories.repository_families(
            deployments, pull_requests, scratch.save
        )
        return output.publish("families", families)
