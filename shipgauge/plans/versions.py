"""Queries that track commits across deployment environments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipgauge.operators import versions
from shipgauge.schemas import DEPLOYMENTS
from shipgauge.sources.files import checkpointed
from shipgauge.sources.tables import read_table


def live_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of live commits per repository and environment, flagging rollbacks."""
    return versions.live_version_history(
        read_table(spark, data_dir, DEPLOYMENTS), checkpointed
    )


def staging_promotions(
    spark: SparkSession,
    data_dir: str,
    staging: str = "staging",
    production: str = "production",
) -> DataFrame:
    """Return each commit's promotion outcome and its time from staging to production."""
    deployments = read_table(spark, data_dir, DEPLOYMENTS)
    return versions.staging_promotions(deployments, staging, production)
