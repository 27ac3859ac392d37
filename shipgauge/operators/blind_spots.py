"""Counts of stored records that a metric cannot use, for diagnosing a repository's numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lower, trim

from shipgauge.functions.states import (
    has_finished,
    is_one_of,
    is_production,
    is_restored,
)
from shipgauge.operators.frames import outer_join_all
from shipgauge.operators.skew import salted_lookup_join


def _count_by_repository(df: DataFrame, total: str, **conditions: Column) -> DataFrame:
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return df.groupBy("repository").agg(count("*").alias(total), *counts)


def metric_blind_spots(
    deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Count, per repository, the rows in each table and the rows that a metric misses.

    - ``misnamed_production``: deployments to an environment such as ``prod``, which is not counted
      as production.
    - ``production_without_outcome``: production deployments stored as neither success nor failure,
      which the daily failure rate excludes.
    - ``undeployed_pull_requests``: their merge commit was never deployed; they have no lead time.
    - ``without_first_commit``: their lead time starts late, when the pull request was opened.
    - ``unrestored_incidents``: they have no restore time. ``closed_without_time`` is a subset.
    """
    is_misnamed_production = (
        lower(trim("environment")).startswith("prod") & ~is_production()
    )
    commits = deployments.select(col("commit_sha").alias("merge_commit_sha")).distinct()
    deployed_commits = commits.withColumn("deployed", lit(True))
    flagged_prs = salted_lookup_join(
        pull_requests,
        deployed_commits,
        ["merge_commit_sha"],
        ["repository", "pr_number"],
    )
    counts = [
        _count_by_repository(
            deployments,
            "deployments",
            misnamed_production=is_misnamed_production,
            production_without_outcome=is_production() & ~has_finished(),
        ),
        _count_by_repository(
            flagged_prs,
            "pull_requests",
            undeployed_pull_requests=col("deployed").isNull(),
            without_first_commit=col("first_commit_date").isNull(),
        ),
        _count_by_repository(
            incidents,
            "incidents",
            unrestored_incidents=~is_restored(),
            closed_without_time=is_one_of("state", ["closed"]) & ~is_restored(),
        ),
    ]
    return outer_join_all(counts, ["repository"]).fillna(0)
