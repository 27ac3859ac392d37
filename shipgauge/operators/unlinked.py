"""Diagnostics for deployments that have no linked pull request, and therefore no lead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, lit, when

from shipgauge.operators.sightings import TOO_OLD, require_merge_sha
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings

_SECONDS_PER_HOUR = 3600


def _hours_rounded_up(duration: Column) -> Column:
    seconds = duration.cast("interval second").cast("decimal(20,6)")
    return (
        when(seconds < 0, 0).otherwise(ceil(seconds / _SECONDS_PER_HOUR)).cast("bigint")
    )


def unlinked_deployment_reasons(
    deployments: DataFrame,
    pull_requests: DataFrame,
    observations: DataFrame,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return deployments whose commit matches no stored pull request, with the reason for each.

    ``observations`` holds all pull request nodes from valid pages, before any filtering. ``reason``
    is the first that applies: the commit was never observed (``not_seen``), observed only outside
    the base branch (``other_branch``), not merged to it (``not_merged``), always outside the
    lookback window (``too_old``), or eligible but ``not_stored``, e.g. after a rejected poll.
    ``lookback_hours`` is the shortest lookback that would have captured a merge to the base branch.
    """
    commit_sha = col("merge_commit_sha").alias("commit_sha")
    join_keys = ["commit_sha"]
    is_base_branch = col("base_branch").eqNullSafe(settings.base_branch)
    min_merge_age = F.min(when(is_base_branch, col("collected_at") - col("merged_at")))
    observed_commits = (
        require_merge_sha(observations)
        .groupBy(commit_sha)
        .agg(
            bool_or(is_base_branch).alias("on_base"),
            _hours_rounded_up(min_merge_age).alias("hours"),
        )
    )
    merged_commits = pull_requests.select(commit_sha).distinct()
    unlinked = salted_lookup_join(
        deployments, merged_commits, join_keys, ["deployment_id"], "anti"
    )
    lookback_hours = col("hours")
    reason = (
        when(col("on_base").isNull(), "not_seen")
        .when(~col("on_base"), "other_branch")
        .when(lookback_hours.isNull(), "not_merged")
        .when(lookback_hours > lit(settings.pull_request_lookback_hours), TOO_OLD)
        .otherwise("not_stored")
    )
    return salted_lookup_join(
        unlinked, observed_commits, join_keys, ["deployment_id"], sized_by=deployments
    ).select(
        "deployment_id",
        "repository",
        "environment",
        "commit_sha",
        reason.alias("reason"),
        lookback_hours.alias("lookback_hours"),
    )
