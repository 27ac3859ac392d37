"""Link pull requests to the deployments that shipped them.

Unless stated otherwise, a pull request joins to every deployment of its merge commit, regardless of
repository, environment or status. Lead time starts at the first commit, falling back to the pull
request's creation time. Negative lead times come from incorrect commit dates and are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from shipgauge.functions.ratios import rounded_hours
from shipgauge.functions.states import has_succeeded, is_production, is_release
from shipgauge.functions.times import minutes_between
from shipgauge.operators.frames import union_all_by_name, top_n
from shipgauge.operators.skew import two_sided_salted_join, salted_lookup_join
from shipgauge.operators.timelines import as_of_join

_COMMIT_COLUMN = "merge_commit_sha"
_PULL_REQUEST_KEY = ("repository", "pr_number")


def work_start_time() -> Column:
    """Return a pull request's first commit date, falling back to its creation time."""
    return coalesce("first_commit_date", "created_at")


def _join_keys(same_repository: bool) -> list[str]:
    return [_COMMIT_COLUMN, "repository"] if same_repository else [_COMMIT_COLUMN]


def _overlap_aggregates(merge_count: Column, deploy_count: Column) -> list[Column]:
    """Build the :func:`commit_overlap` aggregates from per-commit merge and deployment counts."""
    metrics = {
        "pull_requests": F.sum(merge_count),
        "merge_commits": count_if(merge_count > 0),
        "deployed_pull_requests": F.sum(when(deploy_count > 0, merge_count)),
        "matched_deployments": F.sum(when(merge_count > 0, deploy_count)),
    }
    return [coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()]


def commit_overlap(
    pull_requests: DataFrame,
    deployments: DataFrame,
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return a single-row summary of the commit overlap between the two tables.

    Counts all ``pull_requests``, their ``merge_commits``, the ``deployed_pull_requests`` and the
    ``matched_deployments``. Both sides are counted per commit in one shuffle, without a join. Each
    condition in ``subsets`` adds a struct of the same metrics for the matching pull requests.
    """
    subsets = subsets or {}
    merges_df = pull_requests.select(
        col(_COMMIT_COLUMN).alias("commit_sha"),
        lit(1).alias("merges"),
        *(when(condition, 1).alias(name) for name, condition in subsets.items()),
    )
    deploys_df = deployments.select("commit_sha", lit(1).alias("deploys"))
    merge_count = col("merges")
    deploy_count = col("deploys")
    return (
        union_all_by_name([merges_df, deploys_df])
        .groupBy("commit_sha")
        .agg(*(count(name).alias(name) for name in ("merges", "deploys", *subsets)))
        .filter(merge_count > 0)
        .agg(
            *_overlap_aggregates(merge_count, deploy_count),
            *(
                struct(*_overlap_aggregates(col(name), deploy_count)).alias(name)
                for name in subsets
            ),
        )
    )


def commit_pairs(
    pull_requests: DataFrame,
    deployments: DataFrame,
    how: str = "inner",
    same_repository: bool = False,
) -> DataFrame:
    """Join pull requests to deployments on commit. A ``left`` join keeps unmatched pull requests.

    Adds ``deployment_id``, ``environment``, ``deployed_at``, ``status`` and ``lead_time_minutes``
    to the pull request's columns.
    """
    join_keys = _join_keys(same_repository)
    renamed_df = deployments.withColumnsRenamed(
        {"commit_sha": _COMMIT_COLUMN, "created_at": "deployed_at"}
    )
    deployment_details = renamed_df.select(
        *join_keys, "deployment_id", "environment", "deployed_at", "status"
    )
    pairs = two_sided_salted_join(
        pull_requests,
        deployment_details,
        join_keys,
        (_PULL_REQUEST_KEY, ["deployment_id"]),
        how,
    )
    return pairs.withColumn(
        "lead_time_minutes", minutes_between(work_start_time(), "deployed_at")
    )


def _get_earliest_deployments(
    deployments: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest deployment in each group, breaking ties by lowest ID."""
    order_by = ["created_at", "deployment_id"]
    other_cols = (
        name for name in deployments.columns if name not in (*group_cols, *order_by)
    )
    earliest = F.min(struct(*order_by, *other_cols))
    return (
        deployments.groupBy(*group_cols)
        .agg(earliest.alias("first"))
        .select(*group_cols, "first.*")
    )


def lead_time_analysis(
    pull_requests: DataFrame,
    deployments: DataFrame,
    same_repository: bool = False,
    first_success_only: bool = False,
) -> DataFrame:
    """Left join pull requests to the deployments of their commits, with nulls where unmatched.

    Forks and redeployments distort lead times. ``same_repository`` excludes forks, and
    ``first_success_only`` keeps only each pull request's first successful deployment.
    """
    if first_success_only:
        group_cols = ["commit_sha", "repository"] if same_repository else ["commit_sha"]
        deployments = _get_earliest_deployments(
            deployments.filter(has_succeeded()), group_cols
        )
    return commit_pairs(pull_requests, deployments, "left", same_repository).select(
        concat("repository", lit("#"), "pr_number").alias("pr_id"),
        "pr_number",
        "repository",
        col("title").alias("pr_title"),
        "author",
        col("created_at").alias("pr_created_at"),
        col("merged_at").alias("pr_merged_at"),
        "first_commit_date",
        "merge_commit_sha",
        "base_branch",
        "deployment_id",
        "environment",
        "deployed_at",
        col("status").alias("deployment_status"),
        "lead_time_minutes",
        rounded_hours("lead_time_minutes").alias("lead_time_hours"),
        minutes_between("created_at", "deployed_at").alias("lead_time_from_pr_minutes"),
    )


def production_lead_times(
    pull_requests: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Return minutes from pull request creation to each production deployment, newest first."""
    return (
        commit_pairs(pull_requests, deployments.filter(is_production()))
        .select(
            *_PULL_REQUEST_KEY,
            col("created_at").alias("pr_created"),
            col("deployed_at").alias("deployed"),
            minutes_between("created_at", "deployed_at").alias("lead_time_minutes"),
        )
        .orderBy(desc("deployed"), *_PULL_REQUEST_KEY)
    )


def lead_time_samples(
    pull_requests: DataFrame, deployments: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most recently deployed pairs.

    Deployments are ranked by their highest-ranked pair and pruned to the top ``n`` before pairing.
    """
    min_pr_keys = pull_requests.groupBy(col(_COMMIT_COLUMN).alias("commit_sha")).agg(
        F.min(struct(*_PULL_REQUEST_KEY)).alias("_change")
    )
    candidates = (
        salted_lookup_join(
            deployments, min_pr_keys, ["commit_sha"], ["deployment_id"], "inner"
        )
        .orderBy(desc("created_at"), "_change", "deployment_id")
        .limit(n)
    )
    pairs = commit_pairs(pull_requests, candidates).select(
        *_PULL_REQUEST_KEY,
        "title",
        col("created_at").alias("pr_created"),
        col("merged_at").alias("pr_merged"),
        "deployment_id",
        "deployed_at",
        "environment",
        "status",
        "lead_time_minutes",
        rounded_hours("lead_time_minutes").alias("lead_time_hours"),
    )
    return top_n(pairs, [desc("deployed_at"), *_PULL_REQUEST_KEY, "deployment_id"], n)


def first_production_lead_time(
    pull_requests: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Compute each pull request's lead time to its commit's first release in the same repository.

    Lead time is split into coding (until the pull request was opened), review (until it was merged)
    and release. Pull requests that were never released are excluded.
    """
    join_keys = _join_keys(same_repository=True)
    releases = deployments.filter(is_release()).select(
        "repository",
        col("commit_sha").alias(_COMMIT_COLUMN),
        "created_at",
        "deployment_id",
    )
    first_releases = _get_earliest_deployments(releases, join_keys).withColumnRenamed(
        "created_at", "deployed_at"
    )
    released_prs = salted_lookup_join(
        pull_requests, first_releases, join_keys, ["pr_number"], "inner"
    )
    return released_prs.select(
        *_PULL_REQUEST_KEY,
        "deployment_id",
        "deployed_at",
        minutes_between(work_start_time(), "created_at").alias("coding_minutes"),
        minutes_between("created_at", "merged_at").alias("review_minutes"),
        minutes_between("merged_at", "deployed_at").alias("release_minutes"),
        minutes_between(work_start_time(), "deployed_at").alias("lead_time_minutes"),
    )


def lead_time_to_next_release(
    pull_requests: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Join each pull request to its repository's first release at or after the merge.

    The commits need not match, so changes shipped as part of a later commit also get a lead time.
    """
    releases = deployments.filter(is_release()).select(
        "repository",
        col("created_at").alias("merged_at"),
        struct("deployment_id", "created_at", "commit_sha").alias("release"),
    )
    joined_df = as_of_join(
        pull_requests,
        releases,
        ["repository"],
        "merged_at",
        spread_by=["pr_number"],
        nearest=["release"],
        look_ahead=True,
    )
    return joined_df.select(
        *_PULL_REQUEST_KEY,
        "merged_at",
        "release.deployment_id",
        col("release.created_at").alias("deployed_at"),
        (col("release.commit_sha") == col(_COMMIT_COLUMN)).alias("same_commit"),
        minutes_between(work_start_time(), "release.created_at").alias(
            "lead_time_minutes"
        ),
    )
