"""Commit tracking across environments: live version history and promotions to production."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from shipgauge.functions.states import has_succeeded, is_one_of
from shipgauge.functions.times import minutes_between
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.skew import repartition_by_key, is_hot_key, salted_lookup_join
from shipgauge.operators.timelines import with_running_values

_TIMELINE_KEY = ("repository", "environment")
_VERSION_KEY = (*_TIMELINE_KEY, "commit_sha")
_ORDER = ("created_at", "deployment_id")

# A window buffers a timeline in memory, so longer ones are bucketed by hour at any table size.
_MAX_WINDOW_ROWS = 100_000


def _with_debuts(successes: DataFrame) -> DataFrame:
    """Add ``debut``, the first deployment of each row's commit in its repository and environment.

    The value is null if any key column is null, matching join semantics.
    """
    has_complete_key = reduce(operator.and_, map(isnotnull, _VERSION_KEY))
    first_deployment = F.min(struct(*_ORDER)).over(Window.partitionBy(*_VERSION_KEY))
    return successes.withColumn("debut", when(has_complete_key, first_deployment))


def _is_rollback(
    first_deployment_col: str, previous_first_deployment_col: str
) -> Column:
    return coalesce(
        col(first_deployment_col) < col(previous_first_deployment_col), lit(False)
    )


def _collapse_commit_runs(successes: DataFrame, enriched: DataFrame) -> DataFrame:
    """Collapse each run of one commit to its first deployment, with its size, end and ``rollback``.

    Deployments are numbered within their timeline, so a run's size is the difference between its
    first row number and the next run's. A sentinel row after each timeline closes the last run.
    ``enriched`` is ``successes`` with each commit's first deployment added as ``debut``.
    """
    version = when(col("commit_sha").isNotNull(), struct("commit_sha", "debut"))
    numbered = with_running_values(
        enriched.withColumns({"one": lit(1), "version": version}),
        _TIMELINE_KEY,
        _ORDER,
        sums={"number": "one"},
        latest={"live": "version"},
        previous={"replaced": "version"},
    ).select(
        *successes.columns,
        "number",
        col("replaced.commit_sha").alias("previous_commit_sha"),
        _is_rollback("live.debut", "replaced.debut").alias("rollback"),
    )
    run_starts = numbered.filter(
        ~col("commit_sha").eqNullSafe(col("previous_commit_sha"))
    )
    sentinels = successes.groupBy(*_TIMELINE_KEY).agg(
        F.max("created_at").alias("created_at"), (count("*") + 1).alias("number")
    )
    boundaries = union_all_by_name(
        [run_starts.withColumn("live_from", col("created_at")), sentinels]
    )
    with_next_boundary = with_running_values(
        boundaries.withColumn("edge", struct("number", "live_from")),
        _TIMELINE_KEY,
        ["created_at", "number"],
        previous={"next": "edge"},
        newest_first=True,
    )
    run_length = col("next.number") - col("number")
    runs = with_next_boundary.filter(col("live_from").isNotNull())
    return runs.withColumns(
        {"live_until": col("next.live_from"), "deployments": run_length}
    )


def _commit_runs_bucketed(successes: DataFrame) -> DataFrame:
    """Compute commit runs in hourly buckets using :func:`_collapse_commit_runs`.

    Each commit's first deployment is computed once and forward-filled along the timeline. Commits
    with too many deployments for a window get it from a salted join instead.
    """
    is_hot = is_hot_key(successes, _VERSION_KEY, _MAX_WINDOW_ROWS)
    regular_df = successes.filter(~is_hot)
    hot_df = successes.filter(is_hot)
    first_deployments = hot_df.groupBy(*_VERSION_KEY).agg(
        F.min(struct(*_ORDER)).alias("debut")
    )
    enriched = union_all_by_name(
        [
            _with_debuts(regular_df),
            salted_lookup_join(
                hot_df, first_deployments, _VERSION_KEY, ["deployment_id"]
            ),
        ]
    )
    return _collapse_commit_runs(successes, enriched)


def _commit_runs_single_shuffle(successes: DataFrame) -> DataFrame:
    """Compute the same runs as :func:`_commit_runs_bucketed` with one shuffle on the timeline key.

    Each task sorts twice, so partitions are kept small.
    """
    enriched = _with_debuts(repartition_by_key(successes, _TIMELINE_KEY))

    timeline_window = Window.partitionBy(*_TIMELINE_KEY).orderBy(*_ORDER)
    preceding_window = timeline_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = enriched.select(
        "*",
        row_number().over(timeline_window).alias("number"),
        (count("*").over(full_window) + 1).alias("end_mark"),
        last("commit_sha", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_commit_sha"),
        last("debut", ignorenulls=True).over(preceding_window).alias("previous_debut"),
    )
    run_starts = numbered.filter(
        ~col("commit_sha").eqNullSafe(col("previous_commit_sha"))
    )
    runs = run_starts.select(
        "*",
        col("created_at").alias("live_from"),
        lead("created_at").over(timeline_window).alias("live_until"),
        lead("number").over(timeline_window).alias("next_number"),
        _is_rollback("debut", "previous_debut").alias("rollback"),
    )
    run_length = coalesce("next_number", "end_mark") - col("number")
    return runs.filter(col("live_from").isNotNull()).withColumn(
        "deployments", run_length
    )


def live_version_history(
    deployments: DataFrame, save: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return runs of consecutive successful deployments of a commit per repository and environment.

    A run is a ``rollback`` if its commit first went live there before the commit it replaces did,
    so in the runs A, B, A, B only the third is one. Other statuses do not interrupt a run.

    Timelines are counted eagerly, and only skewed ones are bucketed by hour. Their rows are read
    several times, so ``save`` can checkpoint them to durable storage and return the stored copy.
    """
    successes = deployments.filter(has_succeeded()).select(
        *_TIMELINE_KEY, *_ORDER, "commit_sha"
    )
    is_hot = is_hot_key(successes, _TIMELINE_KEY, _MAX_WINDOW_ROWS)
    regular_df = successes.filter(~is_hot)
    hot_df = save(successes.filter(is_hot))
    return union_all_by_name(
        [_commit_runs_single_shuffle(regular_df), _commit_runs_bucketed(hot_df)]
    ).select(
        *_TIMELINE_KEY,
        "deployment_id",
        "commit_sha",
        "live_from",
        "live_until",
        "deployments",
        "previous_commit_sha",
        "rollback",
    )


def staging_promotions(
    deployments: DataFrame, staging: str = "staging", production: str = "production"
) -> DataFrame:
    """Return the first success in each environment and the ``outcome`` per repository and commit.

    A commit is ``promoted`` if it was staged no later than it was released; any other released
    commit is ``skipped_staging``. An unreleased commit is ``overtaken`` if a commit staged after it
    has been promoted, and ``waiting`` otherwise.
    """

    def first_deployed_at(environment: str) -> Column:
        return F.min(when(is_one_of("environment", [environment]), col("created_at")))

    successes = deployments.filter(
        has_succeeded() & is_one_of("environment", [staging, production])
    )
    commits = successes.groupBy("repository", "commit_sha").agg(
        first_deployed_at(staging).alias("staged_at"),
        first_deployed_at(production).alias("released_at"),
    )
    staged_at = col("staged_at")
    released_at = col("released_at")
    is_promoted = staged_at <= released_at
    latest_promoted = commits.groupBy("repository").agg(
        F.max(when(is_promoted, staged_at)).alias("newest")
    )
    outcome = (
        when(is_promoted, "promoted")
        .when(released_at.isNotNull(), "skipped_staging")
        .when(col("newest") > staged_at, "overtaken")
        .otherwise("waiting")
    )
    return salted_lookup_join(
        commits, latest_promoted, ["repository"], ["commit_sha"], sized_by=successes
    ).select(
        *commits.columns,
        outcome.alias("outcome"),
        when(is_promoted, minutes_between(staged_at, released_at)).alias(
            "promotion_minutes"
        ),
    )
