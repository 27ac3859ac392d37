"""The repository registry: team ownership, and grouping of repositories by shared commits."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    forall,
    length,
    lit,
    min_by,
    posexplode_outer,
    size,
    split,
    struct,
    when,
    zeroifnull,
)

from shipgauge.functions.times import timestamp_literal
from shipgauge.operators.components import connected_components
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.schemas import REPOSITORIES

TEAM_SEPARATOR = ", "

_MAX_TEAM_LENGTH = REPOSITORIES.field("team").max_length


def distinct_repositories(df: DataFrame) -> DataFrame:
    """Return the distinct ``repository`` values in ``df``."""
    return df.select("repository").distinct()


def _team_names() -> Column:
    """Return a response's team names; null if it failed, has no teams or contains a null name."""
    names = col("teams.name")
    is_complete = (size(names) > 0) & forall(names, lambda name: name.isNotNull())
    return when((col("status_code") == 200) & is_complete, names)


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    response = struct(
        "collected_at", "response_id", "status_code", _team_names().alias("names")
    )
    latest = responses.groupBy("repository").agg(F.max(response).alias("latest"))
    return latest.select("repository", "latest.*")


def repository_teams(responses: DataFrame) -> DataFrame:
    """Explode each repository's latest response to one row per team, or a null team if none."""
    return (
        _get_latest_responses(responses)
        .select("repository", posexplode_outer("names").alias("index", "team"))
        .select("repository", (col("index") + 1).alias("position"), "team")
    )


def repository_team_names(responses: DataFrame) -> DataFrame:
    """Concatenate the team names in each repository's latest response, preserving their order."""
    return _get_latest_responses(responses).select(
        "repository",
        "status_code",
        array_join("names", TEAM_SEPARATOR).alias("team"),
        zeroifnull(array_size("names")).alias("team_count"),
        "collected_at",
    )


def first_known_teams(responses: DataFrame) -> DataFrame:
    """Return each repository's earliest non-null ``team`` within the registry's length limit."""
    return (
        responses.withColumn("team", array_join(_team_names(), TEAM_SEPARATOR))
        .filter(length("team") <= _MAX_TEAM_LENGTH)
        .groupBy("repository")
        .agg(min_by("team", struct("collected_at", "response_id")).alias("team"))
    )


def merge_repositories(
    registry: DataFrame, deployments: DataFrame, responses: DataFrame, run_at: datetime
) -> DataFrame:
    """Upsert the repositories in ``deployments`` and return the full registry.

    New repositories are inserted as active. An existing one is updated only if it has a deployment,
    its team is null and a team was found. ``product`` is maintained manually and never written.
    """
    updates = (
        distinct_repositories(deployments)
        .join(first_known_teams(responses), "repository", "left")
        .toDF("name", "found")
    )
    is_new = col("created_at").isNull()
    should_set_team = col("team").isNull() & col("found").isNotNull()
    updated_at = when(is_new | should_set_team, timestamp_literal(run_at)).otherwise(
        col("updated_at")
    )
    return registry.join(updates, "name", "full").select(
        "name",
        coalesce("team", "found").alias("team"),
        "product",
        (is_new | col("is_active")).alias("is_active"),
        coalesce("created_at", timestamp_literal(run_at)).alias("created_at"),
        updated_at.alias("updated_at"),
    )


def enrich_with_repository(
    df: DataFrame, registry: DataFrame, spread_by: Sequence[str] = ("created_at",)
) -> DataFrame:
    """Add ``team``, ``repository_product`` and ``registered`` by joining on ``repository``."""
    lookup = registry.select(
        col("name").alias("repository"),
        "team",
        col("product").alias("repository_product"),
        lit(True).alias("registered"),
    )
    enriched = salted_lookup_join(df, lookup, ["repository"], spread_by).fillna(
        False, ["registered"]
    )
    return enriched.select(*df.columns, "team", "repository_product", "registered")


def repository_owners(registry: DataFrame) -> DataFrame:
    """Explode the registry's team lists to one ``(repository, team)`` row per distinct team."""
    teams = array_distinct(array_remove(split("team", TEAM_SEPARATOR), ""))
    return registry.select(
        col("name").alias("repository"), explode(teams).alias("team")
    )


def repository_families(
    deployments: DataFrame,
    pull_requests: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each repository's ``family`` of forks and mirrors, and the family's size.

    A family is a connected component of repositories that deploy or merge the same commits,
    identified by its minimum repository name. Each repository is linked only to a shared commit's
    minimum repository, which avoids all-pairs edges. ``checkpoint`` writes an intermediate result
    to durable storage and reads it back.
    """
    merge_commits = pull_requests.withColumnRenamed("merge_commit_sha", "commit_sha")
    commits = union_all_by_name(
        df.select("repository", "commit_sha", "created_at")
        for df in (deployments, merge_commits)
    )
    shared_commits = (
        commits.groupBy("commit_sha")
        .agg(F.min("repository").alias("least"), F.max("repository").alias("greatest"))
        .filter(col("least") != col("greatest"))
        .drop("greatest")
    )
    edges = salted_lookup_join(
        commits, shared_commits, ["commit_sha"], ["repository", "created_at"], "inner"
    )
    components = connected_components(edges.select("repository", "least"), checkpoint)

    sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    members = union_all_by_name(
        [
            salted_lookup_join(components, sizes, ["root"], ["node"]),
            sizes.withColumn("node", col("root")),
        ]
    )
    nodes = commits.select(col("repository").alias("node")).distinct()
    return nodes.join(members, "node", "left").select(
        col("node").alias("repository"),
        coalesce("root", "node").alias("family"),
        coalesce("size", lit(1)).alias("family_size"),
    )
