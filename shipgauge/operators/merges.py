"""Deduplicate observations and merge them with stored rows, producing one row per key.

Each merge is an aggregation, so heavily duplicated keys are reduced map-side before the shuffle.
Merges are idempotent and independent of row order. Observations are ordered by ``seen``; a stored
row with a null ``seen`` sorts before all of them.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    lower,
    max_by,
    min_by,
    rtrim,
    struct,
    when,
)

from shipgauge.functions.states import has_finished
from shipgauge.functions.times import minutes_between
from shipgauge.operators.frames import union_all_by_name
from shipgauge.schemas import (
    DEPLOYMENTS,
    INCIDENTS,
    PULL_REQUESTS,
    OBSERVATION_ORDER_TYPE,
    TableSpec,
    with_provenance,
)

_STATE_COLUMNS = ("state", "closed_at", "state_seen")


class MergePolicy(StrEnum):
    """Policy that determines which version of a record a merge keeps."""

    FIRST_SEEN = "first_seen"
    """Keep the stored row if present, else the earliest observation. Stored rows are never updated."""

    EARLIEST = "earliest"
    """Keep the earliest observation, even if it arrives after a later one has been stored."""

    FIRST_TERMINAL = "first_terminal"
    """Keep a deployment's first version with a terminal status, else its first version. The latest
    version is unsuitable because a deployment becomes inactive once it is superseded."""

    LATEST = "latest"
    """Keep the latest version, including nulls, but preserve the first version's creation time."""


def _with_latest_state(row: Column) -> Column:
    """Overwrite the state fields of ``row`` with the incident's latest known state.

    A repair may have set a state that is newer than the latest collected observation.
    """
    sort_key = struct(coalesce("state_seen", "seen"), "is_sighting")
    latest_state = max_by(struct(*_STATE_COLUMNS), sort_key)
    for name in _STATE_COLUMNS:
        row = row.withField(name, latest_state[name])
    return row


def _chosen(table: TableSpec, policy: MergePolicy) -> Column:
    row = _row_struct(table)
    is_observation = col("is_sighting")
    seen = col("seen")
    match MergePolicy(policy):
        case MergePolicy.FIRST_SEEN:
            return min_by(row, struct(is_observation, seen))
        case MergePolicy.EARLIEST:
            return min_by(row, struct(seen, is_observation))
        case MergePolicy.FIRST_TERMINAL:
            return min_by(row, struct(~has_finished(), is_observation, seen))
        case MergePolicy.LATEST:
            earliest = F.min(struct("first_seen", "created_at"))
            latest = max_by(row, struct(seen, is_observation))
            latest = latest.withField("created_at", earliest["created_at"])
            latest = latest.withField("first_seen", earliest["first_seen"])
            return _with_latest_state(latest) if table == INCIDENTS else latest


def _row_struct(table: TableSpec) -> Column:
    return struct(*with_provenance(table).columns)


def _to_stored_rows(observations: DataFrame, table: TableSpec) -> DataFrame:
    """Project raw or deduplicated observations onto the stored row schema."""
    first_seen = col("first_seen" if "first_seen" in observations.columns else "seen")
    return observations.select(
        *table.columns,
        "seen",
        first_seen.alias("first_seen"),
        lit(None).cast(OBSERVATION_ORDER_TYPE).alias("state_seen"),
        lit(True).alias("is_sighting"),
    )


def deduplicate_observations(
    observations: DataFrame, table: TableSpec, policy: MergePolicy
) -> DataFrame:
    """Return one row per key, with provenance columns.

    Merging the result is equivalent to merging all the original observations.
    """
    versions = _to_stored_rows(observations, table).groupBy(*table.key)
    return versions.agg(_chosen(table, policy).alias("row")).select("row.*")


def reconcile(
    stored_df: DataFrame, observations: DataFrame, table: TableSpec, policy: MergePolicy
) -> DataFrame:
    """Return each key's merged ``row`` and its ``previous`` stored row, which is null for new keys."""
    row = _row_struct(table)
    previous = first(when(~col("is_sighting"), row), ignorenulls=True)
    return (
        union_all_by_name(
            [
                _to_stored_rows(observations, table),
                stored_df.withColumn("is_sighting", lit(False)),
            ]
        )
        .groupBy(*table.key)
        .agg(_chosen(table, policy).alias("row"), previous.alias("previous"))
        .select("row", "previous")
    )


def merge(
    stored_df: DataFrame, observations: DataFrame, table: TableSpec, policy: MergePolicy
) -> DataFrame:
    """Return the full table after merging in valid ``observations``. Rows are never deleted."""
    return (
        reconcile(stored_df, observations, table, policy)
        .select("row.*")
        .select(table.columns)
    )


def merge_deployments(
    stored_df: DataFrame,
    observations: DataFrame,
    policy: MergePolicy = MergePolicy.FIRST_SEEN,
) -> DataFrame:
    """Insert new deployments. By default, a deployment first observed as pending stays pending."""
    return merge(stored_df, observations, DEPLOYMENTS, policy)


def merge_pull_requests(stored_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert pull requests, keeping the first creation time."""
    return merge(stored_df, observations, PULL_REQUESTS, MergePolicy.LATEST)


def merge_incidents(stored_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert incidents, keeping the first creation time. Reopening clears ``closed_at``."""
    return merge(stored_df, observations, INCIDENTS, MergePolicy.LATEST)


def get_latest_states(observations: DataFrame) -> DataFrame:
    """Return each issue's latest observation with a non-null state.

    The ``last`` struct holds its ``seen``, ``state`` and ``closed_at``.
    """
    valid_df = observations.dropna(subset=[*INCIDENTS.key, "state"])
    latest_state = F.max(struct("seen", "state", "closed_at"))
    return valid_df.groupBy(*INCIDENTS.key).agg(latest_state.alias("last"))


def repair_closures(stored_df: DataFrame, states: DataFrame) -> DataFrame:
    """Return ``row`` and ``previous`` for stored incidents that have a newer entry in ``states``.

    ``states`` comes from :func:`get_latest_states`. Only the state and closing time are repaired,
    and they never revert to older values. ``state_seen`` advances even if the state is unchanged,
    so an older observation collected later cannot overwrite it.
    """
    latest_state = col("last")
    stored_seen = coalesce("state_seen", "seen")
    row = previous = _row_struct(INCIDENTS)
    for target_field, source_field in zip(
        _STATE_COLUMNS, ("state", "closed_at", "seen"), strict=True
    ):
        row = row.withField(target_field, latest_state[source_field])
    row = when(
        _states_match(row, previous), row.withField("state", col("state"))
    ).otherwise(row)
    updates = stored_df.join(states, list(INCIDENTS.key)).filter(
        stored_seen.isNull() | (latest_state["seen"] > stored_seen)
    )
    return updates.select(row.alias("row"), previous.alias("previous"))


def _states_match(row: Column, previous: Column) -> Column:
    same_state = lower(rtrim(previous["state"])) == lower(rtrim(row["state"]))
    return same_state & previous["closed_at"].eqNullSafe(row["closed_at"])


def describe_repairs(repairs: DataFrame) -> DataFrame:
    """Report each :func:`repair_closures` correction: old and new values, and the time to restore."""
    restore_minutes = minutes_between("row.created_at", "row.closed_at")
    return repairs.filter(~_states_match(col("row"), col("previous"))).select(
        "row.repository",
        "row.issue_number",
        col("previous.state").alias("old_state"),
        col("row.state").alias("new_state"),
        col("previous.closed_at").alias("old_closed_at"),
        col("row.closed_at").alias("new_closed_at"),
        when(col("row.state") == "closed", restore_minutes).alias("restore_minutes"),
    )
