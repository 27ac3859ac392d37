"""Summaries of polled batches, and the state history that an upsert would overwrite.

Inputs must already be deduplicated to one row per observation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    inline,
    lit,
    lower,
    rtrim,
    sequence,
    shiftright,
    struct,
    upper,
    when,
)

from shipgauge.operators.sightings import lacks_merge_commit
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.operators.timelines import with_running_values
from shipgauge.schemas import INCIDENTS


def _count_entry(dimension: Column, name: Column, count: Column) -> Column:
    return struct(
        dimension.alias("dimension"), name.alias("name"), count.alias("count")
    )


def _sum_counts(df: DataFrame, group_cols: Sequence[str], entries: Column) -> DataFrame:
    grouped = df.select(*group_cols, inline(entries)).groupBy(
        *group_cols, "dimension", "name"
    )
    return grouped.agg(F.sum("count").alias("count"))


def breakdown(
    df: DataFrame,
    group_cols: Sequence[str],
    dimensions: Sequence[str],
    overall: Mapping[str, Column],
) -> DataFrame:
    """Return one ``(dimension, name, count)`` row per group and dimension value.

    Dimension ``overall`` has the ``total`` and the number of rows that meet each named condition.
    """
    conditions = {"total": lit(True), **overall}
    entries = [_count_entry(lit(name), col(name), lit(1)) for name in dimensions]
    for name, condition in conditions.items():
        entries.append(
            _count_entry(lit("overall"), lit(name), when(condition, 1).otherwise(0))
        )
    return _sum_counts(df, group_cols, array(*entries))


def repository_summary(
    df: DataFrame, group_cols: Sequence[str] = (), also: Sequence[str] = ()
) -> DataFrame:
    """Return a :func:`breakdown` by repository and ``also``, plus a ``repositories`` count."""
    summary = breakdown(df, group_cols, ["repository", *also], {})
    original_entry = _count_entry(col("dimension"), col("name"), col("count"))
    repository_entry = _count_entry(
        lit("overall"), lit("repositories"), lit(1).cast("bigint")
    )
    entries = when(
        col("dimension") == "repository", array(original_entry, repository_entry)
    )
    return _sum_counts(summary, group_cols, entries.otherwise(array(original_entry)))


def deployment_summary(
    observations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count by repository and status. Unlike in the metrics, only FAILURE counts as ``failed``."""
    status = upper("status")
    outcomes = {"successful": status == "SUCCESS", "failed": status == "FAILURE"}
    return breakdown(observations, group_cols, ["repository", "status"], outcomes)


def incident_summary(
    observations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count by repository and state, with the total and the number of repositories."""
    return repository_summary(observations, group_cols, also=["state"])


def pull_request_summary(
    observations: DataFrame, batch_col: str = "collected_at"
) -> DataFrame:
    """Count rows and missing merge commits per batch and repository, with batch totals."""
    counts = observations.groupBy(batch_col, "repository").agg(
        F.count("*").alias("pull_requests"),
        count_if(lacks_merge_commit()).alias("without_merge_commit"),
    )
    batch_totals = counts.groupBy(batch_col).agg(
        F.sum("pull_requests").alias("batch_total"),
        F.count("*").alias("batch_repositories"),
    )
    return salted_lookup_join(counts, batch_totals, [batch_col], ["repository"])


def incident_state_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per incident and run of consecutive equal states."""
    key_cols = list(INCIDENTS.key)
    order_cols = ["collected_at", "observation_id"]
    states = observations.select(
        *key_cols, *order_cols, lower(rtrim("state")).alias("state")
    )
    # One incident can dominate a poll, so limit each task's sort to a block of 65,536 observation ids.
    bucket = struct("collected_at", shiftright("observation_id", 16).alias("block"))
    flagged = with_running_values(
        states, key_cols, order_cols, previous={"before": "state"}, stretch=bucket
    ).withColumn("begins", (~col("state").eqNullSafe(col("before"))).cast("int"))
    with_run_ids = with_running_values(
        flagged, key_cols, order_cols, sums={"run": "begins"}, stretch=bucket
    )

    # Copy each run's first observation into the previous run to set that run's ``valid_to``.
    run_offset = explode(sequence(lit(0), col("begins")))
    is_original = col("runs_back") == 0
    is_reopened = (
        is_original & (col("state") == "open") & col("before").eqNullSafe("closed")
    )
    return (
        with_run_ids.withColumn("runs_back", run_offset)
        .groupBy(
            *key_cols, (col("run") - col("runs_back")).cast("int").alias("version")
        )
        .agg(
            F.max(when(is_original, col("state"))).alias("state"),
            F.min("collected_at").alias("valid_from"),
            F.max(when(~is_original, col("collected_at"))).alias("valid_to"),
            count_if(is_original).alias("observations"),
            bool_or(is_reopened).alias("reopened"),
        )
        .filter(col("version") > 0)
    )
