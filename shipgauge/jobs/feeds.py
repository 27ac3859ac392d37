"""Jobs that validate and merge feeds, the flat records observed by API polls."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from shipgauge.jobs.publishing import publish_tables
from shipgauge.jobs.quarantine import quarantine_observations
from shipgauge.jobs.reporting import entries_from_counts, write_report
from shipgauge.jobs.storing import commit, stage_merge
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.merges import MergePolicy
from shipgauge.operators.repositories import distinct_repositories, merge_repositories
from shipgauge.operators.sightings import observations_from_feed, lacks_merge_commit
from shipgauge.operators.skew import prefilter_by_keys
from shipgauge.operators.validation import (
    InvalidRecordsError,
    find_feed_violations,
    is_valid,
    with_violations,
)
from shipgauge.parallel import parallel_map, run_in_parallel
from shipgauge.schemas import FEED_BY_TABLE, PULL_REQUESTS, REPOSITORIES, TableSpec
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.warehouse import StagedChanges, Warehouse


def _quarantine_invalid_rows(
    warehouse: Warehouse, table: TableSpec, validated: DataFrame, scratch: ScratchDir
) -> dict[str, int]:
    """Quarantine a feed's invalid observations, filtering and counting them in a single pass."""
    metrics = {"invalid": count("*")}
    if table == PULL_REQUESTS:
        metrics["without_merge_commit"] = count_if(lacks_merge_commit())
    invalid, counts = scratch.save_observed(
        validated.filter(~is_valid()).distinct(), metrics
    )
    if counts["invalid"]:
        quarantine_observations(warehouse, table, invalid)
    return counts


def _stage_feed(
    warehouse: Warehouse,
    table: TableSpec,
    feed: DataFrame,
    policy: MergePolicy,
    scratch: ScratchDir,
) -> tuple[StagedChanges, dict[str, int]]:
    """Stage a merge of the valid observations and return it with counts of the quarantined ones."""
    validated = with_violations(feed, table)
    observations = observations_from_feed(validated.filter(is_valid()))
    changes, invalid_counts = run_in_parallel(
        warehouse.spark,
        lambda: stage_merge(warehouse, table, observations, policy, scratch),
        lambda: _quarantine_invalid_rows(warehouse, table, validated, scratch),
    )
    return changes, invalid_counts


def store_feeds(
    warehouse: Warehouse,
    feeds: Mapping[TableSpec, DataFrame],
    policies: Mapping[TableSpec, MergePolicy],
    run_at: datetime,
) -> dict[str, int]:
    """Merge valid observations, quarantine the rest, and return the written row count per table."""
    with scratch_space(warehouse.spark) as scratch:

        def stage_table(table: TableSpec) -> StagedChanges:
            return _stage_feed(
                warehouse, table, feeds[table], policies[table], scratch
            )[0]

        return commit(
            warehouse,
            parallel_map(warehouse.spark, feeds, stage_table),
            run_at,
            scratch,
        )


def merge_feed(
    warehouse: Warehouse,
    table: TableSpec,
    feed: DataFrame,
    policy: MergePolicy,
    run_at: datetime,
) -> dict[str, int]:
    """Merge one feed into its table and return the written row count per table.

    Also writes a ``merge_<table>`` run report that includes the number of invalid observations and,
    for pull requests, the number without a merge commit.
    """
    spark = warehouse.spark
    with scratch_space(spark) as scratch:
        changes, invalid_counts = _stage_feed(warehouse, table, feed, policy, scratch)
        written = commit(warehouse, {table: changes}, run_at, scratch)
    sections = entries_from_counts(spark, "written", written), entries_from_counts(
        spark, "observations", invalid_counts
    )
    write_report(warehouse, f"merge_{table.name}", run_at, *sections)
    return written


def register_repositories(
    warehouse: Warehouse,
    deployments: DataFrame,
    team_responses: DataFrame,
    run_at: datetime,
) -> int:
    """Upsert repositories with deployments, fill in unknown teams, and return the written row count."""
    table = warehouse.table(REPOSITORIES)
    with scratch_space(warehouse.spark) as scratch:
        deployed_repos = scratch.save(distinct_repositories(deployments))
        existing_repos = prefilter_by_keys(
            table.read(), deployed_repos.toDF("name"), ["name"]
        )
        responses = prefilter_by_keys(team_responses, deployed_repos, ["repository"])
        merged = merge_repositories(existing_repos, deployed_repos, responses, run_at)
        changes = table.stage_replacement(existing_repos, merged, scratch)
        changes.apply()
    return changes.written


def validate_feeds(
    feeds: Mapping[TableSpec, DataFrame], output: OutputFolder, strict: bool = False
) -> DataFrame:
    """Split each table's feed into the ``clean`` and ``quarantine`` data folders.

    Returns ``source``, ``observation_id`` and ``violations`` for every observation with a violation.
    Duplicate keys are reported but stay in the clean feed. Exact duplicates also stay; the merge
    resolves both. With ``strict``, a null or length violation raises :class:`InvalidRecordsError`
    before any feed is written.
    """
    datasets = {}
    for table, feed in feeds.items():
        name = FEED_BY_TABLE[table].name
        validated = with_violations(feed, table)
        invalid = validated.filter(~is_valid())
        if strict and (row := invalid.select("observation_id", "violations").first()):
            raise InvalidRecordsError(
                f"{name}: observation {row[0]} has {', '.join(row[1])}"
            )
        datasets[f"clean/{name}.parquet"] = validated.filter(is_valid()).drop(
            "violations"
        )
        datasets[f"quarantine/{name}.parquet"] = invalid.distinct()
    publish_tables(datasets, output)
    return union_all_by_name(
        find_feed_violations(feed, table).select(
            lit(FEED_BY_TABLE[table].name).alias("source"), "*"
        )
        for table, feed in feeds.items()
    )
