"""Derived tables, refreshed incrementally whenever their source tables change.

An update recomputes only the potentially affected rows, from the source records with the pending
changes applied. It replaces rows instead of adding deltas, so it is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_sub, explode, struct

from shipgauge import schemas
from shipgauge.functions.times import day_of, days_around, timestamp_literal
from shipgauge.operators.failure_rates import release_failure_rates
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.frequency import daily_deployment_metrics
from shipgauge.operators.lead_times import commit_pairs
from shipgauge.operators.skew import salted_lookup_join, prefilter_by_keys
from shipgauge.parallel import run_in_parallel
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, TableSpec
from shipgauge.sources.files import ScratchDir
from shipgauge.sources.warehouse import StagedChanges, Table, Warehouse

PendingChanges = Mapping[TableSpec, StagedChanges]


@dataclass(frozen=True)
class DerivedTable:
    """Defines how to ``build`` a table from its ``sources`` and ``update`` it when they change.

    ``indexes`` lists the tables and columns that an update uses for lookups.
    """

    spec: TableSpec
    sources: tuple[TableSpec, ...]
    build: Callable[[Warehouse, datetime], DataFrame]
    update: Callable[[Table, PendingChanges, datetime, ScratchDir], StagedChanges]
    indexes: Sequence[tuple[TableSpec, Sequence[str]]] = ()


def _with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", day_of("created_at"))


def _stage_reaggregation(
    table: Table,
    affected_keys: DataFrame,
    stored: DataFrame,
    deployments: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
) -> StagedChanges:
    """Reaggregate deployments for ``affected_keys`` with ``count`` to replace their ``stored`` rows."""
    key_columns = list(table.spec.key)
    affected_keys = affected_keys.select(key_columns).distinct()
    aggregates = count(
        prefilter_by_keys(_with_date(deployments), affected_keys, key_columns).drop(
            "date"
        )
    )
    old_rows, new_rows = (
        rows.join(affected_keys, key_columns, "semi") for rows in (stored, aggregates)
    )
    return table.stage_replacement(
        old_rows, new_rows, scratch, ignoring=["calculated_at"]
    )


def _rollup(deployments: DataFrame, run_at: datetime) -> DataFrame:
    return daily_deployment_metrics(deployments).withColumn(
        "calculated_at", timestamp_literal(run_at)
    )


def _build_rollup(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    return _rollup(warehouse.read(DEPLOYMENTS), run_at)


def _update_rollup(
    table: Table, pending: PendingChanges, run_at: datetime, scratch: ScratchDir
) -> StagedChanges:
    """Reaggregate the full day for each repository and environment with a changed deployment.

    A row keeps its ``calculated_at`` unless a count changes.
    """
    deployments = pending[DEPLOYMENTS]
    read_filters = (deployments.days, deployments.repositories)
    aggregate = partial(_rollup, run_at=run_at)
    affected_keys = _with_date(deployments.changed_rows)
    return _stage_reaggregation(
        table,
        affected_keys,
        table.read(*read_filters),
        deployments.result(*read_filters),
        aggregate,
        scratch,
    )


def _build_failure_rates(warehouse: Warehouse, _: datetime) -> DataFrame:
    return release_failure_rates(warehouse.read(DEPLOYMENTS), warehouse.read(INCIDENTS))


def _update_failure_rates(
    table: Table, pending: PendingChanges, _: datetime, scratch: ScratchDir
) -> StagedChanges:
    """Recompute failure rates for each repository's affected dates.

    A changed deployment affects its creation date. A changed incident affects its creation date
    and the day before.
    """
    deployments = pending[DEPLOYMENTS]
    incidents = pending[INCIDENTS]
    days = {*deployments.days, *days_around(incidents.days, before=1)}
    repository_sets = deployments.repositories, incidents.repositories
    repositories = None if None in repository_sets else set.union(*repository_sets)
    affected_dates = explode(array("date", date_sub("date", 1)))
    changed_deployments = _with_date(deployments.changed_rows)
    changed_incidents = _with_date(incidents.changed_rows)
    affected_keys = union_all_by_name(
        [changed_deployments, changed_incidents.withColumn("date", affected_dates)]
    )
    candidate_incidents = incidents.result(days_around(days, after=1), repositories)
    read_filters = (days, repositories)
    aggregate = partial(release_failure_rates, incidents=candidate_incidents)
    return _stage_reaggregation(
        table,
        affected_keys,
        table.read(*read_filters),
        deployments.result(*read_filters),
        aggregate,
        scratch,
    )


def _build_commit_pairs(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    return commit_pairs(pull_requests, deployments).select(schemas.LEAD_TIMES.columns)


def _build_lead_times(warehouse: Warehouse, _: datetime) -> DataFrame:
    return _build_commit_pairs(
        warehouse.read(PULL_REQUESTS), warehouse.read(DEPLOYMENTS)
    )


def _update_lead_times(
    table: Table, pending: PendingChanges, _: datetime, scratch: ScratchDir
) -> StagedChanges:
    """Recompute pairs for changed deployments and pull requests whose commit or start time changed.

    Even a new record may have existing pairs, left by a run that stopped before committing it.
    The commit and pull request indexes prune the dates read from the stored tables, and those rows
    are prefiltered to the changed keys and commits before any shuffle.
    """
    pull_requests = pending[PULL_REQUESTS]
    deployments = pending[DEPLOYMENTS]

    def get_tracked_fields(version: str) -> Column:
        field_names = ("merge_commit_sha", "first_commit_date", "created_at")
        return struct(*(f"{version}.{name}" for name in field_names))

    def get_existing_pairs(
        pairs: DataFrame, records: DataFrame, spec: TableSpec
    ) -> DataFrame:
        candidate_pairs = prefilter_by_keys(pairs, records, spec.key)
        return salted_lookup_join(
            candidate_pairs, records.select(*spec.key), spec.key, table.spec.key, "semi"
        )

    stale_pairs, new_pairs = [], []
    if pull_requests.days:
        changed_prs = pull_requests.versions.filter(
            get_tracked_fields("row") != get_tracked_fields("previous")
        ).select("row.*")
        commits = changed_prs.select(col("merge_commit_sha").alias("commit_sha"))
        pair_dates, deployment_dates = run_in_parallel(
            table.spark,
            partial(table.days_holding, changed_prs.select(*PULL_REQUESTS.key)),
            partial(deployments.table.days_holding, commits),
        )
        join_candidates = prefilter_by_keys(
            deployments.untouched(deployment_dates), commits, commits.columns
        )
        stale_pairs.append(
            get_existing_pairs(table.read(pair_dates), changed_prs, PULL_REQUESTS)
        )
        new_pairs.append(_build_commit_pairs(changed_prs, join_candidates))
    if deployments.days:
        changed_deployments = deployments.new_rows
        commits = changed_deployments.select(
            col("commit_sha").alias("merge_commit_sha")
        )
        pr_dates = pull_requests.table.days_holding(commits)
        join_candidates = pull_requests.untouched(pr_dates).unionByName(
            pull_requests.new_rows
        )
        stale_pairs.append(
            get_existing_pairs(
                table.read(deployments.days), changed_deployments, DEPLOYMENTS
            )
        )
        new_pairs.append(
            _build_commit_pairs(
                prefilter_by_keys(join_candidates, commits, commits.columns),
                changed_deployments,
            )
        )
    return table.stage_replacement(
        union_all_by_name(stale_pairs).distinct(), union_all_by_name(new_pairs), scratch
    )


DAILY_METRICS = DerivedTable(
    schemas.DAILY_METRICS, (DEPLOYMENTS,), _build_rollup, _update_rollup
)

DAILY_FAILURE_RATES = DerivedTable(
    schemas.DAILY_FAILURE_RATES,
    (DEPLOYMENTS, INCIDENTS),
    _build_failure_rates,
    _update_failure_rates,
)

LEAD_TIMES = DerivedTable(
    schemas.LEAD_TIMES,
    (PULL_REQUESTS, DEPLOYMENTS),
    _build_lead_times,
    _update_lead_times,
    indexes=(
        (DEPLOYMENTS, ("commit_sha",)),
        (PULL_REQUESTS, ("merge_commit_sha",)),
        (schemas.LEAD_TIMES, PULL_REQUESTS.key),
    ),
)

DERIVED_TABLES = (DAILY_METRICS, DAILY_FAILURE_RATES, LEAD_TIMES)
