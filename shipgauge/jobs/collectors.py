"""Collectors that ingest raw polled pages into the deployment, pull request and incident tables.

Each poll is ingested all-or-nothing. One bad page, or one invalid node that passes the filters,
rejects the poll; later polls overlap it, and a backfill can recover the rest. Each collector records
rejected polls with the reason, returns the number of rows written per table, and writes a report
under ``collect_<table>`` that includes the number of nodes dropped by each filter.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shipgauge.jobs import derived, quarantine
from shipgauge.jobs.feeds import register_repositories
from shipgauge.jobs.reporting import (
    entries_from_metrics,
    entries_from_counts,
    entries_from_skip_counts,
    write_report,
)
from shipgauge.jobs.storing import commit, ensure_derived_table, stage_merge
from shipgauge.operators import audits, batches
from shipgauge.operators.merges import MergePolicy
from shipgauge.operators.sightings import (
    NO_MERGE_COMMIT,
    assess_pages,
    passes_filters,
    rejected_polls,
    skip_counts,
    filter_valid_records,
)
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.parallel import parallel_map, run_in_parallel
from shipgauge.schemas import (
    DEPLOYMENTS,
    INCIDENTS,
    PULL_REQUESTS,
    REPOSITORIES,
    TableSpec,
)
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_NODE_COLUMNS = ("page_id", "position", "repository", "skipped", "violations", "record")


class CollectorsFailed(ExceptionGroup):
    """Raised when one or more collectors fail. The others have committed their records."""


@dataclass(frozen=True)
class _CollectorRun:
    """Validated input for one collector: ``rejected`` polls and the ``nodes`` of accepted polls.

    Nodes are deduplicated. Filtered-out nodes are retained only as counts in ``skipped``, except
    for pull requests without a merge commit, which reports count by repository.
    """

    warehouse: Warehouse
    table: TableSpec
    run_at: datetime
    scratch: ScratchDir
    rejected: DataFrame
    polls: Mapping[str, int]
    nodes: DataFrame
    skipped: Mapping[str, int]

    def store(self, policy: MergePolicy) -> dict[str, int]:
        """Record the rejected polls and merge the records from accepted polls."""
        warehouse = self.warehouse
        records = filter_valid_records(self.nodes)
        rejected_polls_table = warehouse.table(
            quarantine.rejected_polls_spec(self.table)
        )
        changes, _ = run_in_parallel(
            warehouse.spark,
            lambda: stage_merge(warehouse, self.table, records, policy, self.scratch),
            lambda: rejected_polls_table.insert_missing(self.rejected),
        )
        return commit(warehouse, {self.table: changes}, self.run_at, self.scratch)

    def report(self, rows_written: Mapping[str, int], summary: DataFrame) -> None:
        spark = self.warehouse.spark
        write_report(
            self.warehouse,
            f"collect_{self.table.name}",
            self.run_at,
            entries_from_counts(spark, "written", rows_written),
            entries_from_counts(spark, "polls", self.polls),
            entries_from_skip_counts(spark, self.skipped),
            summary,
        )


@contextmanager
def _validate_polls(
    warehouse: Warehouse,
    table: TableSpec,
    pages: DataFrame,
    settings: CollectorSettings,
    run_at: datetime,
) -> Iterator[_CollectorRun]:
    """Parse and validate the pages once, keeping the results staged until the context exits.

    Rejected polls and skipped nodes are counted as observed metrics during the staging writes.
    """
    with scratch_space(warehouse.spark) as scratch:
        assessed_nodes = scratch.save(assess_pages(pages, table, settings).drop("body"))
        poll_metrics = {"rejected": count("*")}
        rejections, poll_counts = scratch.save_observed(
            rejected_polls(assessed_nodes), poll_metrics
        )
        accepted_nodes = salted_lookup_join(
            assessed_nodes,
            rejections.select("poll_id"),
            ["poll_id"],
            ["page_id"],
            "anti",
        )
        nodes, skipped_node_counts = scratch.save_observed(
            accepted_nodes.select(*_NODE_COLUMNS).distinct(),
            skip_counts(table, col("skipped")),
            keep=passes_filters() | (col("skipped") == NO_MERGE_COMMIT),
        )
        yield _CollectorRun(
            warehouse,
            table,
            run_at,
            scratch,
            rejections,
            poll_counts,
            nodes,
            skipped_node_counts,
        )


def collect_deployments(
    warehouse: Warehouse,
    pages: DataFrame,
    team_responses: DataFrame,
    run_at: datetime,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    policy: MergePolicy = MergePolicy.FIRST_SEEN,
) -> dict[str, int]:
    """Store new deployments, register their repositories, and refresh the daily rollup.

    The report counts the observed deployments by repository and by status.
    """
    ensure_derived_table(warehouse, derived.DAILY_METRICS, run_at)
    with _validate_polls(warehouse, DEPLOYMENTS, pages, settings, run_at) as run:
        deployments = filter_valid_records(run.nodes)
        registered_count, rows_written = run_in_parallel(
            warehouse.spark,
            lambda: register_repositories(
                warehouse, deployments, team_responses, run_at
            ),
            lambda: run.store(policy),
        )
        rows_written[REPOSITORIES.name] = registered_count
        run.report(rows_written, batches.deployment_summary(deployments))
    return rows_written


def collect_pull_requests(
    warehouse: Warehouse,
    pages: DataFrame,
    run_at: datetime,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Upsert the pull requests that were recently merged to the base branch.

    The report counts them by repository, before those without a merge commit are dropped.
    """
    with _validate_polls(warehouse, PULL_REQUESTS, pages, settings, run_at) as run:
        rows_written = run.store(MergePolicy.LATEST)
        run.report(rows_written, batches.repository_summary(run.nodes))
    return rows_written


def collect_incidents(
    warehouse: Warehouse,
    pages: DataFrame,
    run_at: datetime,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Upsert recent production incidents. Those whose labels are removed keep their last known state.

    The report counts incidents by repository and by state.
    """
    with _validate_polls(warehouse, INCIDENTS, pages, settings, run_at) as run:
        rows_written = run.store(MergePolicy.LATEST)
        run.report(
            rows_written, batches.incident_summary(filter_valid_records(run.nodes))
        )
    return rows_written


def report_pull_request_links(
    warehouse: Warehouse,
    run_at: datetime,
    deployments: DataFrame | None = None,
    overlap: DataFrame | None = None,
) -> None:
    """Write the ``pull_request_links`` report, matching the last hour's pull requests to deployments.

    Pass ``deployments`` only if the warehouse does not collect them. See ``pr_link_stats`` for
    ``overlap``.
    """
    if deployments is None:
        deployments = warehouse.read(DEPLOYMENTS)
    pull_requests = warehouse.read(PULL_REQUESTS)
    link_stats = audits.pr_link_stats(
        pull_requests, deployments, run_at, overlap=overlap
    )
    write_report(
        warehouse,
        "pull_request_links",
        run_at,
        entries_from_metrics("links", link_stats),
    )


def report_incident_links(
    warehouse: Warehouse, run_at: datetime, deployments: DataFrame | None = None
) -> None:
    """Write the ``incident_links`` report on the last day's deployments and their linked incidents.

    Pass ``deployments`` only if the warehouse does not collect them.
    """
    since = run_at - timedelta(days=1)
    if deployments is None:
        deployments = warehouse.read(DEPLOYMENTS, since)
    link_stats = audits.incident_link_stats(
        deployments, warehouse.read(INCIDENTS, since), run_at
    )
    write_report(
        warehouse, "incident_links", run_at, entries_from_metrics("links", link_stats)
    )


def report_links(
    warehouse: Warehouse, run_at: datetime, overlap: DataFrame | None = None
) -> None:
    """Write both link reports. See ``pr_link_stats`` for ``overlap``."""
    run_in_parallel(
        warehouse.spark,
        lambda: report_pull_request_links(warehouse, run_at, overlap=overlap),
        lambda: report_incident_links(warehouse, run_at),
    )


def collect_all(
    warehouse: Warehouse,
    pages: Mapping[TableSpec, DataFrame],
    team_responses: DataFrame,
    run_at: datetime,
    settings: CollectorSettings = DEFAULT_SETTINGS,
    check_links: bool = True,
) -> dict[str, int]:
    """Run the three collectors in parallel, which is safe because they write to different tables.

    A failing collector does not stop the others. Every outcome is reported under ``collect_all``,
    and failures are then raised together as :class:`CollectorsFailed`. If ``check_links`` is false,
    the caller is responsible for running :func:`report_links`.
    """
    spark = warehouse.spark
    collectors = {
        DEPLOYMENTS: partial(collect_deployments, team_responses=team_responses),
        PULL_REQUESTS: collect_pull_requests,
        INCIDENTS: collect_incidents,
    }
    rows_written: dict[str, int] = {}
    failures: dict[str, Exception] = {}

    def run_collector(table: TableSpec) -> None:
        try:
            collector = collectors[table]
            rows_written.update(
                collector(warehouse, pages[table], run_at=run_at, settings=settings)
            )
        except Exception as error:
            logger.exception("the collector of %s failed", table.name)
            failures[table.name] = error

    parallel_map(spark, collectors, run_collector)
    failure_flags = {table.name: int(table.name in failures) for table in collectors}
    write_report(
        warehouse,
        "collect_all",
        run_at,
        entries_from_counts(spark, "failed", failure_flags),
    )
    if failures:
        failed_tables = ", ".join(sorted(failures))
        raise CollectorsFailed(
            f"could not collect {failed_tables}", list(failures.values())
        )
    if check_links:
        report_links(warehouse, run_at)
    return rows_written
