"""Streaming ingestion that merges feeds and raw pages into the warehouse as they arrive.

Each batch also updates the derived tables that the warehouse maintains.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from shipgauge.functions.times import utc_now
from shipgauge.jobs.backfills import stage_pages
from shipgauge.jobs.feeds import register_repositories, store_feeds
from shipgauge.jobs.reporting import (
    stage_report,
    entries_from_counts,
    publish_report,
    entries_from_skip_counts,
)
from shipgauge.jobs.storing import commit
from shipgauge.operators.merges import MergePolicy
from shipgauge.operators.sightings import (
    assess_pages,
    skip_counts,
    filter_valid_records,
)
from shipgauge.parallel import parallel_map
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, TableSpec
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.warehouse import StagedChanges, Warehouse
from shipgauge.streaming.runner import POLL_INTERVAL, MicroBatch, start

# These policies give the same result regardless of how observations are split into batches.
_MERGE_POLICIES = {
    DEPLOYMENTS: MergePolicy.EARLIEST,
    PULL_REQUESTS: MergePolicy.LATEST,
    INCIDENTS: MergePolicy.LATEST,
}

_SkippedCounts = Mapping[TableSpec, Mapping[str, int]]


def ingest_feeds(
    warehouse: Warehouse,
    feeds: Mapping[TableSpec, DataFrame],
    every: str | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Merge a stream of observations into each table, quarantining the invalid ones."""

    def process_batch(batch: MicroBatch) -> None:
        store_feeds(
            warehouse,
            {table: batch.rows(table) for table in feeds},
            _MERGE_POLICIES,
            utc_now(),
        )

    return start(warehouse, "feeds", feeds, process_batch, every)


def ingest_pages(
    warehouse: Warehouse,
    pages: Mapping[TableSpec, DataFrame],
    settings: CollectorSettings = DEFAULT_SETTINGS,
    every: str | None = POLL_INTERVAL,
    team_responses: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Ingest a stream of raw pages into each table, quarantining bad pages and nodes individually.

    A poll's pages may span several batches, so a poll is never rejected as a whole. Each batch's
    report is published under ``stream_<table>`` after the commit. If ``team_responses`` is given,
    it is called for every batch to register the repositories that have deployments.
    """
    spark = warehouse.spark

    def process_batch(batch: MicroBatch) -> None:
        run_at = utc_now()
        with scratch_space(spark) as scratch:
            batch, skipped = _parse_and_filter_batch(batch, pages, scratch)
            stage_table = partial(
                _stage_and_record_counts, warehouse, batch, skipped, scratch
            )
            staged_changes = parallel_map(spark, pages, stage_table)
            if team_responses and DEPLOYMENTS in pages:
                deployments = filter_valid_records(batch.rows(DEPLOYMENTS))
                register_repositories(warehouse, deployments, team_responses(), run_at)
            commit(warehouse, staged_changes, run_at, scratch)
        for table in pages:
            publish_report(warehouse, f"stream_{table.name}", batch.number)

    parsed_streams = {
        table: assess_pages(stream, table, settings) for table, stream in pages.items()
    }
    return start(warehouse, "pages", parsed_streams, process_batch, every)


def _parse_and_filter_batch(
    batch: MicroBatch, tables: Collection[TableSpec], scratch: ScratchDir
) -> tuple[MicroBatch, _SkippedCounts]:
    """Return the deduplicated batch and the number of nodes that each filter skipped.

    The batch is materialized so that it is parsed only once. Skipped nodes are saved only if they
    are invalid and therefore have a record to quarantine.
    """
    counts = {table: skip_counts(table, col(table.name)["skipped"]) for table in tables}
    metrics = {
        f"{t.name} {reason}": count
        for t in tables
        for reason, count in counts[t].items()
    }
    not_null_checks = (
        col(t.name)[field].isNotNull() for t in tables for field in ("record", "fault")
    )
    filtered_df, observed = scratch.save_observed(
        batch.arrived.distinct(), metrics, keep=greatest(*not_null_checks)
    )
    skipped = {
        t: {reason: observed[f"{t.name} {reason}"] for reason in counts[t]}
        for t in tables
    }
    return MicroBatch(batch.number, filtered_df), skipped


def _stage_and_record_counts(
    warehouse: Warehouse,
    batch: MicroBatch,
    skipped: _SkippedCounts,
    scratch: ScratchDir,
    table: TableSpec,
) -> StagedChanges:
    """Stage one table's changes from the batch and record its written and skipped counts."""
    changes = stage_pages(
        warehouse, table, batch.rows(table), _MERGE_POLICIES[table], scratch
    )
    written_entries = entries_from_counts(
        warehouse.spark, "written", {table.name: changes.written}
    )
    skipped_entries = entries_from_skip_counts(warehouse.spark, skipped[table])
    stage_report(
        warehouse,
        f"stream_{table.name}",
        batch.number,
        written_entries,
        skipped_entries,
    )
    return changes
