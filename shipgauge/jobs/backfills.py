"""Backfill jobs that replay landed pages to recover records the collectors missed.

Unlike a collector, a backfill has no lookback window and does not reject a whole poll for one bad
page or node: it quarantines those and processes the rest. Each job returns the rows it changed and
saves them in the warehouse as its report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shipgauge.jobs.quarantine import quarantine_nodes, quarantine_pages
from shipgauge.jobs.reporting import save_report_rows
from shipgauge.jobs.storing import commit, stage_merge
from shipgauge.operators.merges import (
    MergePolicy,
    describe_repairs,
    get_latest_states,
    repair_closures,
)
from shipgauge.operators.sightings import (
    assess_pages,
    observations_from_pages,
    filter_valid_records,
)
from shipgauge.parallel import run_in_parallel
from shipgauge.schemas import (
    DEPLOYMENTS,
    INCIDENTS,
    ISSUE_PAGES,
    PULL_REQUESTS,
    TableSpec,
)
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.warehouse import StagedChanges, Warehouse


def stage_pages(
    warehouse: Warehouse,
    table: TableSpec,
    assessed_nodes: DataFrame,
    policy: MergePolicy,
    scratch: ScratchDir,
) -> StagedChanges:
    """Quarantine bad pages and invalid nodes, and stage a merge of the valid records."""
    changes, *_ = run_in_parallel(
        warehouse.spark,
        lambda: stage_merge(
            warehouse, table, filter_valid_records(assessed_nodes), policy, scratch
        ),
        lambda: quarantine_pages(warehouse, table, assessed_nodes),
        lambda: quarantine_nodes(warehouse, table, assessed_nodes),
    )
    return changes


def backfill_deployments(
    warehouse: Warehouse,
    pages: DataFrame,
    run_at: datetime,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Insert missing deployments and return the inserted rows."""
    with scratch_space(warehouse.spark) as scratch:
        assessed_nodes = scratch.save(
            assess_pages(pages, DEPLOYMENTS, settings.without_lookback())
        )
        changes = stage_pages(
            warehouse, DEPLOYMENTS, assessed_nodes, MergePolicy.FIRST_SEEN, scratch
        )
        commit(warehouse, {DEPLOYMENTS: changes}, run_at, scratch)
        inserted_rows = changes.new_rows.select(DEPLOYMENTS.columns)
        return save_report_rows(
            warehouse, "backfill_deployments", run_at, inserted_rows
        )


def backfill_pull_requests(
    warehouse: Warehouse,
    pages: DataFrame,
    run_at: datetime,
    settings: CollectorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert every merged pull request, and return each marked ``inserted`` or ``updated``."""
    with scratch_space(warehouse.spark) as scratch:
        assessed_nodes = scratch.save(
            assess_pages(pages, PULL_REQUESTS, settings.without_lookback())
        )
        changes = stage_pages(
            warehouse, PULL_REQUESTS, assessed_nodes, MergePolicy.LATEST, scratch
        )
        commit(warehouse, {PULL_REQUESTS: changes}, run_at, scratch)
        action = when(col("previous").isNull(), "inserted").otherwise("updated")
        columns = (f"row.{name}" for name in PULL_REQUESTS.columns)
        upserted_rows = changes.versions.select(*columns, action.alias("action"))
        return save_report_rows(
            warehouse, "backfill_pull_requests", run_at, upserted_rows
        )


def backfill_incident_closures(
    warehouse: Warehouse, pages: DataFrame, run_at: datetime
) -> DataFrame:
    """Update stored incidents that closed or reopened after leaving the collector's lookback window.

    Without this, time to restore is capped at roughly the lookback. No rows are inserted or deleted.
    """
    table = warehouse.table(INCIDENTS)
    observations = observations_from_pages(
        pages, INCIDENTS, keep_bad_pages=True
    ).select(
        *ISSUE_PAGES.columns, "fault", *INCIDENTS.key, "seen", "state", "closed_at"
    )
    with scratch_space(warehouse.spark) as scratch:
        observations = scratch.save(observations)
        repairs = repair_closures(table.read(), get_latest_states(observations))
        changes, _ = run_in_parallel(
            warehouse.spark,
            lambda: table.stage(repairs, scratch),
            lambda: quarantine_pages(warehouse, INCIDENTS, observations),
        )
        commit(warehouse, {INCIDENTS: changes}, run_at, scratch)
        repaired_rows = describe_repairs(changes.versions)
        return save_report_rows(
            warehouse, "backfill_incident_closures", run_at, repaired_rows
        )
