"""The single write path into a warehouse, shared by batch and streaming jobs.

A merge is staged, then committed. The commit writes derived tables *before* their source records,
which makes retries safe: a run that fails between the two steps detects the same changes on retry
and completes them, and retrying a run that fails later is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shipgauge.jobs.derived import DERIVED_TABLES, DerivedTable, PendingChanges
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.merges import MergePolicy, deduplicate_observations, reconcile
from shipgauge.parallel import parallel_map, run_in_parallel
from shipgauge.schemas import TableSpec
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.tables import check_schema, read_table, require_tables
from shipgauge.sources.warehouse import StagedChanges, Table, Warehouse

logger = logging.getLogger(__name__)


def import_history(
    warehouse: Warehouse, data_dir: str, specs: Iterable[TableSpec]
) -> None:
    """Backfill tables that are missing from the warehouse from a data folder.

    All schemas are validated before any table is written.
    """
    spark = warehouse.spark
    missing_specs = [spec for spec in specs if not warehouse.has(spec)]
    require_tables(spark, data_dir, missing_specs)

    def load_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        table.insert_missing(
            union_all_by_name([table.no_rows(), read_table(spark, data_dir, spec)])
        )

    parallel_map(spark, missing_specs, partial(check_schema, spark, data_dir))
    parallel_map(spark, missing_specs, load_table)


def ensure_derived_table(
    warehouse: Warehouse, derived: DerivedTable, run_at: datetime, check: bool = False
) -> None:
    """Build a derived table if it does not exist. Subsequent commits keep it up to date.

    With ``check``, an existing table is recomputed and any rows that differ are corrected.
    """
    for source in derived.sources:
        # Creating the source table blocks a later history import, which would bypass commit().
        warehouse.table(source).create()
    table = warehouse.table(derived.spec)
    if table.is_created() and not check:
        return
    df = derived.build(warehouse, run_at)
    if table.has_partitions():
        _reconcile_table(table, df)
    else:
        table.append(df)
    for spec, columns in derived.indexes:
        warehouse.table(spec).index(columns)


def _reconcile_table(table: Table, expected: DataFrame) -> None:
    with scratch_space(table.spark) as scratch:
        changes = table.stage_replacement(
            table.read(), expected, scratch, ignoring=["calculated_at"]
        )
        changes.apply()
    logger.info(
        "rows corrected in %s: %d", table.spec.name, changes.written + changes.removed
    )


def stage_merge(
    warehouse: Warehouse,
    spec: TableSpec,
    observations: DataFrame,
    policy: MergePolicy,
    scratch: ScratchDir,
) -> StagedChanges:
    """Stage a merge of valid ``observations``, scanning them only once."""
    table = warehouse.table(spec)
    records = deduplicate_observations(observations, spec, policy)
    if not table.has_partitions():
        return table.stage_insertion(records, scratch)
    records = scratch.save(records)
    if policy == MergePolicy.FIRST_SEEN:
        return table.stage_insertion(table.missing(records), scratch)
    return table.stage(
        reconcile(table.matching(records), records, spec, policy), scratch
    )


def commit(
    warehouse: Warehouse, pending: PendingChanges, run_at: datetime, scratch: ScratchDir
) -> dict[str, int]:
    """Apply staged merges, update derived tables, and return the written row count per table.

    Commits from concurrent collectors are serialized if an affected derived table has multiple sources.
    """
    changed_specs = {spec for spec, changes in pending.items() if changes.days}
    affected = (
        table for table in DERIVED_TABLES if changed_specs.intersection(table.sources)
    )
    affected = [table for table in affected if warehouse.has(table.spec)]
    needs_lock = any(len(table.sources) > 1 for table in affected)
    with warehouse.turn if needs_lock else nullcontext():
        derived_changes = _stage_derived(warehouse, affected, pending, run_at, scratch)
        for phase in (derived_changes, pending):
            run_in_parallel(
                warehouse.spark, *(changes.apply for changes in phase.values())
            )
    written = {
        spec.name: changes.written
        for spec, changes in {**pending, **derived_changes}.items()
    }
    logger.info("rows written: %s", written)
    return written


def _stage_derived(
    warehouse: Warehouse,
    affected: Iterable[DerivedTable],
    pending: PendingChanges,
    run_at: datetime,
    scratch: ScratchDir,
) -> dict[TableSpec, StagedChanges]:
    """Stage an incremental update of each ``affected`` derived table from the ``pending`` changes."""
    staged = {}
    for derived in affected:
        source_changes = {
            spec: (
                pending[spec] if spec in pending else warehouse.table(spec).unchanged()
            )
            for spec in derived.sources
        }
        table = warehouse.table(derived.spec)
        staged[derived.spec] = derived.update(table, source_changes, run_at, scratch)
    return staged
