"""Import external rows with SQL INSERT semantics: apply defaults and enforce table constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from shipgauge.functions.times import timestamp_literal
from shipgauge.jobs.quarantine import set_aside_imports
from shipgauge.jobs.storing import commit
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.skew import salted_lookup_join, rows_per_salt
from shipgauge.operators.validation import (
    DUPLICATE_KEY,
    is_valid,
    with_defaults,
    with_violations,
)
from shipgauge.parallel import parallel_map
from shipgauge.schemas import STORED_TABLES, TableSpec
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.warehouse import StagedChanges, Warehouse

_AUDIT_COLUMNS = ("created_at", "collected_at", "updated_at", "is_active")


def _get_first_valid_records(
    validated: DataFrame, spec: TableSpec, scratch: ScratchDir
) -> tuple[DataFrame, bool]:
    """Return the first valid record per key, and whether any key is skewed enough to need salting."""
    candidate = struct("observation_id", struct(*spec.columns).alias("record"))
    per_key = validated.groupBy(*spec.key).agg(
        F.min(when(is_valid(), candidate))["record"].alias("record"),
        count("*").alias("rows"),
    )
    first_valid, counts = scratch.save_observed(
        per_key.select("record", "rows"),
        {"total": zeroifnull(F.sum("rows")), "largest": zeroifnull(F.max("rows"))},
        keep=col("record").isNotNull(),
    )
    return first_valid.select("record.*"), counts["largest"] > rows_per_salt(
        validated, counts["total"]
    )


def _get_rejected_rows(
    validated: DataFrame, retained: DataFrame, spec: TableSpec, is_skewed: bool
) -> DataFrame:
    """Return rows that are invalid or differ from the ``retained`` row for their key, in one pass.

    The keys are scanned a second time only if ``is_skewed``, in order to salt the hot keys.
    """
    record = struct(*spec.columns)
    lookup = retained.select(*spec.key, record.alias("holder"))
    sized_by = validated if is_skewed else validated.limit(0)
    joined = salted_lookup_join(
        validated, lookup, spec.key, ["_number"], sized_by=sized_by
    )
    violations = when(is_valid(), lit([DUPLICATE_KEY])).otherwise(col("violations"))
    rejected = joined.filter(~is_valid() | (record != col("holder")))
    return rejected.withColumn("violations", violations)


def _stage_import(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    run_at: datetime,
    scratch: ScratchDir,
) -> StagedChanges:
    table = warehouse.table(spec)
    if "observation_id" not in rows.columns:
        rows = rows.withColumn("observation_id", lit(None).cast("bigint"))
    validated = with_violations(rows.select("observation_id", *spec.columns), spec)
    # Row IDs distinguish exact duplicates. Materialize them so salting is stable across task retries.
    validated = scratch.save(
        validated.withColumn("_number", monotonically_increasing_id())
    )

    candidates, is_skewed = _get_first_valid_records(validated, spec, scratch)
    existing = scratch.save(table.matching(candidates).select(spec.columns))
    inserts = candidates.join(existing, list(spec.key), "anti").select(spec.columns)
    changes = table.stage_insertion(
        union_all_by_name([table.no_rows(), inserts]), scratch
    )

    rejected = _get_rejected_rows(
        validated, union_all_by_name([existing, changes.new_rows]), spec, is_skewed
    )
    set_aside_imports(
        warehouse, spec, rejected.withColumn("imported_at", timestamp_literal(run_at))
    )
    return changes


def import_with_defaults(
    warehouse: Warehouse, imports: Mapping[TableSpec, DataFrame], run_at: datetime
) -> dict[str, int]:
    """Insert rows with defaults for missing columns and return the written row count per table.

    An import that omits a required column with no default fails before anything is written.
    Existing rows are never updated. For each new key, the valid row with the lowest
    ``observation_id`` is inserted. Every input row that is absent from the resulting table is
    quarantined with the constraint it violates.
    """
    filled = {spec: with_defaults(df, spec, run_at) for spec, df in imports.items()}
    with scratch_space(warehouse.spark) as scratch:

        def stage_table(spec: TableSpec) -> StagedChanges:
            return _stage_import(warehouse, spec, filled[spec], run_at, scratch)

        return commit(
            warehouse,
            parallel_map(warehouse.spark, filled, stage_table),
            run_at,
            scratch,
        )


def stored_records(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``record_id``, audit timestamps and the active flag of every stored row."""
    return union_all_by_name(
        warehouse.read(spec).select(
            lit(spec.name).alias("table_name"),
            concat_ws("#", *spec.key).alias("record_id"),
            *(name for name in _AUDIT_COLUMNS if name in spec.columns),
        )
        for spec in STORED_TABLES
    )
