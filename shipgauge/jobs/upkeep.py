"""Jobs for warehouse setup, maintenance and inspection."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from shipgauge.functions.times import days_around, utc_now
from shipgauge.jobs import derived
from shipgauge.jobs.importing import import_with_defaults
from shipgauge.jobs.publishing import load_tables
from shipgauge.jobs.reporting import read_reports
from shipgauge.jobs.storing import import_history, ensure_derived_table
from shipgauge.parallel import parallel_map
from shipgauge.schemas import INCIDENT_LINKS, STORED_TABLES
from shipgauge.sources.database import Database, read_foreign
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.tables import has_table, require_tables, table_path
from shipgauge.sources.warehouse import Layout, Warehouse, read_layout

_TABLES = (
    *STORED_TABLES,
    *(table.spec for table in derived.DERIVED_TABLES),
    INCIDENT_LINKS,
)


def _open_existing_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    if read_layout(spark, warehouse_dir) is None:
        raise FileNotFoundError(f"there is no warehouse at {warehouse_dir!r}")
    return Warehouse(spark, warehouse_dir)


def copy_history(
    spark: SparkSession, history_dir: str, database: Database, id_column: str = "id"
) -> None:
    """Export the four stored tables from a SQL database to a data folder for use by ``init``."""
    output = OutputFolder(spark, history_dir)
    for spec in STORED_TABLES:
        output.publish(
            f"{spec.name}.parquet", read_foreign(spark, spec, database, id_column)
        )


def init(
    spark: SparkSession,
    warehouse_dir: str,
    history_dir: str | None = None,
    grain: str | None = None,
    max_drift_days: int | None = None,
    index_buckets: int | None = None,
    file_rows: int | None = None,
) -> None:
    """Create a warehouse's five tables, empty or backfilled from the data folder ``history_dir``.

    ``grain`` is the partition granularity: month (the default), or day for a large history. Set
    ``index_buckets`` to about one per ten million records. ``max_drift_days`` declares the most a
    record's date can shift between observations, which lets merges run without an index.
    ``file_rows`` caps the rows per file, limiting how much an update rewrites. Existing tables are
    left unchanged, so this can be rerun to change any setting except ``grain``.
    """
    history_specs = STORED_TABLES if history_dir else ()
    require_tables(spark, history_dir, history_specs)
    layout_options = {
        "grain": grain,
        "index_buckets": index_buckets,
        "file_rows": file_rows,
    }
    overrides = {
        name: value for name, value in layout_options.items() if value is not None
    }
    layout = read_layout(spark, warehouse_dir) or Layout()
    layout = replace(layout, max_drift_days=max_drift_days, **overrides)
    warehouse = Warehouse(spark, warehouse_dir, layout)
    import_history(warehouse, history_dir, history_specs)
    for spec in STORED_TABLES:
        warehouse.table(spec).create()
    ensure_derived_table(warehouse, derived.DAILY_METRICS, utc_now())


def import_rows(
    spark: SparkSession, warehouse_dir: str, rows_dir: str, run_at: datetime
) -> None:
    """Import the stored tables found in ``rows_dir``, filling missing columns with defaults."""
    available_specs = [
        spec for spec in STORED_TABLES if has_table(spark, rows_dir, spec)
    ]
    if not available_specs:
        raise FileNotFoundError(f"{rows_dir!r} holds none of the stored tables")
    imports = {
        spec: spark.read.parquet(table_path(rows_dir, spec)) for spec in available_specs
    }
    import_with_defaults(
        _open_existing_warehouse(spark, warehouse_dir), imports, run_at
    )


def rebuild(spark: SparkSession, warehouse_dir: str, run_at: datetime) -> None:
    """Recompute indexes and derived tables from the source records and correct any rows that differ.

    This is only needed after manual edits to records, an interrupted job that was never rerun, or a
    change in the number of index buckets.
    """
    warehouse = _open_existing_warehouse(spark, warehouse_dir)
    parallel_map(spark, _TABLES, lambda spec: warehouse.table(spec).rebuild_indexes())
    for derived_table in (
        table for table in derived.DERIVED_TABLES if warehouse.has(table.spec)
    ):
        ensure_derived_table(warehouse, derived_table, run_at, check=True)


def compact(
    spark: SparkSession, warehouse_dir: str, first_date: date, last_date: date
) -> None:
    """Compact the small files left by frequent runs in the partitions covering a date range."""
    warehouse = _open_existing_warehouse(spark, warehouse_dir)
    days = days_around([first_date], after=(last_date - first_date).days)
    parallel_map(spark, _TABLES, lambda spec: warehouse.table(spec).compact(days))


def reports(spark: SparkSession, warehouse_dir: str, job: str) -> DataFrame:
    """Return the run reports of a job, such as ``collect_deployments``, newest first."""
    run_reports = read_reports(_open_existing_warehouse(spark, warehouse_dir), job)
    return run_reports.orderBy(desc("run"), desc("attempt"), *run_reports.columns)


def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run Spark SQL over the tables of a data folder and the two analysis views."""
    load_tables(spark, data_dir)
    return spark.sql(query)
