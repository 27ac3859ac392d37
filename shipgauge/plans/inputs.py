"""Default timestamps, input readers and output locations shared by the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shipgauge.jobs.storing import import_history
from shipgauge.operators import dashboard
from shipgauge.operators.dashboard import DeliveryTables, Slicers
from shipgauge.schemas import (
    DEPLOYMENTS,
    FACT_TABLES,
    FEED_BY_TABLE,
    INCIDENTS,
    REPOSITORIES,
    TableSpec,
)
from shipgauge.sources.files import new_unique_path
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.tables import read_table, read_tables, require_tables
from shipgauge.sources.warehouse import Warehouse, read_layout

# For reproducibility, queries never read the system clock. By default, reports run as of the end of
# the historical data, and merges are timestamped at the end of the subsequent polling period.
AS_OF = datetime(2024, 1, 31)
RUN_AT = datetime(2024, 3, 1)

NO_SLICERS = Slicers()


def delivery_tables(spark: SparkSession, data_dir: str) -> DeliveryTables:
    return DeliveryTables(*read_tables(spark, data_dir, *FACT_TABLES))


def read_repositories_if_needed(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> DataFrame | None:
    """Read the repositories table if ``slicers.active_only`` is set; otherwise return None."""
    return read_table(spark, data_dir, REPOSITORIES) if slicers.active_only else None


def selected_deployments(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> DataFrame:
    deployments = read_table(spark, data_dir, DEPLOYMENTS, since=slicers.first_date)
    return dashboard.slice_deployments(
        deployments, slicers, read_repositories_if_needed(spark, data_dir, slicers)
    )


def linkable_incidents(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> DataFrame:
    """Read incidents that can link to a selected deployment, including any after the end date."""
    incidents = read_table(spark, data_dir, INCIDENTS, since=slicers.first_date)
    return dashboard.slice_incidents(
        incidents, slicers, read_repositories_if_needed(spark, data_dir, slicers)
    )


def selected_incidents(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> DataFrame:
    return linkable_incidents(spark, data_dir, slicers).filter(
        dashboard.in_date_range(slicers)
    )


def distinct_observations(
    spark: SparkSession, data_dir: str, table: TableSpec, *columns: str
) -> DataFrame:
    """Read the given columns from a table's feed and deduplicate the observations."""
    feed = read_table(spark, data_dir, FEED_BY_TABLE[table])
    return feed.select("observation_id", "collected_at", *columns).distinct()


def output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> OutputFolder:
    """The folder that the caller named, else a new one under ``spark.checkpoint.dir``."""
    return OutputFolder(
        spark, new_unique_path(spark, purpose) if output_dir is None else output_dir
    )


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    *history_tables: TableSpec,
) -> Warehouse:
    """Open a warehouse, importing ``history_tables`` from ``data_dir`` on first use."""
    root = (
        new_unique_path(spark, "warehouse") if warehouse_dir is None else warehouse_dir
    )
    if read_layout(spark, root) is None:
        require_tables(spark, data_dir, history_tables)
    warehouse = Warehouse(spark, root)
    import_history(warehouse, data_dir, history_tables)
    return warehouse
