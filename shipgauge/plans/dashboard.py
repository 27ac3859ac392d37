"""Dashboard pages that combine all four DORA metrics."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shipgauge.jobs.publishing import dashboard_pages, publish_tables
from shipgauge.operators import cards, dashboard
from shipgauge.operators.dashboard import DeliveryTables, SlicerSelection, Slicers
from shipgauge.operators.incident_links import WINDOW_HOURS
from shipgauge.parallel import parallel_map
from shipgauge.plans.inputs import (
    AS_OF,
    NO_SLICERS,
    delivery_tables,
    output_folder,
    read_repositories_if_needed,
)
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, REPOSITORIES
from shipgauge.sources.files import scratch_space
from shipgauge.sources.tables import read_table, read_tables

# Default dashboard view: the last three months of historical data.
DEFAULT_SLICERS = Slicers(
    first_date=date(2023, 11, 1),
    last_date=date(2024, 1, 30),
    active_only=True,
    environments=("production", "staging"),
    products=("Basket", "Ledger", "Finder"),
)
PRODUCTION_LAST_QUARTER = replace(
    DEFAULT_SLICERS,
    first_date=date(2023, 10, 1),
    last_date=date(2023, 12, 31),
    environments=("production",),
)


def _read_dashboard_tables(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> DeliveryTables:
    since = slicers.first_date
    deployments, incidents = read_tables(
        spark, data_dir, DEPLOYMENTS, INCIDENTS, since=since
    )
    return DeliveryTables(
        deployments, read_table(spark, data_dir, PULL_REQUESTS), incidents
    )


def _read_and_slice_tables(
    spark: SparkSession, data_dir: str, slicers: Slicers
) -> tuple[DeliveryTables, SlicerSelection]:
    tables = _read_dashboard_tables(spark, data_dir, slicers)
    return tables, dashboard.apply_slicers(
        tables, slicers, read_repositories_if_needed(spark, data_dir, slicers)
    )


def scorecard(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = NO_SLICERS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return the executive scorecard: the four DORA metrics and their performance tiers."""
    tables, selection = _read_and_slice_tables(spark, data_dir, slicers)
    return dashboard.scorecard(tables, selected=selection, window_hours=window_hours)


def scorecard_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive scorecard for each organization in a multi-tenant warehouse."""
    return dashboard.scorecard_by_organization(delivery_tables(spark, data_dir))


def metric_trends(
    spark: SparkSession,
    data_dir: str,
    grain: str = "week",
    slicers: Slicers = NO_SLICERS,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return a time series of the four DORA metrics at the given grain."""
    tables, selection = _read_and_slice_tables(spark, data_dir, slicers)
    return dashboard.metric_trends(tables, grain, selection, window_hours)


def metrics_by_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change failure rate, lead time and time to restore per repository."""
    return dashboard.metrics_by_repository(delivery_tables(spark, data_dir))


def metrics_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four DORA metrics for each owning team."""
    repositories = read_table(spark, data_dir, REPOSITORIES)
    return dashboard.metrics_by_team(delivery_tables(spark, data_dir), repositories)


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deployment measures over a cube of month, repository and environment."""
    return dashboard.slicer_totals(delivery_tables(spark, data_dir))


def dashboard_template_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures for all 28 cards on the dashboard's four detail pages."""
    return cards.dashboard_measures(delivery_tables(spark, data_dir))


def refresh_sliced_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicers: Slicers = DEFAULT_SLICERS,
) -> DataFrame:
    """Apply the slicers, then publish and return the four DORA metrics per repository.

    An empty slicer applies no filter. Overwrites ``sliced_metrics`` under ``output_dir``.
    """
    tables = _read_dashboard_tables(spark, data_dir, slicers)
    repositories = read_repositories_if_needed(spark, data_dir, slicers)
    with scratch_space(spark) as scratch:
        metrics = dashboard.sliced_metrics(tables, slicers, repositories, scratch)
        return output_folder(spark, output_dir, "dashboard").publish(
            "sliced_metrics", metrics
        )


def refresh_dashboard_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicers: Slicers = PRODUCTION_LAST_QUARTER,
    as_of: datetime = AS_OF,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Publish all five dashboard pages with the same slicers and return the executive page.

    The filtered data is materialized once, and the pages atomically replace the previous refresh.
    The result has one row per week, plus a total row with a null week and the overall tiers.
    """
    tables, selection = _read_and_slice_tables(spark, data_dir, slicers)
    output = output_folder(spark, output_dir, "dashboard")
    with scratch_space(spark) as scratch:
        materialized = parallel_map(
            spark,
            SlicerSelection._fields,
            lambda name: scratch.save(getattr(selection, name)),
        )
        pages = dashboard_pages(
            tables, SlicerSelection(**materialized), as_of, scratch, window_hours
        )
        return publish_tables(pages, output)["executive/scorecard_and_trends"]
