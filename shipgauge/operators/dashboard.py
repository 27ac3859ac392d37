"""The four DORA metrics, aggregated by the dashboard's dimensions and filters.

Every report reduces the tables to three narrow fact sets (daily deployment counts, lead times and
restore times in minutes), adds its own dimensions, and applies the same aggregation. Deployments
of every environment and status are included unless a slicer filters them out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, substring_index, when

from shipgauge.functions import tiers
from shipgauge.functions.ratios import percent, ratio
from shipgauge.functions.states import is_one_of
from shipgauge.functions.times import (
    MINUTES_PER_HOUR,
    day_of,
    timestamp_literal,
    period_start,
)
from shipgauge.operators.failure_rates import failure_counts
from shipgauge.operators.frames import outer_join_all, union_all_by_name, with_subtotals
from shipgauge.operators.frequency import days_spanned
from shipgauge.operators.incident_links import WINDOW_HOURS
from shipgauge.operators.lead_statistics import CommitCounts, count_commits
from shipgauge.operators.quantiles import MEDIAN, weighted_quantiles
from shipgauge.operators.repositories import repository_owners
from shipgauge.operators.restores import restore_minutes
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.sources.files import ScratchDir

_DORA_METRICS = (
    "daily_rate",
    "cfr_percent",
    "median_lead_hours",
    "median_restore_hours",
)


class DeliveryTables(NamedTuple):
    """The three fact tables."""

    deployments: DataFrame
    pull_requests: DataFrame
    incidents: DataFrame


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters. An empty filter selects all rows.

    Both dates are inclusive. ``active_only`` keeps only repositories marked as active in the
    repository registry. Environment matching ignores case and trailing spaces.
    """

    first_date: date | None = None
    last_date: date | None = None
    repositories: Sequence[str] = ()
    active_only: bool = False
    environments: Sequence[str] = ()
    products: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.first_date and self.last_date and self.first_date > self.last_date:
            raise ValueError(f"{self.first_date} comes after {self.last_date}")
        for names in (self.repositories, self.environments, self.products):
            if isinstance(names, str):
                raise TypeError(
                    f"a slicer takes a list of names, not the text {names!r}"
                )


class SlicerSelection(NamedTuple):
    """The rows that match the slicers.

    An incident outside the date range can still flag a deployment inside it as failed.
    """

    deployments: DataFrame
    incidents: DataFrame
    incidents_of_any_date: DataFrame


def in_date_range(slicers: Slicers) -> Column:
    """Return a predicate that checks whether ``created_at`` is in the selected date range."""
    created_at = col("created_at")
    condition = lit(True)
    if slicers.first_date:
        condition &= created_at >= timestamp_literal(
            datetime.combine(slicers.first_date, time.min)
        )
    if slicers.last_date:
        condition &= created_at <= timestamp_literal(
            datetime.combine(slicers.last_date, time.max)
        )
    return condition


def _get_active_repositories(registry: DataFrame | None) -> DataFrame:
    if registry is None:
        raise ValueError("selecting active repositories takes the register")
    return registry.filter("is_active").select(col("name").alias("repository"))


def _filter_by_repository(
    df: DataFrame, id_column: str, slicers: Slicers, registry: DataFrame | None
) -> DataFrame:
    if slicers.repositories:
        df = df.filter(col("repository").isin(*slicers.repositories))
    if slicers.active_only:
        df = salted_lookup_join(
            df, _get_active_repositories(registry), ["repository"], [id_column], "semi"
        )
    return df


def slice_deployments(
    deployments: DataFrame, slicers: Slicers, registry: DataFrame | None = None
) -> DataFrame:
    """Filter deployments by environment, repository and date."""
    if slicers.environments:
        deployments = deployments.filter(is_one_of("environment", slicers.environments))
    deployments = deployments.filter(in_date_range(slicers))
    return _filter_by_repository(deployments, "deployment_id", slicers, registry)


def slice_incidents(
    incidents: DataFrame, slicers: Slicers, registry: DataFrame | None = None
) -> DataFrame:
    """Filter incidents by product and repository, ignoring the date range."""
    if slicers.products:
        incidents = incidents.filter(col("product").isin(*slicers.products))
    return _filter_by_repository(incidents, "issue_number", slicers, registry)


def apply_slicers(
    tables: DeliveryTables, slicers: Slicers, registry: DataFrame | None = None
) -> SlicerSelection:
    """Filter deployments by environment, incidents by product, and both by repository and date.

    The repository ``registry`` is required only for ``active_only``.
    """
    deployments = slice_deployments(tables.deployments, slicers, registry)
    incidents = slice_incidents(tables.incidents, slicers, registry)
    return SlicerSelection(
        deployments, incidents.filter(in_date_range(slicers)), incidents
    )


def _daily_failure_counts(
    deployments: DataFrame,
    incidents: DataFrame,
    by: Sequence[str],
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    day = day_of("created_at").alias("date")
    return failure_counts(deployments, incidents, [*by, day], window_hours)


def hour_quantiles(
    by: Sequence[str], fractions: dict[str, Fraction] = MEDIAN, **minutes: DataFrame
) -> DataFrame:
    """Compute quantiles in hours, e.g. ``median_lead_hours``, for several durations in one pass."""
    unioned = union_all_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in minutes.items()
    )
    quantiles = weighted_quantiles(
        unioned, [*by, "kind"], "minutes", "weight", fractions
    )
    hour_columns = (
        when(col("kind") == kind, col(name) / MINUTES_PER_HOUR).alias(
            f"{name}_{kind}_hours"
        )
        for kind in minutes
        for name in fractions
    )
    return quantiles.select(*by, *hour_columns)


def _summarize(
    by: Sequence[str],
    daily_counts: DataFrame,
    also: Sequence[DataFrame] = (),
    **minutes: DataFrame,
) -> DataFrame:
    """Aggregate the metrics for each group in the facts or in any DataFrame in ``also``."""
    totals = daily_counts.groupBy(*by).agg(
        F.sum("total_deployments").alias("total_deployments"),
        F.sum("deployments_with_incidents").alias("deployments_with_incidents"),
        count_distinct("date").alias("active_days"),
        days_spanned(col("date")).alias("calendar_days"),
    )
    dfs = [totals, hour_quantiles(by, **minutes), *(df.select(*by) for df in also)]
    return (
        outer_join_all(dfs, by)
        .fillna(0, ["total_deployments", "deployments_with_incidents", "active_days"])
        .withColumn("daily_rate", ratio("total_deployments", "active_days"))
        .withColumn(
            "cfr_percent", percent("deployments_with_incidents", "total_deployments")
        )
    )


def _summarize_tables(
    tables: DeliveryTables,
    by: Sequence[str],
    selected: SlicerSelection | None = None,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Aggregate the metrics by columns common to all three tables.

    Lead times are grouped by the pull request's columns.
    """
    deployments, incidents, incidents_of_any_date = selected or apply_slicers(
        tables, Slicers()
    )
    return _summarize(
        by,
        _daily_failure_counts(deployments, incidents_of_any_date, by, window_hours),
        also=[tables.pull_requests, incidents] if by else [],
        lead=count_commits(tables.pull_requests, deployments, by).lead_minutes(by),
        restore=restore_minutes(incidents, by),
    )


def _metrics_with_tiers(condition: Column) -> list[Column | str]:
    """Return the four metrics, each followed by its tier (null unless ``condition`` is true)."""
    failure_tier = tiers.failure_tier("deployments_with_incidents", "total_deployments")
    tiers_by_metric = {
        "daily_rate": (
            "frequency",
            tiers.frequency_tier("total_deployments", "calendar_days"),
        ),
        "median_lead_hours": ("lead", tiers.lead_tier("median_lead_hours")),
        "cfr_percent": ("cfr", failure_tier),
        "median_restore_hours": ("restore", tiers.restore_tier("median_restore_hours")),
    }
    return [
        column
        for metric, (name, tier) in tiers_by_metric.items()
        for column in (metric, when(condition, tier).alias(f"{name}_tier"))
    ]


def scorecard(
    tables: DeliveryTables,
    by: Sequence[str] = (),
    selected: SlicerSelection | None = None,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Compute the four metrics and their tiers, overall or per group.

    Uses the ``selected`` rows if given, otherwise all rows. The frequency tier is based on the
    calendar days from a group's first deployment to its last.
    """
    return _summarize_tables(tables, by, selected, window_hours).select(
        *by, *_metrics_with_tiers(lit(True))
    )


def scorecard_by_organization(tables: DeliveryTables) -> DataFrame:
    """Compute the :func:`scorecard` per organization (the repository name prefix before ``/``)."""
    organization = substring_index("repository", "/", 1)
    org_tables = DeliveryTables(
        *(df.withColumn("organization", organization) for df in tables)
    )
    return scorecard(org_tables, ["organization"])


def _summarize_periods(
    daily_counts: DataFrame,
    incidents: DataFrame,
    commits: CommitCounts,
    grain: str,
    with_whole: bool,
) -> DataFrame:
    by = [grain]
    incidents = incidents.withColumn(grain, period_start("created_at", grain))
    add_subtotals = partial(with_subtotals, columns=by if with_whole else [])
    total_row = daily_counts.sparkSession.range(1).select(
        lit(None).cast("date").alias(grain)
    )
    return _summarize(
        by,
        add_subtotals(daily_counts.withColumn(grain, period_start("date", grain))),
        also=[incidents, total_row] if with_whole else [incidents],
        lead=commits.lead_minutes(by, regroup=add_subtotals),
        restore=add_subtotals(restore_minutes(incidents, by)),
    )


def executive_page(
    daily_counts: DataFrame,
    incidents: DataFrame,
    commits: CommitCounts,
    grain: str = "week",
) -> DataFrame:
    """Return a selection's :func:`metric_trends` plus a :func:`scorecard` row with a null period.

    ``daily_counts`` holds the ``failure_counts`` of the selected deployments, grouped by ``date``
    and any other columns. ``commits`` holds the commit counts of the same deployments, grouped by
    a column named after ``grain``.
    """
    summary = _summarize_periods(
        daily_counts, incidents, commits, grain, with_whole=True
    )
    return summary.select(
        grain, "total_deployments", *_metrics_with_tiers(col(grain).isNull())
    )


def metric_trends(
    tables: DeliveryTables,
    grain: str = "week",
    selected: SlicerSelection | None = None,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Compute the four metrics per period.

    Restore times are grouped by incident date, the other metrics by deployment date.
    """
    selected = selected or apply_slicers(tables, Slicers())
    deployments = selected.deployments.withColumn(
        grain, period_start("created_at", grain)
    )
    commits = count_commits(tables.pull_requests, deployments, deployment_by=[grain])
    daily_counts = _daily_failure_counts(
        selected.deployments, selected.incidents_of_any_date, [], window_hours
    )
    return _summarize_periods(
        daily_counts, selected.incidents, commits, grain, with_whole=False
    ).select(
        grain,
        "total_deployments",
        "daily_rate",
        "median_lead_hours",
        "cfr_percent",
        "median_restore_hours",
    )


def metrics_by_repository(tables: DeliveryTables) -> DataFrame:
    """Compute the failure rate, lead time and restore time per repository.

    Lead times are grouped by the pull request's repository.
    """
    summary = _summarize_tables(tables, ["repository"])
    return summary.select("repository", "total_deployments", *_DORA_METRICS).drop(
        "daily_rate"
    )


def metrics_by_team(tables: DeliveryTables, repositories: DataFrame) -> DataFrame:
    """Compute the four metrics per team.

    A repository counts in full toward each team that owns it. Unowned repositories get a null team.
    """
    deployments, pull_requests, incidents = tables
    owners = repository_owners(repositories)

    def map_to_teams(df: DataFrame, source_df: DataFrame = pull_requests) -> DataFrame:
        joined = salted_lookup_join(
            df, owners, ["repository"], df.columns, sized_by=source_df
        )
        return joined.drop("repository")

    daily_counts = _daily_failure_counts(deployments, incidents, ["repository"])
    extra_repos = union_all_by_name(
        df.select("repository") for df in (pull_requests, incidents)
    ).distinct()
    commits = count_commits(pull_requests, deployments, ["repository"])
    summary = _summarize(
        ["team"],
        daily_counts.join(owners, "repository", "left"),
        also=[extra_repos.join(owners, "repository", "left")],
        lead=commits.lead_minutes(["repository"], regroup=map_to_teams),
        restore=map_to_teams(restore_minutes(incidents, ["repository"]), incidents),
    )
    return summary.select("team", "total_deployments", *_DORA_METRICS)


def sliced_metrics(
    tables: DeliveryTables,
    slicers: Slicers,
    registry: DataFrame | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Compute the four metrics per repository with the slicers applied.

    Lead times are grouped by the deployment's repository.
    """
    by = ["repository"]
    # Joining the registry after aggregation is far cheaper than joining it to every record.
    selected = apply_slicers(tables, replace(slicers, active_only=False))
    commits = count_commits(tables.pull_requests, selected.deployments, (), by, scratch)
    summary = _summarize(
        by,
        _daily_failure_counts(selected.deployments, selected.incidents_of_any_date, by),
        also=[selected.incidents],
        lead=commits.lead_minutes(by),
        restore=restore_minutes(selected.incidents, by),
    )
    if slicers.active_only:
        # Plain equality would push a null filter down into the medians and prevent shuffle reuse.
        active_repos = _get_active_repositories(registry).toDF("active")
        summary = summary.join(
            active_repos, col("repository").eqNullSafe(col("active")), "semi"
        )
    return summary.select(*by, "total_deployments", *_DORA_METRICS)


def slicer_totals(tables: DeliveryTables) -> DataFrame:
    """Compute a cube of deployment metrics over month, repository and environment.

    A null dimension means all values. Medians and distinct day counts are non-additive, so the
    dashboard needs each combination precomputed.
    """
    by = ["month", "repository", "environment"]
    deployments = tables.deployments.withColumn(
        "month", period_start("created_at", "month")
    )
    add_subtotals = partial(with_subtotals, columns=by)
    daily_counts = add_subtotals(
        _daily_failure_counts(deployments, tables.incidents, by)
    )
    commits = count_commits(tables.pull_requests, deployments, deployment_by=by)
    summary = _summarize(
        by, daily_counts, lead=commits.lead_minutes(by, regroup=add_subtotals)
    )
    metrics = ("total_deployments", "active_days", "cfr_percent", "median_lead_hours")
    return summary.select(*by, *metrics)
