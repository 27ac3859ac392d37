"""Change failure rate: the share of deployments followed by an incident."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    unix_date,
    when,
)

from shipgauge.functions.ratios import percent, rounded_percent
from shipgauge.functions.states import is_release
from shipgauge.functions.tiers import CFR_TIERS, failure_tier
from shipgauge.functions.times import day_of, is_recent
from shipgauge.operators.incident_links import WINDOW_HOURS, flag_failed_deployments

_COUNT_COLUMNS = ("total_deployments", "deployments_with_incidents")


def failure_counts(
    deployments: DataFrame,
    incidents: DataFrame,
    by: Sequence[Column | str] = (),
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Compute ``total_deployments`` and ``deployments_with_incidents`` per group."""
    return (
        flag_failed_deployments(deployments, incidents, window_hours)
        .groupBy(*by)
        .agg(
            count("*").alias("total_deployments"),
            count_if(col("has_incident") == 1).alias("deployments_with_incidents"),
        )
    )


def roll_up_failure_counts(
    counts: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Roll up precomputed :func:`failure_counts` to a coarser grain."""
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return counts.groupBy(*by).agg(*sums)


def with_failure_rate(counts: DataFrame) -> DataFrame:
    """Add the unrounded ``cfr_percent`` to the result of :func:`failure_counts`."""
    rate = percent("deployments_with_incidents", "total_deployments")
    return counts.withColumn("cfr_percent", rate)


def change_failure_rate(
    deployments: DataFrame,
    incidents: DataFrame,
    by: Sequence[str] = (),
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Compute the counts and unrounded ``cfr_percent`` per group over all input deployments."""
    return with_failure_rate(failure_counts(deployments, incidents, by, window_hours))


def cfr_tier(rates: DataFrame) -> DataFrame:
    """Add ``tier`` to the result of :func:`change_failure_rate`."""
    tier = failure_tier("deployments_with_incidents", "total_deployments", CFR_TIERS)
    return rates.withColumn("tier", tier)


def _with_percentage(counts: DataFrame) -> DataFrame:
    rate = rounded_percent("deployments_with_incidents", "total_deployments")
    return counts.withColumn("cfr_percentage", rate)


def release_failure_rates(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Compute the counts and ``cfr_percentage`` of releases per date and repository."""
    by = [day_of("created_at").alias("date"), "repository"]
    releases = deployments.filter(is_release())
    return _with_percentage(failure_counts(releases, incidents, by, window_hours))


def daily_change_failure_rate(
    deployments: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    days: int = 30,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return :func:`release_failure_rates` for the last ``days`` days, newest date first."""
    # An incident never precedes its deployment, so the same bound prunes both scans.
    in_window = is_recent("created_at", as_of, days=days)
    rates = release_failure_rates(
        deployments.filter(in_window), incidents.filter(in_window), window_hours
    )
    return rates.orderBy(desc("date"), "repository")


def counts_by_recent_release(
    deployments: DataFrame, incidents: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute :func:`failure_counts` for all deployments at the coarsest grain daily rates allow.

    Releases in the last ``days`` days are grouped by date and repository. All other deployments
    are aggregated into one row with a null date and repository.
    """
    is_recent_release = is_release() & is_recent("created_at", as_of, days=days)
    group_columns = {"date": day_of("created_at"), "repository": col("repository")}
    by = [
        when(is_recent_release, column).alias(name)
        for name, column in group_columns.items()
    ]
    return failure_counts(deployments, incidents, by)


def daily_rates_from_counts(counts: DataFrame) -> DataFrame:
    """Derive :func:`daily_change_failure_rate` from :func:`counts_by_recent_release` output."""
    return _with_percentage(counts.dropna(subset="date")).orderBy(
        desc("date"), "repository"
    )


def rolling_change_failure_rate(
    deployments: DataFrame,
    incidents: DataFrame,
    days: int = 30,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Compute the failure rate over the trailing ``days`` days per repository and release date.

    The window runs over daily counts, so even the busiest repository has only one row per date.
    """
    trailing_window = (
        Window.partitionBy("repository")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    totals = release_failure_rates(deployments, incidents, window_hours).select(
        "repository",
        "date",
        *(F.sum(name).over(trailing_window).alias(name) for name in _COUNT_COLUMNS),
    )
    return _with_percentage(totals)
