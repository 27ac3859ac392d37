"""Measures shown as KPI cards on the dashboard's four detail pages."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from shipgauge.functions import tiers
from shipgauge.functions.ratios import percent, ratio
from shipgauge.functions.states import is_release
from shipgauge.functions.times import MINUTES_PER_HOUR, day_of
from shipgauge.operators.dashboard import DeliveryTables, hour_quantiles
from shipgauge.operators.frames import outer_join_all
from shipgauge.operators.frequency import days_spanned, outcome_counts
from shipgauge.operators.incident_links import (
    flag_failed_deployments,
    linked_incidents,
    recovery_minutes,
)
from shipgauge.operators.lead_statistics import count_commits
from shipgauge.operators.lead_times import commit_overlap
from shipgauge.operators.quantiles import MEDIAN
from shipgauge.operators.restores import restore_minutes

# The measures that define the four metrics. The other cards are this library's own additions.
STANDARD_MEASURES = (
    "Total Deployments",
    "Daily Deployment Rate",
    "Median Lead Time (Hours)",
    "Performance Level",
    "Deployments With Incidents",
    "CFR %",
    "CFR Category",
    "Median MTTR (Hours)",
)


def _measures_by_page() -> dict[str, tuple[dict[str, Column], dict[str, Column]]]:
    """Return the numeric measures and the tier label for each dashboard page."""
    return {
        "Deployment Frequency": (
            {
                "Total Deployments": col("deployments"),
                "Successful Deployments": col("successful"),
                "Failed Deployments": col("failed"),
                "Success Rate %": percent("successful", "deployments"),
                "Active Days": col("active_days"),
                "Daily Deployment Rate": ratio("deployments", "active_days"),
            },
            {"Frequency Level": tiers.frequency_tier("deployments", "calendar_days")},
        ),
        "Lead Time for Changes": (
            {
                "Total Pull Requests": col("pull_requests"),
                "Deployed Pull Requests": col("deployed_pull_requests"),
                "Deployed Pull Requests %": percent(
                    "deployed_pull_requests", "pull_requests"
                ),
                "Median Lead Time (Hours)": col("median_lead_hours"),
                "P75 Lead Time (Hours)": col("p75_lead_hours"),
                "P90 Lead Time (Hours)": col("p90_lead_hours"),
            },
            {
                "Performance Level": tiers.lead_tier(
                    "median_lead_hours", tiers.LEAD_TIME_TIERS
                )
            },
        ),
        "Change Failure Rate": (
            {
                "Deployments With Incidents": col("followed"),
                "CFR %": percent("followed", "deployments"),
                "Releases": col("releases"),
                "Releases With Incidents": col("followed_releases"),
                "Release CFR %": percent("followed_releases", "releases"),
                "Linked Incidents": col("linked"),
            },
            {
                "CFR Category": tiers.failure_tier(
                    "followed", "deployments", tiers.CFR_TIERS
                )
            },
        ),
        "Time to Restore": (
            {
                "Total Incidents": col("incidents"),
                "Restored Incidents": col("restored"),
                "Unrestored Incidents": col("incidents") - col("restored"),
                "Median MTTR (Hours)": col("median_restore_hours"),
                "Mean MTTR (Hours)": col("mean_restore_hours"),
                "Median Deployment MTTR (Hours)": col("median_recovery_hours"),
            },
            {"MTTR Level": tiers.restore_tier("median_restore_hours")},
        ),
    }


def dashboard_measures(tables: DeliveryTables) -> DataFrame:
    """Return the 28 dashboard cards, seven per page, with a numeric ``value`` or a tier ``label``.

    ``is_standard`` marks the eight ``STANDARD_MEASURES``.
    """
    deployments, pull_requests, incidents = tables
    has_incident = col("has_incident") == 1
    day = day_of("created_at")
    restore_times = restore_minutes(incidents)
    fractions = MEDIAN | {"p75": Fraction(3, 4), "p90": Fraction(9, 10)}
    aggregates = [
        flag_failed_deployments(deployments, incidents).agg(
            *outcome_counts("deployments", "successful", "failed"),
            count_distinct(day).alias("active_days"),
            days_spanned(day).alias("calendar_days"),
            count_if(has_incident).alias("followed"),
            count_if(is_release()).alias("releases"),
            count_if(is_release() & has_incident).alias("followed_releases"),
        ),
        commit_overlap(pull_requests, deployments),
        incidents.agg(count("*").alias("incidents")),
        restore_times.agg(
            count("*").alias("restored"),
            (avg("minutes") / MINUTES_PER_HOUR).alias("mean_restore_hours"),
        ),
        linked_incidents(incidents, deployments).agg(count("*").alias("linked")),
        hour_quantiles(
            [],
            fractions,
            lead=count_commits(pull_requests, deployments).lead_minutes(
                fractions=fractions
            ),
            restore=restore_times,
            recovery=recovery_minutes(deployments, incidents),
        ),
    ]
    cards = []
    for page, (values, labels) in _measures_by_page().items():
        measures = {
            name: (value.cast("double"), lit(None)) for name, value in values.items()
        }
        measures |= {name: (lit(None), label) for name, label in labels.items()}
        cards += (
            struct(
                lit(page).alias("page"),
                lit(name).alias("measure"),
                value.alias("value"),
                label.alias("label"),
                lit(name in STANDARD_MEASURES).alias("is_standard"),
            )
            for name, (value, label) in measures.items()
        )
    return outer_join_all(aggregates, []).select(inline(array(*cards)))
