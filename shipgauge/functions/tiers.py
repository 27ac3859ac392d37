"""Performance tiers for the four delivery metrics.

Rates are compared as exact fractions, so 3 failures in 20 deployments is exactly 15 percent.
Metrics with no underlying records get the ``No Data`` tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from shipgauge.functions.times import ColumnOrName, as_column

# Tier names from best to worst: short names, then the labels on the dashboard's detail pages.
NO_DATA = "No Data"
TIERS = ("Elite", "High", "Medium", "Low")
LEAD_TIME_TIERS = (
    "Elite (<1 day)",
    "High (1-7 days)",
    "Medium (1 week-1 month)",
    "Low (>1 month)",
)
CFR_TIERS = ("Elite (0-5%)", "High (5-10%)", "Medium (10-15%)", "Low (>15%)")

# Upper bounds of the Elite, High and Medium tiers.
DAYS_PER_DEPLOYMENT_LIMITS = (1, 30, 180)
LEAD_HOURS_LIMITS = (24, 168, 720)
CFR_PERCENT_LIMITS = (5, 10, 15)
RESTORE_HOURS_LIMITS = (1, 24, 168)


def _first_matching_tier(
    is_empty: Column, conditions: Sequence[Column], names: Sequence[str]
) -> Column:
    tier = when(is_empty, NO_DATA)
    for condition, name in zip(conditions, names[:-1], strict=True):
        tier = tier.when(condition, name)
    return tier.otherwise(names[-1])


def frequency_tier(
    deployment_count: ColumnOrName, calendar_days: ColumnOrName
) -> Column:
    """Classify deployment frequency. Elite requires more than one a day; other bounds are inclusive."""
    count = as_column(deployment_count)
    days = as_column(calendar_days)
    elite_limit, *other_limits = DAYS_PER_DEPLOYMENT_LIMITS
    conditions = [
        count * elite_limit > days,
        *(count * limit >= days for limit in other_limits),
    ]
    return _first_matching_tier(count == 0, conditions, TIERS)


def lead_tier(median_hours: ColumnOrName, names: Sequence[str] = TIERS) -> Column:
    hours = as_column(median_hours)
    return _first_matching_tier(
        hours.isNull(), [hours < limit for limit in LEAD_HOURS_LIMITS], names
    )


def failure_tier(
    deployments_with_incidents: ColumnOrName,
    deployment_count: ColumnOrName,
    names: Sequence[str] = TIERS,
) -> Column:
    failed = as_column(deployments_with_incidents)
    total = as_column(deployment_count)
    conditions = [failed * 100 <= total * limit for limit in CFR_PERCENT_LIMITS]
    return _first_matching_tier(total == 0, conditions, names)


def restore_tier(median_hours: ColumnOrName) -> Column:
    hours = as_column(median_hours)
    return _first_matching_tier(
        hours.isNull(), [hours < limit for limit in RESTORE_HOURS_LIMITS], TIERS
    )
