"""Deployment frequency and outcome metrics. String grouping keys are compared exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shipgauge.functions.ratios import percent, ratio, rounded_percent
from shipgauge.functions.states import has_failed, has_succeeded
from shipgauge.functions.tiers import frequency_tier
from shipgauge.functions.times import day_of, is_recent, timestamp_literal, period_start
from shipgauge.operators.frames import unpivot_values

# 2**14 registers give distinct counts a standard error of about 0.8 percent.
_SKETCH_BITS = 14

_ALL = "*"
_NUM_PARTS = 4_096


def outcome_counts(total: str, successful: str, failed: str) -> list[Column]:
    """Return total, successful and failed count aggregates with the given aliases.

    Unfinished deployments count only toward the total.
    """
    return [
        count("*").alias(total),
        count_if(has_succeeded()).alias(successful),
        count_if(has_failed()).alias(failed),
    ]


def days_spanned(date: Column) -> Column:
    """Return an aggregate for the number of days from the first date to the last, inclusive."""
    return datediff(F.max(date), F.min(date)) + 1


def daily_deployment_metrics(
    deployments: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Count total, successful and failed deployments per date, repository and environment."""
    if since is not None:
        deployments = deployments.filter(col("created_at") >= timestamp_literal(since))
    return deployments.groupBy(
        day_of("created_at").alias("date"), "repository", "environment"
    ).agg(
        *outcome_counts(
            "total_deployments", "successful_deployments", "failed_deployments"
        )
    )


def deployment_counts(deployments: DataFrame) -> DataFrame:
    """Count all deployments per repository and environment, largest count first."""
    return (
        deployments.groupBy("repository", "environment")
        .agg(count("*").alias("total_deployments"))
        .orderBy(desc("total_deployments"), "repository", "environment")
    )


def deployment_outcomes(
    deployments: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Count recent deployments and outcomes per repository and environment, largest count first."""
    return (
        deployments.filter(is_recent("created_at", as_of, days=days))
        .groupBy("repository", "environment")
        .agg(*outcome_counts("deployment_count", "successful", "failed"))
        .orderBy(desc("deployment_count"), "repository", "environment")
    )


def deployment_success_rate(
    deployments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute successes and failures as percentages of all deployments in each group."""
    aggregates = outcome_counts("total_deployments", "successful", "failed")
    counts = deployments.groupBy(*by).agg(*aggregates)
    return counts.withColumns(
        {
            "success_percent": rounded_percent("successful", "total_deployments"),
            "failure_percent": rounded_percent("failed", "total_deployments"),
        }
    )


def deployment_trend(
    deployments: DataFrame, grains: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Count deployments per period at each grain. Periods with no deployments are omitted."""
    periods = {grain: period_start("date", grain) for grain in grains}
    return (
        deployments.groupBy(day_of("created_at").alias("date"))
        .count()
        .select(unpivot_values(periods, "grain", "period_start"), "count")
        .groupBy("grain", "period_start")
        .agg(F.sum("count").alias("deployments"))
    )


def deployment_share(
    deployments: DataFrame, dimensions: Sequence[str] = ("repository", "environment")
) -> DataFrame:
    """Compute the deployment count and percentage of the total for each value of each dimension."""
    dimension_columns = {name: col(name) for name in dimensions} | {_ALL: lit(None)}
    counts = (
        deployments.select(unpivot_values(dimension_columns, "dimension", "name"))
        .groupBy("dimension", "name")
        .agg(count("*").alias("deployments"))
    )
    # Replicate the grand total to every hash bucket to avoid a second scan.
    is_total = col("dimension") == _ALL
    bucket = pmod(F.hash("name"), lit(_NUM_PARTS))
    buckets = when(is_total, sequence(lit(0), lit(_NUM_PARTS - 1))).otherwise(
        array(bucket)
    )
    return (
        counts.withColumn("part", explode(buckets))
        .withColumn("total", F.max("deployments").over(Window.partitionBy("part")))
        .filter(~is_total)
        .select(*counts.columns, percent("deployments", "total").alias("share_percent"))
    )


def daily_deployment_rate(deployments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute deployments per active day and per calendar day.

    ``daily_rate`` divides by the group's own ``active_days`` and so is never below 1.
    ``calendar_rate`` divides by the ``calendar_days`` that the whole input spans.
    """
    date = day_of("created_at")
    return (
        deployments.groupBy(*by)
        .agg(
            count("*").alias("total_deployments"),
            count_distinct(date).alias("active_days"),
        )
        .withColumn("calendar_days", deployments.agg(days_spanned(date)).scalar())
        .withColumn("daily_rate", ratio("total_deployments", "active_days"))
        .withColumn("calendar_rate", ratio("total_deployments", "calendar_days"))
    )


def deployment_frequency_tier(rates: DataFrame) -> DataFrame:
    """Add ``tier`` to the result of :func:`daily_deployment_rate`, based on the calendar rate."""
    return rates.withColumn(
        "tier", frequency_tier("total_deployments", "calendar_days")
    )


def approx_deployment_reach(deployments: DataFrame, days: int = 30) -> DataFrame:
    """Estimate rolling distinct counts of repositories, commits and deployers per active date.

    Each row covers a window of ``days`` days ending on its date. Deployments are scanned once to
    build daily HyperLogLog sketches, and only those sketches are merged for each window.
    """
    source_columns = {
        "unique_repos": "repository",
        "unique_commits": "commit_sha",
        "unique_creators": "creator",
    }

    def build_sketch(name: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS)

    sketches = (
        build_sketch(column).alias(name) for name, column in source_columns.items()
    )
    return (
        deployments.groupBy(day_of("created_at").alias("day"))
        .agg(count("*").alias("count"), *sketches)
        .withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("day", "age").alias("date"))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("count").alias("total_deployments"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_columns
            ),
        )
        .filter(col("least_age") == 0)
        .drop("least_age")
    )
