"""Time to restore service. Durations count minute boundaries crossed; negative values are kept."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shipgauge.functions.issues import distinct_labels, parse_labels
from shipgauge.functions.ratios import rounded_hours, integer_divide
from shipgauge.functions.states import has_failed, has_finished, is_restored
from shipgauge.functions.tiers import restore_tier
from shipgauge.functions.times import (
    MINUTES_PER_HOUR,
    day_of,
    minutes_between,
    timestamp_literal,
)
from shipgauge.operators.frames import outer_join_all
from shipgauge.operators.incident_links import WINDOW_HOURS, recovery_minutes
from shipgauge.operators.quantiles import weighted_quantiles
from shipgauge.operators.timelines import with_running_values


def restore_times(incidents: DataFrame) -> DataFrame:
    """Return restored incidents with ``restore_minutes``, the time from opening to closing."""
    minutes = minutes_between("created_at", "closed_at")
    return incidents.filter(is_restored()).withColumn("restore_minutes", minutes)


def restore_minutes(incidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return restore times as ``minutes`` and ``weight`` columns for :func:`weighted_quantiles`."""
    return restore_times(incidents).select(
        *by,
        col("restore_minutes").alias("minutes"),
        lit(1).cast("bigint").alias("weight"),
    )


def restore_time_by_repository(incidents: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum restore time per repository, slowest first.

    The mean is truncated to whole minutes.
    """
    mean = integer_divide(F.sum("restore_minutes"), count("*"))
    return (
        restore_times(incidents)
        .groupBy("repository")
        .agg(
            count("*").alias("closed_incidents"),
            mean.alias("avg_restore_minutes"),
            rounded_hours(mean).alias("avg_restore_hours"),
            F.min("restore_minutes").alias("min_restore_minutes"),
            F.max("restore_minutes").alias("max_restore_minutes"),
        )
        .orderBy(desc("avg_restore_minutes"), "repository")
    )


def median_restore_time(incidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total and restored incident counts, and median and mean restore hours, per group."""
    minutes = when(is_restored(), minutes_between("created_at", "closed_at"))
    counts = incidents.groupBy(*by).agg(
        count("*").alias("incidents"),
        count(minutes).alias("closed_incidents"),
        avg(minutes).alias("mean"),
    )
    medians = weighted_quantiles(
        restore_minutes(incidents, by), by, "minutes", "weight"
    )
    return outer_join_all([counts, medians], by).select(
        *by,
        "incidents",
        "closed_incidents",
        (col("median") / MINUTES_PER_HOUR).alias("median_restore_hours"),
        (col("mean") / MINUTES_PER_HOUR).alias("mean_restore_hours"),
    )


def restore_time_tier(medians: DataFrame) -> DataFrame:
    """Add ``tier`` to the result of :func:`median_restore_time`."""
    return medians.withColumn("tier", restore_tier("median_restore_hours"))


def restore_time_by_label(incidents: DataFrame) -> DataFrame:
    """Compute counts and median hours per lowercased label. An incident counts once per label."""
    labelled = incidents.withColumn(
        "label", explode(distinct_labels(parse_labels("labels")))
    )
    return median_restore_time(labelled, ["label"]).drop("mean_restore_hours")


def deployment_restore_time(
    deployments: DataFrame,
    incidents: DataFrame,
    by: Sequence[str] = (),
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Compute the median hours from a deployment to the closing of the incidents that followed it.

    Every linked pair counts, so an incident counts once per linked deployment. Unlike the standard
    restore time, this includes how long the failure went unreported.
    """
    minutes = recovery_minutes(deployments, incidents, by, window_hours)
    return weighted_quantiles(minutes, by, "minutes", "weight").select(
        *by,
        col("count").alias("pairs"),
        (col("median") / MINUTES_PER_HOUR).alias("median_restore_hours"),
    )


def _effective_end_time(as_of: datetime) -> Column:
    return when(is_restored(), col("closed_at")).otherwise(timestamp_literal(as_of))


def incident_timeline(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Return each incident with its duration (age at ``as_of`` if unrestored), newest first."""
    return incidents.select(
        "repository",
        "issue_number",
        "title",
        "product",
        "state",
        "url",
        "created_at",
        "closed_at",
        is_restored().alias("restored"),
        minutes_between("created_at", _effective_end_time(as_of)).alias(
            "duration_minutes"
        ),
    ).orderBy(desc("created_at"), "repository", "issue_number")


def outage_episodes(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Merge each repository's overlapping or adjacent incident intervals into outages.

    Unrestored incidents end at ``as_of``, and end times are clamped to no earlier than the start.
    A new outage begins when an incident opens while the running count of open incidents is zero.
    """
    is_open_event = col("change") == 1
    end_time = greatest("created_at", _effective_end_time(as_of))
    deltas = (
        incidents.withColumn("change", explode(lit([1, -1])))
        .groupBy(
            "repository",
            when(is_open_event, col("created_at")).otherwise(end_time).alias("at"),
        )
        .agg(
            F.sum("change").alias("change"),
            count_if(is_open_event).alias("opened"),
            bool_or(~is_restored()).alias("unrestored"),
        )
    )
    open_counts = with_running_values(
        deltas, ["repository"], ["at"], sums={"open": "change"}
    )
    with_starts = open_counts.withColumn(
        "begins", when(col("open") == col("change"), col("at"))
    )
    return (
        with_running_values(
            with_starts, ["repository"], ["at"], latest={"started_at": "begins"}
        )
        .groupBy("repository", "started_at")
        .agg(
            F.max("at").alias("ended_at"),
            F.sum("opened").alias("incidents"),
            bool_or("unrestored").alias("ongoing"),
        )
        .withColumn("duration_minutes", minutes_between("started_at", "ended_at"))
    )


def failed_deployment_recovery(deployments: DataFrame) -> DataFrame:
    """Return each run of consecutive failures and its recovery, per repository and environment.

    Unfinished deployments are ignored and do not break a run. Failures are grouped by the next
    successful deployment, which is null if there is none yet.
    """
    by = ["repository", "environment"]
    order_cols = ["created_at", "deployment_id"]
    success = when(~has_failed(), struct(*order_cols)).alias("success")
    finished = deployments.filter(has_finished()).select(*by, *order_cols, success)
    return (
        with_running_values(
            finished, by, order_cols, latest={"recovery": "success"}, newest_first=True
        )
        .filter(col("success").isNull())
        .groupBy(*by, "recovery")
        .agg(F.min(struct(*order_cols)).alias("first"), count("*").alias("failures"))
        .select(
            *by,
            col("first.deployment_id").alias("failed_deployment_id"),
            col("first.created_at").alias("failed_at"),
            "failures",
            col("recovery.deployment_id").alias("recovery_deployment_id"),
            col("recovery.created_at").alias("recovered_at"),
            minutes_between("first.created_at", "recovery.created_at").alias(
                "recovery_minutes"
            ),
        )
    )


def _oldest_open_per_day(intervals: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute ``oldest_open_at`` per repository and date, at a cost proportional to the output.

    Only the oldest incident per end date matters, so a repository has at most one candidate per
    date. A candidate is the oldest open incident from when all older ones end until its own end.
    """
    candidates = intervals.groupBy(
        "repository", least("ends_on", as_of_date).alias("until")
    ).agg(F.min("created_at").alias("oldest_open_at"))
    window = Window.partitionBy("repository").orderBy("oldest_open_at", "until")
    max_previous_end = F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    date_ranges = candidates.withColumn(
        "since", greatest(day_of("oldest_open_at"), max_previous_end)
    )
    num_days = datediff("until", "since")
    days = date_ranges.filter(num_days > 0).withColumn(
        "day", explode(sequence(lit(0), num_days - 1))
    )
    return days.select(
        "repository", date_add("since", "day").alias("date"), "oldest_open_at"
    )


def incident_backlog(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Count opened, restored and still-open incidents per repository and full day before ``as_of``.

    Days without activity are included if there is a ``backlog``. End times are clamped to no
    earlier than the start, and unrestored incidents stay open indefinitely.
    """
    as_of_date = day_of(timestamp_literal(as_of))
    end_date = when(is_restored(), day_of(greatest("created_at", "closed_at")))
    intervals = incidents.select("repository", "created_at", end_date.alias("ends_on"))
    events = posexplode(array(day_of("created_at"), "ends_on")).alias("ends", "date")
    daily_counts = (
        intervals.select("repository", events)
        .filter(col("date") < as_of_date)
        .groupBy("repository", "date")
        .agg(F.sum(1 - col("ends")).alias("opened"), F.sum("ends").alias("restored"))
    )
    days = outer_join_all(
        [daily_counts, _oldest_open_per_day(intervals, as_of_date)],
        ["repository", "date"],
    )
    running_window = Window.partitionBy("repository").orderBy("date")
    backlog = (
        F.sum(col("opened") - col("restored")).over(running_window).alias("backlog")
    )
    return days.fillna(0).select(*daily_counts.columns, backlog, "oldest_open_at")
