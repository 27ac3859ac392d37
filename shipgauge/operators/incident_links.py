"""Link incidents to the deployments that preceded them.

An incident links to every deployment in its repository created 0 to ``window_hours`` before it,
inclusive. Joining on repository alone would compare every deployment in a monorepo with every
incident. Timestamps are therefore bucketed by the window length, so matching rows fall in the same
or adjacent buckets. Operators that do not return pairs never materialize them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from shipgauge.functions.ratios import percent, rounded_hours
from shipgauge.functions.states import is_production, is_release, is_restored
from shipgauge.functions.times import (
    MINUTES_PER_HOUR,
    hours_between,
    is_recent,
    minute_index,
    minutes_between,
    span,
    time_bucket,
)
from shipgauge.operators.frames import top_n, top_n_per_group
from shipgauge.operators.skew import (
    two_sided_salted_join,
    salted_lookup_join,
    salted_conditional_left_join,
)
from shipgauge.operators.timelines import as_of_join

WINDOW_HOURS = 24

_BUCKET_KEY = ("repository", "_bucket")


def _assign_time_buckets(
    df: DataFrame, time_col: str, window_hours: int, shifts: Sequence[int] = ()
) -> DataFrame:
    """Add a ``_bucket`` column. With ``shifts``, replicate each row once per bucket offset."""
    if window_hours < 1:
        raise ValueError(f"the window must last at least an hour, not {window_hours}")
    bucket = time_bucket(time_col, window_hours)
    if not shifts:
        return df.withColumn("_bucket", bucket)
    exploded_df = df.withColumn("_shift", explode(lit(list(shifts))))
    return exploded_df.withColumn("_bucket", bucket + col("_shift"))


def _is_linked(window_hours: int) -> Column:
    deployment_time = col("deployment_time")
    return col("incident_time").between(
        deployment_time, deployment_time + span(hours=window_hours)
    )


def _with_incident_flag(
    deployments: DataFrame,
    incidents: DataFrame,
    window_hours: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``has_incident``, with one row per deployment and ``per`` group of candidate incidents.

    Only two timestamps per bucket are needed. A deployment is flagged if the latest incident in its
    own bucket is at or after it, or the earliest incident in the next bucket is within the window.
    """
    created_at = col("created_at")
    shift = col("_shift")
    bucket_bounds = (
        _assign_time_buckets(incidents, "created_at", window_hours, shifts=(0, -1))
        .groupBy(*_BUCKET_KEY, *per)
        .agg(
            F.max(when(shift == 0, created_at)).alias("_last_here"),
            F.min(when(shift != 0, created_at)).alias("_first_next"),
        )
    )
    has_incident = (col("_last_here") >= created_at) | (
        col("_first_next") <= created_at + span(hours=window_hours)
    )
    bucketed_df = _assign_time_buckets(deployments, "created_at", window_hours)
    return salted_lookup_join(
        bucketed_df, bucket_bounds, _BUCKET_KEY, ["deployment_id"]
    ).select(
        *deployments.columns,
        *per,
        when(has_incident, 1).otherwise(0).alias("has_incident"),
    )


def flag_failed_deployments(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Add ``has_incident`` to each deployment: 1 if any incident links to it, else 0."""
    return _with_incident_flag(deployments, incidents, window_hours)


def linked_deployments(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return one row per deployment that has at least one linked incident."""
    flagged_df = flag_failed_deployments(deployments, incidents, window_hours)
    return flagged_df.filter(col("has_incident") == 1).drop("has_incident")


def linked_incidents(
    incidents: DataFrame, deployments: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return one row per incident that has at least one linked deployment."""
    created_at = col("created_at")
    shift = col("_shift")
    bucket_bounds = (
        _assign_time_buckets(deployments, "created_at", window_hours, shifts=(0, 1))
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.min(when(shift == 0, created_at)).alias("_first_here"),
            F.max(when(shift != 0, created_at)).alias("_last_before"),
        )
    )
    has_deployment = (col("_first_here") <= created_at) | (
        col("_last_before") >= created_at - span(hours=window_hours)
    )
    bucketed_df = _assign_time_buckets(incidents, "created_at", window_hours)
    candidates = salted_lookup_join(
        bucketed_df, bucket_bounds, _BUCKET_KEY, ["issue_number"], "inner"
    )
    return candidates.filter(has_deployment).select(*incidents.columns)


def _left_join_incidents(
    deployments: DataFrame, incidents: DataFrame, window_hours: int
) -> DataFrame:
    """Left join bucketed deployments to their linked incidents.

    A deployment with any match must match the latest incident in its own bucket or the earliest in
    the next, so these two boundary incidents are enough to detect unmatched deployments.
    """
    incident_time = col("incident_time")
    same_bucket = col("_shift") == 0
    row_id = xxhash64("issue_number", incident_time)
    boundary_ids = max_by(row_id, when(same_bucket, incident_time)), min_by(
        row_id, when(~same_bucket, incident_time)
    )
    return salted_conditional_left_join(
        deployments,
        incidents,
        _BUCKET_KEY,
        _is_linked(window_hours),
        ["deployment_id"],
        row_id,
        boundary_ids,
    )


def incident_pairs(
    deployments: DataFrame,
    incidents: DataFrame,
    window_hours: int = WINDOW_HOURS,
    keep_unlinked: bool = False,
) -> DataFrame:
    """Return one row per linked pair, plus unmatched deployments if ``keep_unlinked`` is set.

    Renames the two ``created_at`` columns to ``deployment_time`` and ``incident_time``, and adds
    ``minutes_after_deployment``. The only other column the inputs may share is ``repository``.
    """
    deployments_df = _assign_time_buckets(deployments, "created_at", window_hours)
    incidents_df = _assign_time_buckets(
        incidents, "created_at", window_hours, shifts=(0, -1)
    )
    deployments_df = deployments_df.withColumnRenamed("created_at", "deployment_time")
    incidents_df = incidents_df.withColumnRenamed("created_at", "incident_time")
    if keep_unlinked:
        pairs = _left_join_incidents(deployments_df, incidents_df, window_hours)
    else:
        candidates = two_sided_salted_join(
            deployments_df,
            incidents_df,
            _BUCKET_KEY,
            (["deployment_id"], ["issue_number"]),
        )
        pairs = candidates.filter(_is_linked(window_hours))
    return pairs.drop("_bucket", "_shift").withColumn(
        "minutes_after_deployment", minutes_between("deployment_time", "incident_time")
    )


def deployment_incidents(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return all linked pairs, regardless of deployment environment or status."""
    deployment_cols = ["deployment_id", "repository", "environment", "status"]
    column_mapping = {
        name: f"incident_{name}" for name in ("title", "state", "closed_at")
    }
    incident_details = incidents.select(
        "repository", "issue_number", "created_at", "product", *column_mapping
    )
    pairs = incident_pairs(
        deployments.select(*deployment_cols, "created_at"),
        incident_details.withColumnsRenamed(column_mapping),
        window_hours,
    )
    return pairs.select(
        *deployment_cols,
        "deployment_time",
        "issue_number",
        "incident_title",
        "product",
        "incident_state",
        "incident_time",
        "incident_closed_at",
        "minutes_after_deployment",
    )


def cfr_analysis(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Left join releases to their linked incidents, with nulls for releases that have none."""
    releases = deployments.filter(is_release()).select(
        "deployment_id",
        "repository",
        "environment",
        "created_at",
        "status",
        col("creator").alias("deployer"),
    )
    detail_cols = ("title", "product", "state", "labels", "creator")
    incident_details = incidents.select(
        "repository",
        "issue_number",
        "created_at",
        *(col(name).alias(f"incident_{name}") for name in detail_cols),
    )
    return incident_pairs(
        releases, incident_details, window_hours, keep_unlinked=True
    ).select(
        "deployment_id",
        "repository",
        "environment",
        "deployment_time",
        "status",
        "deployer",
        concat("repository", lit("#"), "issue_number").alias("incident_id"),
        "issue_number",
        "incident_title",
        "incident_product",
        "incident_time",
        "incident_state",
        "incident_labels",
        "incident_creator",
        "minutes_after_deployment",
        rounded_hours("minutes_after_deployment").alias("hours_after_deployment"),
    )


def production_incident_links(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Left join production deployments of any status to their incidents, newest deployment first."""
    production_deployments = deployments.filter(is_production())
    pairs = incident_pairs(
        production_deployments.select("deployment_id", "repository", "created_at"),
        incidents.select("repository", "issue_number", "created_at", "title"),
        window_hours,
        keep_unlinked=True,
    )
    return pairs.select(
        "repository",
        "deployment_time",
        "issue_number",
        col("title").alias("incident_title"),
        "incident_time",
        hours_between("deployment_time", "incident_time").alias("hours_after_deploy"),
    ).orderBy(desc("deployment_time"), "repository", "issue_number")


def recent_incident_pairs(
    deployments: DataFrame,
    incidents: DataFrame,
    as_of: datetime,
    days: int = 7,
    n: int = 10,
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return the top ``n`` recent linked pairs, ordered by newest deployment, then oldest incident.

    Deployments are pruned before the join. A candidate must be linked, no older than the ``n``-th
    newest linked deployment, and among the ``n`` lowest IDs for its repository and timestamp.
    """
    recent_deployments = deployments.filter(
        is_recent("created_at", as_of, days=days)
    ).select("repository", "deployment_id", "environment", "created_at")
    recent_incidents = incidents.filter(
        is_recent("created_at", as_of, days=days)
    ).select("repository", "issue_number", "title", "product", "created_at")
    linked_df = linked_deployments(recent_deployments, recent_incidents, window_hours)
    cutoff = (
        linked_df.orderBy(desc("created_at")).limit(n).agg(F.min("created_at")).scalar()
    )
    candidates = top_n_per_group(
        linked_df.filter(col("created_at") >= cutoff),
        ["repository", "created_at"],
        ["deployment_id"],
        n,
    )
    pairs = incident_pairs(candidates, recent_incidents, window_hours).select(
        "repository",
        "deployment_id",
        "environment",
        "deployment_time",
        "issue_number",
        col("title").alias("incident_title"),
        "product",
        "incident_time",
        "minutes_after_deployment",
    )
    order_by = [
        desc("deployment_time"),
        "incident_time",
        "deployment_id",
        "issue_number",
    ]
    return top_n(pairs, order_by, n)


def incident_preceding_deployment(
    incidents: DataFrame, deployments: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return each incident with its latest linked release and its count of linked releases.

    The count is a running sum: +1 when a release is created and -1 just after its window ends.
    """
    created_at = col("created_at")
    expires_at = created_at + span(hours=window_hours) + expr("INTERVAL 1 MICROSECOND")
    is_window_start = col("candidates") == 1
    events = (
        linked_deployments(deployments.filter(is_release()), incidents, window_hours)
        .withColumn("candidates", explode(lit([1, -1])))
        .select(
            "repository",
            "candidates",
            when(is_window_start, created_at)
            .otherwise(expires_at)
            .alias("incident_time"),
            when(is_window_start, struct("deployment_id", "created_at")).alias(
                "release"
            ),
        )
    )
    joined_df = as_of_join(
        incidents.select(
            "repository", "issue_number", created_at.alias("incident_time")
        ),
        events,
        ["repository"],
        "incident_time",
        spread_by=["issue_number"],
        sums=["candidates"],
        nearest=["release"],
    )
    release = when(col("candidates") > 0, col("release"))
    return joined_df.select(
        "repository",
        "issue_number",
        "incident_time",
        "candidates",
        release["deployment_id"].alias("deployment_id"),
        release["created_at"].alias("deployment_time"),
        minutes_between(release["created_at"], "incident_time").alias(
            "minutes_after_deployment"
        ),
    )


def cfr_by_product(
    deployments: DataFrame, incidents: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Compute the change failure rate per incident product, as a percentage of all deployments.

    Incidents without a product form a separate group.
    """
    flagged_df = _with_incident_flag(
        deployments, incidents, window_hours, per=["product"]
    )
    return (
        flagged_df.filter(col("has_incident") == 1)
        .groupBy("product")
        .agg(count("*").alias("deployments_with_incidents"))
        .withColumn("total_deployments", deployments.agg(count("*")).scalar())
        .withColumn(
            "cfr_percent", percent("deployments_with_incidents", "total_deployments")
        )
    )


def _expand_deployment_join_keys(
    deployments: DataFrame, window_hours: int
) -> DataFrame:
    """Emit two rows per deployment, one keyed by time bucket and one (``at_edge``) by minute.

    Only the ``at_edge`` row sets ``deployment_time``, for exact checks at the window boundaries.
    """
    minute = minute_index("created_at")
    created_at = col("created_at")
    at_edge = col("at_edge")
    return deployments.withColumn("at_edge", explode(lit([False, True]))).withColumns(
        {
            "place": when(at_edge, minute).otherwise(
                time_bucket("created_at", window_hours)
            ),
            "minute": minute,
            "deployment_time": when(at_edge, created_at),
        }
    )


def recovery_minutes(
    deployments: DataFrame,
    incidents: DataFrame,
    group_cols: Sequence[str] = (),
    window_hours: int = WINDOW_HOURS,
) -> DataFrame:
    """Return ``minutes`` from deployment to incident closure, with the pair count as ``weight``.

    ``group_cols`` lists the deployment columns to keep. Deployments in the same minute have the same
    duration, so they are pre-aggregated and each incident joins to one count per minute of its
    window, regardless of deployment volume. Exact timestamps are compared only in the window's
    first and last minute.
    """
    group_keys = ["repository", *(name for name in group_cols if name != "repository")]
    incidents = incidents.filter(is_restored())
    minute = col("minute")
    window_end = minute_index("incident_time")
    window_start = window_end - window_hours * MINUTES_PER_HOUR
    bucket = time_bucket("incident_time", window_hours)
    key_values = [
        (False, bucket),
        (False, bucket - 1),
        (True, window_start),
        (True, window_end),
    ]
    key_structs = (
        struct(lit(at_edge).alias("at_edge"), index.alias("place"))
        for at_edge, index in key_values
    )
    restored_incidents = incidents.withColumnRenamed(
        "created_at", "incident_time"
    ).select(
        "repository",
        "issue_number",
        "incident_time",
        minute_index("closed_at").alias("closed"),
        inline(array(*key_structs)),
    )
    key_cols = ["at_edge", "place"]
    time_cols = ["minute", "deployment_time"]
    linked_df = _expand_deployment_join_keys(
        linked_deployments(deployments, incidents, window_hours), window_hours
    )
    joined_df = two_sided_salted_join(
        linked_df.groupBy(*group_keys, *key_cols, *time_cols).agg(
            count("*").alias("weight")
        ),
        restored_incidents,
        ["repository", *key_cols],
        spread_by=(time_cols, ["issue_number"]),
        sized_by=(
            _expand_deployment_join_keys(deployments, window_hours),
            restored_incidents,
        ),
    )
    is_inside_window = (minute > window_start) & (minute < window_end)
    pairs = joined_df.filter(
        when(col("at_edge"), _is_linked(window_hours)).otherwise(is_inside_window)
    )
    return pairs.select(
        *group_cols, (col("closed") - minute).alias("minutes"), "weight"
    )
