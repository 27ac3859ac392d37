"""Logistic regression that predicts whether a release will be followed by an incident.

Features are point-in-time correct as of the release. An earlier release's outcome counts only once
its incident window has closed, and a status only once it was reported.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from shipgauge.functions.states import (
    has_failed,
    has_succeeded,
    is_production,
    is_release,
)
from shipgauge.functions.times import day_of, timestamp_literal, span
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.incident_links import WINDOW_HOURS, flag_failed_deployments
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.operators.timelines import as_of_join

FEATURES = (
    "log_clean_releases",
    "log_troubled_releases",
    "log_incidents",
    "log_last_week_incidents",
    "was_reviewed",
    "was_rehearsed",
    "failed_before",
    "on_friday",
    "on_weekend",
)

_HISTORY_COLUMNS = (
    "clean_releases",
    "troubled_releases",
    "incidents",
    "last_week_incidents",
)
_OUTPUT_COLUMNS = ("deployment_id", "repository", "created_at", "has_incident")
_FRIDAY = 4
_RISK_STEPS = 1_000


def _build_history_events(releases: DataFrame, incidents: DataFrame) -> DataFrame:
    """Build deltas to each repository's history counts, timestamped when they became known."""
    created_at = col("created_at")
    has_incident = col("has_incident")

    def to_events(df: DataFrame, known_at: Column, **deltas: Column) -> DataFrame:
        delta_cols = (delta.alias(name) for name, delta in deltas.items())
        return df.select("repository", known_at.alias("created_at"), *delta_cols)

    window_end = created_at + span(hours=WINDOW_HOURS)
    return union_all_by_name(
        [
            to_events(
                releases,
                window_end,
                clean_releases=1 - has_incident,
                troubled_releases=has_incident,
            ),
            to_events(
                incidents, created_at, incidents=lit(1), last_week_incidents=lit(1)
            ),
            to_events(
                incidents, created_at + span(days=7), last_week_incidents=lit(-1)
            ),
        ]
    )


def _get_commit_milestones(
    deployments: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Return the times of each commit's first merge, non-production success and failure."""
    reported_at = greatest("created_at", "status_updated_at")
    deployed = deployments.select(
        "repository",
        "commit_sha",
        when(has_succeeded() & ~is_production(), reported_at).alias("rehearsed_at"),
        when(has_failed(), reported_at).alias("failed_at"),
    )
    merged = pull_requests.select(
        "repository",
        col("merge_commit_sha").alias("commit_sha"),
        greatest("created_at", "merged_at").alias("reviewed_at"),
    )
    earliest_times = (
        F.min(name).alias(name) for name in ("reviewed_at", "rehearsed_at", "failed_at")
    )
    return (
        union_all_by_name([deployed, merged])
        .groupBy("repository", "commit_sha")
        .agg(*earliest_times)
    )


def build_release_features(
    deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return one row per release with the ``has_incident`` label and the ``FEATURES`` columns."""
    commit_key = ["repository", "commit_sha"]
    releases = deployments.filter(is_release()).select(
        "deployment_id", *commit_key, "created_at"
    )
    labelled = flag_failed_deployments(releases, incidents)
    with_history = as_of_join(
        labelled,
        _build_history_events(labelled, incidents),
        ["repository"],
        "created_at",
        spread_by=["deployment_id"],
        sums=_HISTORY_COLUMNS,
    )
    milestones = _get_commit_milestones(deployments, pull_requests)
    enriched = salted_lookup_join(
        with_history, milestones, commit_key, ["deployment_id"], sized_by=releases
    )

    created_at = col("created_at")
    weekday = F.weekday(day_of("created_at"))
    flags = {
        "was_reviewed": col("reviewed_at") <= created_at,
        "was_rehearsed": col("rehearsed_at") <= created_at,
        "failed_before": col("failed_at") <= created_at,
        "on_friday": weekday == _FRIDAY,
        "on_weekend": weekday > _FRIDAY,
    }
    return enriched.select(
        *_OUTPUT_COLUMNS,
        *(log1p(name).alias(f"log_{name}") for name in _HISTORY_COLUMNS),
        *(
            when(condition, 1.0).otherwise(0.0).alias(name)
            for name, condition in flags.items()
        ),
    )


def train(features: DataFrame, before: datetime) -> PipelineModel:
    """Fit the model to the releases created before ``before``.

    One all-zero example per class is added, so that training succeeds even on an empty history.
    """
    placeholders = features.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("has_incident"),
        *(lit(0.0).alias(name) for name in FEATURES),
    )
    examples = features.filter(col("created_at") < timestamp_literal(before)).select(
        placeholders.columns
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(labelCol="has_incident", regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(examples.unionByName(placeholders))
    # Drop the summary: it holds the session, which is not serializable after using an Observation.
    empty_option = getattr(features.sparkSession._jvm, "scala.Option").empty()
    model.stages[-1]._java_obj.setSummary(empty_option)
    return model


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model that was written with its ``save`` method."""
    return PipelineModel.read().session(spark).load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each release with its ``risk``, the predicted probability of ``has_incident``."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features).select(*_OUTPUT_COLUMNS, risk.alias("risk"))


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with ``releases``, ``incident_rate``, ``approx_roc_auc`` and ``brier_score``.

    The AUC is approximate: risks are binned to three decimals to limit the size of the ROC curve.
    """
    bins = predictions.groupBy(floor(col("risk") * _RISK_STEPS).alias("step")).agg(
        F.sum("has_incident").cast("double").alias("troubled"),
        F.sum(1 - col("has_incident")).cast("double").alias("clean"),
        F.sum((col("risk") - col("has_incident")) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("clean").over(Window.orderBy("step")) - col("clean") / 2
    release_count = F.sum("troubled") + F.sum("clean")
    concordant_pairs = F.sum(col("troubled") * col("clean_below"))
    return bins.withColumn("clean_below", negatives_below).agg(
        zeroifnull(release_count).cast("bigint").alias("releases"),
        (F.sum("troubled") / release_count).alias("incident_rate"),
        try_divide(concordant_pairs, F.sum("troubled") * F.sum("clean")).alias(
            "approx_roc_auc"
        ),
        (F.sum("squared_error") / release_count).alias("brier_score"),
    )
