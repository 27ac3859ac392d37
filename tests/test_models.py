"""Tests for model accuracy on holdout data, data leakage and model persistence."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from shipgauge.functions.times import timestamp_literal
from shipgauge.models import deployment_risk, incident_product
from shipgauge.plans.inputs import delivery_tables
from shipgauge.plans.predictions import (
    SCORE_FROM,
    deployment_risk_model,
    incident_product_model,
)
from shipgauge.plans.terms_sql import RELEASED, flagged_deployments
from shipgauge.schemas import INCIDENTS
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.records import NOON, at, create_df, incident

SCORED_RELEASES_SQL = f"""
SELECT deployment_id, repository, created_at, has_incident
FROM {flagged_deployments()} d WHERE {RELEASED} AND created_at >= '{SCORE_FROM}'
"""

SCORED_INCIDENTS_SQL = f"""
SELECT repository, issue_number,
    CASE WHEN product <> '' AND product[1] <> '#' THEN lower(product) END AS known_product
FROM incidents WHERE created_at >= '{SCORE_FROM}' OR known_product IS NULL
"""


@pytest.fixture(autouse=True)
def session_has_observed_rows(spark):
    """Run a query with an ``Observation`` to reproduce the session state after a merge."""
    spark.range(1).observe(Observation(), count("*")).collect()


@pytest.mark.parametrize(
    ("data", "least"), [("sample_data", 0.55), ("large_sample_data", 0.62)]
)
def test_risk_model_holdout_auc_meets_minimum_and_is_reported(
    spark, request, tmp_path, data, least
):
    scores = deployment_risk_model(
        spark, request.getfixturevalue(data), str(tmp_path)
    ).collect()
    negatives, positives = (
        np.array([r.risk for r in scores if r.has_incident == n]) for n in (0, 1)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= least
    metrics = spark.read.parquet(str(tmp_path / "v1/quality")).first()
    assert metrics.releases == len(scores)
    assert metrics.approx_roc_auc == pytest.approx(roc_auc, abs=1e-3)


@pytest.mark.parametrize(
    ("data", "least"), [("sample_data", 0.4), ("large_sample_data", 0.7)]
)
def test_product_model_holdout_accuracy_meets_minimum(
    spark, request, tmp_path, data, least
):
    scores = incident_product_model(
        spark, request.getfixturevalue(data), str(tmp_path)
    ).collect()
    accuracy = np.mean(
        [r.known_product == r.predicted_product for r in scores if r.known_product]
    )
    assert accuracy >= least
    metrics = spark.read.parquet(str(tmp_path / "v1/quality")).first()
    assert metrics.accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("job", "sql", "predicted"),
    [
        (deployment_risk_model, SCORED_RELEASES_SQL, ["risk"]),
        (
            incident_product_model,
            SCORED_INCIDENTS_SQL,
            ["predicted_product", "confidence"],
        ),
    ],
    ids=["risk", "product"],
)
def test_every_holdout_row_gets_a_prediction(spark, request, data, job, sql, predicted):
    data_dir = request.getfixturevalue(data)
    scores_df = job(spark, data_dir)
    valid_df = scores_df.dropna(subset=predicted).filter(
        col(predicted[-1]).between(0, 1)
    )
    assert_matches_sql(valid_df.drop(*predicted), sql, data_dir)


@pytest.mark.parametrize("job", [deployment_risk_model, incident_product_model])
def test_loaded_and_retrained_models_reproduce_scores(
    spark, sample_data, tmp_path, configure, job
):
    baseline = values(job(spark, sample_data, str(tmp_path)))
    loaded_df = job(
        spark, sample_data, str(tmp_path), model_dir=str(tmp_path / "v1/model")
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    retrained_df = job(spark, sample_data, str(tmp_path))
    assert sorted(path.parent.name for path in tmp_path.glob("*/model")) == ["v1", "v3"]
    for df in (loaded_df, retrained_df):
        assert values(df) == [
            (*row[:-1], pytest.approx(row[-1], abs=1e-6)) for row in baseline
        ]


@pytest.mark.parametrize("now", [datetime(2024, 1, 1), datetime(2024, 1, 24, 7)])
def test_features_do_not_leak_future_data(spark, awkward_data, now):
    def is_known(time_col):
        return col(time_col) <= timestamp_literal(now)

    def build_features(*tables):
        return deployment_risk.build_release_features(*tables).filter(
            is_known("created_at")
        )

    deployments_df, pull_requests_df, incidents_df = tables = delivery_tables(
        spark, awkward_data
    )
    as_of_df = build_features(
        deployments_df.filter(is_known("created_at")),
        pull_requests_df.filter(is_known("created_at") & is_known("merged_at")),
        incidents_df.filter(is_known("created_at")).drop("closed_at", "state"),
    )
    assert_same_rows(
        as_of_df.drop("has_incident"), build_features(*tables).drop("has_incident")
    )


def test_product_is_predicted_from_features_without_target_leakage(spark):
    examples = [
        ("cart is slow", "Basket"),
        ("cart fails", "basket"),
        ("invoice lost", "Ledger"),
    ]
    train_rows = (
        incident(n, title=text, product=name)
        for n, (text, name) in enumerate(examples * 3)
    )
    model = incident_product.train(
        create_df(spark, INCIDENTS, train_rows), before=at("02-01")
    )
    holdout_rows = [
        incident(1, title="Invoice lost again", product="Basket"),
        incident(2, title=None, labels=None, repository="unseen/place"),
    ]
    predictions_df = incident_product.predict(
        model, create_df(spark, INCIDENTS, holdout_rows)
    )
    actual = values(predictions_df, "issue_number", "predicted_product")
    assert actual == [(1, "ledger"), (2, "basket")]


def test_predicted_product_is_null_without_training_data(spark):
    incidents_df = create_df(spark, INCIDENTS, [incident(product="Basket")])
    predictions_df = incident_product.predict(
        incident_product.train(incidents_df, NOON), incidents_df
    )
    assert values(predictions_df, "predicted_product", "confidence") == [(None, 0.0)]
