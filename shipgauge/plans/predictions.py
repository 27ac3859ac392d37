"""Train the models on earlier records and score later ones.

Each run writes its ``model``, ``scores`` and ``quality`` metrics to a new folder under
``output_dir``: ``v1``, ``v2`` and so on. Given the ``model_dir`` of an earlier run, it skips
training and scores with that model.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipgauge.functions.times import timestamp_literal
from shipgauge.models import deployment_risk, incident_product
from shipgauge.operators.incident_links import WINDOW_HOURS
from shipgauge.plans.inputs import delivery_tables, output_folder
from shipgauge.schemas import INCIDENTS
from shipgauge.sources.files import scratch_space
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.tables import read_table

logger = logging.getLogger(__name__)

SCORE_FROM = datetime(2023, 12, 1)


def _report_model_quality(quality: DataFrame, output: OutputFolder) -> None:
    metrics = output.publish("quality", quality).first().asDict()
    logger.info("quality reached: %s", metrics)


def deployment_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: datetime = SCORE_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of an incident following each release from ``score_from`` onward.

    The model is trained only on releases whose label was final by ``score_from``.
    """
    tables = delivery_tables(spark, data_dir)
    output = output_folder(spark, output_dir, "risk_model").next_version()
    with scratch_space(spark) as scratch:
        features = scratch.save(deployment_risk.build_release_features(*tables))
        if model_dir is None:
            training_cutoff = score_from - timedelta(hours=WINDOW_HOURS)
            model = deployment_risk.train(features, before=training_cutoff)
            model.save(output.path("model"))
        else:
            model = deployment_risk.load(spark, model_dir)
        scoring_features = features.filter(
            col("created_at") >= timestamp_literal(score_from)
        )
        scores = output.publish(
            "scores", deployment_risk.score(model, scoring_features)
        )
    _report_model_quality(deployment_risk.quality(scores), output)
    return scores


def incident_product_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: datetime = SCORE_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the product for incidents missing one and for all from ``score_from`` onward."""
    incidents = read_table(spark, data_dir, INCIDENTS)
    output = output_folder(spark, output_dir, "product_model").next_version()
    if model_dir is None:
        model = output.publish(
            "model", incident_product.train(incidents, before=score_from)
        )
    else:
        model = incident_product.load(spark, model_dir)
    scoring_incidents = incidents.filter(
        ~incident_product.is_training_example(before=score_from)
    )
    scores = output.publish(
        "scores", incident_product.predict(model, scoring_incidents)
    )
    _report_model_quality(incident_product.quality(scores), output)
    return scores
