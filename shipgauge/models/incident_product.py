"""Classifier that predicts the affected product for incidents whose form did not specify one.

An incident's features (the ``clue`` column) are its title tokens, labels, repository and repository
name tokens. Each feature votes for the product it co-occurred with most often, weighted by how
reliably it predicts that product. The model is a table with one row per feature, so the number of
repositories and products is not limited by a single machine's memory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from shipgauge.functions.issues import distinct_labels, parse_labels
from shipgauge.functions.times import timestamp_literal
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.schemas import INCIDENTS

_MODEL_SCHEMA = "clue string, product string, prior double, weight double"

# Every incident has this feature, so the most common product is always a fallback candidate.
_BIAS_FEATURE = "incident"


def known_product() -> Column:
    """Return the lower-cased product, or null if it is missing, empty or a form heading."""
    product = col("product")
    return when((product != "") & ~product.startswith("#"), lower(product))


def is_training_example(before: datetime) -> Column:
    """Return whether :func:`train` includes an incident in its training set."""
    return (col("created_at") < timestamp_literal(before)) & known_product().isNotNull()


def _extract_features() -> Column:
    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)

    def add_prefix(source: str, values: Column) -> Column:
        prefix = lit(f"{source}:")
        return transform(coalesce(values, array()), lambda value: concat(prefix, value))

    values_by_source = {
        "title": tokenize(col("title")),
        "label": distinct_labels(parse_labels("labels")),
        "repository": array("repository"),
        "name": tokenize(substring_index("repository", "/", -1)),
    }
    features = (
        add_prefix(source, values) for source, values in values_by_source.items()
    )
    return array_distinct(concat(lit([_BIAS_FEATURE]), *features))


def train(incidents: DataFrame, before: datetime) -> DataFrame:
    """Train the model on the incidents created before ``before`` that have a known product."""
    examples = incidents.filter(is_training_example(before)).withColumn(
        "product", known_product()
    )
    total = examples.agg(count("*")).scalar()
    priors = examples.groupBy("product").count()
    priors = priors.select("product", (col("count") / (total + 1)).alias("prior"))
    top_products = (
        examples.select("product", explode(_extract_features()).alias("clue"))
        .groupBy("clue", "product")
        .count()
        .groupBy("clue")
        .agg(
            min_by("product", struct(-col("count"), "product")).alias("product"),
            F.max("count").alias("hits"),
            F.sum("count").alias("uses"),
        )
    )
    # Smooth with one pseudo-count at the product's prior, so rare features are not overconfident.
    prior = col("prior")
    hits = col("hits") + prior
    misses = col("uses") - col("hits") + (1 - prior)
    weight = hits / (hits + misses) * (log(hits / misses) - log(prior / (1 - prior)))
    with_priors = salted_lookup_join(
        top_products, priors, ["product"], ["clue"], sized_by=examples
    )
    return with_priors.select("clue", "product", "prior", weight.alias("weight"))


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load a model from Parquet."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def predict(model: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each incident's ``predicted_product``, ``confidence`` and ``known_product``.

    The known product does not affect the prediction. An empty model gives null with confidence 0.
    """
    incident_cols = [*INCIDENTS.key, "known_product"]
    features = incidents.select(
        *INCIDENTS.key,
        known_product().alias("known_product"),
        explode(_extract_features()).alias("clue"),
    )
    # Decimal sums are order-independent, which keeps near-ties deterministic.
    total_weight = F.sum(col("weight").cast("decimal(8,5)")).cast("double")
    candidates = (
        salted_lookup_join(features, model, ["clue"], INCIDENTS.key)
        .groupBy(*incident_cols, "product")
        .agg(
            F.max("prior").alias("prior"),
            (log(F.max("prior")) + total_weight).alias("score"),
        )
    )
    scores = array_append(collect_list("score"), log(1 - F.sum("prior")))
    predictions = candidates.groupBy(*incident_cols).agg(
        max_by("product", struct("score", "product")).alias("predicted_product"),
        F.max("score").alias("winning"),
        array_sort(array_compact(scores)).alias("scores"),
    )
    # Softmax, shifted by the maximum to avoid overflow. Products without a vote share one score.
    max_score = array_max("scores")
    exp_sum = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    confidence = coalesce(
        try_divide(exp(col("winning") - max_score), exp_sum), lit(0.0)
    )
    return predictions.select(
        *incident_cols, "predicted_product", confidence.alias("confidence")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row: total ``incidents``, those with a known product (``checked``), ``accuracy``."""
    is_correct = col("predicted_product") == col("known_product")
    return predictions.agg(
        count("*").alias("incidents"),
        count("known_product").alias("checked"),
        try_divide(count_if(is_correct), count("known_product")).alias("accuracy"),
    )
