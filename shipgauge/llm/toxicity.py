"""Toxicity scoring with two Kneser-Ney language models, one for toxic and one for non-toxic text.

A text's score increases with its per-word log-likelihood ratio. The ``kneser_ney`` models are fit
on all labelled documents and stay distributed in Spark; ``term_sums`` joins texts to them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, when, zeroifnull

from shipgauge.llm import tasks
from shipgauge.llm.calibration import fit_logistic
from shipgauge.llm.kneser_ney import (
    FIXED_POINT_SCALE,
    Smoothing,
    estimate_log_ratios,
    keys_of,
)
from shipgauge.llm.term_sums import TermTable, text_digest
from shipgauge.sources.files import ScratchDir, create_persistent_scratch, scratch_space


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of the two language models, and a logistic calibration of their per-word mean."""

    terms: TermTable
    constant: int
    slope: float = 0.0
    intercept: float = -math.inf

    def scores(
        self, documents: DataFrame, scratch: ScratchDir | None = None
    ) -> DataFrame:
        """Return the ``digest``, ``log_ratio`` and ``score`` of each distinct text.

        The end-of-text token counts as a word.
        """
        per_word = (col("sum") / (col("words") + 1) + self.constant) / FIXED_POINT_SCALE
        log_ratio = when(col("words") > 0, per_word)
        probability = zeroifnull(
            1 / (1 + exp(-(self.slope * log_ratio + self.intercept)))
        )
        sums = self.terms.sums(documents, scratch)
        return sums.select(
            "digest", log_ratio.alias("log_ratio"), probability.alias("score")
        )


def _fit_language_models(
    examples: DataFrame, texts: DataFrame, smoothing: Smoothing, folder: ScratchDir
) -> ToxicityModel:
    with scratch_space(texts.sparkSession) as scratch:
        ratios = estimate_log_ratios(examples, smoothing, scratch)
        return ToxicityModel(
            TermTable.of(ratios.terms, keys_of, texts, folder), ratios.constant
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    smoothing: Smoothing = Smoothing(),
    folder: ScratchDir | None = None,
) -> ToxicityModel:
    """Fit both language models and the logistic calibration on all labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored, and
    an id is toxic if any of its labels is. Duplicate texts count once per class. If either class
    has no words, every score is 0. The models are written to ``folder``, which defaults to a new
    directory under ``spark.checkpoint.dir``.
    """
    folder = folder or create_persistent_scratch(documents.sparkSession, "toxicity")
    is_toxic = (col("toxic").cast("int") != 0).cast("int")
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_toxic).alias("toxic")).dropna()
    texts = documents.select("doc_id", tasks.text_or_empty().alias("text"))
    with scratch_space(documents.sparkSession) as scratch:
        doc_labels = tasks.stored(doc_labels, scratch)
        if tasks.is_broadcastable(doc_labels):
            examples = texts.join(broadcast(doc_labels), "doc_id")
        else:
            examples = tasks.stored(texts.join(doc_labels, "doc_id"), scratch)
        model = _fit_language_models(
            examples.drop("doc_id"), texts.drop("doc_id"), smoothing, folder
        )
        digest_labels = examples.select(
            text_digest().alias("digest"), "toxic"
        ).distinct()
        scored = model.scores(examples, scratch).dropna().join(digest_labels, "digest")
        # Per-word log ratios lie roughly in [-50, 50], which bounds the histogram's row count.
        bucket = F.round("log_ratio", 3).alias("log_ratio")
        histogram = tasks.stored(
            scored.groupBy(bucket, "toxic").count(), scratch
        ).toArrow()
    histogram = histogram.sort_by([("log_ratio", "ascending"), ("toxic", "ascending")])
    margins, outcomes, weights = (column.to_numpy() for column in histogram.columns)
    if len(set(outcomes)) < 2:
        return model
    slope, intercept = fit_logistic(margins, outcomes, weights)
    return replace(model, slope=slope, intercept=intercept)


def _join_on_digest(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` to ``lookup`` on text digest, salting skewed digests with ``doc_id``."""
    join_key = tasks.unique_column_name(documents, "digest")
    keyed = documents.withColumn(join_key, text_digest())
    lookup = lookup.withColumnRenamed("digest", join_key)
    return tasks.join_lookup(
        keyed, lookup, [join_key], how, 24, spread_by=["doc_id"]
    ).drop(join_key)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the per-word ``log_ratio`` and a toxicity ``score`` from 0 to 1 to ``documents``.

    Scores depend only on ``text``. Every row is scored, even if its ``doc_id`` is null or
    duplicated. A text that is null or has no words gets a score of 0 and a null ratio. Existing
    ``log_ratio`` and ``score`` columns are replaced.
    """
    return _join_on_digest(
        documents.drop("log_ratio", "score"), model.scores(documents), "left"
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` whose :func:`score` is below ``threshold``, unchanged.

    Duplicate rows are kept or dropped together. Null and empty texts pass any positive threshold.
    """
    toxic_digests = (
        model.scores(documents).filter(col("score") >= threshold).select("digest")
    )
    return _join_on_digest(documents, toxic_digests, "anti")
