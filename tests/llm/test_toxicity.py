"""Tests for toxicity scores via reference models and held-out accuracy. Toxic words are made up."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import term_sums, toxicity
from shipgauge.llm.calibration import (
    fit_logistic,
    logistic,
    find_threshold_for_precision,
)
from shipgauge.llm.kneser_ney import Smoothing
from tests.comparing import values
from tests.llm.corpus import documents, prose, create_df, word
from tests.llm.plain_kneser_ney import ReferenceModels


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def generate_text_with(rng: random.Random, *phrases: str) -> str:
    return " ".join(f"{prose(rng, 20)} {phrase}" for phrase in phrases)


def ordinary(rng: random.Random) -> str:
    return generate_text_with(rng, "get", "lost", rng.choice(["get", "lost"]))


TOXIC_TEXT_GENERATORS = {
    "word": lambda rng: generate_text_with(rng, "Grelb!", "grelb", "zonk"),
    "stem": lambda rng: generate_text_with(
        rng, *(f"blarg{word(rng)}{n}" for n in range(3))
    ),
    "pair": lambda rng: generate_text_with(rng, *["get lost"] * 3),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_texts = [
        generate(rng) for generate in TOXIC_TEXT_GENERATORS.values() for _ in range(25)
    ]
    texts = toxic_texts + [toxic_texts[0]] * 300 + [ordinary(rng) for _ in range(600)]
    label_rows = [(n, int(n < 375)) for n in range(len(texts))]
    label_rows += [(0, 0), (400, None), (None, 1), (-1, 0)]
    rows = [*enumerate(texts), (None, "ka"), (-1, None)]
    docs_df = documents(spark, rows).withColumn("toxic", lit(1))
    return toxicity.train(docs_df, labels(spark, label_rows))


@pytest.mark.parametrize("level", TOXIC_TEXT_GENERATORS)
def test_classifies_unseen_texts_at_each_backoff_level(spark, model, level):
    rng = random.Random(2)
    texts = [
        TOXIC_TEXT_GENERATORS[level](rng) if n % 2 else ordinary(rng)
        for n in range(200)
    ]
    scores = values(
        toxicity.score(documents(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert np.mean([(score >= 0.5) == n % 2 for n, score in scores]) >= 0.98


def test_filter_preserves_edge_case_rows_and_input_columns(spark, model):
    rng = random.Random(3)
    clean = [(1, None), (2, ""), (3, "?"), (3, "?"), (None, prose(rng, 200_000))]
    docs_df = documents(spark, [*clean, (4, "zonk")]).withColumn("score", lit("mine"))
    assert values(toxicity.drop_toxic_documents(docs_df, model)) == [
        (*row, "mine") for row in clean
    ]


def compute_log_ratios(docs_df, model):
    return [
        ratio
        for _, ratio in values(toxicity.score(docs_df, model), "doc_id", "log_ratio")
    ]


@pytest.mark.parametrize(
    ("smoothing", "head_rows"),
    [(Smoothing(), 10**6), (Smoothing(0.75, 0.5, ((4, 0.3),)), 150)],
)
def test_log_ratios_match_reference_models(spark, monkeypatch, smoothing, head_rows):
    monkeypatch.setattr(term_sums, "HEAD_ROWS", head_rows)
    rng = random.Random(5)
    examples = [
        (generate(rng), 1)
        for generate in TOXIC_TEXT_GENERATORS.values()
        for _ in range(12)
    ]
    examples += (
        [(ordinary(rng), 0) for _ in range(90)] + examples[:3] + [(examples[0][0], 0)]
    )
    labels_df = labels(spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)])
    texts = [text for text, _ in examples] + [
        generate(rng) for generate in TOXIC_TEXT_GENERATORS.values()
    ]
    texts += [prose(rng, 300), "blargunseen", "unseen stems get lost"]
    docs_df = documents(spark, enumerate(texts))
    reference = ReferenceModels(examples, smoothing)
    actual = compute_log_ratios(
        docs_df.repartition(3), toxicity.train(docs_df, labels_df, smoothing)
    )
    assert actual == pytest.approx(list(map(reference.log_ratio, texts)), abs=1e-6)
    for history, toxic in product(["", "get", "ka", "zonk", "unseen"], (0, 1)):
        probabilities = (
            reference.pair(history, word, toxic) for word in reference.outcomes()
        )
        assert sum(probabilities) == pytest.approx(1)


def test_accumulates_signal_from_weakly_predictive_words(spark):
    rng = random.Random(6)
    words = [f"w{n}" for n in range(3000)]
    weights = {0: None, 1: [3] * 300 + [1] * 2700}
    classes = [int(n % 5 == 0) for n in range(3000)]
    texts = [" ".join(rng.choices(words, weights[toxic], k=200)) for toxic in classes]
    docs_df = documents(spark, enumerate(texts))
    model = toxicity.train(docs_df, labels(spark, enumerate(classes[:2000])))
    scores = values(
        toxicity.score(docs_df.filter("doc_id >= 2000"), model), "doc_id", "score"
    )
    assert np.mean([(score >= 0.5) == classes[n] for n, score in scores]) >= 0.99


def test_text_without_words_is_not_toxic_despite_toxic_majority_class(spark):
    docs_df = documents(
        spark, [*((n, f"ka {n}") for n in range(9)), (9, None), (10, "?")]
    )
    model = toxicity.train(docs_df, labels(spark, [(n, int(n > 0)) for n in range(9)]))
    assert values(
        toxicity.drop_toxic_documents(docs_df.filter("doc_id > 0"), model), "doc_id"
    ) == [9, 10]


def test_large_corpus_code_path_trains_the_same_model(spark, request, monkeypatch):
    rng = random.Random(4)
    texts = [
        TOXIC_TEXT_GENERATORS["word"](rng) if n < 10 else ordinary(rng)
        for n in range(1200)
    ]
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(1200)])
    train_inputs = documents(spark, enumerate(texts)), labels_df
    baseline = compute_log_ratios(train_inputs[0], toxicity.train(*train_inputs))
    request.getfixturevalue("corpus_is_huge")
    monkeypatch.setattr(term_sums, "HEAD_ROWS", 0)
    assert (
        compute_log_ratios(train_inputs[0], toxicity.train(*train_inputs)) == baseline
    )
    assert min(baseline[:10]) > max(baseline[10:])


def test_score_is_zero_when_training_data_lacks_a_class(spark):
    docs_df = documents(spark, [(1, "ka lo")])
    for train_df, label_rows in [(docs_df, [(1, 1)]), (documents(spark, []), [])]:
        model = toxicity.train(train_df, labels(spark, label_rows))
        assert values(toxicity.score(docs_df, model), "score") == [0.0]


def test_calibration_recovers_logistic_coefficients_and_threshold():
    margins = np.linspace(-1, 1, 41)
    probabilities = logistic(4 * margins - 1)
    weights = 1e6 * np.concatenate([1 - probabilities, probabilities])
    coefficients = fit_logistic(np.tile(margins, 2), np.repeat([0, 1], 41), weights)
    assert coefficients == pytest.approx((4, -1), abs=1e-3)
    assert (
        find_threshold_for_precision(
            np.array([0.2, 0.6, 0.7, 0.9]), np.array([1, 0, 1, 1]), 0.9
        )
        == 0.7
    )
