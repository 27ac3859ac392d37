"""Tests for ranking documents per benchmark item, checked against brute-force scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import queries, queries_sql, ranking
from shipgauge.llm.presence_masks import MaskIndex
from tests.comparing import values
from tests.llm.corpus import assert_matches_sql, documents, prose


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def rank_brute_force(rows, items, k=10, k1=8, b=90):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)

    def score(counts, query_terms):
        length_norm = 100 - b + b * counts.total() * len(term_freqs) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    ranked = []
    for item_id, text in sorted(items):
        query_terms = set(terms(text))
        top = sorted(
            (-score(counts, query_terms), doc_id) for doc_id, counts in term_freqs
        )[:k]
        ranked += [
            (item_id, n, doc, -neg_score)
            for n, (neg_score, doc) in enumerate(top, 1)
            if neg_score
        ]
    return ranked


def run_ranking(spark, rows, items, **options):
    items_df = documents(spark, items).toDF("item_id", "text")
    return values(ranking.rank(documents(spark, rows), items_df, **options))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(400)]
    texts += [texts[3]] * 200 + [prose(rng, 30_000)]
    rng.shuffle(texts)
    items = [prose(rng, num_words) for num_words in (1, 2, 8, 63, 64, 70, 900)] + texts[
        :12
    ]
    return list(enumerate(texts)), list(enumerate(items))


def test_matches_brute_force_with_duplicates_long_texts_and_long_items(spark, corpus):
    assert run_ranking(spark, *corpus) == rank_brute_force(*corpus)


def test_handles_many_shards_and_items_over_broadcast_limit(
    spark, corpus, corpus_is_huge, monkeypatch
):
    monkeypatch.setattr(ranking, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 2_000)
    actual = run_ranking(spark, *corpus, k=3, scoring=ranking.BM25Scoring(12, 75))
    assert actual == rank_brute_force(*corpus, k=3, k1=12, b=75)


def test_term_splitting_and_lowercasing_are_ascii_only(spark):
    texts = [
        "Été_ÉTÉ",
        "été",
        "a b—c",
        "A b\x00c\x7f9",
        "KK \U0001f680",
        "",
        None,
        "?!",
    ]
    rows = list(enumerate(texts))
    assert run_ranking(spark, rows, rows) == rank_brute_force(rows, rows)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "red fox"), (1, "red fox"), (2, "red"), (3, "hen")]
    docs_df = documents(spark, [*rows, (None, "red fox")]).withColumn("score", lit("x"))
    items_df = documents(spark, [(7, "hen"), (7, "red fox"), (None, "hen"), (8, None)])
    items_df = items_df.toDF("item_id", "text").withColumns(
        {"doc_id": lit(0), "term": lit(1)}
    )
    assert values(ranking.rank(docs_df, items_df)) == rank_brute_force(
        rows, [(7, "red fox")]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    assert run_ranking(spark, rows, items) == []


def test_prunes_groups_that_cannot_reach_top_k(monkeypatch):
    has_term = np.random.default_rng(0).random((5000, 6)) < [
        0.9,
        0.8,
        0.5,
        0.02,
        0.02,
        0.02,
    ]
    rows, codes = np.nonzero(has_term)
    impacts = np.random.default_rng(1).integers(60, 100, len(rows))
    index = MaskIndex(
        np.arange(5000), np.searchsorted(rows, np.arange(5001)), codes, impacts
    )
    weights = np.array([1, 2, 7, 40, 40, 40])
    groups, _ = index.grouped(np.arange(6), weights)
    masks = list(map(bytes, has_term))
    assert len(set(zip(groups, masks))) == len(set(groups)) == len(set(masks))

    scored, score_fn = [], index.scores
    monkeypatch.setattr(
        index, "scores", lambda rows, w: scored.extend(rows) or score_fn(rows, w)
    )
    ids, _ = index.best(np.arange(6), weights, 10)
    exact_scores = np.bincount(rows, impacts * weights[codes], 5000)
    assert ids.tolist() == np.argsort(-exact_scores, kind="stable")[:10].tolist()
    assert len(scored) < 500


def test_query_matches_sql_equivalent(spark, sample_data):
    result_df = queries.benchmark_matches(spark, sample_data)
    assert assert_matches_sql(result_df, queries_sql.BENCHMARK_MATCHES, sample_data) > 0
