"""Tests for hard negative mining against a brute-force reference using exact integer scores."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from shipgauge.llm import hard_negatives, length_buckets
from shipgauge.llm.length_buckets import (
    Bands,
    Points,
    search_top_k_per_band,
    bucket_by_length,
)
from tests.comparing import values
from tests.llm.corpus import create_df


def embeddings(spark, rows):
    vector_type = pa.list_(pa.float64())
    return create_df(
        spark, rows, vec_id=pa.int64(), embedding=vector_type, label=pa.int32()
    )


def mine_brute_force(rows, every, positives=5, negatives=5, min_percent=80):
    rows = [(n, [math.floor(256 * x) for x in vec], label) for n, vec, label in rows]
    triplets = []
    for anchor_id, anchor_vec, anchor_label in (
        row for row in rows if row[0] % every == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vec, vec)), n, label)
            for n, vec, label in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        pos_rows = [
            (score, n)
            for score, n, label in scored
            if label == anchor_label and n != anchor_id
        ]
        neg_rows = [(score, n) for score, n, label in scored if label != anchor_label]
        for pos_score, pos_id in pos_rows[:positives]:
            band = [
                row
                for row in neg_rows
                if min_percent * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            for rank, (neg_score, neg_id) in enumerate(band[:negatives], 1):
                triplets.append((anchor_id, pos_id, rank, neg_id, pos_score, neg_score))
    return sorted(triplets)


def run_mining(df, every, **options):
    return values(hard_negatives.mine(df, col("vec_id") % every == 0, **options))


def generate_clustered_vectors(count, dimensions, seed):
    """Generate clustered vectors with widely varying norms. A third of them are identical."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(6, dimensions))[rng.integers(6, size=count)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors *= rng.lognormal(size=(count, 1))
    vectors[::3] = vectors[0]
    return list(
        zip(range(count), vectors.tolist(), rng.integers(4, size=count).tolist())
    )


def test_matches_brute_force_with_clusters_duplicates_and_varying_norms(spark):
    rows = generate_clustered_vectors(900, 8, seed=1)
    assert run_mining(embeddings(spark, rows), 10) == mine_brute_force(rows, 10)


def test_many_shards_with_anchors_over_broadcast_limit(
    spark, corpus_is_huge, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1_000)
    rows = generate_clustered_vectors(400, 3, seed=2)
    options = {"positives": 2, "negatives": 7, "min_percent": 33}
    assert run_mining(embeddings(spark, rows), 5, **options) == mine_brute_force(
        rows, 5, **options
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [0.0, 0.0], 1),
        (1, [], 1),
        (2, [5 / 256], 2),
        (3, [5 / 256, 1.0, -1.0], 2),
        (4, [4 / 256, 0.0], 3),
        (5, [-1.0, -0.001], 2),
        (6, [7e6 + 1 / 256, 3e6], 4),
        (7, [7e6 + 1 / 256, 3e6 + 1 / 256], 4),
        (8, [7e6, 3e6 + 3 / 256], 5),
        (-9, [1.0, 1.0], 6),
    ]
    invalid_vectors = (None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30])
    invalid_rows = [(20 + n, vector, 2) for n, vector in enumerate(invalid_vectors)]
    invalid_rows += [(30, [1.0], None), (None, [1.0], 2), valid_rows[2], (4, [9.0], 7)]
    input_df = embeddings(spark, valid_rows + invalid_rows)
    actual = run_mining(input_df.withColumns({"vector": lit(1), "score": lit(2)}), 1)
    assert actual == mine_brute_force(valid_rows, 1)
    assert (2, 3, 1, 4, 25, 20) in actual and max(row[4] for row in actual) > 2**53


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert run_mining(embeddings(spark, rows), 2) == []


@pytest.mark.parametrize("seed", range(30))
def test_pruning_keeps_points_on_range_boundaries(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, size=(500, 1 + seed % 5)) * rng.integers(
        3, size=(500, 1)
    )
    points = Points.of(rng.permutation(500), rng.integers(2, size=500), vectors)
    min_scores = rng.integers(-20, 30, size=60)
    bands = Bands(
        np.arange(0, 61, 2), min_scores, min_scores + rng.integers(12, size=60)
    )
    actual = search_top_k_per_band(
        bucket_by_length(points), points[:30], bands, False, 40
    )
    for band, (lower, upper) in enumerate(zip(bands.floors, bands.ceilings)):
        scores = vectors @ vectors[band // 2]
        mask = (
            (scores >= lower)
            & (scores <= upper)
            & (points.labels != points.labels[band // 2])
        )
        expected = [n for _, n in sorted(zip(-scores[mask], points.ids[mask]))[:40]]
        assert actual[1, actual[0] == band].tolist() == expected


def test_coordinate_ranges_prune_most_points_of_equal_norm(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(40_000, 5))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    points = Points.of(np.arange(40_000), np.zeros(40_000, int), vectors)
    candidate_counts = []
    original_products = length_buckets.Bucket.products

    def products_spy(bucket, anchors, rows):
        candidate_counts.append(len(rows))
        return original_products(bucket, anchors, rows)

    monkeypatch.setattr(length_buckets.Bucket, "products", products_spy)
    bands = Bands(np.array([0, 1]), np.array([60_000]), np.array([62_000]))
    assert search_top_k_per_band(
        bucket_by_length(points), points[:1], bands, True, 5
    ).shape == (3, 5)
    assert len(candidate_counts) >= 20 and sum(candidate_counts) < 2_000
