"""Tests for approximate nearest neighbour search, measuring recall against exact search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import neighbours
from tests.comparing import values
from tests.llm.corpus import create_df


def vectors(spark, rows):
    return create_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def find_exact_neighbours(points: np.ndarray, query_id: int) -> list[int]:
    order = np.argsort(np.linalg.norm(points - points[query_id], axis=1), kind="stable")
    return order[order != query_id][:10].tolist()


@pytest.mark.parametrize(("spread", "share_measured"), [(0, 0.4), (5, 0.03)])
def test_high_recall_with_few_distance_computations(spread, share_measured):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8000, 48)) + spread * rng.normal(size=(80, 48)).repeat(
        100, 0
    )
    query_ids = np.arange(0, 8000, 200)
    index = neighbours.CollisionIndex(np.arange(8000), points, neighbours.LshConfig())
    results = index.search(query_ids, points[query_ids], 10)
    hits = [
        np.isin(ids, find_exact_neighbours(points, q))
        for q, (ids, _) in zip(query_ids, results)
    ]
    assert np.mean(hits) >= 0.95
    assert index.measured < share_measured * len(query_ids) * len(points)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merges_results_across_shards_and_blocks(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("corpus_is_huge")
    points = np.random.default_rng(2).normal(size=(900, 16))
    input_df = vectors(spark, enumerate(points.tolist()))
    actual = values(
        neighbours.find_nearest_neighbours(
            input_df, input_df.filter("vec_id % 20 = 0"), shard_bytes=30_000
        )
    )
    assert [row[:2] for row in actual] == [
        (q, n) for q in range(0, 900, 20) for n in range(1, 11)
    ]
    assert (
        np.mean(
            [
                neighbour_id in find_exact_neighbours(points, q)
                for q, _, neighbour_id, _ in actual
            ]
        )
        >= 0.95
    )
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(points[query_id], points[neighbour_id]), rel=1e-14
        )


def test_handles_ties_and_invalid_vectors(spark):
    rows = [(n, [1.0, 1.0]) for n in (7, 0, 5, 5)] + [(2, [4.0, 5.0]), (1, [5.0, 4.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows += [*enumerate(invalid, 10), (None, [1.0, 1.0])]
    input_df = vectors(spark, rows).withColumns({"shard": lit("x"), "score": lit("x")})
    result_df = neighbours.find_nearest_neighbours(
        input_df, input_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert values(result_df) == [
        (0, 1, 5, 0.0),
        (0, 2, 7, 0.0),
        (0, 3, 1, 5.0),
        (0, 4, 2, 5.0),
    ]


def test_empty_input(spark):
    assert (
        neighbours.find_nearest_neighbours(
            vectors(spark, []), vectors(spark, [])
        ).collect()
        == []
    )
