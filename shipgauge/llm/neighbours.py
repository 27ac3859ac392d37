"""Approximate nearest neighbour search using query-aware LSH with collision counting.

A shard's vectors are sorted along each random projection. A vector *collides* with a query on a
projection if it falls in a window centred on the query's projected value. Widening the windows
replaces rehashing at a larger radius (virtual rehashing). Exact distances are computed for vectors
with enough collisions, and a search stops once its k-th best distance is within the radius. See
Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search"
(2015).

Vectors are shuffled once, by id so that duplicate vectors cause no skew, and stored in shards of
bounded size. Each shard's projections are sorted once and reused for all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from shipgauge.llm import shards, tasks
from shipgauge.llm.arrays import flatten_lists
from shipgauge.operators.frames import top_n_per_group
from shipgauge.sources.files import scratch_space

_BLOCK_BYTES = 1 << 20
_ROWS_PER_INDEX = 16_384
_QUERIES_PER_BATCH = 256
_FINE_GROWTH = 1.15
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters.

    ``lines`` is the number of random projections. ``recall`` is the probability that a vector at
    the search radius becomes a candidate; the probability is higher for closer vectors.
    """

    lines: int = 128
    recall: float = 0.97
    seed: int = 0

    @property
    def collisions_needed(self) -> int:
        """Return the number of collisions a vector needs to become a candidate.

        A projected distance is normally distributed, so it is within the true distance about 68%
        of the time.
        """
        probability = math.erf(math.sqrt(0.5))
        stddev = math.sqrt(self.lines * probability * (1 - probability))
        return max(
            math.floor(
                NormalDist(self.lines * probability, stddev).inv_cdf(1 - self.recall)
            ),
            1,
        )


class CollisionIndex:
    """An LSH index over a shard's vectors, with one sorted array per projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._needed = hashing.collisions_needed
        shape = hashing.lines, vectors.shape[1]
        self._directions = np.random.default_rng(hashing.seed).standard_normal(shape)
        projected = self._directions @ vectors.T
        self._order = np.argsort(projected, axis=1)
        self._lines = np.take_along_axis(projected, self._order, axis=1)
        self.measured = 0

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the insertion indices of ``values`` (queries x projections) in the sorted arrays."""
        return np.column_stack([*map(np.searchsorted, self._lines, values.T)])

    def _first_radii(self, centres: np.ndarray, k: int) -> np.ndarray:
        """Return initial radii at which most windows hold at most ``k`` vectors on either side."""
        projections = np.arange(len(self._lines))
        last_index = len(self._ids) - 1
        bounds = [
            np.clip(self._places(centres) + offset, 0, last_index) for offset in (-k, k)
        ]
        gaps = np.minimum(
            *(np.abs(self._lines[projections, bound] - centres) for bound in bounds)
        )
        epsilon = 1e-9 * np.abs(centres).max(axis=1) + np.finfo(float).tiny
        return np.median(gaps, axis=1) + epsilon

    def _entered(self, old_windows: np.ndarray, new_windows: np.ndarray) -> np.ndarray:
        """Count each vector's collisions that are in ``new_windows`` but not ``old_windows``."""
        indices = []
        for order, (low, high), (new_low, new_high) in zip(
            self._order, old_windows.tolist(), new_windows.tolist()
        ):
            indices += order[new_low:low], order[high:new_high]
        return np.bincount(np.concatenate(indices), minlength=len(self._ids))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and distances of each query's approximate top ``k``, excluding its own id."""
        centres = queries @ self._directions.T
        radii = self._first_radii(centres, k)
        windows = np.stack([self._places(centres)] * 2, axis=2)
        collisions = np.zeros((len(queries), len(self._ids)), np.int16)
        top_k = [(self._ids[:0], np.zeros(0))] * len(queries)
        active = list(range(len(queries)))
        while active:
            active_radii = radii[active, None]
            new_windows = np.stack(
                [
                    self._places(centres[active] + sign * active_radii)
                    for sign in (-1, 1)
                ],
                2,
            )
            new_windows[~np.isfinite(radii[active])] = 0, len(self._ids)
            current, active = active, []
            for query, window in zip(current, new_windows):
                counts = collisions[query] + self._entered(windows[query], window)
                is_new_candidate = (counts >= self._needed) & (
                    collisions[query] < self._needed
                )
                collisions[query], windows[query] = counts, window
                candidates = np.flatnonzero(
                    is_new_candidate & (self._ids != query_ids[query])
                )
                top_k[query] = self._improved(
                    top_k[query], candidates, queries[query], k
                )
                kth_distance = (
                    top_k[query][1][-1] if len(top_k[query][1]) == k else np.inf
                )
                if kth_distance > radii[query] and counts.min() < self._needed:
                    is_near_threshold = np.count_nonzero(2 * counts >= self._needed) > k
                    radii[query] = min(
                        radii[query] * (_FINE_GROWTH if is_near_threshold else 2),
                        kth_distance,
                    )
                    active.append(query)
        return top_k

    def _improved(
        self,
        top_k: tuple[np.ndarray, np.ndarray],
        candidates: np.ndarray,
        query: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.measured += len(candidates)
        distances = np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1))
        ids = np.append(top_k[0], self._ids[candidates])
        distances = np.append(top_k[1], distances)
        order = np.lexsort([ids, distances])[:k]
        return ids[order], distances[order]


def _get_valid_embeddings(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _iter_vector_batches(
    batch: pa.RecordBatch, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and vectors in batches of up to ``max_rows`` rows, grouped by dimension."""
    dims = batch["embedding"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        for chunk in pa.table(batch.filter(dims == dim)).to_batches(max_rows):
            values = flatten_lists(chunk["embedding"])[0].astype(np.float64)
            yield chunk["vec_id"].to_numpy(), values.reshape(len(chunk), dim)


def _build_shard_search(
    shard: pa.RecordBatch, hashing: LshConfig, k: int
) -> shards.SearchFn:
    batches = _iter_vector_batches(shard, _ROWS_PER_INDEX)
    indexes = [
        (vectors.shape[1], CollisionIndex(ids, vectors, hashing))
        for ids, vectors in batches
    ]

    def search(query_block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for query_ids, queries in _iter_vector_batches(query_block, _QUERIES_PER_BATCH):
            for index in (index for dim, index in indexes if dim == queries.shape[1]):
                ids, scores = zip(*index.search(query_ids, queries, k))
                columns = [
                    query_ids.repeat([*map(len, ids)]),
                    *map(np.concatenate, (ids, scores)),
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return search


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: LshConfig = LshConfig(),
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in double
    precision. Ties go to the smaller id, and a query never matches its own id.

    Vectors that are null, all zero, missing an id, or contain a null or non-finite value are
    dropped. For duplicate ids, the lexicographically smallest embedding is used. Only vectors of
    the same dimension are compared.
    """
    # Every query has a per-shard cost, so coalesce to as few, full partitions as possible.
    num_partitions = max(math.ceil(vectors.count() / _ROWS_PER_INDEX), 1)
    with scratch_space(vectors.sparkSession) as scratch:
        index = shards.to_payloads(
            _get_valid_embeddings(vectors).coalesce(num_partitions),
            shard_bytes,
            _ROWS_PER_INDEX,
        )
        query_blocks = shards.to_payloads(_get_valid_embeddings(queries), _BLOCK_BYTES)
        materialized = (
            tasks.stored(payloads, scratch) for payloads in (index, query_blocks)
        )
        candidates = shards.search_shards(
            *materialized,
            partial(_build_shard_search, hashing=hashing, k=k),
            _RESULT_SCHEMA,
        )
        top_k = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
        ranked = top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )
        return tasks.stored(ranked)
