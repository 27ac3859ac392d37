"""Exact top-k maximum inner product search within one shard of integer vectors.

This follows Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). Vectors are bucketed by norm, so that a score threshold becomes a cosine threshold
within each bucket. The cosine threshold bounds how far a candidate's direction can differ from the
anchor's in each coordinate. These feasible ranges are looked up in sorted lists for the anchor's
largest coordinates, and only vectors within all of them are verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields

import numpy as np

from shipgauge.llm import arrays

_MIN_BUCKET_SIZE = 32
_MAX_BUCKET_SIZE = 2048
_LENGTH_RATIO = 0.9
_FOCUS_COORDINATES = 4
_ANCHORS_PER_PRODUCT = 32

# Angle and cosine bounds are widened by a margin well above floating-point rounding error.
_TOLERANCE = 1e-6
# Unit vector coordinates lie in [-1, 1], so lists offset by this much form one sorted array.
_LIST_SPACING = 4
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass(frozen=True)
class Points:
    """Integer vectors with their ids, integer-encoded labels and L2 norms."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Points:
        return cls(ids, labels, vectors.astype(float), np.linalg.norm(vectors, axis=1))

    def __getitem__(self, rows: np.ndarray | slice) -> Points:
        return Points(*(getattr(self, field.name)[rows] for field in fields(self)))

    def directions(self) -> np.ndarray:
        return self.vectors / np.maximum(self.lengths, 1)[:, None]


@dataclass(frozen=True)
class Bands:
    """Inclusive score ranges. Each anchor has at least one, starting at its ``offsets`` entry."""

    offsets: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray


class Bucket:
    """Points in descending norm order, indexed by one sorted list per unit vector coordinate."""

    def __init__(self, points: Points) -> None:
        self.points = points
        by_coordinate = points.directions().T
        order = np.argsort(by_coordinate, axis=1)
        list_offsets = _LIST_SPACING * np.arange(len(order))[:, None]
        self._lists = (
            np.take_along_axis(by_coordinate, order, axis=1) + list_offsets
        ).ravel()
        self._places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self._places, order, np.arange(order.shape[1]), axis=1)

    def least_cosines(
        self, thresholds: np.ndarray, anchor_norms: np.ndarray
    ) -> np.ndarray:
        """Return the minimum cosine at which a point could reach each anchor's score threshold."""
        norm_products = anchor_norms * np.where(
            thresholds > 0, self.points.lengths[0], self.points.lengths[-1]
        )
        return np.divide(
            thresholds,
            norm_products,
            out=np.where(thresholds > 0, np.inf, -1.0),
            where=norm_products > 0,
        )

    def candidates(
        self, focus_coords: np.ndarray, angles: np.ndarray, min_cosines: np.ndarray
    ) -> np.ndarray:
        """Return a per-anchor mask of points within the feasible range of every focus coordinate.

        ``angles`` holds the angles between each anchor and the axes in ``focus_coords``.
        """
        size = len(self.points.ids)
        max_angles = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + _TOLERANCE
        lower_bounds = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE
        start, end = (
            (
                np.searchsorted(self._lists, bounds + _LIST_SPACING * focus_coords)
                - size * focus_coords
            ).astype("u2")
            for bounds in (lower_bounds, upper_bounds)
        )
        ranks = self._places[focus_coords]
        return ((ranks >= start[..., None]) & (ranks < end[..., None])).all(axis=1)

    def products(self, anchors: Points, rows: np.ndarray) -> np.ndarray:
        """Compute the exact inner products of ``anchors`` with the points at ``rows``."""
        left = anchors.vectors
        right = self.points.vectors[rows]
        if anchors.lengths.max() * self.points.lengths[0] > _EXACT_DOUBLE_LIMIT:
            left = left.astype(np.int64)
            right = right.astype(np.int64)
        return (left @ right.T).astype(np.int64)


def bucket_by_length(points: Points) -> list[Bucket]:
    """Bucket points by descending norm, splitting at each 10% drop subject to size limits."""
    points = points[np.lexsort((points.ids, -points.lengths))]
    negated_norms = -points.lengths
    buckets = []
    start = 0
    while start < len(negated_norms):
        num_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _LENGTH_RATIO, "right"
            )
            - start
        )
        end = start + np.clip(num_similar, _MIN_BUCKET_SIZE, _MAX_BUCKET_SIZE)
        buckets.append(Bucket(points[start:end]))
        start = end
    return buckets


class _TopKCollector:
    """Tracks the running top ``k`` points in each band and the threshold for new candidates."""

    def __init__(self, bands: Bands, k: int) -> None:
        self._bands, self._k = bands, k
        self._floors = bands.floors.copy()
        self._last_ids = np.full(len(bands.floors), np.iinfo(np.int64).max)
        self.found = np.zeros((3, 0), np.int64)

    def thresholds(self) -> np.ndarray:
        """Return the minimum score that can still qualify for any of each anchor's bands."""
        return np.minimum.reduceat(self._floors, self._bands.offsets[:-1])

    def offer(
        self, anchor_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        band_counts = np.diff(self._bands.offsets)[anchor_indices]
        band_indices = arrays.concat_ranges(
            self._bands.offsets[anchor_indices], band_counts
        )
        ids = ids.repeat(band_counts)
        scores = scores.repeat(band_counts)
        min_scores = self._floors[band_indices]
        qualifies = (scores > min_scores) | (
            (scores == min_scores) & (ids <= self._last_ids[band_indices])
        )
        qualifies &= scores <= self._bands.ceilings[band_indices]
        merged = np.hstack(
            [self.found, [band_indices[qualifies], ids[qualifies], scores[qualifies]]]
        )
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self.found = merged[:, ranks < self._k]
        full_bands, kth_ids, kth_scores = merged[:, ranks == self._k - 1]
        self._last_ids[full_bands], self._floors[full_bands] = kth_ids, kth_scores


def search_top_k_per_band(
    buckets: Sequence[Bucket], anchors: Points, bands: Bands, same_label: bool, k: int
) -> np.ndarray:
    """Return each band's top ``k`` points as an array of three rows: band indices, ids and scores.

    Ties go to the smallest id, and the anchor itself is excluded. Candidates must share the
    anchor's label if ``same_label`` is true, and must have a different label otherwise.
    """
    directions = anchors.directions()
    collector = _TopKCollector(bands, k)
    focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(
        np.clip(np.take_along_axis(directions, focus_coords, axis=1), -1, 1)
    )
    max_scores = np.maximum.reduceat(bands.ceilings, bands.offsets[:-1])
    # Anchors with similar directions share candidates, so verify them in the same batch.
    order = np.lexsort((angles[:, 0], focus_coords[:, 0]))

    def verify_candidates(bucket: Bucket, active: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(active), _ANCHORS_PER_PRODUCT):
            batch = active[start : start + _ANCHORS_PER_PRODUCT]
            is_candidate = bucket.candidates(
                focus_coords[batch], angles[batch], min_cosines[batch]
            )
            is_candidate &= (
                anchors.labels[batch, None] == bucket.points.labels
            ) == same_label
            is_candidate &= anchors.ids[batch, None] != bucket.points.ids
            rows = np.flatnonzero(is_candidate.any(axis=0))
            scores = bucket.products(anchors[batch], rows)
            in_range = (scores >= thresholds[batch, None]) & (
                scores <= max_scores[batch, None]
            )
            anchor, row = np.nonzero(in_range & is_candidate[:, rows])
            yield np.array(
                [batch[anchor], bucket.points.ids[rows[row]], scores[anchor, row]]
            )

    for bucket in buckets:
        thresholds = collector.thresholds()
        min_cosines = bucket.least_cosines(thresholds, anchors.lengths)
        active = order[min_cosines[order] <= 1 + _TOLERANCE]
        if not len(active):
            break
        collector.offer(*np.hstack(list(verify_candidates(bucket, active))))
    return collector.found
