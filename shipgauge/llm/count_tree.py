"""Exact in-memory Jaccard similarity join, using an R-tree over the sets' count vectors.

Hashing a set's elements into buckets and counting each bucket gives a point. The overlap of two
sets is at most the sum of their element-wise minima, and the upper corner of a bounding box bounds
that sum for all points in it. See Zhang et al., "A Transformation-Based Framework for KNN Set
Similarity Search" (2020).
"""

from __future__ import annotations

import numpy as np

from shipgauge.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

_FANOUT = 16


def _meets_jaccard_threshold(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlap >= percent * (size + other_sizes - overlap)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` by bisecting along the widest dimension until each part fits in a leaf."""
    if len(indices) <= _FANOUT:
        return indices
    subset = points[indices]
    sorted_idx = indices[
        np.argsort(subset[:, np.ptp(subset, axis=0).argmax()], kind="stable")
    ]
    split_at = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_bulk_load_order(points, part) for part in np.split(sorted_idx, [split_at])]
    )


class CountTree:
    """A bulk-loaded R-tree over the ``points`` selected by ``indices``."""

    def __init__(self, points: np.ndarray, indices: np.ndarray):
        self._members = _bulk_load_order(points, indices)
        corners = points[self._members]
        min_sizes = corners.sum(axis=1, dtype=np.int64)
        self._levels = [(corners, min_sizes)]
        while len(corners) > _FANOUT:
            starts = np.arange(0, len(corners), _FANOUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, point: np.ndarray, percent: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible indices whose upper bound on similarity to ``point`` reaches ``percent``."""
        size = int(point.sum())
        nodes = np.zeros(1, np.int64)
        for depth, (corners, min_sizes) in enumerate(self._levels, start=1):
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if depth == len(self._levels):
                nodes = nodes[is_eligible[self._members[nodes]]]
            bound = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[
                _meets_jaccard_threshold(
                    bound, size, np.maximum(min_sizes[nodes], bound), percent
                )
            ]
        return self._members[nodes]


def count_vectors(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a count vector per set. About one bucket per element keeps the overlap bound tight."""
    num_sets = len(offsets) - 1
    num_buckets = max(len(hashes) // num_sets, _FANOUT)
    counts = np.bincount(
        parent_indices(offsets) * num_buckets + hashes % num_buckets,
        minlength=num_sets * num_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(
        num_sets, num_buckets
    )


def merge_similar_labels(
    hashes: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    is_probe: np.ndarray,
    is_target: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return ``labels`` with each probe's cluster merged with those of its similar targets.

    A merged cluster keeps the smallest label. Sets must be non-empty. Pairs already in the same
    cluster are skipped, so a group of duplicates costs one comparison per member.
    """
    sizes = np.diff(offsets)
    points = count_vectors(hashes, offsets)
    tree = CountTree(points, np.flatnonzero(is_target))
    unique_hashes, codes = np.unique(hashes, return_inverse=True)
    in_probe_set = np.zeros(len(unique_hashes), bool)
    labels = labels.copy()
    is_unprobed = is_target.copy()
    for probe in np.flatnonzero(is_probe):
        is_eligible = (is_unprobed if is_target[probe] else is_target) & (
            labels != labels[probe]
        )
        is_unprobed[probe] = False
        if not is_eligible.any() or not len(
            candidates := tree.search(points[probe], percent, is_eligible)
        ):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe_set[probe_codes] = True
        is_shared = in_probe_set[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe_set[probe_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            _meets_jaccard_threshold(overlap, sizes[probe], sizes[candidates], percent)
        ]
        if len(matches):
            labels_to_merge = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
