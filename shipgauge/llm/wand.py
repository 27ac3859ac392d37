"""Block-max WAND top-k retrieval, vectorized across queries.

A query has a cursor in the posting list of each of its terms. With the cursors in document order,
the *pivot* is the first document at which the sum of their lists' upper bounds exceeds the query's
threshold, so no earlier document can qualify. Following Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes" (2011), the pivot is then tested against the maxima of the blocks
that could contain it. If it passes, it is scored. Otherwise the cursors skip to where the first of
those blocks ends or another list begins.

A *lane* is one query over one range of documents. All lanes advance in lockstep, so an iteration
is a few array operations, and the number of iterations is bounded by the size of a range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shipgauge.llm import arrays

_BLOCK_POSTINGS = 32
_LANE_DOCUMENTS = 512
_CURSOR_BATCH_SIZE = 1 << 18
# Upper bounds are scaled and rounded up to integers, so that their sums are exact.
_SCORE_SCALE = 1 << 20


@dataclass
class _Lanes:
    """Lane state: each stops before ``ends`` and has ``widths`` of the ``lists`` and ``cursors``."""

    queries: np.ndarray
    ends: np.ndarray
    widths: np.ndarray
    lists: np.ndarray
    cursors: np.ndarray

    def only(self, lane_mask: np.ndarray) -> _Lanes:
        per_lane = (
            values[lane_mask] for values in (self.queries, self.ends, self.widths)
        )
        cursor_mask = self.spread(lane_mask)
        return _Lanes(*per_lane, self.lists[cursor_mask], self.cursors[cursor_mask])

    def spread(self, per_lane: np.ndarray) -> np.ndarray:
        return per_lane.repeat(self.widths)

    def fold(self, reducer: np.ufunc, per_cursor: np.ndarray) -> np.ndarray:
        return reducer.reduceat(per_cursor, arrays.lengths_to_offsets(self.widths)[:-1])


class PostingLists:
    """Posting lists of given ``sizes``: ascending ``documents`` below ``count``, with ``impacts``."""

    def __init__(
        self, sizes: np.ndarray, documents: np.ndarray, impacts: np.ndarray, count: int
    ):
        # Every list ends with a sentinel past the last document, where exhausted cursors stop.
        ends = np.cumsum(sizes)
        offsets = arrays.lengths_to_offsets(sizes + 1)
        self._count = count
        self._documents = np.insert(documents, ends, count)
        self._impacts = np.insert(impacts, ends, 0.0)
        self._keys = self._key(arrays.parent_indices(offsets), self._documents)

        block_counts = sizes // _BLOCK_POSTINGS + 1
        block_indices = arrays.concat_ranges(np.zeros_like(block_counts), block_counts)
        block_starts = (
            offsets[:-1].repeat(block_counts) + block_indices * _BLOCK_POSTINGS
        )
        block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_bounds = np.ceil(block_maxima * _SCORE_SCALE).astype(np.int64)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)
        self._list_bounds = np.maximum.reduceat(
            self._block_bounds, arrays.lengths_to_offsets(block_counts)[:-1]
        )

    def scored(
        self,
        queries: np.ndarray,
        widths: np.ndarray,
        lists: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(queries, documents, scores)`` candidates, including all above their threshold.

        Each query uses the next ``widths`` entries of ``lists``, at least one. ``thresholds`` is
        indexed by query and read on every iteration, so the caller can raise it as results arrive.
        """
        starts = np.arange(0, self._count, _LANE_DOCUMENTS)
        offsets = arrays.lengths_to_offsets(widths)
        batch_bounds = arrays.run_bounds(
            offsets[:-1] * len(starts) // _CURSOR_BATCH_SIZE
        )
        for first, end in pairwise(batch_bounds):
            batch = (
                queries[first:end],
                widths[first:end],
                lists[offsets[first] : offsets[end]],
            )
            lane_queries, lane_widths, lane_lists = (
                np.tile(part, len(starts)) for part in batch
            )
            lane_starts = starts.repeat(end - first)
            ends = np.minimum(lane_starts + _LANE_DOCUMENTS, self._count)
            cursors = self._seek(lane_lists, lane_starts.repeat(lane_widths))
            lanes = _Lanes(lane_queries, ends, lane_widths, lane_lists, cursors)
            yield from self._walk(lanes, thresholds)

    def _walk(
        self, lanes: _Lanes, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            scaled_thresholds = (thresholds[lanes.queries] * _SCORE_SCALE).astype(
                np.int64
            )
            pivots = self._pivots(lanes, scaled_thresholds)
            if not (is_active := pivots < lanes.ends).any():
                return
            lanes = lanes.only(is_active)
            scaled_thresholds = scaled_thresholds[is_active]
            pivots = pivots[is_active]
            bounds, skip_targets = self._block_bound(lanes, pivots)
            is_candidate = bounds > scaled_thresholds
            self._advance(lanes, np.where(is_candidate, pivots, skip_targets))
            is_hit = self._documents[lanes.cursors] == lanes.spread(pivots)
            scores = lanes.fold(np.add, self._impacts[lanes.cursors] * is_hit)
            lanes.cursors += is_hit
            yield lanes.queries[is_candidate], pivots[is_candidate], scores[
                is_candidate
            ]

    def _pivots(self, lanes: _Lanes, scaled_thresholds: np.ndarray) -> np.ndarray:
        """Return each lane's first document that could exceed its threshold, or the sentinel."""
        offsets = arrays.lengths_to_offsets(lanes.widths)
        documents = self._documents[lanes.cursors]
        order = np.argsort(self._key(arrays.parent_indices(offsets), documents))
        prefix_sums = arrays.lengths_to_offsets(self._list_bounds[lanes.lists[order]])
        positions = (
            np.searchsorted(
                prefix_sums, prefix_sums[offsets[:-1]] + scaled_thresholds, "right"
            )
            - 1
        )
        pivots = documents[order.take(positions, mode="clip")]
        return np.where(positions < offsets[1:], pivots, self._count)

    def _block_bound(
        self, lanes: _Lanes, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pivot's score upper bound and the first document it may not hold for.

        Searches only the block metadata and does not move any cursor.
        """
        skip_targets = self._documents[lanes.cursors]
        cursor_pivots = lanes.spread(pivots)
        contributing = np.flatnonzero(skip_targets <= cursor_pivots)
        bounds = np.zeros(len(skip_targets), np.int64)
        keys = self._key(lanes.lists[contributing], cursor_pivots[contributing])
        blocks = np.searchsorted(self._block_last_keys, keys)
        bounds[contributing] = self._block_bounds[blocks]
        skip_targets[contributing] = (
            cursor_pivots[contributing] + (self._block_last_keys[blocks] - keys) + 1
        )
        return lanes.fold(np.add, bounds), np.minimum(
            lanes.fold(np.minimum, skip_targets), self._count
        )

    def _advance(self, lanes: _Lanes, targets: np.ndarray) -> None:
        cursor_targets = lanes.spread(targets)
        lagging = np.flatnonzero(self._documents[lanes.cursors] < cursor_targets)
        lanes.cursors[lagging] = self._seek(
            lanes.lists[lagging], cursor_targets[lagging]
        )

    def _seek(self, lists: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Return the index of each list's first posting at or after the given document."""
        return np.searchsorted(self._keys, self._key(lists, documents))

    def _key(self, groups: np.ndarray, documents: np.ndarray) -> np.ndarray:
        return groups.astype(np.int64) * (self._count + 1) + documents
