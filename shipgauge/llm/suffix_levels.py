"""Sparse suffix arrays, organized in levels of geometrically increasing size.

A *window* is a substring of the minimum repeat length. Its *anchor* is the position of its
minimizer, the lowest-ranked short byte n-gram. The anchor depends only on the window's bytes, so
equal windows have anchors at the same offset, and indexing only the suffixes at anchors (about 1
in 40) finds every repeat. Each entry stores the bytes of the windows that share its anchor, so
matches are verified by byte comparison, without rereading the documents or relying on a hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shipgauge.llm.arrays import concat_ranges, run_bounds, run_starts

SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("version", "i4"), ("start", "i4"), ("end", "i4")]
)
COMMON_SLOTS = 1 << 22

_GRAM_BYTES = 12
_GRAM_BATCH_SIZE = 1 << 15
_COMMON_GRAM_PENALTY = np.uint32(1 << 31)


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of the ``width``-byte n-gram starting at each position."""
    count = max(len(data) - width + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(width):
        hashes += data[offset : offset + count]
        hashes *= np.uint32(0x9E3779B1)
    hashes ^= hashes >> 15
    return hashes


def _find_minimizers(
    hashes: np.ndarray, is_common: np.ndarray, width: int
) -> np.ndarray:
    """For every ``width`` consecutive n-grams, return the leftmost position of minimum rank."""
    positions = np.empty(len(hashes) - width + 1, np.uint32)
    for start in range(0, len(positions), _GRAM_BATCH_SIZE):
        batch = hashes[start : start + _GRAM_BATCH_SIZE + width - 1]
        ranks = (batch >> 1) | (is_common[batch % COMMON_SLOTS] * _COMMON_GRAM_PENALTY)
        minima = (ranks.astype(np.int64) << 31) | np.arange(start, start + len(batch))
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        positions[start : start + len(minima)] = minima & ((1 << 31) - 1)
    return positions


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as strings that compare lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _compute_ranks_and_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte row's rank and the longest common prefix (LCP) array, indexed by rank."""
    order = np.argsort(_as_byte_strings(rows), kind="stable")
    sorted_rows = rows[order]
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = sorted_rows[1:] != sorted_rows[:-1]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank, differs.argmax(axis=1)


@dataclass(frozen=True)
class SuffixWindowMatcher:
    """Builds and compares suffix arrays to find repeated substrings of ``length`` bytes.

    An entry's anchor is at index ``reach`` of its ``context``. Its windows cover ``behind`` bytes
    before the anchor and ``ahead`` bytes starting at it; the rest is zero-filled. ``version``
    distinguishes texts that share a ``doc_id``.
    """

    length: int

    @property
    def gram(self) -> int:
        return min(_GRAM_BYTES, self.length - 1)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.length - self.gram

    @property
    def entry(self) -> np.dtype:
        location = [("doc_id", "i8"), ("version", "i4"), ("anchor", "i4")]
        extent = [("behind", "i2"), ("ahead", "i2")]
        return np.dtype(
            [*location, *extent, ("context", "u1", self.reach + self.length)]
        )

    def anchored(
        self, data: np.ndarray, offsets: np.ndarray, is_common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries for a batch of texts, plus each entry's text index and n-gram hash.

        N-grams whose slot is set in ``is_common`` rank last, so few windows are anchored on them.
        """
        starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.length + 1, 0)
        )
        if not len(starts):
            return np.zeros(0, self.entry), starts, starts
        hashes = gram_hashes(data, self.gram)
        minimizers = _find_minimizers(hashes, is_common, self.reach + 1)[starts]
        bounds = run_bounds(minimizers)
        anchors = minimizers[bounds[:-1]].astype(np.int64)
        text_indices = np.searchsorted(offsets, anchors, side="right") - 1

        entries = np.zeros(len(anchors), self.entry)
        entries["anchor"] = anchors - offsets[text_indices]
        entries["behind"] = anchors - starts[bounds[:-1]]
        entries["ahead"] = starts[bounds[1:] - 1] + self.length - anchors
        deltas = np.arange(-self.reach, self.length, dtype=np.int16)
        covered = (deltas >= -entries["behind"][:, None]) & (
            deltas < entries["ahead"][:, None]
        )
        padded = np.pad(data, (self.reach, self.length))
        entries["context"] = sliding_window_view(padded, len(deltas))[anchors] * covered
        return entries, text_indices, hashes[anchors].astype(np.int64)

    def suffixes(self, entries: np.ndarray, max_bytes: int | None = None) -> np.ndarray:
        return _as_byte_strings(entries["context"][:, self.reach :][:, :max_bytes])

    def suffix_order(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the deduplicated suffix array of ``entries`` and the spans of dropped entries.

        Among identical adjacent entries, only the earliest occurrence is kept. The others are
        full duplicates, so they cannot produce any additional matches.
        """
        order = np.argsort(self.suffixes(entries), kind="stable")
        contexts = _as_byte_strings(entries["context"][order])
        group = np.cumsum(
            run_starts(contexts, entries["behind"][order], entries["ahead"][order])
        )
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        location = [
            entries[name][order[tied]] for name in ("anchor", "version", "doc_id")
        ]
        location_order = np.lexsort([*location, group[tied]])
        order[tied] = order[tied[location_order]]
        is_first = run_starts(group)
        is_new_location = run_starts(*(column[location_order] for column in location))
        duplicates = entries.take(order[tied[is_new_location & ~is_first[tied]]])
        return order[is_first], _spans(
            duplicates, duplicates["behind"], duplicates["ahead"]
        )

    def repeats(self, entries: np.ndarray) -> np.ndarray:
        """Return the spans of windows that duplicate an earlier window in ``entries``.

        Two windows with the same anchor offset are equal if their entries match for that many
        bytes backward and for the remaining bytes forward. In each direction, matching entries
        form a contiguous run when sorted.
        """
        entries = entries.take(
            np.lexsort([entries[n] for n in ("anchor", "version", "doc_id")])
        )
        entries = entries[
            run_starts(entries["doc_id"], entries["version"], entries["anchor"])
        ]
        rank_ahead, lcp_ahead = _compute_ranks_and_lcp(
            entries["context"][:, self.reach :]
        )
        rank_behind, lcp_behind = _compute_ranks_and_lcp(
            entries["context"][:, self.reach - 1 :: -1]
        )
        max_lcp_ahead = np.maximum(lcp_ahead, np.roll(lcp_ahead, -1))[rank_ahead]
        max_lcp_behind = np.maximum(lcp_behind, np.roll(lcp_behind, -1))[rank_behind]
        min_offset = self.length - np.minimum(entries["ahead"], max_lcp_ahead)
        max_offset = np.minimum(entries["behind"], max_lcp_behind)

        behind, ahead = np.zeros((2, len(entries)), np.int32)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            if len(candidates) < 2:
                continue
            group_behind = np.cumsum(lcp_behind < offset)[rank_behind[candidates]]
            group_ahead = np.cumsum(lcp_ahead < self.length - offset)[
                rank_ahead[candidates]
            ]
            window_keys = group_behind * (len(entries) + 1) + group_ahead
            order = np.argsort(window_keys, kind="stable")
            duplicates = candidates[order[~run_starts(window_keys[order])]]
            behind[duplicates] = offset
            ahead[duplicates] = np.maximum(ahead[duplicates], self.length - offset)
        # All of an entry's windows contain its anchor, so the duplicated ones form a single span.
        has_repeat = ahead > 0
        return _spans(entries[has_repeat], behind[has_repeat], ahead[has_repeat])


def _spans(entries: np.ndarray, behind: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    spans = np.empty(len(entries), SPAN_DTYPE)
    spans["doc_id"], spans["version"] = entries["doc_id"], entries["version"]
    spans["start"], spans["end"] = entries["anchor"] - behind, entries["anchor"] + ahead
    return spans


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ``spans`` within each text and return them sorted."""
    spans = spans.take(np.lexsort([spans["start"], spans["version"], spans["doc_id"]]))
    text_offsets = np.cumsum(run_starts(spans["doc_id"], spans["version"])) << 32
    max_ends = np.maximum.accumulate(text_offsets + spans["end"])
    is_run_start = np.ones(len(spans), bool)
    is_run_start[1:] = (text_offsets + spans["start"])[1:] > max_ends[:-1]
    merged = spans[is_run_start]
    merged["end"] = (max_ends - text_offsets)[np.roll(is_run_start, -1)]
    return merged


class SuffixArrayLevels:
    """Suffix arrays covering 1, 2, 4, ... batches, with at most one array of each size.

    With ``n`` batches, each is scanned against ``log n`` arrays and merged ``log n`` times.
    """

    def __init__(self, matcher: SuffixWindowMatcher):
        self._windows = matcher
        self._levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @property
    def sizes(self) -> list[int]:
        """The number of batches in each level."""
        return sorted(self._levels)

    def add(self, entries: np.ndarray) -> np.ndarray:
        """Index a batch and return the duplicate spans found by adding it.

        Batches may arrive in any order: the later occurrence in a match is reported, whether it
        is in this batch or was already indexed.
        """
        order, duplicate_spans = self._windows.suffix_order(entries)
        batch = entries.take(order)
        spans = [duplicate_spans, self._windows.repeats(self._scan(batch))]
        size = 1
        while size in self._levels:
            merged = np.concatenate([self._levels.pop(size)[0], batch])
            order, _ = self._windows.suffix_order(merged)
            batch, size = merged.take(order), 2 * size
        self._levels[size] = batch, self._windows.suffixes(batch, self._windows.gram)
        return np.concatenate(spans)

    def _scan(self, batch: np.ndarray) -> np.ndarray:
        """Probe each level with a sorted batch; return entries of both sharing an anchor n-gram."""
        grams = self._windows.suffixes(batch, self._windows.gram)
        bounds = run_bounds(grams)
        grams = grams[bounds[:-1]]
        counts = np.diff(bounds)
        has_match = counts > 1
        matches = []
        for level, level_grams in self._levels.values():
            starts = np.searchsorted(level_grams, grams, side="left")
            lengths = np.searchsorted(level_grams, grams, side="right") - starts
            matches.append(level.take(concat_ranges(starts, lengths)))
            has_match |= lengths > 0
        return np.concatenate([batch[np.repeat(has_match, counts)], *matches])
