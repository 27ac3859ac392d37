"""Top-k document search within one shard, pruned by grouping documents by term presence bitmask."""

from __future__ import annotations

import numpy as np

from shipgauge.llm import arrays

_MASK_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def _masked_sums(masks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the ``values`` selected by each bitmask, using one lookup table per byte."""
    byte_sums = (
        np.pad(values, (0, _MASK_BITS - len(values))).reshape(8, 8) @ _BYTE_TO_BITS.T
    )
    mask_bytes = masks.astype("<u8").view(np.uint8).reshape(-1, 8)
    return sum(byte_sums[i][mask_bytes[:, i]] for i in range((len(values) + 7) // 8))


class MaskIndex:
    """An index of each document's term ids (``terms``) and their integer ``impacts``.

    A document's score is the sum of weight times impact over the query terms.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._offsets = offsets
        self._terms = terms
        self._impacts = impacts
        doc_freqs = np.bincount(terms)
        downcast_terms = terms.astype(np.min_scalar_type(len(doc_freqs)))
        self._holders = arrays.parent_indices(offsets)[
            np.argsort(downcast_terms, kind="stable")
        ]
        self._starts = arrays.lengths_to_offsets(doc_freqs)
        self._ceilings = np.zeros(len(doc_freqs), impacts.dtype)
        np.maximum.at(self._ceilings, terms, impacts)

    def grouped(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's group (one per distinct mask) and each group's score upper bound.

        Each query term sets its bit in the masks of the documents that contain it. Queries with
        more than 64 terms are processed in chunks of 64, each of which splits the groups further.
        """
        groups = np.zeros(len(self._doc_ids), np.int64)
        upper_bounds = np.zeros(1, np.int64)
        max_scores = weights * self._ceilings[terms]
        for start in range(0, len(terms), _MASK_BITS):
            masks = np.zeros(len(groups), np.uint64)
            chunk = slice(start, start + _MASK_BITS)
            for bit, term in enumerate(terms[chunk]):
                masks[self._holders[self._starts[term] : self._starts[term + 1]]] |= (
                    1 << bit
                )
            masks, doc_mask_ids = np.unique(masks, return_inverse=True)
            group_keys, groups = np.unique(
                groups * len(masks) + doc_mask_ids, return_inverse=True
            )
            parents, mask_ids = np.divmod(group_keys, len(masks))
            upper_bounds = (
                upper_bounds[parents] + _masked_sums(masks, max_scores[chunk])[mask_ids]
            )
        return groups, upper_bounds

    def scores(self, rows: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
        """Return exact scores for the documents at ``rows``. Each must have at least one term."""
        lengths = self._offsets[rows + 1] - self._offsets[rows]
        entries = arrays.concat_ranges(self._offsets[rows], lengths)
        term_scores = term_weights[self._terms[entries]] * self._impacts[entries]
        return np.add.reduceat(term_scores, arrays.lengths_to_offsets(lengths)[:-1])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents with a positive score.

        Ties go to the smaller id. Groups are scored in growing batches, by descending upper bound.
        The search stops at the first group whose bound is strictly below the ``k``-th best score,
        since a tied document could still win on id.
        """
        groups, upper_bounds = self.grouped(terms, weights)
        order = np.argsort(-upper_bounds)
        group_ranks = np.empty_like(order)
        group_ranks[order] = np.arange(len(order))
        doc_group_ranks = group_ranks[groups]
        term_weights = np.zeros(len(self._ceilings), np.int64)
        term_weights[terms] = weights
        group_offsets = arrays.lengths_to_offsets(np.bincount(doc_group_ranks))

        ids = scores = np.zeros(0, np.int64)
        start, threshold = 0, 1
        while start < (num_candidates := np.count_nonzero(upper_bounds >= threshold)):
            end = min(
                np.searchsorted(group_offsets, 3 * group_offsets[start] + 4 * k),
                num_candidates,
            )
            rows = np.flatnonzero((doc_group_ranks >= start) & (doc_group_ranks < end))
            ids = np.append(ids, self._doc_ids[rows])
            scores = np.append(scores, self.scores(rows, term_weights))
            top_indices = np.lexsort((ids, -scores))[: min(k, np.count_nonzero(scores))]
            ids = ids[top_indices]
            scores = scores[top_indices]
            start = end
            threshold = scores[-1] if len(scores) == k else 1
        return ids, scores
