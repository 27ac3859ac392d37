"""An inverted index shard and batched top-k search over it.

A document is scored only if the upper bounds of the posting lists that may contain it exceed the
query's threshold, its k-th best score so far. :mod:`shipgauge.llm.wand` finds those documents with
cursors and pivots, which is efficient for short queries such as keywords.

When the query is a full text, nearly every document would be a pivot, and each pivot would sort
hundreds of cursors. These queries use a block-max scan instead: long posting lists share block
boundaries, and each block is skipped or scored for all queries together. Short posting lists are
read in full, which gives exact bounds. Both strategies return the same documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shipgauge.llm import arrays
from shipgauge.llm.wand import PostingLists
from shipgauge.llm.words import hash_strings, tokenize_terms

POSTING = np.dtype([("document", "i4"), ("frequency", "i4")])
SCORE_DECIMALS = 8

_WEIGHTED_POSTING = np.dtype([("document", "i8"), ("impact", "f8")])
_MAX_CURSORS = 16
_BLOCK_DOCUMENTS = 128
_LONG_LIST_SHARE = 1 / 20
_MAX_SHORT_LIST_LENGTH = 16
_CELLS_PER_BATCH = 1 << 20
_POSTINGS_PER_BATCH = 1 << 17
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class Shard:
    """Sorted ``terms``, their document frequencies (``holders``) and ``postings`` in term order."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array) -> Shard:
        """Build a shard, sorting documents by most frequent term and length for tight block bounds."""
        vocabulary, codes, offsets = tokenize_terms(texts)
        terms, ranks = np.unique(hash_strings(vocabulary), return_inverse=True)
        keys = np.sort(ranks[codes] * len(texts) + arrays.parent_indices(offsets))
        bounds = arrays.run_bounds(keys)
        term_idx, doc_idx = np.divmod(keys[bounds[:-1]], len(texts))
        term_freqs = np.diff(bounds)
        lengths = np.diff(offsets)

        top_terms = np.zeros(len(texts), np.int64)
        np.maximum.at(top_terms, doc_idx, (term_freqs << 32) | term_idx)
        order = np.lexsort([-lengths, top_terms.astype(np.int32)])
        doc_idx = np.argsort(order)[doc_idx]
        posting_order = np.argsort(term_idx * len(texts) + doc_idx)
        postings = arrays.to_structured_array(
            POSTING, doc_idx[posting_order], term_freqs[posting_order]
        )
        doc_freqs = np.bincount(term_idx, minlength=len(terms)).astype(np.int32)
        is_used = doc_freqs > 0
        return cls(
            doc_ids[order], lengths[order], terms[is_used], doc_freqs[is_used], postings
        )


@dataclass(frozen=True)
class QueryBlock:
    """Queries as lists of ``codes`` into sorted ``terms``, with corpus-wide IDF ``weights``."""

    ids: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def grouped(self) -> QueryBlock:
        """Sort queries by lowest term weight and length, so adjacent ones skip similar blocks."""
        lengths = np.diff(self.offsets)
        min_weights = np.full(len(self.ids), np.inf)
        np.minimum.at(
            min_weights, arrays.parent_indices(self.offsets), self.weights[self.codes]
        )
        order = np.lexsort([lengths, min_weights])
        offsets = arrays.lengths_to_offsets(lengths[order])
        return replace(
            self, ids=self.ids[order], offsets=offsets, codes=self.codes_of(order)[0]
        )

    def codes_of(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given queries' term codes and each code's query position in ``query_idx``."""
        lengths = self.offsets[query_idx + 1] - self.offsets[query_idx]
        codes = self.codes[arrays.concat_ranges(self.offsets[query_idx], lengths)]
        return codes, np.arange(len(query_idx)).repeat(lengths)

    def sums_of(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the terms of each query."""
        sums = np.zeros(len(self.ids))
        non_empty = np.flatnonzero(np.diff(self.offsets))
        starts = np.append(self.offsets[non_empty], len(self.codes))
        for first, end in pairwise(
            arrays.run_bounds(starts[:-1] // _POSTINGS_PER_BATCH)
        ):
            values = term_values.take(self.codes[starts[first] : starts[end]])
            sums[non_empty[first:end]] = np.add.reduceat(
                values, starts[first:end] - starts[first]
            )
        return sums


@dataclass(frozen=True)
class Bm25:
    k1: float = 1.2
    b: float = 0.75

    def weight(self, doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        return np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(
        self, term_freqs: np.ndarray, relative_length: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * relative_length)
        return term_freqs * (self.k1 + 1) / (term_freqs + length_norm)


class TopKCollector:
    """Tracks each query's top ``k`` documents among those that reach its minimum in ``floors``.

    ``needed`` holds the threshold a score must exceed to qualify, allowing for ties after rounding.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.needed = np.maximum(floors - _SCORE_TOLERANCE, 0.0)
        self.scores = np.full((len(floors), k), -np.inf)
        self.doc_ids = np.zeros((len(floors), k), np.int64)
        self.pivots_scored = 0
        self.blocks_scored = 0
        self.blocks_skipped = 0

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge query-document pairs that score above their query's threshold into the top k."""
        if not (is_competitive := scores > self.needed[queries]).any():
            return
        queries = queries[is_competitive]
        doc_ids = doc_ids[is_competitive]
        scores = scores[is_competitive]
        updated = np.unique(queries)
        k = self.scores.shape[1]
        queries = np.append(updated.repeat(k), queries)
        doc_ids = np.append(self.doc_ids[updated], doc_ids)
        scores = np.append(self.scores[updated], scores.round(SCORE_DECIMALS))
        order = np.lexsort([doc_ids, -scores, queries])
        top_k = order[np.searchsorted(queries[order], updated)[:, None] + np.arange(k)]
        self.doc_ids[updated], self.scores[updated] = doc_ids[top_k], scores[top_k]
        self.needed[updated] = np.maximum(
            self.needed[updated], scores[top_k[:, -1]] - _SCORE_TOLERANCE
        )


def _as_binaries(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View each list as one binary value, which Arrow copies far faster than NumPy gathers items."""
    buffers = [None, pa.py_buffer(offsets * items.itemsize), pa.py_buffer(items)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class ShardSearch:
    """Searches a shard's posting lists using impact scores. ``sizes`` is indexed by query term code."""

    def __init__(
        self, shard: Shard, queries: QueryBlock, scorer: Bm25, mean_length: float
    ):
        self.doc_ids = shard.doc_ids
        self.queries = queries
        in_shard, term_idx = arrays.find_in_sorted(shard.terms, queries.terms)
        weights = np.zeros(len(shard.terms))
        weights[term_idx] = queries.weights[in_shard]
        documents = shard.postings["document"]
        offsets = arrays.lengths_to_offsets(shard.holders)
        relative_lengths = (shard.lengths / mean_length).take(documents)
        saturation = scorer.saturation(shard.postings["frequency"], relative_lengths)
        impacts = weights.repeat(shard.holders) * saturation
        self._lists = _as_binaries(
            arrays.to_structured_array(_WEIGHTED_POSTING, documents, impacts), offsets
        )

        self._places, self.sizes = np.zeros((2, len(queries.terms)), np.int32)
        self._places[in_shard], self.sizes[in_shard] = term_idx, shard.holders[term_idx]
        self._maxima = np.zeros(len(queries.terms))
        self._maxima[in_shard] = np.maximum.reduceat(impacts, offsets[:-1])[term_idx]

    def postings_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated documents and impacts of terms, which must be in the shard."""
        posting_lists = self._lists.take(self._places.take(codes))
        num_postings = posting_lists.total_values_length // _WEIGHTED_POSTING.itemsize
        postings = np.frombuffer(
            posting_lists.buffers()[-1] or b"", _WEIGHTED_POSTING, num_postings
        )
        return postings["document"], postings["impact"]

    def run(self, collector: TopKCollector) -> None:
        """Pass every document in the shard that could reach the top k to ``collector``."""
        is_competitive = self.queries.sums_of(self._maxima) > collector.needed
        use_wand = np.diff(self.queries.offsets) <= _MAX_CURSORS
        self.pivot(collector, np.flatnonzero(is_competitive & use_wand))
        self.sweep(collector, np.flatnonzero(is_competitive & ~use_wand))

    def pivot(self, collector: TopKCollector, query_idx: np.ndarray) -> None:
        """Run the given queries with WAND, using one cursor per posting list."""
        codes, query_positions = self.queries.codes_of(query_idx)
        if not (in_shard := self.sizes[codes] > 0).any():
            return
        active, term_counts = np.unique(query_positions[in_shard], return_counts=True)
        unique_codes, list_idx = np.unique(codes[in_shard], return_inverse=True)
        posting_lists = PostingLists(
            self.sizes[unique_codes], *self.postings_of(unique_codes), len(self.doc_ids)
        )
        scored_batches = posting_lists.scored(
            query_idx[active], term_counts, list_idx, collector.needed
        )
        for queries, documents, scores in scored_batches:
            collector.pivots_scored += len(queries)
            collector.offer(queries, self.doc_ids[documents], scores)

    def sweep(self, collector: TopKCollector, query_idx: np.ndarray) -> None:
        """Run the given queries with a block-max scan."""
        if len(query_idx):
            _BlockMaxScan(self).run(collector, query_idx)


class _BlockMaxScan:
    """Scans long posting lists in document-aligned blocks, pruning by each block's max impacts."""

    def __init__(self, search: ShardSearch):
        self._search = search
        sizes = search.sizes
        num_docs = len(search.doc_ids)
        is_long = sizes > max(num_docs * _LONG_LIST_SHARE, _MAX_SHORT_LIST_LENGTH)
        self._short_sizes = np.where(is_long, 0, sizes)
        self._long_rows = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)

        documents, impacts = search.postings_of(np.flatnonzero(is_long))
        self._long_impacts = np.zeros((num_docs, is_long.sum()))
        list_idx = np.arange(is_long.sum()).repeat(sizes[is_long])
        self._long_impacts[documents, list_idx] = impacts
        self._firsts = np.arange(0, num_docs, _BLOCK_DOCUMENTS)
        self._blocks, maxima = [], []
        for impacts in np.split(
            self._long_impacts.astype(np.float32), self._firsts[1:]
        ):
            maxima.append(impacts.max(axis=0))
            self._blocks.append(
                (list_idx := np.flatnonzero(maxima[-1]), impacts[:, list_idx])
            )
        self._maxima = np.array(maxima)
        # Regardless of query length, a document cannot score more than the sum of its own impacts.
        self._ceilings = np.maximum.reduceat(
            self._long_impacts.sum(axis=1), self._firsts
        )[:, None]

    def run(self, collector: TopKCollector, query_idx: np.ndarray) -> None:
        batch_size = max(_CELLS_PER_BATCH // sum(self._long_impacts.shape), 1)
        for batch in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            codes, query_positions = self._search.queries.codes_of(batch)
            short_scores = self._short_scores(codes, query_positions, len(batch))
            term_mask = np.zeros((self._maxima.shape[1] + 1, len(batch)), np.float32)
            term_mask[self._long_rows[codes], query_positions] = 1
            self._walk_blocks(collector, batch, short_scores, term_mask[:-1])
            del short_scores

    def _short_scores(
        self, codes: np.ndarray, query_positions: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Return the query-by-document matrix of partial scores from short posting lists."""
        search = self._search
        sizes = self._short_sizes.take(codes)
        non_empty = np.flatnonzero(sizes)
        num_docs = len(search.doc_ids)
        codes = codes[non_empty]
        sizes = sizes[non_empty]
        row_offsets = query_positions[non_empty] * num_docs
        scores = np.zeros(num_queries * num_docs)
        # Process a few lists at a time so their postings stay in the CPU cache.
        for first, end in pairwise(
            arrays.run_bounds(sizes.cumsum() // _POSTINGS_PER_BATCH)
        ):
            documents, impacts = search.postings_of(codes[first:end])
            flat_idx = row_offsets[first:end].repeat(sizes[first:end])
            flat_idx += documents
            np.add.at(scores, flat_idx, impacts)
        return scores.reshape(num_queries, num_docs)

    def _walk_blocks(
        self,
        collector: TopKCollector,
        query_idx: np.ndarray,
        short_scores: np.ndarray,
        term_mask: np.ndarray,
    ) -> None:
        """Score each block, skipping the queries that its upper bound rules out.

        Candidates are selected in float32, allowing for rounding error, and then rescored exactly.
        They are flushed to the collector at doubling intervals, so thresholds rise early and cheaply.
        """
        tolerance = 1 - (len(term_mask) + 2) * float(np.finfo(np.float32).eps)
        upper_bounds = np.minimum(self._maxima @ term_mask, self._ceilings)
        upper_bounds += np.maximum.reduceat(short_scores, self._firsts, axis=1).T
        pending = []
        for block_num, (start, (list_idx, impacts)) in enumerate(
            zip(self._firsts, self._blocks), 1
        ):
            thresholds = collector.needed[query_idx] * tolerance
            active = np.flatnonzero(upper_bounds[block_num - 1] > thresholds)
            collector.blocks_scored += len(active)
            collector.blocks_skipped += len(short_scores) - len(active)
            if len(active):
                mask = (
                    term_mask[list_idx]
                    if len(active) == len(short_scores)
                    else term_mask[list_idx].take(active, axis=1)
                )
                approx_scores = (
                    short_scores[active, start : start + len(impacts)]
                    + mask.T @ impacts.T
                )
                rows, columns = np.divmod(
                    np.flatnonzero(approx_scores > thresholds[active, None]),
                    len(impacts),
                )
                pending += [(active[rows], start + columns)] if len(rows) else []
            if pending and (
                block_num.bit_count() == 1 or block_num == len(self._blocks)
            ):
                queries, documents = map(np.concatenate, zip(*pending))
                scores = short_scores[queries, documents] + self._long_scores(
                    term_mask, queries, documents
                )
                collector.offer(
                    query_idx[queries], self._search.doc_ids[documents], scores
                )
                pending = []

    def _long_scores(
        self, term_mask: np.ndarray, queries: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        (queries, columns), (documents, rows) = (
            np.unique(indices, return_inverse=True) for indices in (queries, documents)
        )
        return (self._long_impacts[documents] @ term_mask[:, queries].astype(float))[
            rows, columns
        ]
