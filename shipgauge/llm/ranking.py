"""Rank corpus documents against each benchmark item to detect possible benchmark contamination.

BM25 scores are integers, so they do not depend on summation order or on how the corpus is
partitioned. The texts are read once and never shuffled: each task builds shards of per-document
frequencies for the terms that occur in the items. Statistics are aggregated across all shards. Each
shard then groups its documents by a bitmask of the item terms they contain and scores only the
groups that can still reach the top k. Finally, the per-shard results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    floor,
    inline,
    log,
    octet_length,
    struct,
)

from shipgauge.llm import arrays, shards, tasks
from shipgauge.llm.presence_masks import MaskIndex
from shipgauge.llm.words import hash_strings, tokenize_words
from shipgauge.llm.workers import release_memory
from shipgauge.operators.frames import top_n_per_group
from shipgauge.sources.files import scratch_space

SHARD_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20

_SLICE_BYTES = 4 << 20
_TERM_FILTER_SLOTS = 1 << 22
_SHARD_SCHEMA = "documents long, length long, terms array<string>, holders array<long>, parcel binary"
_MATCH_SCHEMA = "item_id long, doc_id long, score long"

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class BM25Scoring:
    """Integer BM25 parameters: ``k1`` in tenths and ``b`` in percent.

    Let N be the number of documents, L their total length in terms, df a term's document frequency,
    and tf its frequency in a document of length n. The term's contribution to that document's score
    is ``floor(1000 ln((2N + 2) / (2df + 1)))`` times the impact ``10**9 tf // (1000 tf + k1 m)``,
    where ``m = 100 - b + b n N // L``.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be a percentage: {self}"
            )

    def damping(self, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
        """Return ``k1 m`` for each length. On a large corpus, ``b n N`` would overflow 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // max(total, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and each text's token offset."""
    data, offsets = arrays.flatten_texts(texts)
    buffers = map(
        pa.py_buffer,
        (offsets.astype(np.int32), data.tobytes().translate(_NORMALIZATION_TABLE)),
    )
    return tokenize_words(pa.StringArray.from_buffers(len(texts), *buffers))


def _count_text_term_pairs(
    text_indices: np.ndarray, codes: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts."""
    vocab_size = max(len(vocabulary), 1)
    pairs, counts = np.unique(text_indices * vocab_size + codes, return_counts=True)
    return *np.divmod(pairs, vocab_size), counts


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return each item's distinct terms, with their ``slot`` in the term filter."""

    def extract_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary, codes, offsets = _tokenize_texts(batch["text"])
        item_indices, codes, _ = _count_text_term_pairs(
            arrays.parent_indices(offsets), codes, vocabulary
        )
        slots = hash_strings(vocabulary)[codes] % _TERM_FILTER_SLOTS
        columns = [batch["item_id"].take(item_indices), vocabulary.take(codes), slots]
        yield pa.record_batch(columns, ["item_id", "term", "slot"])

    item_texts = items.select(
        col("item_id").cast("long"), tasks.text_or_empty().alias("text")
    )
    deduplicated = (
        item_texts.dropna().groupBy("item_id").agg(F.max("text").alias("text"))
    )
    return tasks.map_texts(
        deduplicated, extract_terms, "item_id long, term string, slot long"
    )


def _build_term_filter(item_terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of the item terms' hash slots. It allows a few false positives."""
    bitmap = np.zeros(_TERM_FILTER_SLOTS, bool)
    bitmap[item_terms.select("slot").distinct().toArrow()["slot"].to_numpy()] = True
    return np.packbits(bitmap)


def _count_terms(batch: pa.RecordBatch, sieve: np.ndarray) -> pa.RecordBatch:
    """Return each document's ``length``, its ``terms`` passing the filter, and their ``counts``."""
    vocabulary, codes, offsets = _tokenize_texts(batch["text"])
    vocab_mask = sieve[hash_strings(vocabulary) % _TERM_FILTER_SLOTS]
    vocab_mask &= pc.binary_length(vocabulary).to_numpy() > 0
    token_mask = vocab_mask[codes]
    vocabulary = vocabulary.filter(vocab_mask)
    code_map = np.cumsum(vocab_mask) - 1
    doc_indices = arrays.parent_indices(offsets)[token_mask]
    codes = code_map[codes[token_mask]]
    doc_indices, codes, counts = _count_text_term_pairs(doc_indices, codes, vocabulary)
    term_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
    terms = pa.DictionaryArray.from_arrays(codes.astype(np.int32), vocabulary)
    lists = (
        arrays.to_list_array(values, term_offsets)
        for values in (terms, counts.astype(np.int32))
    )
    columns = [batch["doc_id"], np.diff(offsets), *lists]
    return pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])


def _build_shards(documents: DataFrame, sieve: np.ndarray) -> DataFrame:
    """Build shards of term counts, each with its partial corpus statistics."""
    spark = documents.sparkSession
    shard_bytes = SHARD_BYTES
    broadcast_filter = spark.sparkContext.broadcast(sieve)

    def build_partition_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_terms = partial(
            _count_terms, sieve=np.unpackbits(broadcast_filter.value).view(bool)
        )
        slices = (arrays.text_slices(batch, "text", _SLICE_BYTES) for batch in batches)
        for shard in shards.rebatch(
            map(count_terms, chain.from_iterable(slices)), shard_bytes
        ):
            lengths, terms = shard["length"].to_numpy(), shard["terms"].flatten()
            doc_freqs = np.bincount(
                terms.indices.to_numpy(), minlength=len(terms.dictionary)
            )
            lists = (
                arrays.to_list_array(values, [0, len(values)])
                for values in (terms.dictionary, doc_freqs)
            )
            columns = [
                [np.count_nonzero(lengths)],
                [lengths.sum()],
                *lists,
                shards.serialize_payload(shard),
            ]
            yield pa.record_batch(
                columns, ["documents", "length", "terms", "holders", "parcel"]
            )
            release_memory()

    tasks.distribute_package(spark)
    texts = documents.select(
        col("doc_id").cast("long"), tasks.text_or_empty().alias("text")
    )
    return texts.dropna().mapInArrow(build_partition_shards, _SHARD_SCHEMA)


def _compute_term_weights(index: DataFrame, documents: int) -> DataFrame:
    """Compute IDF weights, keeping terms that occur in the corpus and have a positive weight."""
    shard_freqs = index.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    idf = floor(1000 * log((2 * documents + 2) / (2 * F.sum("holders") + 1)))
    weights = (
        shard_freqs.filter(col("holders") > 0).groupBy("term").agg(idf.alias("weight"))
    )
    return weights.filter(col("weight") > 0)


def _prepare_shard_search(
    shard: pa.RecordBatch, scoring: BM25Scoring, documents: int, total: int, k: int
) -> shards.SearchFn:
    counts, offsets = arrays.flatten_lists(shard["counts"])
    counts = counts.astype(np.int64)
    terms = shard["terms"].flatten()
    length_norms = scoring.damping(shard["length"].to_numpy(), documents, total).repeat(
        np.diff(offsets)
    )
    impacts = (10**9 * counts // (1000 * counts + length_norms)).astype(np.int32)
    codes = terms.indices.to_numpy()
    index = MaskIndex(shard["doc_id"].to_numpy(), offsets, codes, impacts)
    vocabulary = terms.dictionary[: codes.max(initial=-1) + 1]

    def search_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        weights, query_offsets = arrays.flatten_lists(block["weights"])
        query_codes = (
            pc.index_in(block["terms"].flatten(), vocabulary).fill_null(-1).to_numpy()
        )
        queries = zip(
            np.split(query_codes, query_offsets[1:-1]),
            np.split(weights, query_offsets[1:-1]),
        )
        doc_ids, scores = zip(
            *(
                index.best(term_ids[term_ids >= 0], idfs[term_ids >= 0], k)
                for term_ids, idfs in queries
            )
        )
        item_ids = block["item_id"].to_numpy().repeat(list(map(len, doc_ids)))
        columns = [item_ids, np.concatenate(doc_ids), np.concatenate(scores)]
        yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    return search_block


def rank(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: BM25Scoring = BM25Scoring(),
) -> DataFrame:
    """Return each item's exact top ``k`` documents: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` needs ``doc_id`` and ``text``, and ``items`` needs ``item_id`` and ``text``. Other
    columns are ignored. A term is a run of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. Repeated terms in an item count once. Only positive scores are returned, and
    ties go to the smaller id.

    Rows with a null id are ignored. A text that is null or has no terms matches nothing and is
    excluded from the statistics. ``documents`` is not deduplicated, so a duplicate row can be
    returned twice. Items are deduplicated by id, keeping the lexicographically greatest text.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    with scratch_space(documents.sparkSession) as scratch:
        item_terms = tasks.stored(_extract_item_terms(items), scratch)
        index = tasks.stored(
            _build_shards(documents, _build_term_filter(item_terms)), scratch
        )
        num_docs, total_length = (
            n or 0 for n in index.agg(F.sum("documents"), F.sum("length")).first()
        )
        weights = tasks.stored(_compute_term_weights(index, num_docs), scratch)
        term_bytes = octet_length("term")
        queries = (
            tasks.join_lookup(
                item_terms,
                weights,
                ["term"],
                "inner",
                term_bytes,
                spread_by=["item_id"],
            )
            .groupBy("item_id")
            .agg(collect_list(struct("term", "weight")).alias("asked"))
            .select("item_id", "asked.term", "asked.weight")
            .toDF("item_id", "terms", "weights")
        )
        blocks = tasks.stored(shards.to_payloads(queries, BLOCK_BYTES), scratch)
        prepare_search = partial(
            _prepare_shard_search,
            scoring=scoring,
            documents=num_docs,
            total=total_length,
            k=k,
        )
        matches = shards.search_shards(index, blocks, prepare_search, _MATCH_SCHEMA)
        top_matches = top_n_per_group(
            matches, ["item_id"], [desc("score"), "doc_id"], k
        )
        ranked = top_matches.select(
            "item_id", col("position").alias("rank"), "doc_id", "score"
        )
        return tasks.stored(ranked)
