"""Look up each text's word keys in a term table of any size and sum the matching terms.

This is a join between words and the table. A bounded set of hot keys (the *head*) is broadcast and
looked up map-side, so frequent keys are never shuffled and cannot skew a task. All other keys are
shuffled to the table's shards, unless a fixed-size Bloom filter rules them out. Terms are
integers, so a sum does not depend on where its terms were looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from shipgauge.llm import arrays, shards, tasks
from shipgauge.llm.exchange import MESSAGE_SCHEMA, Exchange
from shipgauge.parallel import run_in_parallel
from shipgauge.sources.files import ScratchDir

HEAD_ROWS = 500_000

_BLOOM_FILTER_WORDS = 1 << 20
_SAMPLE_FRACTION = 0.001
_MIN_SAMPLES = 16
_TEXT_BYTES_PER_SHARD = 16 << 20
_TEXT_BYTES_PER_ENTRY = 16
_ENTRY_BATCH_BYTES = 8 << 20

# A text is identified by its slice id (constant within a payload) and its index in that slice.
_ENTRY_DTYPE = np.dtype([("key", "i8"), ("term", "i8")])
_REQUEST_DTYPE = np.dtype(
    [("key", "i8"), ("slice", "i8"), ("number", "i4"), ("times", "i4")]
)
_SUM_DTYPE = np.dtype([("sum", "i8"), ("slice", "i8"), ("number", "i4")])
_TEXT_DTYPE = np.dtype([("digest", "i8"), ("words", "i4"), ("own", _SUM_DTYPE)])


class KeyOccurrences(NamedTuple):
    """Distinct ``keys``, plus the key index, text index and count for each occurrence."""

    keys: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    times: np.ndarray


# Maps a batch of texts to the occurrences of each key type and the word count of each text.
KeyExtractor = Callable[[pa.Array], tuple[Sequence[KeyOccurrences], np.ndarray]]


def text_digest() -> Column:
    """Return a content hash that identifies a text. Duplicates have the same hash."""
    return xxhash64(tasks.text_or_empty())


@dataclass(frozen=True)
class _HotKeyTable:
    """Sorted hot ``keys`` and their ``terms``.

    ``sieve`` is a Bloom filter over the full table, with two bits set per key.
    """

    keys: np.ndarray
    terms: np.ndarray
    sieve: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's term (0 if absent) and whether it needs a lookup in the full table."""
        hashes = keys ^ (keys >> 29)
        terms = np.zeros(len(keys), np.int64)
        bits = (1 << (hashes & 63)) | (1 << (hashes >> 6 & 63))
        needs_lookup = self.sieve[hashes >> 12 & (len(self.sieve) - 1)] & bits == bits
        candidates = np.flatnonzero(needs_lookup)
        found, indices = arrays.find_in_sorted(self.keys, keys[candidates])
        terms[candidates[found]], needs_lookup[candidates[found]] = (
            self.terms[indices],
            False,
        )
        return terms, needs_lookup


def _build_bloom_filter(entries: DataFrame, rows: int) -> np.ndarray:
    bitset = np.zeros(min(1 << (rows // 4).bit_length(), _BLOOM_FILTER_WORDS), np.int64)
    hashes = entries.selectExpr("key ^ (key >> 29) AS folded")
    bits = expr("bit_or((1L << int(folded & 63)) | (1L << int((folded >> 6) & 63)))")
    words = (
        hashes.groupBy(expr(f"(folded >> 12) & {len(bitset) - 1}")).agg(bits).toArrow()
    )
    bitset[words[0].to_numpy()] = words[1].to_numpy()
    return bitset


def _select_hot_entries(
    entries: DataFrame, total: int, texts: DataFrame, keys_of: KeyExtractor
) -> pa.Table:
    """Select entries with a large share of the total count, plus the top keys in a text sample."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for occurrences in keys_of(batch["text"])[0]:
            yield pa.record_batch({"key": occurrences.keys[occurrences.places]})

    sampled_keys = tasks.map_texts(
        texts.sample(_SAMPLE_FRACTION, seed=1), extract_keys, "key long"
    )
    key_counts = sampled_keys.groupBy("key").agg(count("*").alias("users"))
    hot_keys = key_counts.filter(col("users") >= _MIN_SAMPLES).orderBy(desc("users"))
    is_hot = col("users").isNotNull() | (col("count") / max(total, 1) * HEAD_ROWS > 1)
    joined = entries.join(broadcast(hot_keys.limit(HEAD_ROWS)), "key", "left")
    return joined.filter(is_hot).select("key", "term").toArrow().sort_by("key")


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Hash keys to 40 bits to reduce shuffle size. That is enough to distinguish a shard's keys."""
    return (arrays.splitmix64(keys) >> 24) & ((1 << 40) - 1)


def _send_lookup_requests(
    batch: pa.RecordBatch,
    hot_table: _HotKeyTable,
    keys_of: KeyExtractor,
    exchange: Exchange,
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct text's sum over hot keys, and lookup requests for its unresolved keys."""
    slice_id = batch["row"][0].as_py()
    digests, first_indices = np.unique(batch["digest"].to_numpy(), return_index=True)
    occurrences, word_counts = keys_of(batch["text"].take(first_indices))
    sums = np.zeros(len(digests), np.int64)
    requests = []
    for keys, key_indices, text_indices, counts in occurrences:
        terms, needs_lookup = hot_table.look_up(keys)
        np.add.at(sums, text_indices, terms[key_indices] * counts)
        pending = np.flatnonzero(needs_lookup[key_indices])
        requests.append(
            (keys[key_indices[pending]], text_indices[pending], counts[pending])
        )
    keys, text_indices, counts = map(np.concatenate, zip(*requests))
    # Sort by text index so that the indices compress to almost nothing.
    order = np.argsort(
        text_indices.astype(np.min_scalar_type(len(digests))), kind="stable"
    )
    keys = keys[order]
    requests = arrays.to_structured_array(
        _REQUEST_DTYPE,
        _truncate_keys(keys),
        slice_id,
        text_indices[order],
        counts[order],
    )
    yield exchange.send("requests", requests, keys)
    local_sums = arrays.to_structured_array(
        _SUM_DTYPE, sums, slice_id, np.arange(len(sums))
    )
    yield exchange.send(
        "texts",
        arrays.to_structured_array(_TEXT_DTYPE, digests, word_counts, local_sums),
        local_sums["slice"],
    )


def _send_partial_sums(parcels: pa.Table, exchange: Exchange) -> pa.Table:
    """Compute this shard's partial sum for each text and route it by slice id for merging."""
    parcels = parcels.sort_by("parcel")
    entries, requests, texts = (
        exchange.open(parcels, k) for k in ("entries", "requests", "texts")
    )
    indices = (
        pc.index_in(requests["key"], pa.array(entries["key"])).fill_null(-1).to_numpy()
    )
    requests = requests[indices >= 0]
    indices = indices[indices >= 0]
    bounds = arrays.run_bounds(requests["slice"], requests["number"])
    sums = np.diff(
        arrays.lengths_to_offsets(entries["term"][indices] * requests["times"])[bounds]
    )
    first_requests = requests.take(bounds[:-1])
    sums = arrays.to_structured_array(
        _SUM_DTYPE, sums, first_requests["slice"], first_requests["number"]
    )
    forwarded_texts = exchange.send("texts", texts, texts["own"]["slice"])
    return pa.Table.from_batches(
        [exchange.send("sums", sums, sums["slice"]), forwarded_texts]
    )


def _merge_partial_sums(parcels: pa.Table, exchange: Exchange) -> pa.Table:
    texts = exchange.open(parcels, "texts")
    partials = exchange.open(parcels, "sums")
    texts = texts.take(np.lexsort([texts["own"]["number"], texts["own"]["slice"]]))
    sums = texts["own"]["sum"].copy()
    slice_ids = texts["own"]["slice"].copy()
    np.add.at(
        sums,
        np.searchsorted(slice_ids, partials["slice"]) + partials["number"],
        partials["sum"],
    )
    return pa.table({"digest": texts["digest"], "sum": sums, "words": texts["words"]})


@dataclass(frozen=True)
class TermTable:
    """Materialized ``entries``, their row count and the broadcast hot-key table (``head``)."""

    entries: DataFrame
    rows: int
    head: Broadcast[_HotKeyTable]
    keys_of: KeyExtractor

    @classmethod
    def of(
        cls,
        terms: DataFrame,
        keys_of: KeyExtractor,
        texts: DataFrame,
        folder: ScratchDir,
    ) -> TermTable:
        """Materialize ``terms``, which has one row per ``key`` with its ``term`` and ``count``.

        The counts and ``texts`` are only used to identify hot keys. ``texts`` should be
        representative of the texts to be summed.
        """
        spark = terms.sparkSession
        aggregates = {"rows": count("*"), "total": F.sum("count")}
        entries, metrics = tasks.materialize_with_metrics(terms, aggregates, folder)
        tasks.distribute_package(spark)
        hot_entries, bloom_filter = run_in_parallel(
            spark,
            partial(
                _select_hot_entries, entries, metrics["total"] or 0, texts, keys_of
            ),
            partial(_build_bloom_filter, entries, metrics["rows"]),
        )
        hot_table = _HotKeyTable(
            hot_entries["key"].to_numpy(), hot_entries["term"].to_numpy(), bloom_filter
        )
        return cls(
            entries, metrics["rows"], spark.sparkContext.broadcast(hot_table), keys_of
        )

    def sums(
        self, documents: DataFrame, scratch: ScratchDir | None = None
    ) -> DataFrame:
        """Return the ``digest``, term ``sum`` and word count (``words``) of each distinct text.

        Keys missing from the table contribute zero. The result is materialized.
        """
        spark = documents.sparkSession
        hot_table = self.head
        keys_of = self.keys_of
        texts = documents.select(tasks.text_or_empty().alias("text"))
        workload_bytes = (
            tasks.total_text_bytes(texts) + self.rows * _TEXT_BYTES_PER_ENTRY
        )
        dtypes = {
            "entries": _ENTRY_DTYPE,
            "requests": _REQUEST_DTYPE,
            "sums": _SUM_DTYPE,
            "texts": _TEXT_DTYPE,
        }
        exchange = Exchange.to(
            tasks.shard_count(spark, workload_bytes, _TEXT_BYTES_PER_SHARD), **dtypes
        )

        def send_requests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            return _send_lookup_requests(batch, hot_table.value, keys_of, exchange)

        def send_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in shards.rebatch(batches, _ENTRY_BATCH_BYTES):
                keys, terms = map(np.asarray, batch.columns)
                entries = arrays.to_structured_array(
                    _ENTRY_DTYPE, _truncate_keys(keys), terms
                )
                yield exchange.send("entries", entries, keys)

        id_columns = {"digest": text_digest(), "row": monotonically_increasing_id()}
        requests = tasks.map_texts(
            texts.withColumns(id_columns), send_requests, MESSAGE_SCHEMA
        )
        messages = requests.union(
            self.entries.select(*_ENTRY_DTYPE.names).mapInArrow(
                send_entries, MESSAGE_SCHEMA
            )
        )
        partials = exchange.deliver(
            messages, partial(_send_partial_sums, exchange=exchange), MESSAGE_SCHEMA
        )
        schema = "digest long, sum long, words int"
        sums = exchange.deliver(
            partials, partial(_merge_partial_sums, exchange=exchange), schema
        )
        with tasks.retry_indeterminate_stages(spark):
            return tasks.stored(sums.distinct(), scratch)
