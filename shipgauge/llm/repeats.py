"""Exact substring deduplication using a logarithmic number of suffix array levels.

A sparse suffix array is built for each slice of the corpus and partitioned into shards by suffix
prefix. Each shard reads its sorted runs in batches, scans each batch against its levels for long
matches, and merges levels of equal size; see :mod:`shipgauge.llm.suffix_levels`.

Two sources of skew are handled before the shuffle: copies of a passage are deduplicated within each
slice, and phrases that occur frequently in different contexts are skipped as anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)

from shipgauge.llm import arrays, tasks
from shipgauge.llm.exchange import MESSAGE_SCHEMA, Exchange
from shipgauge.llm.spans import bind_once
from shipgauge.llm.suffix_levels import (
    COMMON_SLOTS,
    SPAN_DTYPE,
    SuffixArrayLevels,
    SuffixWindowMatcher,
    gram_hashes,
    merge_spans,
)

MIN_BYTES = 100
SHARD_BYTES = 6 << 20
BATCH_ENTRIES = 1 << 15

_SAMPLES_PER_SHARD = 4096
_COMMON_SAMPLES = 8
_MAX_COMMON_GRAMS = COMMON_SLOTS // 8


def _find_common_slots(
    texts: DataFrame, matcher: SuffixWindowMatcher, shard_bytes: int
) -> np.ndarray:
    """Return the hash slots of n-grams frequent enough to fill a tenth of a shard.

    The slots affect only load balancing, not the result.
    """
    stride = max(shard_bytes // _SAMPLES_PER_SHARD, matcher.length)
    first_pos = pmod(xxhash64("doc_id"), lit(stride)).cast("int") + 1
    last_pos = octet_length("text") - matcher.gram + 1
    positions = when(first_pos <= last_pos, sequence(first_pos, last_pos, lit(stride)))
    sampled_grams = bind_once(
        col("text").cast("binary"),
        lambda data: transform(
            positions, lambda pos: substring(data, pos, matcher.gram)
        ),
    )
    gram_counts = (
        texts.select(explode(sampled_grams).alias("gram")).groupBy("gram").count()
    )
    common_grams = gram_counts.filter(col("count") >= _COMMON_SAMPLES).orderBy(
        desc("count"), "gram"
    )
    gram_bytes = b"".join(
        row.gram for row in common_grams.limit(_MAX_COMMON_GRAMS).collect()
    )
    hashes = gram_hashes(np.frombuffer(gram_bytes, np.uint8), matcher.gram)
    return hashes[:: matcher.gram] % COMMON_SLOTS


def _send_spans_by_document(spans: np.ndarray, exchange: Exchange) -> pa.RecordBatch:
    spans = merge_spans(spans)
    return exchange.send("spans", spans, spans["doc_id"] ^ spans["version"])


def _build_sorted_runs(
    texts: DataFrame,
    matcher: SuffixWindowMatcher,
    common_slots: np.ndarray,
    exchange: Exchange,
) -> DataFrame:
    """Emit each slice's suffix array, partitioned by shard, and the spans repeated in the slice."""

    def index_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(COMMON_SLOTS, bool)
        is_common[common_slots] = True
        entries, doc_indices, hashes = matcher.anchored(
            *arrays.flatten_texts(batch["text"]), is_common
        )
        for name in ("doc_id", "version"):
            entries[name] = batch[name].to_numpy()[doc_indices]
        suffix_array, duplicate_spans = matcher.suffix_order(entries)
        yield exchange.send("entries", entries.take(suffix_array), hashes[suffix_array])
        yield _send_spans_by_document(duplicate_spans, exchange)

    return tasks.map_texts(texts, index_slice, MESSAGE_SCHEMA)


def _iter_entry_batches(
    runs: pa.Table, exchange: Exchange, batch_size: int
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for i in range(len(runs)):
        buffer.append(exchange.open(runs.slice(i, 1), "entries"))
        count += len(buffer[-1])
        if count >= batch_size or i == len(runs) - 1:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch


def _merge_spans_per_text(table: pa.Table, exchange: Exchange) -> pa.Table:
    spans = merge_spans(exchange.open(table, "spans"))
    bounds = arrays.run_bounds(spans["doc_id"], spans["version"])
    key_columns = {name: spans[name][bounds[:-1]] for name in ("doc_id", "version")}
    edges = np.column_stack([spans["start"], spans["end"]]).ravel()
    return pa.table(key_columns | {"edges": arrays.to_list_array(edges, 2 * bounds)})


def _find_repeated_spans(
    texts: DataFrame, matcher: SuffixWindowMatcher, shard_bytes: int, batch_entries: int
) -> DataFrame:
    """Return one row per text with repeats, with its maximal repeated spans in ``edges``.

    The span boundaries are flattened as start, end, start, end, ...
    """
    total_bytes = tasks.total_text_bytes(texts)
    num_shards = tasks.shard_count(texts.sparkSession, total_bytes, shard_bytes)
    exchange = Exchange.to(
        num_shards, words_per_record=8, entries=matcher.entry, spans=SPAN_DTYPE
    )
    runs = _build_sorted_runs(
        texts,
        matcher,
        _find_common_slots(texts, matcher, total_bytes // num_shards),
        exchange,
    )

    def find_shard_repeats(table: pa.Table) -> pa.Table:
        levels = SuffixArrayLevels(matcher)
        spans = [
            levels.add(batch)
            for batch in _iter_entry_batches(table, exchange, batch_entries)
        ]
        spans.append(exchange.open(table, "spans"))
        return pa.table(_send_spans_by_document(np.concatenate(spans), exchange))

    span_messages = exchange.deliver(runs, find_shard_repeats, MESSAGE_SCHEMA)
    schema = "doc_id long, version int, edges array<int>"
    spans_per_text = exchange.deliver(
        span_messages, partial(_merge_spans_per_text, exchange=exchange), schema
    )
    # Which copies are deduplicated within a slice depends on row order.
    with tasks.retry_indeterminate_stages(texts.sparkSession):
        return tasks.stored(spans_per_text)


def _with_repeat_boundaries(
    documents: DataFrame, min_bytes: int, shard_bytes: int, batch_entries: int
) -> tuple[DataFrame, str]:
    """Return ``documents`` with a column of repeated span boundaries, and that column's name."""
    if not 2 <= min_bytes < 1 << 14:
        raise ValueError("min_bytes must be between 2 and 16,383")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        tasks.text_or_empty().alias("text"),
    )
    version_col, edges_col = (
        tasks.unique_column_name(documents, name) for name in ("version", "edges")
    )
    spans = _find_repeated_spans(
        texts, SuffixWindowMatcher(min_bytes), shard_bytes, batch_entries
    )
    # Rows with a null id never match, so their version can be salted to avoid join skew.
    version = when(isnull("doc_id"), spark_partition_id()).otherwise(F.hash("text"))
    annotated = tasks.join_lookup(
        documents.withColumn(version_col, version),
        spans.toDF("doc_id", version_col, edges_col),
        ["doc_id", version_col],
        row_bytes=32 + 4 * size(edges_col),
    )
    return annotated.drop(version_col), edges_col


def _remove_byte_ranges(text: str | None, edges: list[int] | None) -> bytes:
    data = (text or "").encode()
    bounds = [0, *(edges or ()), None]
    return b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    batch_entries: int = BATCH_ENTRIES,
) -> DataFrame:
    """Add each UTF-8 text's repeated byte ranges as ``removed`` and remaining bytes as ``kept``.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also starts earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Occurrences may overlap,
    never cross document boundaries, and are matched against the original input. ``removed`` lists
    the maximal spans as ``start`` and exclusive ``end``. ``shard_bytes`` (the text indexed per
    shard) and ``batch_entries`` limit task memory and do not affect the result.

    Rows with the same id and text count as one document and get the same result. Different texts
    with the same id are ordered by hash. Rows with a null id are excluded from matching and keep
    all their bytes. Null text is treated as empty. Existing ``removed`` and ``kept`` columns are
    replaced.
    """
    annotated, edges_col = _with_repeat_boundaries(
        documents, min_bytes, shard_bytes, batch_entries
    )

    def remove_spans(batch: pa.RecordBatch) -> list[pa.Array]:
        edges = [bounds or [] for bounds in batch[edges_col].to_pylist()]
        removed = [list(zip(bounds[::2], bounds[1::2])) for bounds in edges]
        kept = list(map(_remove_byte_ranges, batch["text"].to_pylist(), edges))
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return [pa.array(removed, pa.list_(span_type)), pa.array(kept, pa.binary())]

    schema = "removed array<struct<start: int, end: int>>, kept binary"
    return tasks.with_computed_columns(annotated, remove_spans, schema).drop(edges_col)


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Replace each document's ``text`` with the content kept by :func:`remove_repeated_spans`.

    Partially removed characters are dropped, as are documents left with only whitespace.
    Documents without repeats, including null and empty ones, are unchanged.
    """
    annotated, edges_col = _with_repeat_boundaries(
        documents, min_bytes, SHARD_BYTES, BATCH_ENTRIES
    )

    def remove_spans(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [
            _remove_byte_ranges(text, edges).decode(errors="ignore") if edges else text
            for text, edges in zip(
                batch["text"].to_pylist(), batch[edges_col].to_pylist()
            )
        ]
        return [pa.array(texts, pa.string())]

    deduplicated = tasks.with_computed_columns(annotated, remove_spans, "text string")
    should_keep = isnull(edges_col) | col("text").rlike(r"\S")
    return tasks.select_columns_like(documents, deduplicated.filter(should_keep))
