"""Pack documents into full training sequences with balanced attention cost.

With attention masked to each document segment, ``n`` tokens cost ``n + n * n / crossover``: a term
for the linear layers plus one for attention, which are equal at ``crossover`` tokens. Chunks are
distributed round-robin into bounded-size pools to avoid skew by id, source or text. Within a pool,
they are assigned longest first to the lowest-cost sequence with enough remaining capacity.
"""

from __future__ import annotations

import heapq
import json
import math
import zlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from shipgauge.llm import tasks
from shipgauge.llm.arrays import (
    flatten_texts,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from shipgauge.llm.words import TokenCache, split_on_whitespace
from shipgauge.llm.workers import get_worker_cached

_ROW_BYTES = 64
_CHUNK_OVERHEAD_BYTES = 28
_WORDS_PER_CALL = 256
_SEPARATOR = " ~ "
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, cost double, ids array<int>"
)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows an ASCII letter."""
    data, offsets = flatten_texts(texts)
    positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[positions - 1] | 0x20
    positions = positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    offsets = (offsets + np.searchsorted(positions, offsets)).astype(np.int32)
    buffers = map(pa.py_buffer, (offsets, np.insert(data, positions, ord(" "))))
    return pa.StringArray.from_buffers(len(texts), *buffers)


class _TextTokenizer:
    """A ``tokenizers`` wrapper that caches ids per word for models with an end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        *whitespace_ids, separator_ids = self._encode([*" \t\n\v\f\r", _SEPARATOR])
        self._separator = np.frombuffer(separator_ids, np.int32)
        can_cache_words = (
            word_suffix and not any(whitespace_ids) and len(self._separator) == 1
        )
        self._memo = TokenCache(self._encode_words) if can_cache_words else None
        # If punctuation is tokenized separately anyway, splitting it off greatly shrinks the cache.
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        samples = ["word. Word, e.g. it's... a,b", *added]
        separated = _separate_punctuation(pa.array(samples)).to_pylist()
        self._detaches = self._encode(samples) == self._encode(separated)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in joined batches where possible, to amortize the per-text overhead."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (ids,) = self._encode([_SEPARATOR.join(batch)])
            splits = 4 * np.flatnonzero(np.frombuffer(ids, np.int32) == self._separator)
            if len(splits) == len(batch) - 1:
                yield from (
                    ids[a + 4 : b]
                    for a, b in pairwise([-4, *splits.tolist(), len(ids)])
                )
            else:
                yield from self._encode(batch)

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo:
            texts = _separate_punctuation(texts) if self._detaches else texts
            return self._memo.ids_of(split_on_whitespace(texts))
        encoded = self._encode(texts.fill_null("").to_pylist())
        data, offsets = flatten_texts(pa.array(encoded, pa.large_binary()))
        return data.view(np.int32), offsets // 4


def attention_cost(
    num_tokens: int | np.ndarray, crossover: float
) -> float | np.ndarray:
    return num_tokens + num_tokens * num_tokens / crossover


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, crossover: float
) -> np.ndarray:
    """Bin-pack items into the fewest sequences, as rows of (item, skip, length, sequence, offset).

    The longest pending item is assigned to the lowest-cost sequence it fits in. If it fits in none,
    it fills the sequence with the most free space, and the remainder, starting at token ``skip``,
    is requeued.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    by_cost = [
        (0.0, seq_id, capacity) for seq_id in range(math.ceil(sum(lengths) / capacity))
    ]
    by_free_space: list[tuple[int, float, int]] = []
    assignments = []
    while pending:
        neg_size, item, skip = heapq.heappop(pending)
        length = -neg_size
        while by_free_space and -by_free_space[0][0] >= length:
            neg_size, cost, seq_id = heapq.heappop(by_free_space)
            heapq.heappush(by_cost, (cost, seq_id, -neg_size))
        while by_cost and by_cost[0][2] < length:
            cost, seq_id, free_space = heapq.heappop(by_cost)
            heapq.heappush(by_free_space, (-free_space, cost, seq_id))
        if by_cost:
            cost, seq_id, free_space = heapq.heappop(by_cost)
        else:
            neg_size, cost, seq_id = heapq.heappop(by_free_space)
            free_space = -neg_size
            heapq.heappush(pending, (free_space - length, item, skip + free_space))
            length = free_space
        assignments.append((item, skip, length, seq_id, capacity - free_space))
        if free_space > length:
            cost += attention_cost(length, crossover)
            heapq.heappush(by_cost, (cost, seq_id, free_space - length))
    return np.array(assignments, np.int64).reshape(-1, 5)


def _tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenize each document into binary chunks of at most ``capacity`` token ids."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, offsets = get_worker_cached(_TextTokenizer, tokenizer_bc.value).ids_of(
            batch["text"]
        )
        ids = np.insert(ids, offsets[1:], end_id).astype(id_dtype)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_indices = parent_indices(lengths_to_offsets(chunk_counts))
        starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        chunks = np.split(
            ids, (lengths_to_offsets(token_counts)[doc_indices] + starts)[1:]
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
        }
        yield pa.record_batch(columns)

    texts = documents.select(
        col("doc_id").cast("long"), tasks.text_or_empty().alias("text")
    )
    return tasks.map_texts(
        texts, tokenize, "doc_id long, start long, doc_tokens long, ids binary"
    )


def _iter_chunk_pools(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group chunks into pools of about ``target_bytes``, independent of batch boundaries."""

    def assign_pool_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            lengths = pc.binary_length(batch["ids"]).to_numpy() + _CHUNK_OVERHEAD_BYTES
            offsets = bytes_seen + lengths_to_offsets(lengths)
            pool_ids = offsets[:-1] // target_bytes
            bytes_seen = offsets[-1]
            for start, end in pairwise(run_bounds(pool_ids)):
                yield pool_ids[start], batch.slice(start, end - start)

    for _, group in groupby(assign_pool_ids(), itemgetter(0)):
        yield [batch_slice for _, batch_slice in group]


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    crossover: float = 12_288,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its ``ids`` and position.

    Each document's ``text`` is tokenized and ``end_id`` is appended; ``doc_tokens`` is the total
    count. A segment holds ``length`` tokens from ``start`` and is placed at ``offset`` in
    ``sequence_id``, with no gaps between segments. ``ids_crc32`` is the checksum of the ids as
    little-endian 32-bit integers. Each pool covers about ``pool_bytes`` of text, and its total
    padding is less than one sequence. Sequence ids are not consecutive.

    Null or empty text yields only ``end_id``. Rows with null or duplicate ids are packed too. Ties
    are broken by ``doc_id`` and ``start``. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    total_bytes = tasks.total_text_bytes(documents) + _ROW_BYTES * documents.count()
    num_pools = max(math.ceil(total_bytes / pool_bytes), 1)
    num_partitions = tasks.task_count(documents.sparkSession, num_pools)

    def pack_pool(pool: list[pa.RecordBatch], first_sequence: int) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("doc_id", "start", "ids")]
        table = pa.Table.from_batches(pool).sort_by(sort_keys)
        data, offsets = flatten_texts(table["ids"].combine_chunks())
        offsets = offsets // id_dtype.itemsize
        assignments = assign_to_sequences(
            np.diff(offsets).tolist(), capacity, crossover
        )
        item, skip, length, sequence, offset = assignments[
            np.lexsort(assignments.T[[4, 3]])
        ].T.copy()
        segments = [
            data.view(id_dtype)[start : start + count].astype("<i4")
            for start, count in zip(offsets[item] + skip, length)
        ]
        partition_id = TaskContext.get().partitionId()
        columns = {
            "doc_id": table["doc_id"].take(item),
            "start": table["start"].to_numpy()[item] + skip,
            "length": length,
            "ids_crc32": pa.array(map(zlib.crc32, segments), pa.int64()),
            "doc_tokens": table["doc_tokens"].take(item),
            "sequence_id": (first_sequence + sequence) * num_partitions + partition_id,
            "offset": offset,
            "cost": attention_cost(length, crossover),
            "ids": to_list_array(np.concatenate(segments), lengths_to_offsets(length)),
        }
        return pa.table(columns)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in _iter_chunk_pools(batches, 2 * pool_bytes):
            segments = pack_pool(pool, num_sequences)
            num_sequences += len(segments["sequence_id"].unique())
            yield from segments.to_batches()

    chunks = _tokenize_into_chunks(
        documents, tokenizer_json, end_id, capacity, id_dtype
    )
    # Sort deterministically so that a retried task splits its chunks into the same pools.
    sort_keys = [xxhash64("doc_id", "start"), *chunks.columns]
    repartitioned = chunks.repartition(num_partitions).sortWithinPartitions(sort_keys)
    return repartitioned.mapInArrow(pack_partition, _PIECE_SCHEMA)


def build_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Aggregate :func:`pack` output into ``ids``, segment ``lengths`` and ``cost`` per sequence.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_segments = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    ids = concat(
        flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length.cast("int"))
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", ids.alias("ids"), lengths, "cost")
