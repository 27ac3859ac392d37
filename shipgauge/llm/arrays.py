"""Numpy and Arrow idioms that the corpus operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# A record starts with numbers, which shrink best laid out byte by byte. Any text follows them.
_NUMBER_BYTES = 32


def text_slices(
    batch: pa.RecordBatch, name: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows in which a column has about ``size`` bytes of text, or items of lists."""
    column = batch[name]
    measure = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    lengths = measure(column).fill_null(0).to_numpy()
    for start, end in pairwise(run_bounds(lengths_to_offsets(lengths)[:-1] // size)):
        yield batch.slice(start, end - start)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts, followed by their total."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists in a row, and where each list starts, followed by their total."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after another."""
    offsets = lengths_to_offsets(lengths)
    integers = np.repeat(starts - offsets[:-1], lengths)
    integers += np.arange(offsets[-1])
    return integers


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each row that differs from the one before it in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def find_in_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where those are."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[places] == wanted
    return found, places[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the output function of SplitMix64."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def to_structured_array(layout: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """A structured array with the given fields, of which the first is an array."""
    records = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        records[name] = column
    return records


def pack_records(parts: Iterable[np.ndarray]) -> pa.Array:
    """Each array of records as one compressed binary value."""
    compressor = zstandard.ZstdCompressor(level=1)
    values = []
    for part in parts:
        rows = part.view(np.uint8).reshape(-1, part.itemsize)
        data = rows[:, :_NUMBER_BYTES].T.tobytes() + rows[:, _NUMBER_BYTES:].tobytes()
        values.append(compressor.compress(data))
    return pa.array(values, pa.binary())


def unpack_records(values: Iterable[pa.BinaryScalar], layout: np.dtype) -> np.ndarray:
    """All records in the values that :func:`packed` made."""
    reader = zstandard.ZstdDecompressor()
    numbers = min(layout.itemsize, _NUMBER_BYTES)
    frames = [value.as_buffer() for value in values]
    offsets = lengths_to_offsets(
        [zstandard.frame_content_size(frame) for frame in frames]
    )
    rows = np.empty((offsets[-1] // layout.itemsize, layout.itemsize), np.uint8)
    for frame, (start, end) in zip(frames, pairwise(offsets // layout.itemsize)):
        data = np.frombuffer(reader.decompress(frame), np.uint8)
        count = end - start
        rows[start:end, :numbers] = data[: numbers * count].reshape(numbers, count).T
        rows[start:end, numbers:] = data[numbers * count :].reshape(
            count, rows.shape[1] - numbers
        )
    return rows.view(layout).ravel()
