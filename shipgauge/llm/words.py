"""Batch tokenization, using dictionary encoding to process each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shipgauge.llm.arrays import flatten_texts, lengths_to_offsets, concat_ranges

_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def _distinct(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode string lists into distinct strings, per-item codes and list offsets."""
    encoded = lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )


def _drop_empty_tokens(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return vocabulary, codes[is_nonempty], lengths_to_offsets(is_nonempty)[offsets]


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split on ASCII whitespace. Leading or trailing whitespace produces an empty token."""
    return pc.ascii_split_whitespace(texts.fill_null(""))


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the vocabulary, word codes and per-text offsets."""
    return _drop_empty_tokens(*_distinct(split_on_whitespace(texts)))


def tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like :func:`tokenize_words`, for lower-cased runs of Unicode letters, marks and digits."""
    words, codes, offsets = tokenize_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), _TERM_SEPARATOR_PATTERN, " "
    )
    terms, term_codes, term_offsets = tokenize_words(normalized)
    counts = np.diff(term_offsets)[codes]
    return (
        terms,
        term_codes[concat_ranges(term_offsets[codes], counts)],
        lengths_to_offsets(counts)[offsets],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
    )
    return digests.view(np.int64)


class TokenCache:
    """Caches the token ids of up to about ``capacity`` short strings."""

    _LONGEST = 64

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 600_000
    ):
        """``encode`` returns the token ids of each input string as packed 32-bit integers."""
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def ids_of(self, pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all string lists, and the offset of each list."""
        vocabulary, codes, offsets = _distinct(pieces)
        strings = vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, strings))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([strings[i] for i in cache_misses])
        ):
            encoded[i] = ids
        if len(self._known) > self._capacity:
            # Frequent strings tend to be cached early, so evict the newer half.
            for _ in range(len(self._known) - self._capacity // 2):
                self._known.popitem()
        self._known.update(
            (strings[i], encoded[i])
            for i in cache_misses
            if len(strings[i]) <= self._LONGEST
        )
        data, byte_offsets = flatten_texts(
            pa.array(encoded, pa.large_binary()).take(codes)
        )
        return data.view(np.int32), byte_offsets[offsets] // 4
