"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes. So instead of replaying merges, the encoder takes the longest token at each
position and backtracks when a pair is invalid. Only one valid sequence reaches any position, so no
position is entered twice. An Aho-Corasick automaton over bytes decoded as Latin-1 finds the longest
tokens.
"""

from __future__ import annotations

import base64
import functools
from array import array
from itertools import pairwise
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shipgauge.llm import tasks
from shipgauge.llm.arrays import to_list_array, lengths_to_offsets
from shipgauge.llm.words import TokenCache
from shipgauge.llm.workers import get_worker_cached

# GPT-2 pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 1 << 18
_NO_RANK = 1 << 31


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Encoder:
    """BPE encoder for a rank file, whose lines each hold a Base64 token and its rank (token id)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in _ranks(rank_file).items()
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token[:-1]) for token in self._ranks
        }
        self._split = regex.compile(pattern).findall
        self._fits = functools.lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._memo = TokenCache(lambda pieces: map(self._encode_piece, pieces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = (self._split(text or "") for text in texts.to_pylist())
        piece_lists = pa.array(pieces, pa.list_(pa.string()), size=len(texts))
        return to_list_array(*self._memo.ids_of(piece_lists))

    def _longest_prefix(self, data: str) -> str:
        while data and data not in self._ranks:
            data = data[:-1]
        return data

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes the pair's bytes as the same pair. ``left`` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, _NO_RANK)
                for first, second in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == _NO_RANK:
                break
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == ([left, right] if left else [right])

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, data: str) -> list[str]:
        longest_untried = [""] * len(data)
        for match_end, token in self._automaton.iter(data):
            longest_untried[match_end + 1 - len(token)] = token
        is_valid_pair = self._fits
        next_prefix = self._shorter
        tokens = [""]
        pos = 0
        end = len(data)
        while pos < end:
            if not (token := longest_untried[pos]):
                pos -= len(tokens.pop())
                continue
            longest_untried[pos] = next_prefix[token]
            if is_valid_pair(tokens[-1], token):
                tokens.append(token)
                pos += len(token)
        return tokens[1:]


@functools.lru_cache(maxsize=1)
def _tokens_by_id(rank_file: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in _ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def decode_ids(rank_file: bytes, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
    tokens = _tokens_by_id(rank_file)
    flat_ids = ids.flatten()
    is_known = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    token_bytes = tokens.take(pc.if_else(is_known, flat_ids, None))
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, token_bytes), b"")


def _broadcast_rank_file(df: DataFrame, ranks_path: str) -> Broadcast[bytes]:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an ``ids`` column with the token ids of ``text``, without a shuffle.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. Rows are
    encoded independently, including duplicates. Null or empty text yields an empty list. An
    existing ``ids`` column is replaced.
    """
    rank_file = _broadcast_rank_file(documents, ranks_path)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            get_worker_cached(Encoder, rank_file.value, pattern).encode(batch["text"])
        ]

    return tasks.with_computed_columns(documents, encode_batch, "ids array<int>")


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``ids``.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    rank_file = _broadcast_rank_file(encoded_df, ranks_path)

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [decode_ids(rank_file.value, batch["ids"])]

    return tasks.with_computed_columns(
        encoded_df, decode_batch, "decoded binary", text="ids"
    )


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    rank_file = _broadcast_rank_file(documents, ranks_path)

    def round_trip_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = get_worker_cached(Encoder, rank_file.value, pattern).encode(batch["text"])
        return [ids, decode_ids(rank_file.value, ids)]

    return tasks.with_computed_columns(
        documents, round_trip_batch, "ids array<int>, decoded binary"
    )
