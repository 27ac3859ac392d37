"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from shipgauge.llm import byte_bpe
from tests.comparing import values
from tests.llm.corpus import documents, prose, vocabulary_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  \n\n x\t",
    "it's we'LL",
    "<|endoftext|>",
    "日本語🚀",
    "a\0b\x1c\x85\xa0 c",
]


def build_reference_encoding(rank_data: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_data.splitlines())
    }
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_backtracking_encoder_matches_tiktoken(name):
    rng = random.Random(1)
    rank_data = Path(vocabulary_path(name)).read_bytes()
    alphabets = [
        "ab",
        "etaoin",
        "01",
        "=-_*. \n",
        "éßжя中の",
        [chr(n) for n in range(0x870)],
    ]
    texts = [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in alphabets
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 2000), "a" * 30_001, "=" * 3000, " " * 3000]
    ids = byte_bpe.Encoder(rank_data).encode(pa.array(texts))
    assert ids.to_pylist() == list(
        map(build_reference_encoding(rank_data).encode_ordinary, texts)
    )
    assert byte_bpe.decode_ids(rank_data, ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_unknown_ids_decode_to_null():
    ids = pa.array([[64], None, [64, 50_256], [-1], [None]], pa.list_(pa.int32()))
    decoded = byte_bpe.decode_ids(Path(vocabulary_path(RANKS_FILE)).read_bytes(), ids)
    assert decoded.to_pylist() == [b"a", b"", None, None, None]


def test_round_trips_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, None),
        (9, "x"),
        (9, "x"),
        (None, "long words " * 250_000),
    ]
    input_df = documents(spark, rows).withColumns(
        {"ids": lit("old"), "decoded": lit(1)}
    )
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(input_df, vocabulary_path(RANKS_FILE)),
        vocabulary_path(RANKS_FILE),
    )
    assert values(decoded_df, "doc_id", "decoded") == [
        (n, (text or "").encode()) for n, text in rows
    ]
    assert decoded_df.columns == ["doc_id", "text", "ids", "decoded"]


def test_empty_input(spark):
    assert (
        byte_bpe.encode(documents(spark, []), vocabulary_path(RANKS_FILE)).collect()
        == []
    )
