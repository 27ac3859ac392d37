"""Tests that sequence packing preserves all tokens, needs little padding and balances cost."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shipgauge.llm import packing
from tests.llm.corpus import documents, prose, vocabulary_path


def test_assigns_longest_item_to_lowest_cost_sequence_with_capacity():
    # After placing 6 and 4 + 3, the second sequence has more tokens but a lower cost (32 vs. 42).
    assignments = packing.assign_to_sequences([2, 6, 3, 4], capacity=10, crossover=1)
    assert assignments.tolist() == [
        [1, 0, 6, 0, 0],
        [3, 0, 4, 1, 0],
        [2, 0, 3, 1, 4],
        [0, 0, 2, 1, 7],
    ]


def test_splits_item_only_when_no_sequence_has_capacity():
    assignments = packing.assign_to_sequences([7, 7, 6], capacity=10, crossover=1)
    assert assignments[2:].tolist() == [[2, 0, 3, 0, 7], [2, 3, 3, 1, 7]]


def pack_by_linear_scan(lengths, capacity, crossover):
    num_sequences = -(-sum(lengths) // capacity)
    remaining = [capacity] * num_sequences
    costs = [0.0] * num_sequences
    assignments = []
    pending = [(length, item, 0) for item, length in enumerate(lengths)]
    while pending:
        pending.sort(key=lambda entry: (-entry[0], entry[1]))
        length, item, start = pending.pop(0)
        seq_id = min(
            range(num_sequences),
            key=lambda n: (-min(remaining[n], length), costs[n], n),
        )
        piece_length = min(remaining[seq_id], length)
        assignments.append(
            [item, start, piece_length, seq_id, capacity - remaining[seq_id]]
        )
        remaining[seq_id] -= piece_length
        costs[seq_id] += piece_length + piece_length * piece_length / crossover
        pending += [(length - piece_length, item, start + piece_length)] * (
            piece_length < length
        )
    return assignments


@pytest.mark.parametrize("seed", range(20))
def test_heap_assignment_matches_linear_scan(seed):
    lengths = np.random.default_rng(seed).integers(1 + seed, 33, 150).tolist()
    assert packing.assign_to_sequences(lengths, 32, 8).tolist() == pack_by_linear_scan(
        lengths, 32, 8
    )


def test_layout_is_independent_of_row_order_and_batch_size(
    spark, corpus_is_huge, configure
):
    rng, layouts = random.Random(2), []
    rows = [(n, prose(rng, rng.randint(1, 30))) for n in range(300)]
    for batch_size in (7, 1000):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        input_df = documents(spark, rng.sample(rows, len(rows))).coalesce(1)
        packed_df = packing.pack(
            input_df, vocabulary_path("word_bpe_49k.json"), 2, 64, pool_bytes=2_000
        )
        layouts.append(sorted(packed_df.collect()))
    assert layouts[0] == layouts[1]


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(1, 1500, 3000)
    assignments = packing.assign_to_sequences(lengths.tolist(), 4096, 1000)
    costs = np.bincount(
        assignments[:, 3], packing.attention_cost(assignments[:, 2], 1000)
    )
    assert len(costs) == -(-lengths.sum() // 4096)
    assert costs.std() < 0.02 * costs.mean()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, name):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(150)]
    texts += [
        None,
        "",
        " \n",
        "ΟΔΟΣ é ́ İ\x1c\v\xa0it's <|endoftext|>",
        prose(rng, 9000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    input_df = documents(spark, rows).withColumns({"start": lit("x"), "ids": lit(1)})
    packed_df = packing.pack(
        input_df, vocabulary_path(name), end_id=2, capacity=256, pool_bytes=70_000
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    ids = {
        n: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for n, text in rows
    }
    expected = Counter((n, *token) for n, _ in rows for token in enumerate(ids[n]))
    assert (
        Counter(
            (p.doc_id, *token) for p in pieces for token in enumerate(p.ids, p.start)
        )
        == expected
    )
    seq_lengths = Counter()
    for piece in pieces:
        assert piece.offset == seq_lengths[piece.sequence_id] and piece.length == len(
            piece.ids
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        max(seq_lengths.values()) == 256
        and 256 * len(seq_lengths) - seq_lengths.total() < 3 * 256
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    parts = [*"aZ.,.,!' \n1İΣé\u0301", "'s", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(20_000)]
    ids, offsets = packing._TextTokenizer(tokenizer.to_str()).ids_of(pa.array(texts))
    expected = (
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(expected)


def test_pools_in_same_task_do_not_share_sequences(spark, corpus_is_huge, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    input_df = documents(spark, [(None, "one two three four")] * 300)
    packed_df = packing.pack(
        input_df, vocabulary_path("word_bpe_49k.json"), 2, capacity=20, pool_bytes=190
    )
    lengths = [
        sum(row.lengths)
        for row in packing.build_sequences(packed_df, 0, capacity=20).collect()
    ]
    assert sum(lengths) == 1500 and max(lengths) == 20 and len(lengths) > 80


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, padding):
    input_df = documents(spark, [(1, "a " * words)])
    packed_df = packing.pack(
        input_df, vocabulary_path("word_bpe_49k.json"), end_id=2, capacity=16
    )
    (sequence,) = packing.build_sequences(packed_df, pad_id=0, capacity=16).collect()
    assert sequence.ids[words:] == [2] + [0] * padding and sequence.lengths == [
        words + 1
    ]


def test_empty_input(spark):
    assert (
        packing.pack(
            documents(spark, []), vocabulary_path("word_bpe_49k.json"), 2
        ).collect()
        == []
    )
