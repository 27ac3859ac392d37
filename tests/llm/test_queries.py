"""Tests for the built-in corpus queries and the pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shipgauge.llm import queries, tasks
from tests.comparing import values
from tests.llm.corpus import vocabulary_path
from tests.llm.test_byte_bpe import RANKS_FILE, build_reference_encoding
from tests.llm.test_near_duplicates import groups
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_pii import base_spans
from tests.llm.test_repeats import find_repeated_spans
from tests.llm.test_search import search_brute_force


def column(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(key_col)
    return dict(zip(rows[key_col].to_pylist(), rows[value_col].to_pylist()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_data):
    return column(sample_data, "documents", "doc_id", "text")


def test_license_scan(spark, sample_data, texts):
    phrases = {
        "Apache-2.0": "under the apache license version 2 0",
        "CC-BY-NC-4.0": "under cc by nc 4 0",
        "GPL-3.0": "under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    normalized = {n: re.sub(r"\W+", " ", text.lower()) for n, text in texts.items()}
    expected = [
        (n, ",".join(k for k, p in phrases.items() if p in t))
        for n, t in normalized.items()
    ]
    assert (
        values(queries.license_scan(spark, sample_data), "doc_id", "all_licenses")
        == expected
    )


def test_personal_data(spark, sample_data, texts):
    for row in queries.personal_data(spark, sample_data).collect():
        spans = base_spans(texts[row.doc_id])
        counts = Counter(kind for kind, *_ in spans)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == digest(
            ",".join(":".join(map(str, span)) for span in spans)
        )


def test_byte_bpe_round_trip(spark, sample_data, texts):
    encode = build_reference_encoding(
        Path(vocabulary_path(RANKS_FILE)).read_bytes()
    ).encode_ordinary
    assert values(queries.byte_bpe_round_trip(spark, sample_data)) == [
        (n, len(ids := encode(text)), digest(" ".join(map(str, ids))), digest(text))
        for n, text in texts.items()
    ]


def test_repeated_passages(spark, sample_data, texts):
    actual = values(queries.repeated_passages(spark, sample_data).drop("kept_sha256"))
    assert actual == [
        (
            n,
            len(texts[n].encode()),
            sum(end - start for start, end in spans),
            len(spans),
        )
        for n, spans in find_repeated_spans(texts, 100).items()
    ]


def test_near_duplicate_groups(spark, sample_data, texts):
    assert values(queries.near_duplicate_groups(spark, sample_data)) == groups(texts)


def test_nearest_neighbours(spark, large_sample_data):
    vectors = np.array(
        list(column(large_sample_data, "embeddings", "vec_id", "embedding").values())
    )
    actual = values(
        queries.nearest_neighbours(spark, large_sample_data), "query_id", "vec_id"
    )
    assert len(actual) == len(vectors) // 10
    assert (
        np.mean(
            [
                vec_id in find_exact_neighbours(vectors, query)
                for query, vec_id in actual
            ]
        )
        >= 0.95
    )


def test_sequence_packing(spark, sample_data, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        n: np.array([*encoding.ids, 2], "<u4") for n, encoding in zip(texts, encoded)
    }
    doc_offsets, seq_lengths = Counter(), Counter()
    for chunk in sorted(queries.sequence_packing(spark, sample_data).collect()):
        tokens = token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.start, chunk.ids_crc32) == (
            doc_offsets[chunk.doc_id],
            zlib.crc32(tokens),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {n: len(tokens) for n, tokens in token_ids.items()}
    assert (
        max(seq_lengths.values()) == 4096
        and 4096 * len(seq_lengths) - seq_lengths.total() < 4096
    )


def test_bm25_search(spark, sample_data, texts):
    rows = list(texts.items())
    assert values(queries.bm25_search(spark, sample_data)) == search_brute_force(
        rows, rows[::20], 10
    )


def test_toxicity_scores(spark, large_sample_data):
    labels = column(large_sample_data, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, large_sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] > 10 * (confusion[1, 0] + confusion[0, 1])


def test_each_pipeline_stage_produces_expected_output(spark, sample_data, texts):
    docs_df = input_df = queries.read(spark, sample_data, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = tasks.stored(stage(spark, docs_df, sample_data))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(dict(values(docs_df, "doc_id", "text")))
    non_toxic, deduped, trimmed, redacted = stage_outputs

    labels = column(sample_data, "labels", "doc_id", "toxic")
    assert (
        np.mean([toxic == (n not in non_toxic) for n, toxic in labels.items()]) > 0.95
    )
    assert list(deduped) == [n for n, _, root in groups(non_toxic) if n == root]
    changed = {n for n, text in deduped.items() if trimmed.get(n) != text}
    assert changed and changed == {
        n for n, spans in find_repeated_spans(deduped, 100).items() if spans
    }
    assert any(map(base_spans, trimmed.values())) and not any(
        map(base_spans, redacted.values())
    )
    assert values(docs_df, "doc_id", "n_chars") == [
        (n, len(redacted[n])) for n in trimmed
    ]

    token_counts = Counter()
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_data).drop("ids").collect()
    ):
        token_counts[chunk.doc_id] += chunk.length
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    encoded = tokenizer.encode_batch(list(redacted.values()), add_special_tokens=False)
    assert token_counts == {
        n: len(encoding) + 1 for n, encoding in zip(redacted, encoded)
    }
