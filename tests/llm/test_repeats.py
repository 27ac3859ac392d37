"""Tests for substring deduplication, checked against a brute-force sliding window."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import repeats
from shipgauge.llm.arrays import flatten_texts
from shipgauge.llm.suffix_levels import (
    COMMON_SLOTS,
    SuffixArrayLevels,
    SuffixWindowMatcher,
    merge_spans,
)
from tests.comparing import values
from tests.llm.corpus import documents, apply_random_edits, prose


def find_repeated_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(window)
        runs = (
            list(run)
            for is_dup, run in groupby(range(len(data)), removed.__getitem__)
            if is_dup
        )
        spans[doc_id] = [(run[0], run[-1] + 1) for run in runs]
    return spans


@pytest.mark.parametrize(
    ("length", "letters"), [(2, "abcdefgh"), (14, "ab"), (20, "a\0"), (100, "é")]
)
@pytest.mark.parametrize("seed", range(5))
def test_suffix_levels_find_all_repeats_regardless_of_batch_order(
    length, letters, seed
):
    rng = random.Random(seed)
    parts = [
        "".join(rng.choices(letters + "b", k=rng.randint(1, 90))) for _ in range(12)
    ]
    texts = {n: "".join(rng.choices(parts, k=rng.randint(0, 7))) for n in range(-5, 35)}
    matcher = SuffixWindowMatcher(length)
    is_common = np.random.default_rng(seed).random(COMMON_SLOTS) < seed / 5
    entries, doc_indices, _ = matcher.anchored(
        *flatten_texts(pa.array(texts.values())), is_common
    )
    entries["doc_id"] = np.array(list(texts))[doc_indices]
    levels = SuffixArrayLevels(matcher)
    batches = np.array_split(np.random.default_rng(seed).permutation(entries), 11)
    actual = merge_spans(np.concatenate([levels.add(batch) for batch in batches]))

    expected = [
        (n, *span)
        for n, spans in find_repeated_spans(texts, length).items()
        for span in spans
    ]
    assert actual[["doc_id", "start", "end"]].tolist() == expected
    assert levels.sizes == [1, 2, 8]


def test_matches_brute_force_with_duplicates_shared_passages_and_long_texts(
    spark, corpus_is_huge
):
    rng = random.Random(1)
    passage, line = prose(rng, 60), prose(rng, 5)
    texts = [f"{prose(rng, 30)} {line} {prose(rng, 30)}" for _ in range(150)]
    texts += [f"{prose(rng, 20)} {passage} {prose(rng, 9)}" for _ in range(30)]
    texts += [texts[0]] * 70 + [apply_random_edits(texts[n], rng, 2) for n in range(20)]
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 40_000,
        prose(rng, 60_000),
    ]
    texts += ["y" * 60 + passage[:50], passage[50:100] + "z" * 60]
    by_id = dict(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    result_df = repeats.remove_repeated_spans(
        documents(spark, by_id.items()), shard_bytes=90_000, batch_entries=9
    )

    expected = find_repeated_spans(by_id, 100)
    rows = result_df.collect()
    assert {row.doc_id: list(map(tuple, row.removed)) for row in rows} == expected
    for row in rows:
        data = bytearray((row.text or "").encode())
        for start, end in reversed(expected[row.doc_id]):
            del data[start:end]
        assert row.kept == data


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = prose(random.Random(2), 40)
    rows = [
        (1, text + "é"),
        (1, text + "é"),
        (2, text + "è!"),
        (3, text),
        (None, text),
        (4, None),
    ]
    conflicting_cols = {name: lit(name) for name in ("edges", "version", "kept", "a.b")}
    docs_df = documents(spark, rows).withColumns(conflicting_cols)
    deduped_df = repeats.deduplicate_substrings(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df) == [
        (*row, *conflicting_cols)
        for row in (rows[0], rows[1], (2, "!"), (4, None), (None, text))
    ]


def test_keeps_passage_once_when_two_texts_share_an_id(spark):
    text = prose(random.Random(3), 40)
    result_df = repeats.remove_repeated_spans(
        documents(spark, [(1, "A" + text), (1, "B" + text)])
    )
    assert sorted(map(len, values(result_df, "kept"))) == [1, 1 + len(text.encode())]


def test_output_columns_overwrite_conflicting_input_columns(spark):
    docs_df = documents(spark, [(1, "x" * 101)]).withColumns(
        {"removed": lit(0), "kept": lit(0)}
    )
    assert values(repeats.remove_repeated_spans(docs_df)) == [
        (1, "x" * 101, [(1, 101)], b"x")
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeated_spans(documents(spark, [])).collect() == []
