"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import near_duplicates
from shipgauge.llm.count_tree import CountTree, count_vectors, merge_similar_labels
from tests.comparing import values
from tests.llm.corpus import documents, apply_random_edits, prose
from tests.test_warehouse import get_shuffle_write_bytes


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and roots[a] != roots[b] and 0.75 <= len(right) / len(left) <= 4 / 3:
            if 100 * (overlap := len(left & right)) >= 75 * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((roots[a], roots[b]))
                roots = {n: low if root == high else root for n, root in roots.items()}
    return [(doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()]


def generate_near_duplicates(
    rng: random.Random, num_words: int, count: int
) -> list[str]:
    """Generate texts by randomly editing earlier ones, many near the similarity threshold."""
    texts = [prose(rng, num_words)]
    while len(texts) < count:
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.randint(0, num_words // 20))
        )
    return texts


@pytest.mark.parametrize("seed", range(4))
def test_count_tree_groups_match_brute_force(seed):
    texts = generate_near_duplicates(random.Random(seed), 40 + 30 * seed, 300)
    all_rows_mask = np.ones(len(texts), bool)
    shingle_sets = near_duplicates.shingle_sets(pa.array(texts), 5)
    labels = merge_similar_labels(
        *shingle_sets, np.arange(len(texts)), all_rows_mask, all_rows_mask, 75
    )
    assert labels.tolist() == [root for *_, root in groups(dict(enumerate(texts)))]


def test_similarity_bound_prunes_unrelated_sets():
    rng = random.Random(1)
    texts = pa.array([prose(rng, 100) for _ in range(300)])
    points = count_vectors(*near_duplicates.shingle_sets(texts, 5))
    assert CountTree(points, np.arange(300)).search(
        points[7], 75, np.ones(300, bool)
    ) == [7]


def test_groups_match_brute_force_with_skewed_cells(spark, corpus_is_huge):
    rng = random.Random(2)
    passage = prose(rng, 50)
    long_text = prose(rng, 30_000)
    texts = generate_near_duplicates(rng, 60, 120) + [prose(rng, 30)] * 90
    texts += [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(50)]
    texts += [text for _ in range(20) for text in generate_near_duplicates(rng, 80, 3)]
    texts += [
        None,
        None,
        "",
        " \n",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "one two three",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f", "x " * 900, "x " * 5]
    texts += ["a\xa0b", "a b"]
    texts += [long_text, apply_random_edits(long_text, rng, 500)]
    texts_by_id = dict(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    input_df = documents(spark, texts_by_id.items())
    groups_df = near_duplicates.near_duplicate_groups(input_df, tile_bytes=30_000)
    assert values(groups_df) == groups(texts_by_id)


def test_shuffle_size_scales_linearly_for_non_duplicates_sharing_a_template(spark):
    rng, shuffle_bytes = random.Random(3), []
    template = prose(rng, 200)
    for count in (1000, 2000):
        texts = [f"{template} {prose(rng, 45)}" for _ in range(count)]
        input_df = documents(spark, enumerate([*texts, texts[7]]))
        baseline = get_shuffle_write_bytes(spark)
        groups_df = near_duplicates.near_duplicate_groups(input_df, tile_bytes=200_000)
        assert values(groups_df.filter("doc_id != component_id")) == [(count, 241, 7)]
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - baseline)
    assert (
        shuffle_bytes[1] <= 2 * shuffle_bytes[0]
        and shuffle_bytes[1] < sum(map(len, texts)) / 2
    )


def test_templated_texts_above_and_below_similarity_threshold(spark):
    rng = random.Random(4)
    templates = {min_words: prose(rng, 64) for min_words in (0, 4, 10, 11)}
    texts = [
        f"{t} {prose(rng, n)}"
        for min_words, t in templates.items()
        for n in range(min_words, 25)
    ]
    texts_by_id = dict(enumerate([*texts, f"{templates[10]} {prose(rng, 10)}"]))
    groups_df = near_duplicates.near_duplicate_groups(
        documents(spark, texts_by_id.items())
    )
    assert values(groups_df) == groups(texts_by_id)


def test_handles_null_and_duplicate_ids(spark):
    first, second = (prose(random.Random(seed), 30) for seed in range(2))
    rows = [
        (1, first),
        (2, first),
        (2, second),
        (3, second),
        (3, second),
        (None, first),
    ]
    actual = values(near_duplicates.near_duplicate_groups(documents(spark, rows)))
    assert actual == [(doc_id, 26, doc_id and 1) for doc_id, _ in rows]


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (prose(random.Random(seed), 30) for seed in range(3))
    rows = [(1, first), (1, first), (2, first), (3, second + " more"), (3, third[:99])]
    rows += [(4, third[:99]), (5, None), (6, None), (None, first), (None, first)]
    colliding_cols = {name: lit(name) for name in ("component_id", "count", "row")}
    input_df = (
        documents(spark, rows)
        .withColumns(colliding_cols)
        .select(*colliding_cols, "text", "doc_id")
    )
    deduplicated_df = near_duplicates.without_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        rows[n] for n in (0, 3, 6, 7, 8, 9)
    ]


def test_empty_input(spark):
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).collect() == []
