"""Tests for source mixing against iterative target allocation and a sequential scheduler."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import mixing, queries
from tests.comparing import values
from tests.llm.corpus import create_df


def create_corpus(spark, rows):
    return create_df(
        spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string()
    )


def compute_source_sizes(rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


def assign_round_robin_weights(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    return {name: 1 + index % 3 for index, name in enumerate(names)}


def compute_reference_targets(sizes, weights, budget, epochs=3):
    targets, active = dict.fromkeys(sizes, 0.0), {
        s for s in sizes if weights.get(s, 0) > 0
    }
    while active:
        scale = budget / sum(weights[source] for source in active)
        capped = {
            source
            for source in active
            if scale * weights[source] > epochs * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in active}
        targets |= {source: epochs * sizes[source] for source in capped}
        active, budget = active - capped, budget - sum(
            targets[source] for source in capped
        )
    return targets


def compute_reference_schedule(queued_rows, budget, epochs=3):
    """Return the expected schedule as (position, ticket, epoch, start, words taken) tuples."""
    queues = defaultdict(list)
    for row in sorted(queued_rows, key=lambda row: row.ticket):
        if row.size and row.target:
            queues[row.source].append(row)

    def with_finish_times(queue):
        entries = [(row, epoch) for epoch in range(epochs) for row in queue]
        for (row, epoch), running_size in zip(
            entries, accumulate(row.size for row, _ in entries)
        ):
            yield running_size / row.target, row.ticket, epoch, row.size

    start, schedule = 0, []
    for _, ticket, epoch, size in heapq.merge(*map(with_finish_times, queues.values())):
        if start < budget:
            schedule.append(
                (len(schedule), ticket, epoch, start, min(size, budget - start))
            )
        start += size
    return schedule


def collect_schedule(mix):
    return values(mix.schedule, "position", "ticket", "epoch", "start", "taken")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    names = ["web", "Books", "code", "é", "～", "\U0001f4da", "", None]
    sources = rng.choices(names, [60, 14, 10, 1, 4, 2, 3, 6], k=1500)
    return [(n, source, "w " * rng.randint(0, 40)) for n, source in enumerate(sources)]


@pytest.fixture(scope="module")
def mixed(spark, rows):
    return mixing.mix(create_corpus(spark, rows), (1, 2, 3))


def test_targets_and_schedule_match_reference(rows, mixed):
    sizes = compute_source_sizes(rows)
    expected = compute_reference_targets(
        sizes, assign_round_robin_weights(sizes), sizes.total()
    )
    assert dict(values(mixed.sources, "source", "target")) == pytest.approx(
        expected, rel=1e-12
    )
    assert sum(expected[source] == 3 * sizes[source] for source in sizes) >= 2
    assert collect_schedule(mixed) == compute_reference_schedule(
        mixed.queued.collect(), sizes.total()
    )


def test_every_schedule_prefix_has_target_proportions(mixed):
    targets = dict(values(mixed.sources, "source", "target"))
    consumed = Counter()
    for _, source, num_words in values(mixed.schedule, "position", "source", "taken"):
        consumed[source] += num_words
        progress = consumed.total() / sum(targets.values())
        assert all(
            -40 < consumed[name] - progress * target < 80
            for name, target in targets.items()
        )
    assert consumed.total() == round(sum(targets.values()))


def test_mix_depends_on_seed_not_data_layout(
    spark, rows, mixed, corpus_is_huge, monkeypatch
):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 2)
    reordered_mix = mixing.mix(
        create_corpus(spark, rows[::-1]).repartition(5), (1, 2, 3)
    )
    assert values(reordered_mix.schedule) == values(mixed.schedule)
    reseeded_mix = mixing.mix(create_corpus(spark, rows), (1, 2, 3), seed=1)
    assert collect_schedule(reseeded_mix) != collect_schedule(mixed)


@pytest.mark.parametrize("budget", [0, 700, 10**9])
def test_custom_weights_sizes_and_budgets(spark, rows, budget):
    weights = [
        ("web", 0.5),
        ("web", 0.1),
        (None, 2.5),
        ("é", 9.0),
        ("code", 0.0),
        ("gone", 5.0),
    ]
    weights += [("", -1.0), ("Books", float("nan")), ("～", None)]
    weights_df = create_df(spark, weights, source=pa.string(), weight=pa.float64())
    mix = mixing.mix(
        create_corpus(spark, rows), weights_df, budget, max_epochs=2, size=lit(3)
    )
    sizes = Counter(source for _, source, _ in rows for _ in range(3))
    expected = compute_reference_targets(
        sizes, {"web": 0.5, None: 2.5, "é": 9.0}, budget, epochs=2
    )
    assert dict(values(mix.sources, "source", "target")) == pytest.approx(
        expected, rel=1e-12
    )
    assert collect_schedule(mix) == compute_reference_schedule(
        mix.queued.collect(), budget, epochs=2
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y\x0bz"),
        (1, "a", "x y\x0bz"),
        (None, "a", "x"),
        (2, "b", None),
    ]
    rows += [(3, "b", " \t\r\n"), (4, None, "word " * 200_000)]
    colliding_cols = {
        name: lit(-1) for name in ("size", "target", "taken", "ticket", "range")
    }
    usage_df = mixing.mix(
        create_corpus(spark, rows).withColumns(colliding_cols), (1, 2, 3)
    ).usage()
    assert values(
        usage_df, "doc_id", "size", "source_size", "target", "taken", "copies"
    ) == [
        (1, 2, 5, 15.0, 6, 3),
        (1, 2, 5, 15.0, 6, 3),
        (2, 0, 0, 0.0, 0, 0),
        (3, 0, 0, 0.0, 0, 0),
        (4, 200_000, 200_000, 199_990.0, 199_990, 1),
        (None, 1, 5, 15.0, 3, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_input(spark, rows):
    mix = mixing.mix(create_corpus(spark, rows), (1, 2, 3))
    assert collect_schedule(mix) == [] and values(mix.usage(), "taken") == [0] * len(
        rows
    )


def test_source_mix_query_approximates_each_target(spark, sample_data):
    table = pq.read_table(
        f"{sample_data}/documents.parquet", columns=["doc_id", "source", "text"]
    )
    sizes = compute_source_sizes(row.values() for row in table.to_pylist())
    targets = compute_reference_targets(
        sizes, assign_round_robin_weights(sizes), sizes.total()
    )
    usage = queries.source_mix(spark, sample_data).collect()
    assert sorted(row.doc_id for row in usage) == sorted(table["doc_id"].to_pylist())
    assert all(
        row.taken <= 3 * row.size and row.source_size == sizes[row.source]
        for row in usage
    )
    for source, target in targets.items():
        group = [row for row in usage if row.source == source]
        assert group[0].target == pytest.approx(target, rel=1e-12)
        assert abs(sum(row.taken for row in group) - target) < max(
            row.size for row in group
        )
