"""Tests for BM25 search, checked against brute-force scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from shipgauge.llm import arrays, search, shards, tasks
from shipgauge.llm.block_max import Bm25, TopKCollector, QueryBlock, Shard, ShardSearch
from shipgauge.llm.words import hash_strings
from tests.comparing import values
from tests.llm.corpus import documents, prose


def terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def search_brute_force(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    term_freqs = [(doc_id, terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        t: math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) for t, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in term_freqs) / len(rows)

    def score(query_terms: Counter, counts: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        matched = query_terms.keys() & counts.keys()
        return round(
            sum(idf[t] * counts[t] * 2.2 / (counts[t] + length_norm) for t in matched),
            8,
        )

    hits = []
    for query_id, query_terms in sorted(
        (query_id, terms(text)) for query_id, text in queries
    ):
        ranked = sorted(
            (-score(query_terms, counts), doc_id) for doc_id, counts in term_freqs
        )[:k]
        hits += [
            (query_id, n, d, pytest.approx(-s))
            for n, (s, d) in enumerate(ranked, 1)
            if s
        ]
    return hits


def build_single_shard_search(texts: list[str], queries: list[str]) -> ShardSearch:
    shard = Shard.of(np.arange(len(texts)), pa.array(texts))
    bm25 = Bm25()
    hashes = (
        hash_strings(pa.array(list(terms(query)), pa.string())) for query in queries
    )
    codes = [
        arrays.find_in_sorted(shard.terms, query_hashes)[1] for query_hashes in hashes
    ]
    offsets = arrays.lengths_to_offsets([len(query_codes) for query_codes in codes])
    terms_and_weights = (shard.terms, bm25.weight(shard.holders, len(texts)))
    block = QueryBlock(
        np.arange(len(queries)), offsets, np.concatenate(codes), *terms_and_weights
    )
    return ShardSearch(shard, block, bm25, shard.lengths.mean())


def to_ranked_rows(collector: TopKCollector) -> list[tuple]:
    filled_slots = zip(*np.nonzero(np.isfinite(collector.scores)))
    return [
        (q, n + 1, collector.doc_ids[q, n], collector.scores[q, n])
        for q, n in filled_slots
    ]


@pytest.mark.parametrize("broadcast_bytes", [tasks.MAX_BROADCAST_BYTES, 0])
def test_matches_brute_force_across_shards_blocks_and_waves(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(900)]
    texts += [texts[0]] * 450 + [None, "", "?!", "KA, Ka-ÜR!", prose(rng, 40_000)]
    rows = list(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    queries = rows[:900:20] + rows[-5:] + [(7, "unknown"), (8, "ka lo")]
    rows.append(rows[20])
    docs_df = documents(spark, [*rows, (None, "ka")]).withColumn("terms", lit(1))
    queries_df = documents(
        spark, [*queries[:-1], (8, "ka"), (8, "lo ka"), (None, "ka")]
    )
    index = search.build_index(docs_df, shard_bytes=16_000)
    result_df = search.top_k(
        index, queries_df.toDF("query_id", "text"), k=5, block_terms=8_000
    )
    assert values(result_df) == search_brute_force(rows, queries, 5)
    assert len(values(index.shards.select("wave").distinct())) > 1


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the number of candidate rows the shards return in each wave."""
    counts = []

    def search_shards_spy(*args):
        candidates_df = tasks.stored(shards.search_shards(*args))
        counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(search, "search_shards", search_shards_spy)
    return counts


def test_many_small_shards_return_few_candidates(spark, configure, candidates):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rng, k = random.Random(4), 3
    rows = [(n, prose(rng, 40)) for n in range(800)]
    index = search.build_index(documents(spark, rows))
    result_df = search.top_k(
        index, documents(spark, rows[::20]).toDF("query_id", "text"), k
    )
    assert values(result_df) == search_brute_force(rows, rows[::20], k)
    assert index.shards.count() >= 80
    assert sum(candidates) <= 12 * k * len(rows[::20])


@pytest.mark.parametrize("ids", [range(-400, 400), range(400, -400, -1), [7] * 800])
def test_shards_prune_duplicates_that_lose_the_tiebreak(spark, candidates, ids):
    text, k = prose(random.Random(5), 40), 3
    rows = [(n, text) for n in ids]
    queries = [(1, text), (2, text.split()[0])]
    index = search.build_index(documents(spark, rows), shard_bytes=10 * len(text))
    result_df = search.top_k(
        index, documents(spark, queries).toDF("query_id", "text"), k
    )
    assert values(result_df) == search_brute_force(rows, queries, k)
    assert index.shards.count() >= 80
    assert sum(candidates) <= 12 * k * len(queries)


def test_skips_blocks_below_score_threshold():
    texts = [
        "plain " * 3 + "rare " * (n % 3 == 0) + "pad " * (n // 900) for n in range(2700)
    ]
    shard = Shard.of(np.arange(2700), pa.array(texts))
    bm25 = Bm25()
    query_hashes = hash_strings(pa.array(["rare"]))
    weights = bm25.weight(np.array([900]), 2700)
    block = QueryBlock(
        np.array([0]), np.array([0, 1]), np.array([0]), query_hashes, weights
    )
    expected = search_brute_force(list(enumerate(texts)), [(0, "rare")], 3)
    collector = TopKCollector(np.array([expected[-1][3].expected]), 3)
    ShardSearch(shard, block, bm25, shard.lengths.mean()).sweep(collector, block.ids)
    assert list(zip(collector.doc_ids[0], collector.scores[0])) == [
        row[2:] for row in expected
    ]
    assert collector.blocks_skipped > collector.blocks_scored


@pytest.mark.parametrize("way", [ShardSearch.pivot, ShardSearch.sweep])
@pytest.mark.parametrize("seed", range(4))
def test_pivot_and_sweep_are_exact_with_and_without_score_thresholds(way, seed):
    rng, k = random.Random(seed), (1, 3, 10, 40)[seed]
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(1300)]
    texts += rng.choices(texts[:5], k=200)
    rng.shuffle(texts)
    queries = [*texts[:15], *(prose(rng, n) for n in range(1, 10)), "unknown"]
    expected = search_brute_force(list(enumerate(texts)), list(enumerate(queries)), k)
    searcher = build_single_shard_search(texts, queries)
    thresholds = np.zeros(len(queries))
    for _ in ("without floors", "with the final scores as floors"):
        way(
            searcher, collector := TopKCollector(thresholds, k), np.arange(len(queries))
        )
        assert to_ranked_rows(collector) == expected
        thresholds = collector.scores[:, -1]


def test_cursors_skip_entries_in_short_posting_lists():
    words = [f"rare{letter}" for letter in "abcdefghijklmnopqrst"]
    query = " ".join(words)
    texts = [f"plain {word}" for word in words * 10] + ["plain"] * 2000 + [query] * 3
    expected = search_brute_force(list(enumerate(texts)), [(0, query)], 3)
    collector = TopKCollector(np.array([expected[-1][3].expected]), 3)
    build_single_shard_search(texts, [query]).pivot(collector, np.arange(1))
    assert to_ranked_rows(collector) == expected
    assert collector.pivots_scored < 100


def test_block_max_bounds_prune_more_than_posting_list_max():
    texts = ["pad pad word " + "pad " * (n // 3) for n in range(600)]
    expected = search_brute_force(list(enumerate(texts)), [(0, "word")], 3)
    collector = TopKCollector(np.array([expected[-1][3].expected]), 3)
    build_single_shard_search(texts, ["word"]).run(collector)
    assert to_ranked_rows(collector) == expected
    assert 3 <= collector.pivots_scored <= 64


def test_job_count_does_not_scale_with_query_blocks(spark):
    rng = random.Random(2)
    docs_df = documents(spark, [(n, prose(rng, 30)) for n in range(60)])
    index = search.build_index(docs_df)
    tracker = spark.sparkContext.statusTracker()

    def run_search(block_terms: int) -> tuple[int, list]:
        last_job_id = max(tracker.getJobIdsForGroup())
        hits = values(
            search.top_k(
                index, docs_df.toDF("query_id", "text"), block_terms=block_terms
            )
        )
        return max(tracker.getJobIdsForGroup()) - last_job_id, hits

    (baseline_jobs, expected), (multi_block_jobs, actual) = run_search(
        10**6
    ), run_search(150)
    assert actual == expected
    assert multi_block_jobs <= baseline_jobs + 3


def collect_shard_block_pairs(spark, shard_ids: list[int], block_ids: list[int]):
    """Return the IDs of every (shard, query block) pair that a search processes."""

    def create_payload_df(ids):
        rows = [
            (shards.serialize_payload(pa.record_batch({"n": [n]}))[0].as_py(),)
            for n in ids
        ]
        return tasks.stored(spark.createDataFrame(rows, "parcel binary"))

    def prepare(shard):
        return lambda block: [
            pa.record_batch({"shard": shard["n"], "block": block["n"]})
        ]

    payload_dfs = create_payload_df(shard_ids), create_payload_df(block_ids)
    return shards.search_shards(*payload_dfs, prepare, "shard long, block long")


def test_queries_over_broadcast_limit_do_not_trigger_a_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", 0)
    pairs_df = collect_shard_block_pairs(spark, [1, 2, 3], [4, 5])
    pairs_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert values(pairs_df) == [
        (shard, block) for shard in (1, 2, 3) for block in (4, 5)
    ]


def test_each_task_loads_only_a_subset_of_query_blocks(
    spark, monkeypatch, corpus_is_huge
):
    monkeypatch.setattr(shards, "_BLOCK_BYTES_PER_TASK", 1000)
    shard_ids = [1, 1, 2, 3, 4]
    block_ids = list(range(12))
    pairs_df = tasks.stored(
        collect_shard_block_pairs(spark, shard_ids, block_ids).withColumn(
            "task", spark_partition_id()
        )
    )
    assert values(pairs_df, "shard", "block") == sorted(
        (s, b) for s in shard_ids for b in block_ids
    )
    per_task_df = pairs_df.groupBy("task").agg(count_distinct("block").alias("blocks"))
    assert max(values(per_task_df, "blocks")) <= len(block_ids) / 2


def test_writes_one_row_group_per_shard(spark, tmp_path):
    rng = random.Random(3)
    docs_df = documents(spark, [(n, prose(rng, 30)) for n in range(60)]).coalesce(1)
    index = search.build_index(docs_df, str(tmp_path), shard_bytes=1000)
    footers = [pq.read_metadata(path) for path in tmp_path.glob("shards/*/*.parquet")]
    assert (
        sum(footer.num_row_groups for footer in footers)
        == index.shards.count()
        > len(footers)
    )


def test_search_leaves_spark_conf_unchanged(spark, configure):
    configure("spark.sql.parquet.compression.codec", "gzip")
    docs_df = documents(spark, [(1, "ka lo"), (2, "lo")])
    original_conf = spark.conf.getAll
    search.top_k(search.build_index(docs_df), docs_df.toDF("query_id", "text"))
    assert spark.conf.getAll == original_conf


def test_empty_documents_or_queries_return_no_rows(spark):
    for rows, queries in [
        ([], [(1, "ka")]),
        ([(1, "ka")], []),
        ([(1, None)], [(1, "ka")]),
    ]:
        index = search.build_index(documents(spark, rows))
        assert (
            search.top_k(
                index, documents(spark, queries).toDF("query_id", "text")
            ).collect()
            == []
        )
