"""Exact top-k BM25 search over a sharded inverted index.

Each slice of the corpus is indexed as a shard by the task that reads it, without a shuffle.
Document counts, lengths and document frequencies are aggregated across all shards, so scores are
comparable between shards and their top-k results merge exactly. See :mod:`shipgauge.llm.block_max`
for the per-shard search.

Queries are joined to their term weights and split into blocks of bounded size. Shards are searched
in waves, with one job per wave covering all blocks. The first wave has one or two shards, and each
later wave roughly triples the number searched so far. A query's current k-th best match is its
threshold, and a shard returns only matches that rank above it. As a result, a wave returns about
``2 * k`` rows per query regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)

from shipgauge.llm import arrays, tasks
from shipgauge.llm.block_max import (
    POSTING,
    Bm25,
    TopKCollector,
    QueryBlock,
    Shard,
    ShardSearch,
)
from shipgauge.llm.shards import (
    SearchFn,
    opened,
    serialize_payload,
    search_shards,
    use_small_buffers,
    use_payload_write_conf,
)
from shipgauge.llm.words import hash_strings, tokenize_terms
from shipgauge.llm.workers import release_memory
from shipgauge.operators.frames import top_n_per_group
from shipgauge.sources import files

_LIST_COLUMNS = ("doc_ids", "lengths", "terms", "holders")
_SHARD_SCHEMA = "parcel binary, documents long, length long"
_BLOCK_SCHEMA = "block int, parcel binary"
_MATCH_SCHEMA = "query_id long, doc_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, doc_id long, score double"
_WAVE_GROWTH = 3.0
_LAST_WAVE = 20
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Index:
    """An inverted index persisted in ``folder``, which later sessions can reopen."""

    spark: SparkSession
    folder: str

    @property
    def shards(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, wave int").parquet(
            f"{self.folder}/shards"
        )

    @property
    def terms(self) -> DataFrame:
        """Each ``term`` hash with its corpus-wide document frequency (``holders``)."""
        return self.spark.read.schema("term long, holders long").parquet(
            f"{self.folder}/terms"
        )


def _select_texts(rows: DataFrame, key: str) -> DataFrame:
    valid_rows = rows.filter(col(key).isNotNull())
    return valid_rows.select(col(key).cast("long"), tasks.text_or_empty().alias("text"))


def _to_list_columns(columns: Mapping[str, np.ndarray]) -> dict[str, pa.Array]:
    """Convert each array to a single-row list column."""
    return {
        name: arrays.to_list_array(values, [0, len(values)])
        for name, values in columns.items()
    }


def _list_column_to_numpy(row: pa.RecordBatch, name: str) -> np.ndarray:
    return row[name].flatten().to_numpy()


def _iter_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (
        opened(payload.as_buffer()) for batch in batches for payload in batch["parcel"]
    ):
        terms = shard["terms"].flatten()
        doc_freqs = shard["holders"].flatten()
        yield pa.record_batch({"term": terms, "holders": doc_freqs})


def _assign_wave() -> Column:
    """Assign 2/3 of the shards to the last wave, 2/3 of the rest to the previous one, and so on.

    A low-discrepancy sequence spreads each wave evenly over the corpus, so its thresholds are
    representative even if the corpus is sorted. Unlike random sampling, it also keeps small waves
    close to their expected size.
    """
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    quasi_random = (
        (partition_id + 1) * ((math.sqrt(5) - 1) / 2) + row_index * math.sqrt(2)
    ) % 1
    return ceil(log(_WAVE_GROWTH, quasi_random * _WAVE_GROWTH**_LAST_WAVE + 1)).cast(
        "int"
    )


def build_index(
    documents: DataFrame, folder: str | None = None, shard_bytes: int = 8 << 20
) -> Index:
    """Build an index of ``text`` in a new ``folder``, by default under the shared directory.

    Terms are lowercased runs of letters, marks and digits. Every row with a non-null ``doc_id`` is
    indexed, including duplicates. Null or empty text counts as a document with no terms.
    """
    spark = documents.sparkSession
    texts = _select_texts(documents, "doc_id")
    index = Index(spark, folder or files.new_unique_path(spark, "index"))

    def build_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shard = Shard.of(batch["doc_id"].to_numpy(), batch["text"])
        columns = _to_list_columns(
            {name: getattr(shard, name) for name in _LIST_COLUMNS}
        )
        payload = serialize_payload(
            pa.record_batch(
                columns | {"postings": arrays.pack_records([shard.postings])}
            )
        )
        totals = {"documents": [len(batch)], "length": [int(shard.lengths.sum())]}
        yield pa.record_batch({"parcel": payload} | totals)

    shards = tasks.map_texts(texts, build_shard, _SHARD_SCHEMA, slice_bytes=shard_bytes)
    wave = _assign_wave()
    with use_small_buffers(spark, shard_bytes), use_payload_write_conf(spark):
        shards.withColumn("wave", wave).write.partitionBy("wave").parquet(
            f"{index.folder}/shards"
        )
    shard_freqs = index.shards.select("parcel").mapInArrow(
        _iter_document_frequencies, "term long, holders int"
    )
    doc_freqs = shard_freqs.groupBy("term").agg(F.sum("holders").alias("holders"))
    with use_small_buffers(spark):
        doc_freqs.write.parquet(f"{index.folder}/terms")
    return index


def _extract_distinct_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    vocabulary, codes, offsets = tokenize_terms(batch["text"])
    keys = np.sort((arrays.parent_indices(offsets) << 32) | codes)
    keys = keys[arrays.run_starts(keys)]
    offsets = np.searchsorted(keys >> 32, np.arange(len(batch) + 1))
    terms = arrays.to_list_array(
        hash_strings(vocabulary)[keys.astype(np.int32)], offsets
    )
    yield pa.record_batch({"query_id": batch["query_id"], "terms": terms})


def _initial_thresholds(num_queries: int) -> dict[str, np.ndarray]:
    """Return per-query score and document id thresholds that every match passes."""
    min_id = np.iinfo(np.int64).min
    return {
        "floors": np.full(num_queries, -np.inf),
        "floor_ids": np.full(num_queries, min_id),
    }


def _build_query_blocks(
    query_terms: DataFrame, count: int, index: Index, ranking: Bm25, documents: int
) -> DataFrame:
    """Partition the queries into ``count`` blocks with indexed term weights and initial thresholds.

    Each term is looked up once per block, no matter how many of the block's queries contain it.
    """

    def build_block(queries, doc_freqs):
        queries = queries.sort_by("query_id")
        doc_freqs = doc_freqs.sort_by("term")
        terms, (hashes, offsets) = doc_freqs["term"].to_numpy(), arrays.flatten_lists(
            queries["terms"]
        )
        is_indexed, codes = arrays.find_in_sorted(terms, hashes)
        block = QueryBlock(
            ids=queries["query_id"].to_numpy(),
            offsets=arrays.lengths_to_offsets(is_indexed)[offsets],
            codes=codes.astype(np.int32),
            terms=terms,
            weights=ranking.weight(doc_freqs["holders"].to_numpy(), documents),
        ).grouped()
        row = pa.record_batch(
            _to_list_columns(vars(block) | _initial_thresholds(len(block.ids)))
        )
        return pa.table(
            {"block": queries["block"][:1], "parcel": serialize_payload(row)}
        )

    block_terms = query_terms.select(
        _assign_block(count), explode("terms").alias("term")
    ).distinct()
    indexed_terms = block_terms.join(index.terms.hint("merge"), "term")
    block_queries = query_terms.select(_assign_block(count), "query_id", "terms")
    return (
        _group_by_block(block_queries, count)
        .cogroup(_group_by_block(indexed_terms, count))
        .applyInArrow(build_block, _BLOCK_SCHEMA)
    )


def _assign_block(count: int) -> Column:
    return pmod(xxhash64("query_id"), lit(count)).cast("int").alias("block")


def _group_by_block(rows: DataFrame, count: int) -> GroupedData:
    return rows.repartition(
        tasks.task_count(rows.sparkSession, count), "block"
    ).groupBy("block")


def _with_thresholds(
    blocks: DataFrame, count: int, kth_matches: DataFrame
) -> DataFrame:
    """Update the ``count`` blocks so each query in ``kth_matches`` uses that match as threshold."""

    def update_thresholds(block, scores):
        row = opened(block["parcel"][0].as_buffer())
        id_order, thresholds = np.argsort(
            ids := _list_column_to_numpy(row, "ids")
        ), _initial_thresholds(len(ids))
        positions = np.searchsorted(ids, scores["query_id"].to_numpy(), sorter=id_order)
        thresholds["floors"][id_order[positions]] = scores["score"].to_numpy()
        thresholds["floor_ids"][id_order[positions]] = scores["doc_id"].to_numpy()
        columns = dict(zip(row.schema.names, row.columns)) | _to_list_columns(
            thresholds
        )
        return pa.table(
            {
                "block": block["block"],
                "parcel": serialize_payload(pa.record_batch(columns)),
            }
        )

    scores = kth_matches.select(_assign_block(count), "query_id", "doc_id", "score")
    cogrouped = _group_by_block(blocks, count).cogroup(_group_by_block(scores, count))
    return cogrouped.applyInArrow(update_thresholds, _BLOCK_SCHEMA)


def _top_k_per_shard(
    shards: DataFrame, blocks: DataFrame, k: int, ranking: Bm25, mean_length: float
) -> DataFrame:
    """Return each shard's top ``k`` documents per query that rank above the query's threshold."""

    def prepare_search(shard_row: pa.RecordBatch) -> SearchFn:
        columns = (_list_column_to_numpy(shard_row, name) for name in _LIST_COLUMNS)
        shard = Shard(*columns, arrays.unpack_records(shard_row["postings"], POSTING))

        def search_block(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            block = QueryBlock(
                *(
                    _list_column_to_numpy(row, field.name)
                    for field in fields(QueryBlock)
                )
            )
            collector = TopKCollector(_list_column_to_numpy(row, "floors"), k)
            searcher = ShardSearch(shard, block, ranking, mean_length)
            release_memory()
            searcher.run(collector)
            thresholds, threshold_ids = (
                _list_column_to_numpy(row, name)[:, None]
                for name in ("floors", "floor_ids")
            )
            wins_tie = (collector.scores == thresholds) & (
                collector.doc_ids < threshold_ids
            )
            match_indices = np.nonzero((collector.scores > thresholds) | wins_tie)
            matches = [
                block.ids[match_indices[0]],
                collector.doc_ids[match_indices],
                collector.scores[match_indices],
            ]
            yield pa.record_batch(matches, names=["query_id", "doc_id", "score"])

        return search_block

    return search_shards(shards, blocks, prepare_search, _MATCH_SCHEMA)


def top_k(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    block_terms: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` documents: ``query_id``, ``rank``, ``doc_id``, BM25 ``score``.

    ``queries`` needs ``query_id`` and ``text``. Each distinct query term counts once, and a match
    must contain at least one. Scores are rounded to eight decimals so that summation order does not
    affect ties, which go to the smaller id. Each block holds about ``block_terms`` query terms.

    Rows with the same id are merged into one query with all their terms. Queries with a null id or
    no indexed terms return no rows. Other columns are ignored.
    """
    spark = index.spark
    tasks.distribute_package(spark)
    waves = sorted(index.shards.groupBy("wave").sum("documents", "length").collect())
    num_docs = sum(wave[1] for wave in waves)
    mean_length = max(sum(wave[2] for wave in waves), 1) / max(num_docs, 1)

    with files.scratch_space(spark) as scratch, use_small_buffers(spark):
        schema = "query_id long, terms array<long>"
        tokenized = tasks.map_texts(
            _select_texts(queries, "query_id"), _extract_distinct_terms, schema
        )
        exploded = tokenized.select("query_id", explode("terms").alias("term"))
        query_terms = exploded.groupBy("query_id").agg(
            collect_set("term").alias("terms")
        )
        query_terms = tasks.stored(query_terms, scratch)
        total_size = query_terms.agg(F.sum(size("terms") + 2 * k)).first()[0]
        if not total_size or not waves:
            return spark.createDataFrame([], _RANKED_SCHEMA)
        num_blocks, top_matches = math.ceil(total_size / block_terms), None
        with use_payload_write_conf(spark):
            blocks = tasks.stored(
                _build_query_blocks(query_terms, num_blocks, index, ranking, num_docs),
                scratch,
            )
        for wave, *_ in waves:
            if top_matches is not None:
                kth_matches = top_matches.filter(col("position") == k)
                with use_payload_write_conf(spark):
                    blocks = tasks.stored(
                        _with_thresholds(blocks, num_blocks, kth_matches), scratch
                    )
            shards = index.shards.filter(col("wave") == wave)
            matches = _top_k_per_shard(shards, blocks, k, ranking, mean_length)
            matches = (
                matches
                if top_matches is None
                else matches.union(top_matches.drop("position"))
            )
            ranked = top_n_per_group(
                matches, ["query_id"], [desc("score"), "doc_id"], k
            )
            top_matches = tasks.stored(
                ranked, None if wave == waves[-1].wave else scratch
            )
    return top_matches.select(
        "query_id", col("position").alias("rank"), "doc_id", "score"
    )
