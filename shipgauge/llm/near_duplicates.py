"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Links between similar documents are found with the count-vector R-tree in
:mod:`shipgauge.llm.count_tree`. A tree over the whole corpus would not fit in one task, so documents
are first partitioned into blocks, called *cells*, such that every similar pair is in the same cell:

1. Prefix filtering: similar sets share one of their few rarest elements (their *prefix*). Shingle
   frequencies are counted over the corpus, and documents with overlapping prefixes are assigned to
   the same cell, unless too few shingles remain from that position on for their sizes (positional
   filtering). Most documents have no candidates, even if they share a long template.
2. First pass: small cells are packed into a *tile*, the unit of work for one task. A skewed cell is
   salted across many tiles, and a few of its documents (*hubs*) are replicated to all of them,
   which merges a large cluster of duplicates in linear time.
3. Second pass: documents still outside the largest group of a skewed cell are compared with the
   entire cell.

Shingles are compared by 64-bit hashes. Otherwise the result is exact, with no caps or dropped pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shipgauge.llm import arrays, tasks
from shipgauge.llm.count_tree import merge_similar_labels
from shipgauge.llm.exchange import MESSAGE_SCHEMA, Exchange
from shipgauge.llm.words import hash_strings, tokenize_words
from shipgauge.operators.components import connected_components
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.sources.files import scratch_space

Save = Callable[[DataFrame], DataFrame]

# 32 hash bits are enough for counting within a shard: a collision can only enlarge a cell.
_POSTING = np.dtype([("doc_id", "i8"), ("shingle", "i4")])
# A document's shingle counts, grouped by document frequency (holders) and minimum doc_id (first).
_SHARED_SHINGLES = np.dtype(
    [("doc_id", "i8"), ("holders", "i4"), ("first", "i8"), ("shingles", "i8")]
)
_PREFIX_SCHEMA = (
    "doc_id long, holders int, first long, size long, room long, typicality double"
)
_WHOLE_SET = 0
_COMMON = 1 << 30

_SHARD_BYTES = 8 << 20
_TEXT_BYTES_PER_ID_FILE = 1 << 30
_BYTES_PER_WORD = 6
_SAMPLES_PER_SHARD = 256
_COMMON_SAMPLES = 8
_MAX_COMMON_SHINGLES = 1 << 20
_MIN_TILE_BYTES = 128 << 10
_ROW_BYTES = 512
_RANDOM_HUBS = 3


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and each text's offset."""
    vocabulary, token_ids, offsets = tokenize_words(pc.ascii_lower(texts))
    padded = np.insert(
        hash_strings(vocabulary)[token_ids], np.repeat(offsets[1:], width - 1), 0
    )
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.int64)
    for shift in range(width):
        window_hashes *= 0x2545F4914F6CDD1D
        window_hashes += padded[shift : shift + len(window_hashes)]
    word_counts = np.diff(offsets)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    hashes = window_hashes[arrays.concat_ranges(starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = arrays.run_starts(hashes, arrays.parent_indices(offsets))
    return hashes[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def _find_common_shingles(
    texts: DataFrame, width: int, shard_bytes: float
) -> dict[str, np.ndarray]:
    """Sample for frequent shingles that would skew a shard. They rank last, with no exact count."""

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, offsets = shingle_sets(batch["text"], width)
        doc_ids = batch["doc_id"].take(arrays.parent_indices(offsets))
        yield pa.record_batch({"shingle": hashes, "doc_id": doc_ids})

    fraction = min(_SAMPLES_PER_SHARD * _BYTES_PER_WORD / max(shard_bytes, 1), 1.0)
    common = (
        tasks.map_texts(
            texts.sample(fraction, seed=1),
            explode_shingles,
            "shingle long, doc_id long",
        )
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("first"))
        .filter(col("holders") >= _COMMON_SAMPLES)
    )
    table = common.orderBy(desc("holders")).limit(_MAX_COMMON_SHINGLES).toArrow()
    return {
        name: table.sort_by("shingle")[name].to_numpy() for name in table.column_names
    }


def _sum_shared_shingles(counts: np.ndarray) -> np.ndarray:
    key = arrays.splitmix64(
        arrays.splitmix64(counts["doc_id"].copy()) + counts["first"]
    )
    counts = counts.take(np.argsort(key + counts["holders"]))
    bounds = arrays.run_bounds(counts["doc_id"], counts["holders"], counts["first"])
    sums = counts.take(bounds[:-1])
    sums["shingles"] = np.diff(arrays.lengths_to_offsets(counts["shingles"])[bounds])
    return sums


def _count_shared_shingles(table: pa.Table, exchange: Exchange) -> pa.Table:
    """Compute one shard's document frequencies and emit shared-shingle counts keyed by document."""
    postings = exchange.open(table, "postings")
    postings = postings.take(np.argsort(postings["shingle"]))
    bounds = arrays.run_bounds(postings["shingle"])
    freqs = np.diff(bounds)
    min_ids = np.minimum.reduceat(postings["doc_id"], bounds[:-1])[freqs > 1]
    doc_ids = postings["doc_id"][np.repeat(freqs > 1, freqs)]
    freqs = freqs[freqs > 1]
    records = arrays.to_structured_array(
        _SHARED_SHINGLES, doc_ids, freqs.repeat(freqs), min_ids.repeat(freqs), 1
    )
    counts = np.concatenate(
        [_sum_shared_shingles(records), exchange.open(table, "shares")]
    )
    return pa.table(exchange.send("shares", counts, counts["doc_id"]))


def _select_shard_prefixes(
    table: pa.Table, exchange: Exchange, percent: int
) -> pa.Table:
    """Select the shingle groups that overlap each document's prefix, ordered rarest first."""
    counts = exchange.open(table, "shares")
    doc_totals = np.sort(
        counts[counts["holders"] == _WHOLE_SET], order=["doc_id", "first"]
    )
    bounds = arrays.run_bounds(doc_totals["doc_id"])
    sizes = np.diff(arrays.lengths_to_offsets(doc_totals["shingles"])[bounds])
    has_one_set = (
        doc_totals["first"][bounds[:-1]] == doc_totals["first"][bounds[1:] - 1]
    )

    counts = _sum_shared_shingles(counts[counts["holders"] != _WHOLE_SET])
    counts = counts.take(
        np.lexsort([counts["first"], counts["holders"], counts["doc_id"]])
    )
    doc_index = np.searchsorted(doc_totals["doc_id"][bounds[:-1]], counts["doc_id"])
    offsets = arrays.lengths_to_offsets(counts["shingles"])
    suffix_size = (
        offsets[np.searchsorted(doc_index, doc_index, side="right")] - offsets[:-1]
    )
    # The overlap of two similar sets lies entirely in the suffix from their rarest shared shingle.
    size = np.where(has_one_set, sizes, 0)[doc_index]
    in_prefix = 100 * suffix_size >= percent * size
    # The overlap must reach percent / (100 + percent) of the summed sizes, bounding a match's size.
    max_match_size = (100 + percent) * suffix_size // percent - size
    typicality = np.bincount(doc_index, counts["shingles"] * np.log(counts["holders"]))[
        doc_index
    ]
    columns = {name: counts[name][in_prefix] for name in ("doc_id", "holders", "first")}
    columns |= {"size": size[in_prefix], "room": max_match_size[in_prefix]}
    return pa.table(
        columns | {"typicality": (typicality / sizes[doc_index])[in_prefix]}
    )


def _build_prefixes(
    texts: DataFrame, total: int, width: int, percent: int
) -> DataFrame:
    """Build the prefix rows for each ``doc_id``, with blocking key (``holders``, ``first``).

    Similar documents share at least one key for which each one's ``size`` is at most the other's
    ``room`` (maximum match size).
    """
    num_shards = tasks.shard_count(texts.sparkSession, total, _SHARD_BYTES)
    common_shingles = _find_common_shingles(texts, width, total / num_shards)
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common_shingles)
    exchange = Exchange.to(num_shards, postings=_POSTING, shares=_SHARED_SHINGLES)

    def emit_messages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, offsets = shingle_sets(batch["text"], width)
        doc_ids = batch["doc_id"].to_numpy()
        common = common_broadcast.value
        parent_ids = doc_ids.repeat(np.diff(offsets))
        is_common, indices = arrays.find_in_sorted(common["shingle"], hashes)
        postings = arrays.to_structured_array(
            _POSTING, parent_ids[~is_common], hashes[~is_common] >> 32
        )
        yield exchange.send("postings", postings, hashes[~is_common])

        ranks = _COMMON + common["holders"][indices]
        common_rows = arrays.to_structured_array(
            _SHARED_SHINGLES, parent_ids[is_common], ranks, common["first"][indices], 1
        )
        digests = np.diff(arrays.lengths_to_offsets(arrays.splitmix64(hashes))[offsets])
        doc_totals = arrays.to_structured_array(
            _SHARED_SHINGLES, doc_ids, _WHOLE_SET, digests, np.diff(offsets)
        )
        counts = _sum_shared_shingles(np.concatenate([common_rows, doc_totals]))
        yield exchange.send("shares", counts, counts["doc_id"])

    messages = tasks.map_texts(texts, emit_messages, MESSAGE_SCHEMA)
    shared_counts = exchange.deliver(
        messages, partial(_count_shared_shingles, exchange=exchange), MESSAGE_SCHEMA
    )
    select_prefixes = partial(
        _select_shard_prefixes, exchange=exchange, percent=percent
    )
    return exchange.deliver(shared_counts, select_prefixes, _PREFIX_SCHEMA)


def _assign_cells(prefixes: DataFrame, save: Save) -> DataFrame:
    """Return the ``cell`` and ``typicality`` of each document that may have a near-duplicate.

    The smaller of two similar sets always satisfies ``size <= room``, so only such sets can be the
    representative (``host``) of a blocking key.
    """
    key = ["holders", "first"]
    size = col("size")
    max_match_size = col("room")
    key_stats = prefixes.groupBy(*key).agg(
        F.min(when(size <= max_match_size, col("doc_id"))).alias("host"),
        F.min(size).alias("least_size"),
        F.max(max_match_size).alias("most_room"),
        count("*").alias("met"),
    )
    candidates = salted_lookup_join(
        prefixes, key_stats.dropna().filter(col("met") > 1), key, ["doc_id"], "inner"
    )
    within_size_bounds = (col("least_size") <= max_match_size) & (
        size <= col("most_room")
    )
    candidates = save(
        candidates.filter(within_size_bounds).select("doc_id", "host", "typicality")
    )
    roots = connected_components(candidates.select("doc_id", "host"), save).toDF(
        "doc_id", "cell"
    )
    members = candidates.groupBy("doc_id").agg(F.max("typicality").alias("typicality"))
    return members.join(roots, "doc_id", "left").withColumn(
        "cell", coalesce("cell", "doc_id")
    )


def _find_tile_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Map each non-root ``label`` in a tile to its ``root``, the smallest label linked to it."""
    table = table.sort_by("cell")
    hashes, offsets = shingle_sets(table["text"].combine_chunks(), width)
    labels, probes, targets = (
        table[name].to_numpy() for name in ("label", "probe", "target")
    )
    roots = labels.copy()
    for start, end in pairwise(arrays.run_bounds(table["cell"].to_numpy())):
        cell = slice(start, end)
        bounds = offsets[start : end + 1]
        if targets[cell].any():
            sets = hashes[bounds[0] : bounds[-1]], bounds - bounds[0]
            roots[cell] = merge_similar_labels(
                *sets, labels[cell], probes[cell], targets[cell], percent
            )
    return pa.table({"label": labels[roots != labels], "root": roots[roots != labels]})


def _weight() -> Column:
    return F.sum(octet_length("text") + _ROW_BYTES)


def _hash_salt(num_salts_col: str) -> Column:
    return pmod(xxhash64("doc_id", "text"), col(num_salts_col))


def _all_salts(num_salts_col: str) -> Column:
    return sequence(lit(0), col(num_salts_col) - 1)


def _find_skewed_cells(members: DataFrame, tile_bytes: float) -> DataFrame:
    """Return the cells that exceed one tile, with their salt count (``pieces``) and ``hubs``."""
    sort_keys = [
        col("typicality"),
        *(xxhash64("doc_id", lit(seed)) for seed in range(_RANDOM_HUBS)),
    ]
    hubs = array(*(max_by("doc_id", sort_key) for sort_key in sort_keys))
    num_salts = ceil(_weight() / tile_bytes)
    cell_stats = members.groupBy("cell").agg(
        num_salts.alias("pieces"), hubs.alias("hubs")
    )
    return cell_stats.filter(col("pieces") > 1)


def _build_first_pass_tiles(
    members: DataFrame, skewed_cells: DataFrame, num_tiles: int
) -> DataFrame:
    is_small_cell = isnull("pieces")
    salts = (
        when(is_small_cell, array(pmod(xxhash64("cell"), lit(num_tiles))))
        .when(array_contains("hubs", col("doc_id")), _all_salts("pieces"))
        .otherwise(array(_hash_salt("pieces")))
    )
    joined = tasks.join_lookup(members, skewed_cells, ["cell"], row_bytes=80)
    return joined.withColumn("piece", explode(salts)).select(
        xxhash64(when(~is_small_cell, col("cell")), "piece").alias("shard"),
        "cell",
        "text",
        col("doc_id").alias("label"),
        lit(True).alias("probe"),
        lit(True).alias("target"),
    )


def _find_minority_members(labelled: DataFrame, save: Save) -> DataFrame:
    """Return the members of skewed cells that are outside their cell's largest group."""
    group_sizes = labelled.groupBy("cell", "label").count()
    largest_groups = group_sizes.groupBy("cell").agg(
        max_by("label", "count").alias("label")
    )
    return tasks.join_lookup(
        labelled, save(largest_groups), ["cell", "label"], "anti", spread_by=["doc_id"]
    )


def _build_second_pass_tiles(
    labelled: DataFrame, minority_members: DataFrame, tile_bytes: float
) -> DataFrame:
    """Build tiles pairing each salt bucket of minority members with each bucket of their cell."""
    part_counts = minority_members.groupBy("cell").agg(
        ceil(_weight() / tile_bytes).alias("parts")
    )

    def salt_join_side(
        df: DataFrame, probe_salt: Column, target_salt: Column, is_probe: bool
    ) -> DataFrame:
        joined = tasks.join_lookup(
            df, part_counts, ["cell"], "inner", spread_by=["doc_id"]
        )
        return joined.withColumns({"part": probe_salt, "piece": target_salt}).select(
            xxhash64("cell", "part", "piece").alias("shard"),
            "cell",
            "text",
            "label",
            lit(is_probe).alias("probe"),
            lit(not is_probe).alias("target"),
        )

    probes = salt_join_side(
        minority_members,
        _hash_salt("parts"),
        explode(_all_salts("pieces")),
        is_probe=True,
    )
    return probes.union(
        salt_join_side(
            labelled, explode(_all_salts("parts")), _hash_salt("pieces"), is_probe=False
        )
    )


def _find_component_roots(
    texts: DataFrame, width: int, percent: int, tile_bytes: int, save: Save
) -> DataFrame:
    """Map each non-root document to the smallest id in its connected component."""
    corpus_bytes = tasks.total_text_bytes(texts)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism

    def save_ids(df: DataFrame) -> DataFrame:
        """Coalesce before saving to avoid small files: id tables are numerous and relatively tiny."""
        return save(
            df.coalesce(max(2 * parallelism, corpus_bytes // _TEXT_BYTES_PER_ID_FILE))
        )

    cells = save_ids(
        _assign_cells(
            save(_build_prefixes(texts, corpus_bytes, width, percent)), save_ids
        )
    )
    non_blank = texts.filter(col("text").rlike(r"\S"))
    members = save(
        tasks.join_lookup(
            non_blank, cells, ["doc_id"], "inner", row_bytes=24
        ).distinct()
    )
    total = members.agg(_weight()).first()[0] or 0
    num_tiles = tasks.shard_count(texts.sparkSession, total, tile_bytes)
    tile_bytes = min(tile_bytes, max(2 * total / num_tiles, _MIN_TILE_BYTES))

    def find_links(tiles: DataFrame) -> DataFrame:
        similarity_join = partial(_find_tile_links, width=width, percent=percent)
        return tasks.map_shards(
            tiles, num_tiles, similarity_join, "label long, root long"
        )

    skewed_cells = save_ids(_find_skewed_cells(members, tile_bytes))
    roots = connected_components(
        find_links(_build_first_pass_tiles(members, skewed_cells, num_tiles)), save_ids
    )
    if skewed_cells.isEmpty():
        return roots
    skewed_members = tasks.join_lookup(
        members, skewed_cells.drop("hubs"), ["cell"], "inner", spread_by=["doc_id"]
    )
    labelled = tasks.join_lookup(
        skewed_members, roots.toDF("doc_id", "label"), ["doc_id"]
    )
    labelled = labelled.withColumn("label", coalesce("label", "doc_id"))
    minority_members = save(_find_minority_members(labelled, save_ids))
    if minority_members.isEmpty():
        return roots
    second_pass_links = save(
        find_links(_build_second_pass_tiles(labelled, minority_members, tile_bytes))
    )
    if second_pass_links.isEmpty():
        return roots
    return connected_components(roots.union(second_pass_links), save_ids)


def _find_representatives(
    documents: DataFrame, width: int, percent: int, tile_bytes: int
) -> DataFrame:
    """Return the ``component_id`` of each document whose id is not the smallest in its group."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), tasks.text_or_empty().alias("text")
    )
    with scratch_space(documents.sparkSession) as scratch:
        roots = _find_component_roots(
            texts, width, percent, tile_bytes, partial(tasks.stored, scratch=scratch)
        )
        return tasks.stored(roots.toDF("doc_id", "component_id"))


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 75, tile_bytes: int = 4 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct
    ``width``-word shingles, or a single shingle if it has fewer words. Two documents are linked if
    their Jaccard similarity is at least ``percent`` percent, and groups are the connected
    components. ``tile_bytes`` limits the amount of text per task.

    Null or blank texts match nothing. Rows with the same id are treated as one document with the
    links of all its texts. Rows with a null id get a null ``component_id``. Other columns are
    ignored.
    """
    roots = _find_representatives(documents, width, percent, tile_bytes)

    def count_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(shingle_sets(batch["text"], width)[1])
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": sizes})

    texts = documents.select(
        col("doc_id").cast("long"), tasks.text_or_empty().alias("text")
    )
    shingle_counts = tasks.map_texts(
        texts, count_shingles, "doc_id long, n_shingles long"
    )
    joined = salted_lookup_join(
        shingle_counts, roots, ["doc_id"], ["n_shingles"], sized_by=texts
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def without_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 75, tile_bytes: int = 4 << 20
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each :func:`near_duplicate_groups` group.

    If several rows have that id, one with the longest text is kept. All rows with a null id are kept.
    """
    duplicate_ids = _find_representatives(documents, width, percent, tile_bytes).select(
        "doc_id"
    )
    filtered = tasks.join_lookup(
        documents, duplicate_ids, ["doc_id"], "anti", row_bytes=8, spread_by=["text"]
    )
    return tasks.deduplicate_by_doc_id(tasks.select_columns_like(documents, filtered))
