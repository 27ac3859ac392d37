"""Hard negative mining for contrastive training: find high-scoring rows with a different label.

A negative that outscores its positive is likely mislabelled, and one far below it provides no
training signal, so negatives are selected from a score band just under each positive's score.
Embeddings are quantized to integers first, which makes scores, ties and band boundaries exact.

The vectors are shuffled once into materialized shards. Each shard is searched twice, for positives
and then for their negatives, using the pruning in ``length_buckets``, and the results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    desc,
    lit,
    struct,
    transform,
)

from shipgauge.llm import arrays, shards, tasks
from shipgauge.llm.length_buckets import (
    Bands,
    Points,
    search_top_k_per_band,
    bucket_by_length,
)
from shipgauge.operators.frames import top_n_per_group
from shipgauge.sources.files import ScratchDir, scratch_space

SHARD_BYTES = 32 << 20
BLOCK_BYTES = 1 << 20

_ANCHORS_PER_BATCH = 256
_RESULT_COLUMNS = ("anchor_id", "band_id", "ceiling", "vec_id", "score")
# Keeping squared norms below this limit ensures that inner products fit in 64 bits.
_MAX_SCORE = 9 * 10**18


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return valid rows, deduplicated by id, with a string ``label`` and an integer ``vector``."""
    components = col("embedding").cast("array<double>")
    # Null components yield null and non-finite ones yield NaN or infinity; all fail the filter.
    squared_norm_bound = aggregate(
        components, lit(0.0), lambda acc, x: acc + (F.abs(x) * scale + 1) ** 2
    )
    valid_df = embeddings.filter(squared_norm_bound < float(_MAX_SCORE)).dropna(
        subset=["vec_id", "label"]
    )
    row = struct(col("label").cast("string").alias("label"), "embedding")
    vec_id = col("vec_id").cast("long").alias("vec_id")
    deduplicated_df = valid_df.groupBy(vec_id).agg(F.min(row).alias("row"))
    vector = transform(components, lambda x: F.floor(x * scale))
    return deduplicated_df.select("vec_id", "row.*").select(
        "vec_id", "label", vector.alias("vector")
    )


def _to_points(rows: pa.RecordBatch, labels: pa.Array, dimensions: int) -> Points:
    """Convert ``rows`` to ``Points``, truncating or zero-padding vectors to ``dimensions``.

    Each label is encoded as its index in ``labels``, or -1 if it is absent.
    """
    values, offsets = arrays.flatten_lists(rows["vector"])
    lengths = np.diff(offsets)
    vectors = np.zeros((len(rows), max(dimensions, lengths.max())))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    label_indices = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
    return Points.of(rows["vec_id"].to_numpy(), label_indices, vectors[:, :dimensions])


def _build_shard_search(
    shard: pa.RecordBatch, same_label: bool, k: int
) -> shards.SearchFn:
    dimensions = max(pc.max(pc.list_value_length(shard["vector"])).as_py(), 1)
    to_points = partial(
        _to_points, labels=shard["label"].unique(), dimensions=dimensions
    )
    buckets = bucket_by_length(to_points(shard))

    def search(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(block), _ANCHORS_PER_BATCH):
            rows = block.slice(start, _ANCHORS_PER_BATCH)
            band_ids, floors, ceilings = map(
                np.asarray, rows["bands"].flatten().flatten()
            )
            anchors = to_points(rows)
            offsets = arrays.lengths_to_offsets(rows["bands"].value_lengths())
            score_bands = Bands(offsets, floors, ceilings)
            band_indices, ids, scores = search_top_k_per_band(
                buckets, anchors, score_bands, same_label, k
            )
            anchor_ids = anchors.ids[arrays.parent_indices(offsets)[band_indices]]
            columns = [
                anchor_ids,
                band_ids[band_indices],
                ceilings[band_indices],
                ids,
                scores,
            ]
            yield pa.record_batch(columns, _RESULT_COLUMNS)

    return search


def _search_top_k(
    index: DataFrame, anchors: DataFrame, same_label: bool, k: int, scratch: ScratchDir
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score band, with their rank in ``position``."""
    blocks_df = tasks.stored(shards.to_payloads(anchors, BLOCK_BYTES), scratch)
    build_search_fn = partial(_build_shard_search, same_label=same_label, k=k)
    candidates_df = shards.search_shards(
        index,
        blocks_df,
        build_search_fn,
        ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
    )
    return top_n_per_group(
        candidates_df, ["anchor_id", "band_id"], [desc("score"), "vec_id"], k
    )


def _band(band_id: Column, floor: Column, ceiling: Column) -> Column:
    fields = {"band_id": band_id, "floor": floor, "ceiling": ceiling}
    return struct(*(column.cast("long").alias(name) for name, column in fields.items()))


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from labelled embeddings.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``is_anchor`` is a predicate on ``vec_id``. Each component x is quantized to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows are ranked
    by descending score, with ties broken by ascending id.

    An anchor's positives are the top ``positives`` other rows with the same label. For each
    positive, the result contains the top ``negatives`` rows with a different label that score
    between ``min_percent`` and 100 percent of the positive's score. A positive that scores below
    zero yields no triplets. The output columns are ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its inner product with itself would overflow 64 bits. Rows are deduplicated by
    id, keeping the minimum by label (as a string) and then by vector. Shorter or empty vectors
    are zero-padded.
    """
    if min(positives, negatives, scale) < 1 or not 0 <= min_percent < 100:
        raise ValueError(
            "counts and scale must be positive, and min_percent from 0 to 99"
        )
    quantized_df = _quantize_embeddings(embeddings, scale)
    with scratch_space(embeddings.sparkSession) as scratch:
        index = tasks.stored(shards.to_payloads(quantized_df, SHARD_BYTES), scratch)
        anchors = tasks.stored(quantized_df.filter(is_anchor), scratch)

        query_index = partial(_search_top_k, index, scratch=scratch)
        full_range_bands = array(_band(lit(0), lit(-_MAX_SCORE), lit(_MAX_SCORE)))
        positives_df = query_index(
            anchors.withColumn("bands", full_range_bands), same_label=True, k=positives
        )

        floor = ceil(col("score").cast("decimal(20,0)") * min_percent / 100)
        negative_bands = collect_list(_band(col("vec_id"), floor, col("score")))
        bands_df = (
            positives_df.filter(col("score") >= 0)
            .groupBy("anchor_id")
            .agg(negative_bands)
        )
        anchors_with_bands_df = anchors.join(bands_df.toDF("vec_id", "bands"), "vec_id")
        triplets_df = query_index(
            anchors_with_bands_df, same_label=False, k=negatives
        ).select(
            "anchor_id",
            col("band_id").alias("positive_id"),
            col("position").alias("rank"),
            col("vec_id").alias("negative_id"),
            col("ceiling").alias("positive_score"),
            col("score").alias("negative_score"),
        )
        return tasks.stored(triplets_df)
