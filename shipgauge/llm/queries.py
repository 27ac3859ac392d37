"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each as ``<name>.parquet``. When an operator's output is as large as the corpus, the
query reports its size and a digest instead, so that two runs can be compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    get,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from shipgauge.llm import (
    byte_bpe,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pii,
    ranking,
    repeats,
    search,
    toxicity,
)
from shipgauge.llm.tasks import text_or_empty
from shipgauge.sources.files import scratch_space

END_OF_DOCUMENT = 2


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and licenses, with the first one as ``license``."""
    license_names = col("licenses.license")
    return licenses.scan(_read_texts(spark, data_dir)).select(
        "doc_id",
        get(license_names, 0).alias("license"),
        size(license_names).cast("long").alias("n_notices"),
        array_join(array_sort(array_distinct(license_names)), ",").alias(
            "all_licenses"
        ),
        to_json("licenses").alias("notices"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts by kind, and all spans to redact."""

    def format_spans(column: str) -> Column:
        parts = transform(
            column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii.find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    ranks_path = _vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return byte_bpe.round_trip(_read_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of 100+ bytes, and a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 75% similarity threshold."""
    return near_duplicates.near_duplicate_groups(_read_texts(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` into 4,096-token sequences and return the chunks with their token ids."""
    vocabulary_path = _vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return packing.pack(documents, vocabulary_path, END_OF_DOCUMENT)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in cost-balanced 4,096-token sequences."""
    return pack_documents(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches for the full text of each document whose id is divisible by 20."""
    documents = _read_texts(spark, data_dir)
    queries = documents.filter(col("doc_id") % 20 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    with scratch_space(spark) as scratch:
        return search.top_k(search.build_index(documents, scratch.path), queries)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


@contextmanager
def toxicity_model(
    spark: SparkSession, data_dir: str
) -> Iterator[toxicity.ToxicityModel]:
    """Yield a model trained on the labelled documents, excluding the 20% held out for testing.

    The model's tables are deleted on exit. Scores computed inside the block remain readable.
    """
    labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    with scratch_space(spark) as scratch:
        yield toxicity.train(_read_texts(spark, data_dir), labels, folder=scratch)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    with toxicity_model(spark, data_dir) as model:
        scored = toxicity.score(_read_texts(spark, data_dir), model)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by integer BM25 score."""
    return ranking.rank(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix.

    Source weights cycle through 1, 2 and 3, and no source is repeated more than three times.
    """
    usage = mixing.mix(read(spark, data_dir, "documents"), weights=(1, 2, 3)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
