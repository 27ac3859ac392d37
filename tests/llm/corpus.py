"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows

SYLLABLES = "ka lo mi nu re sto ven ach qué ür th in".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(word(rng) for _ in range(num_words))


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **schema: pa.DataType
) -> DataFrame:
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(schema))
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match a DuckDB query on the corpus; return the row count."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        relation = connection.sql(sql)
        types = (
            str(dtype).lower().replace("integer", "int") for dtype in relation.types
        )
        assert actual_df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert_same_rows(actual_df, expected)
    return len(expected)
