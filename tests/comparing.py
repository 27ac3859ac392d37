"""Helpers to compare Spark results with expected rows or with DuckDB results on the same files."""

from __future__ import annotations

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shipgauge import plans
from tests.records import INPUT_TABLES

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_reference_queries() -> dict[str, str]:
    """Return the reference SQL for each built-in query that has it, keyed by query name."""
    statements = {}
    for topic in plans.TOPICS:
        module = f"{plans.__name__}.{topic}_sql"
        if importlib.util.find_spec(module):
            constants = vars(importlib.import_module(module))
            names = (
                name
                for name in plans.get_topic_queries(topic)
                if name.upper() in constants
            )
            statements |= {name: constants[name.upper()] for name in names}
    return statements


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(spec.name)
    return connection


def list_data_files(directory: Path | str) -> set[str]:
    """Return the Parquet file paths under ``directory``. Spark never reuses a file name."""
    return {str(path) for path in Path(directory).rglob("*.parquet") if path.is_file()}


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in ascending order, nulls last, as tuples or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for value in row]
    )


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result. Return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = (str(dtype).lower() for dtype in relation.types)
        schema = list(
            zip(relation.columns, (_SPARK_TYPES.get(t, t) for t in types), strict=True)
        )
        expected = relation.fetchall()
    assert actual.dtypes == schema, f"{actual.dtypes} != {schema}"
    assert_same_rows(actual, expected)
    return len(expected)
