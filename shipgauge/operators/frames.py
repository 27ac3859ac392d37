"""Helpers for unioning, joining, reshaping and ranking DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, row_number, struct


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_all(dfs: Iterable[DataFrame], by: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join on ``by`` in a single shuffle.

    Expects DataFrames with one row per key and no other columns in common. With no join keys, the
    result always has one row.
    """
    unioned = union_all_by_name(dfs)
    value_columns = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def with_subtotals(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replicate each row for every subset of ``columns``, nulling the others as ``CUBE`` does."""
    for name in columns:
        rows = rows.withColumn(name, explode(array(name, lit(None))))
    return rows


def unpivot_values(
    values: Mapping[str, Column], label_column: str, value_column: str
) -> Column:
    """Return a generator expression for ``select`` that emits one label/value row per entry."""
    entries = (
        struct(lit(name).alias(label_column), column.alias(value_column))
        for name, column in values.items()
    )
    return inline(array(*entries))


def top_n(rows: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its top ``n``."""
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    Spark limits each group to ``n`` rows per task before the shuffle, so a large group is never
    shuffled in full. This optimization only applies up to ``windowGroupLimitThreshold``, so a
    larger ``n`` raises ``ValueError``.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(rows.sparkSession.conf.get(config_key)):
        raise ValueError(
            f"raise {config_key} to at least {n} to keep {n} rows per group"
        )
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)
