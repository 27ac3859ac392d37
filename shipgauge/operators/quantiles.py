"""Exact quantiles of integers over groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. This module
instead buckets values into blocks of width 8,192, uses the block counts to locate the target ranks,
and ranks only the values in those blocks.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shipgauge.functions.ratios import integer_divide

MEDIAN = {"median": Fraction(1, 2)}

_BLOCK_BITS = 13

# The hash comes first because sorting by a number is much faster than sorting by a struct.
_GROUP_KEY = ("group_hash", "group")
_BLOCK_KEY = (*_GROUP_KEY, "block")


def _sum_weights_by_value(
    df: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Sum the weights per group and distinct value, and repartition by block.

    The result has two consumers, which reuse its shuffle only if both read all its rows and
    columns. The join keys are therefore made non-nullable, so that the join adds no null filter.
    """
    group = struct(*by) if by else lit(0)
    value_weights = df.groupBy(*by, value_col).agg(F.sum(weight_col).alias(weight_col))
    return value_weights.select(
        xxhash64(group).alias("group_hash"),
        group.alias("group"),
        coalesce(shiftright(value_col, _BLOCK_BITS), lit(0)).alias("block"),
        col(value_col).alias("value"),
        col(weight_col).alias("weight"),
    ).repartition(*_BLOCK_KEY)


def _compute_block_offsets(values: DataFrame) -> DataFrame:
    """Compute each block's ``size``, the cumulative weight ``before`` it and its group ``count``."""
    group_window = Window.partitionBy(*_GROUP_KEY).orderBy("least")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = values.groupBy(*_BLOCK_KEY).agg(
        F.min("value").alias("least"), F.sum("weight").alias("size")
    )
    return blocks.withColumns(
        {
            "before": F.sum("size").over(running_window) - col("size"),
            "count": F.sum("size").over(full_window),
        }
    )


def _ranks(fraction: Fraction) -> tuple[Column, Column, Column]:
    """Return a quantile's lower rank, upper rank and the interpolation factor between them."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"quantiles lie between 0 and 1: {fraction}")
    scaled_index = (col("count") - 1) * fraction.numerator
    factor = (scaled_index % fraction.denominator) / fraction.denominator
    low = integer_divide(scaled_index, lit(fraction.denominator)) + 1
    return low, low + ceil(factor), factor


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("rank") >= rank, col("value")))


def _aggregate_quantile_blocks(
    values: DataFrame,
    by: Sequence[str],
    fractions: Collection[Fraction],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Rank the values in the blocks that contain the quantiles, and aggregate them per group."""
    is_target_block = lit(False)
    for low, high, _ in map(_ranks, fractions):
        is_target_block |= (col("before") < high) & (col("before") + col("size") >= low)
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("value")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        values.join(
            _compute_block_offsets(values).filter(is_target_block), list(_BLOCK_KEY)
        )
        .withColumn("rank", col("before") + F.sum("weight").over(running_window))
        .groupBy("group", "count")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*(col("group")[name].alias(name) for name in by), "count", *aggregates)
    )


def weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    fractions: Mapping[str, Fraction] = MEDIAN,
) -> DataFrame:
    """Compute the ``count`` and an interpolated quantile for each of ``fractions`` per group.

    Each row represents ``weight_col`` occurrences of the integer in ``value_col``; neither may be
    null. Null ``by`` keys form their own group, and empty groups are omitted.
    """
    quantiles = {}
    for name, fraction in fractions.items():
        low, high, factor = _ranks(fraction)
        quantiles[name] = (
            _value_at_rank(low) + (_value_at_rank(high) - _value_at_rank(low)) * factor
        )
    values = _sum_weights_by_value(df, by, value_col, weight_col)
    return _aggregate_quantile_blocks(values, by, fractions.values(), quantiles)


def quantile_neighbours(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    fractions: Collection[Fraction],
) -> DataFrame:
    """Return each group's ``neighbours``, which :func:`weighted_quantiles` interpolates between."""
    ranks = (rank for low, high, _ in map(_ranks, fractions) for rank in (low, high))
    neighbours = {"neighbours": array(*map(_value_at_rank, ranks))}
    return _aggregate_quantile_blocks(
        _sum_weights_by_value(df, by, value_col, weight_col), by, fractions, neighbours
    )
