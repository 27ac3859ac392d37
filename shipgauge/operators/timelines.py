"""Running aggregates over each key's timeline, without sending a whole key to one task.

A plain window partitioned by repository would sort a monorepo's entire history in one task.
Instead, each timeline is split into hourly buckets, and each bucket is aggregated to one summary
row. A window over the summaries, whose size depends only on the time range, computes each bucket's
opening values. The buckets are then processed independently, starting from those values.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shipgauge.functions.times import time_bucket
from shipgauge.operators.skew import salted_lookup_join


def _last_value(name: str) -> Column:
    return last(name, ignorenulls=True)


def _hourly_opening_values(
    bucketed: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    sum_cols: Collection[str],
    fill_cols: Collection[str],
    newest_first: bool,
) -> DataFrame:
    """Return a ``_start`` row per group and hour with the preceding hours' sums and last values."""
    direction, last_by = (desc, min_by) if newest_first else (asc, max_by)

    def last_non_null(name: str) -> Column:
        return last_by(name, when(col(name).isNotNull(), struct(*order)))

    summaries = bucketed.groupBy(*by, "_hour").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(last_non_null(name).alias(name) for name in fill_cols),
    )
    group_window = Window.partitionBy(*by).orderBy(direction("_hour"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        *by,
        "_hour",
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(_last_value(name).over(preceding_window).alias(name) for name in fill_cols),
        lit(True).alias("_start"),
    )


def with_running_values(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    newest_first: bool = False,
    stretch: Column | None = None,
) -> DataFrame:
    """Add running values per ``by`` group. Each mapping is from output column to source column.

    ``order`` starts with a time column and must be unique within a group. ``sums`` are cumulative
    sums including the current row, ``latest`` forward-fills the last non-null value including the
    current row, and ``previous`` does the same excluding it. If even hourly buckets can be skewed,
    pass a finer bucket expression as ``stretch``; it must be non-decreasing in ``order``.
    """
    sums, latest, previous = sums or {}, latest or {}, previous or {}
    sum_cols = sorted(set(sums.values()))
    fill_cols = {
        f"_last_{src}": col(src) for src in (*latest.values(), *previous.values())
    }
    stretch = time_bucket(order[0], 1) if stretch is None else stretch
    bucketed = rows.withColumns({"_hour": stretch, **fill_cols})
    opening_values = _hourly_opening_values(
        bucketed, by, order, sum_cols, fill_cols, newest_first
    )

    direction = desc if newest_first else asc
    bucket_window = Window.partitionBy(*by, "_hour").orderBy(
        desc_nulls_last("_start"), *(direction(name) for name in order)
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = (
        {name: F.sum(src).over(running_window) for name, src in sums.items()}
        | {
            name: _last_value(f"_last_{src}").over(running_window)
            for name, src in latest.items()
        }
        | {
            name: _last_value(f"_last_{src}").over(preceding_window)
            for name, src in previous.items()
        }
    )
    return (
        bucketed.unionByName(opening_values, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter(col("_start").isNull())
        .drop("_hour", "_start", *fill_cols)
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    spread_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    nearest: Sequence[str] = (),
    look_ahead: bool = False,
) -> DataFrame:
    """Join each row to aggregates of its group's events as of the row's timestamp.

    Both DataFrames must have the ``by`` and ``time_col`` columns. Events at or before the row are
    included, or those at or after it with ``look_ahead``. Columns in ``sums`` are summed,
    defaulting to 0. Columns in ``nearest`` take the closest event's non-null value, using the
    minimum on a tie. Rows are never joined to individual events: all records with the same group
    and timestamp are aggregated to one before sorting.
    """
    join_keys = [*by, time_col]
    combined = events.select(*join_keys, *sums, *nearest).unionByName(
        rows.select(*join_keys, lit(1).alias("_asked")), allowMissingColumns=True
    )
    aggregated = combined.groupBy(*join_keys).agg(
        count("_asked").alias("_asked"),
        *(F.sum(name).alias(f"_{name}") for name in sums),
        *(F.min(name).alias(f"_{name}") for name in nearest),
    )
    # Sum `_asked` too, so both consumers of `aggregated` need every column and reuse one shuffle.
    running_values = with_running_values(
        aggregated,
        by,
        [time_col],
        sums={name: f"_{name}" for name in sums} | {"_asked_so_far": "_asked"},
        latest={name: f"_{name}" for name in nearest},
        newest_first=look_ahead,
    )
    as_of_values = running_values.filter(col("_asked") > 0).select(
        *join_keys, *(zeroifnull(name).alias(name) for name in sums), *nearest
    )
    return salted_lookup_join(rows, as_of_values, join_keys, spread_by)
