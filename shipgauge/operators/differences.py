"""Quantiles and threshold counts of pairwise ``end - start`` per key, without a Cartesian product.

Both sides are aggregated into coarse time buckets, and each bucket pair represents all of its row
pairs. This locates each target value to within one bucket width. Bucket pairs far from a target
fall entirely on one side of it and need no refinement; the few near it are repeatedly split into
finer buckets, down to one minute. The cost is a few hundred rows per distinct minute, regardless
of the number of pairs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.quantiles import quantile_neighbours
from shipgauge.operators.skew import (
    two_sided_salted_join,
    salted_lookup_join,
    repartition_evenly,
)
from shipgauge.sources.files import ScratchDir, scratch_space

# Buckets start at 2**15 minutes (about three weeks), and each pass splits them into 2**5 parts.
_FIRST_BITS = 15
_STEP_BITS = 5


@dataclass(frozen=True)
class _PairSide:
    """The start or end side of the pairs. ``name`` is its column prefix in the pairs DataFrame."""

    name: str
    rows: DataFrame

    def stretches(self, bits: int) -> DataFrame:
        group_key = struct(*self.rows.drop("minute", "weight").columns)
        return self.rows.groupBy(
            group_key.alias(f"{self.name}_of"),
            shiftright("minute", bits).alias(self.name),
        ).agg(F.sum("weight").alias(f"{self.name}_weight"))

    def split(self, pairs: DataFrame, bits: int) -> DataFrame:
        """Replace this side's bucket in each pair with its non-empty sub-buckets."""
        sub_buckets = self.stretches(bits).withColumn(
            "whole", shiftright(self.name, _STEP_BITS)
        )
        pairs = pairs.drop(f"{self.name}_weight").withColumnRenamed(self.name, "whole")
        join_keys = [f"{self.name}_of", "whole"]
        return salted_lookup_join(
            pairs, sub_buckets, join_keys, pairs.columns, "inner"
        ).drop("whole")


def _has_target_within(minutes: int) -> Column:
    return exists("targets", lambda target: F.abs(target - col("minutes")) <= minutes)


def _with_targets(
    estimates: DataFrame,
    resolved: DataFrame,
    by: Sequence[str],
    fractions: Collection[Fraction],
    thresholds: Sequence[int],
    scratch: ScratchDir,
) -> DataFrame:
    """Add each group's ``targets``: the minute values near which differences must be exact."""
    fixed_targets = lit(list(thresholds)).cast("array<bigint>")
    if not fractions:
        return estimates.withColumn("targets", fixed_targets)
    unioned = union_all_by_name([resolved, estimates.select(resolved.columns)])
    neighbours = quantile_neighbours(unioned, by, "minutes", "weight", fractions)
    neighbours = scratch.save(
        neighbours.withColumn("targets", concat("neighbours", fixed_targets))
    )
    if not by:
        return estimates.withColumn("targets", neighbours.select("targets").scalar())
    # Use a struct as the join key so that null group values also match.
    group_key = struct(*by).alias("group")
    targets = neighbours.select(group_key, "targets")
    return salted_lookup_join(
        estimates.select("*", group_key), targets, ["group"], estimates.columns
    )


def summarize_differences(
    starts: DataFrame,
    ends: DataFrame,
    key: str,
    known_diffs: DataFrame,
    output_dir: ScratchDir,
    fractions: Collection[Fraction] = (),
    thresholds: Sequence[int] = (),
) -> DataFrame:
    """Union ``known_diffs`` with a weighted summary of all pairwise differences.

    ``starts`` and ``ends`` contain the join ``key``, ``minute`` and ``weight``. Their remaining
    columns are the grouping columns. ``known_diffs`` contains those plus ``minutes`` and ``weight``.

    Per group, the result preserves the exact total weight, quantiles at ``fractions`` and weight
    below each of ``thresholds``, but not the mean. Only the summary rows remain on disk, in
    ``output_dir``, where the result reads them.
    """
    by = known_diffs.drop("minutes", "weight").columns
    group_columns = [
        f"start_of.{name}" if name in starts.columns else f"end_of.{name}"
        for name in by
    ]

    def with_differences(pairs: DataFrame, bits: int) -> DataFrame:
        minutes = shiftleft(col("end") - col("start"), bits)
        weight = col("start_weight") * col("end_weight")
        return pairs.select(
            "*", *group_columns, minutes.alias("minutes"), weight.alias("weight")
        )

    def sum_weights(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, "minutes").agg(F.sum("weight").alias("weight"))

    with scratch_space(known_diffs.sparkSession) as scratch:
        sides = _PairSide("start", scratch.save(starts)), _PairSide(
            "end", scratch.save(ends)
        )
        known_weights = scratch.save(sum_weights(known_diffs))
        resolved_dfs = []
        buckets = [
            side.stretches(_FIRST_BITS).select("*", f"{side.name}_of.{key}")
            for side in sides
        ]
        pairs = two_sided_salted_join(
            *buckets, [key], (buckets[0].columns, buckets[1].columns)
        ).drop(key)
        for bits in range(_FIRST_BITS, 0, -_STEP_BITS):
            estimates, resolved = scratch.save(
                with_differences(pairs, bits)
            ), union_all_by_name([known_weights, *resolved_dfs])
            estimates = _with_targets(
                estimates, resolved, by, fractions, thresholds, scratch
            )
            # The target and the pair's estimate each have an error of less than one bucket width.
            is_near_target = _has_target_within(2 << bits)
            resolved_dfs.append(
                estimates.filter(~is_near_target).select(known_diffs.columns)
            )
            pairs = repartition_evenly(
                estimates.filter(is_near_target).select(pairs.columns)
            )
            for side in sides:
                pairs = side.split(pairs, bits - _STEP_BITS)
        resolved_dfs.append(with_differences(pairs, 0).select(known_diffs.columns))
        return known_diffs.unionByName(
            output_dir.save(sum_weights(union_all_by_name(resolved_dfs)))
        )
