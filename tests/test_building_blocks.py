"""Brute-force checks for quantiles, running values, as-of joins and connected components."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from shipgauge.operators.components import connected_components
from shipgauge.operators.frames import outer_join_all, top_n_per_group
from shipgauge.operators.quantiles import weighted_quantiles
from shipgauge.operators.timelines import as_of_join, with_running_values
from shipgauge.sources.files import scratch_space
from tests.comparing import assert_same_rows, values
from tests.records import NOON, table

GROUPS = st.sampled_from(["a", "b", None])
NEAR_BLOCK_BOUNDARIES = st.builds(
    lambda n, d: n * 8192 + d, st.integers(-2, 2), st.integers(-2, 2)
)
WEIGHTED_ROWS = st.tuples(
    GROUPS, NEAR_BLOCK_BOUNDARIES | st.integers(-(10**8), 10**8), st.integers(1, 4)
)
FRACTIONS = {f"p{n}": Fraction(n, 100) for n in (0, 50, 90, 100)}


@given(st.lists(WEIGHTED_ROWS, min_size=8))
def test_quantiles_are_exact(spark, rows):
    samples_by_group = defaultdict(list)
    for group, value, weight in rows:
        samples_by_group[group] += [value] * weight
    df = table(spark, "name string, minutes bigint, n bigint", rows)
    actual = weighted_quantiles(df, ["name"], "minutes", "n", FRACTIONS).collect()
    assert {row[0]: row[1:] for row in actual} == {
        group: pytest.approx((len(xs), *np.percentile(xs, [0, 50, 90, 100])), abs=1e-6)
        for group, xs in samples_by_group.items()
    }


def test_median_interpolates_between_distant_blocks_with_large_weights(spark):
    df = table(
        spark, "value bigint, weight bigint", [(-(10**6), 10**15), (10**6 + 1, 10**15)]
    )
    assert values(weighted_quantiles(df, [], "value", "weight"), "median") == [0.5]


def generate_timeline(spark, seed, count):
    """Generate rows with frequent timestamp ties, several rows per hour and multi-hour gaps."""
    rng = Random(seed)
    rows = [
        (
            rng.choice("aab"),
            NOON
            + timedelta(hours=rng.choice([0, 1, 2, 50]), minutes=20 * rng.randrange(3)),
            row_id,
            rng.choice([None, None, -1, 2, 3]),
        )
        for row_id in range(count)
    ]
    return rows, table(
        spark, "key string, time timestamp_ntz, id bigint, value bigint", rows
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_running_values_match_native_window_functions(spark, newest_first):
    _, df = generate_timeline(spark, seed=1, count=60)
    direction = desc if newest_first else asc
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    last = F.last("value", ignorenulls=True)
    expected_df = df.select(
        "*", F.sum("value").over(window), last.over(window), last.over(preceding)
    )
    aggs = {kind: {kind: "value"} for kind in ("sums", "latest", "previous")}
    result_df = with_running_values(
        df, ["key"], ["time", "id"], **aggs, newest_first=newest_first
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("look_ahead", [False, True])
def test_as_of_join_includes_events_with_equal_timestamps(spark, look_ahead):
    (rows, df), (events, events_df) = generate_timeline(
        spark, 2, count=40
    ), generate_timeline(spark, 3, count=20)
    expected = []
    for key, time, row_id, _ in rows:
        matches = [
            (abs(ts - time), value)
            for group, ts, _, value in events
            if group == key
            and value is not None
            and (ts >= time if look_ahead else ts <= time)
        ]
        nearest = min(matches)[1] if matches else None
        expected.append(
            (key, time, row_id, sum(value for _, value in matches), nearest)
        )
    result_df = as_of_join(
        df.drop("value"),
        events_df.withColumn("total", col("value")),
        ["key"],
        "time",
        spread_by=["id"],
        sums=["total"],
        nearest=["value"],
        look_ahead=look_ahead,
    )
    assert_same_rows(result_df, expected)


def find_components_by_flood_fill(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


def generate_random_edges(seed, nodes, count):
    rng = Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)]


GRAPHS = {
    "chain": [(n, n + 1) for n in range(200)],
    "star around the greatest node": [(n, 200) for n in range(200)],
    "sparse": generate_random_edges(seed=1, nodes=300, count=200),
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "empty": [],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_converge_in_few_iterations(spark, edges):
    checkpoints = []
    with scratch_space(spark) as scratch:

        def save_checkpoint(df):
            checkpoints.append(scratch.save(df))
            return checkpoints[-1]

        result_df = connected_components(
            table(spark, "a bigint, b bigint", edges), save_checkpoint
        )
        assert_same_rows(result_df, find_components_by_flood_fill(edges))
    assert len(checkpoints) <= 10


def test_outer_join_all_matches_null_keys(spark):
    left_df = table(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = table(spark, "key string, b int", [(None, 3), ("y", 4)])
    expected = [("x", 2, None), ("y", None, 4), (None, 1, 3)]
    assert values(outer_join_all([left_df, right_df], ["key"])) == expected


def test_top_n_per_group_rejects_limit_above_pushdown_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(spark.range(1), ["id"], ["id"], n=5_000)
