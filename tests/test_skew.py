"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from shipgauge.operators.skew import (
    two_sided_salted_join,
    fits_broadcast,
    salted_lookup_join,
    prefilter_by_keys,
)
from tests.comparing import assert_same_rows, values

ROW_COUNT = 30_000
PARTITION_KEYS = (["a"], ["b"])


def crowded(spark, value_column, hot_key, rows=ROW_COUNT):
    """Build a skewed DataFrame: a third of keys are ``hot_key``, a few null, the rest unique."""
    row_id = col("id")
    key = when(row_id % 3 == 0, hot_key).when(row_id % 1000 != 1, row_id)
    return spark.range(rows).select(key.alias("key"), row_id.alias(value_column))


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(configure, nothing_is_small):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "hot", [2, 5], ids=["hot key matches", "hot key has no partner"]
)
def test_salted_lookup_join_matches_unsalted_join(spark, nothing_is_small, how, hot):
    df = crowded(spark, "a", hot, rows=9_000)
    lookup_df = spark.range(0, 9_000, 2).select(
        col("id").alias("key"), explode(lit([1, 2]))
    )
    assert_same_rows(
        salted_lookup_join(df, lookup_df, ["key"], ["a"], how),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("left_hot", "right_hot"), [(2, 4), (-1, 4), (2, -1)])
def test_two_sided_salted_join_matches_unsalted_join(
    spark, nothing_is_small, how, left_hot, right_hot
):
    # The left side has enough keys that some unmatched ones hash to the hot key's bucket.
    left_df = crowded(spark, "a", left_hot, rows=150_000)
    right_df = crowded(spark, "b", right_hot)
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], PARTITION_KEYS, how)
    expected_df = left_df.join(right_df, "key", how)
    assert (
        joined_df.exceptAll(expected_df).isEmpty()
        and joined_df.count() == expected_df.count()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_salted_join_handles_shared_hot_key(spark, nothing_is_small, how):
    left_df = crowded(spark, "a", 2, rows=3_300)
    right_df = crowded(spark, "b", 2, rows=4_800)
    checksum = count("*"), bit_xor(xxhash64("key", "a", "b"))
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], PARTITION_KEYS, how)
    assert (
        joined_df.agg(*checksum).first()
        == left_df.join(right_df, "key", how).agg(*checksum).first()
    )


def test_salted_lookup_join_reduces_skew(spark, fixed_partitions):
    df = crowded(spark, "a", 2)
    lookup_df = spark.range(ROW_COUNT).toDF("key")
    assert largest_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert (
        largest_partition_fraction(
            salted_lookup_join(df, lookup_df, ["key"], ["a"], "inner")
        )
        < 1 / 8
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_salted_join_reduces_skew_on_both_sides(spark, fixed_partitions, how):
    left_df = crowded(spark, "a", 2)
    right_df = crowded(spark, "b", 4)
    assert largest_partition_fraction(left_df.join(right_df, "key", how)) > 1 / 4
    assert (
        largest_partition_fraction(
            two_sided_salted_join(left_df, right_df, ["key"], PARTITION_KEYS, how)
        )
        < 1 / 8
    )


def test_inaccurate_size_hint_does_not_change_result(spark, nothing_is_small):
    df = crowded(spark, "a", 2, rows=6_000)
    lookup_df = spark.range(6_000).toDF("key")
    joined_df = salted_lookup_join(
        df, lookup_df, ["key"], ["a"], sized_by=crowded(spark, "a", 4)
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))


def test_fits_broadcast_respects_threshold(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))


def test_prefilter_applies_only_when_keys_fit_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 80)
    df = spark.range(1_000)
    assert values(prefilter_by_keys(df, df.filter("id < 10"), ["id"])) == list(
        range(10)
    )
    assert prefilter_by_keys(df, df.filter("id < 11"), ["id"]) is df


def test_rejects_mismatched_join_key_types(spark, nothing_is_small):
    lookup_df = spark.range(10).select(col("id").cast("int").alias("key"))
    with pytest.raises(TypeError, match="key"):
        salted_lookup_join(crowded(spark, "a", 2), lookup_df, ["key"], ["a"])
