"""Skew-resistant equi-joins for data in which one key holds a large share of the rows.

If Spark estimates a side to be under its broadcast threshold, the join is not salted, because a
broadcast join has no shuffle to skew. Otherwise, keys are counted in a fixed number of hash
buckets, rows in hot buckets are salted, and matching rows on the other side are replicated once per
salt. Salts are hashes of the row's own values, so they are deterministic across task retries.
Skew too mild for the buckets to detect is left to adaptive execution, which can split these joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
    xxhash64,
)

# With eight buckets per salt, replication grows an unskewed side by at most about an eighth.
_NUM_HASH_BUCKETS = 16_384
_MAX_SALTS = 2_048
_SALTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 500
_SAMPLES_PER_SALT = 3
_MAX_HOT_KEYS = 256

_HASH_BYTES = 8


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_threshold(df)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df`` without a shuffle. False positives may remain.

    This avoids shuffling a large table for an exact join with a small DataFrame whose size Spark
    overestimates. ``keys_df`` is counted eagerly, and its key hashes are broadcast if they fit
    within the threshold.
    """
    _require_same_key_types(df, keys_df, on)
    hashes = keys_df.select(xxhash64(*on).alias("_hash"))
    if fits_broadcast(df) or hashes.count() * _HASH_BYTES > _broadcast_threshold(df):
        return df
    return df.join(broadcast(hashes), xxhash64(*on) == col("_hash"), "semi")


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Spread distinct rows over all shuffle partitions before a fan-out, even for a small input."""
    return df.repartition(_shuffle_partitions(df), *df.columns)


def repartition_by_key(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Hash-partition by key into partitions that adaptive execution does not coalesce."""
    return df.repartition(_shuffle_partitions(df), *on)


def _total_salts(df: DataFrame) -> int:
    return min(_shuffle_partitions(df) * _SALTS_PER_PARTITION, _MAX_SALTS)


def rows_per_salt(df: DataFrame, total: int) -> float:
    """Return how many of a DataFrame's ``total`` rows one key can hold without causing skew."""
    return max(total / _total_salts(df), _MIN_ROWS_PER_SALT)


def is_hot_key(df: DataFrame, on: Sequence[str], max_rows: int) -> Column:
    """Return a predicate for keys whose row count exceeds :func:`rows_per_salt` or ``max_rows``.

    Hash collisions can cause a few false positives. Keys are counted eagerly, and at most
    ``_NUM_HASH_BUCKETS`` counts are collected regardless of key cardinality.
    """
    bucket = pmod(xxhash64(*on), lit(_NUM_HASH_BUCKETS))
    counts = dict(df.groupBy(bucket).count().collect())
    threshold = min(rows_per_salt(df, sum(counts.values())), max_rows)
    return bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > threshold]
    )


def _salt_count_per_key(
    df: DataFrame, on: Sequence[str], sample_by: Sequence[str] = ()
) -> Column:
    """Return each key's salt count, sized so one salt holds a fraction of an average partition.

    The underlying scalar subquery shuffles at most ``_NUM_HASH_BUCKETS`` counts per task and yields
    a map of fewer than ``_MAX_SALTS`` entries, regardless of the size of ``df``.

    If ``sample_by`` names columns that distinguish rows, a few rows are sampled from each hot
    bucket and only their keys are salted. A key with multiple salts then always exists in ``df``.
    """
    total_salts = _total_salts(df)
    bucket = pmod(xxhash64(*on), lit(_NUM_HASH_BUCKETS))
    key_hash = xxhash64(lit(1), *on)
    sample_hashes = (
        xxhash64(lit(n), *on, *sample_by)
        for n in range(_SAMPLES_PER_SALT if sample_by else 0)
    )
    sampled_keys = array(*(min_by(key_hash, h) for h in sample_hashes)).cast(
        "array<bigint>"
    )
    bucket_stats = (
        df.groupBy(bucket.alias("slot"))
        .agg(
            struct(F.count("*").alias("count"), sampled_keys.alias("keys")).alias(
                "found"
            )
        )
        .agg(
            collect_list(struct("slot", "found")).alias("slots"),
            greatest(F.sum("found.count") / total_salts, lit(_MIN_ROWS_PER_SALT)).alias(
                "size"
            ),
        )
    )
    sized_buckets = transform_values(
        map_from_entries("slots"),
        lambda _, stats: stats.withField("pieces", floor(stats["count"] / col("size"))),
    )
    hot_buckets = map_filter(sized_buckets, lambda _, stats: stats["pieces"] > 1)

    def to_key_entries(stats: Column) -> Column:
        return transform(
            array_distinct(stats["keys"]), lambda k: struct(k, stats["pieces"])
        )

    if sample_by:
        salt_counts = map_from_entries(
            flatten(transform(map_values(hot_buckets), to_key_entries))
        )
    else:
        salt_counts = transform_values(hot_buckets, lambda _, stats: stats["pieces"])
    num_salts = try_element_at(
        bucket_stats.select(salt_counts).scalar(), key_hash if sample_by else bucket
    )
    return coalesce(num_salts, lit(1))


def with_salt_count_sql(relation: str, key: str, source: str, source_key: str) -> str:
    """Build SQL that adds a salt count, ``pieces``, based on how often ``key`` is in ``source``.

    Fewer than ``_MAX_SALTS`` hash buckets can have multiple salts, and only those are broadcast.
    """
    return f"""(
        SELECT /*+ BROADCAST(slots) */ own.*, coalesce(slots.pieces, 1) AS pieces
        FROM {relation} own
        LEFT JOIN (
            SELECT * FROM (
                SELECT slot,
                    floor(n / greatest(sum(n) OVER () / {_MAX_SALTS}, {_MIN_ROWS_PER_SALT})) AS pieces
                FROM (
                    SELECT pmod(xxhash64({source_key}), {_NUM_HASH_BUCKETS}) AS slot, count(*) AS n
                    FROM {source} GROUP BY 1
                )
            )
            WHERE pieces > 1
        ) slots ON slot = pmod(xxhash64({key}), {_NUM_HASH_BUCKETS})
    )"""


def _crowd(
    df: DataFrame, on: Sequence[str], representatives: Sequence[Column]
) -> Column:
    """Return a skew info struct for the hottest keys in ``df``, or null for any other key.

    The struct holds the salt count (``pieces``) and the non-null ``representatives``
    (``witnesses``). The underlying scalar subquery yields a map of at most ``_MAX_HOT_KEYS``
    entries. Each map key starts with its hash to speed up comparisons.
    """
    key = struct(xxhash64(*on).alias("hash"), *on)
    count = col("count")
    num_salts = least(floor(count / _MIN_ROWS_PER_SALT), lit(_total_salts(df))).alias(
        "pieces"
    )
    hot_keys = (
        df.groupBy(*on)
        .agg(
            F.count("*").alias("count"),
            array_compact(array(*representatives)).alias("witnesses"),
        )
        .filter(count >= 2 * _MIN_ROWS_PER_SALT)
        .orderBy(count.desc(), *on)
        .limit(_MAX_HOT_KEYS)
        .agg(
            map_from_entries(collect_list(struct(key, struct(num_salts, "witnesses"))))
        )
    )
    return try_element_at(hot_keys.scalar(), key)


def with_skew_info_sql(
    relation: str,
    key: Sequence[str],
    source: str,
    on: Sequence[str],
    representatives: str,
) -> str:
    """Build SQL that adds a skew info struct, ``crowd``, to ``relation``.

    The struct is null unless ``key`` matches a hot key in the ``on`` columns of ``source``. It
    holds the salt count (``pieces``) and the non-null ``representatives`` (``witnesses``). At most
    ``_MAX_HOT_KEYS`` hot keys are broadcast.
    """
    group_cols = ", ".join(on)
    aliased_cols = ", ".join(f"{name} AS crowded_{name}" for name in on)
    join_conditions = (
        f"crowded_{name} = {value}" for name, value in zip(on, key, strict=True)
    )
    return f"""(
        SELECT /*+ BROADCAST(crowds) */ own.*, crowd
        FROM {relation} own
        LEFT JOIN (
            SELECT {aliased_cols},
                struct(least(n div {_MIN_ROWS_PER_SALT}, {_MAX_SALTS}) AS pieces, witnesses) AS crowd
            FROM (
                SELECT {group_cols}, count(*) AS n, array_compact(array({representatives})) AS witnesses
                FROM {source} GROUP BY {group_cols} HAVING n >= {2 * _MIN_ROWS_PER_SALT}
                ORDER BY n DESC, {group_cols} LIMIT {_MAX_HOT_KEYS}
            )
        ) crowds ON {" AND ".join(join_conditions)}
    )"""


def _row_salt(spread_by: Sequence[str], num_salts: Column) -> Column:
    # Make the join key non-nullable, or Spark evaluates it a second time to filter out nulls.
    return coalesce(pmod(xxhash64(*spread_by), num_salts), lit(0))


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _join_with_condition(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(on), how)
    key_aliases = {name: f"_other_{name}" for name in on}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``spread_by`` names the columns hashed
    into the salt, which should distinguish rows within a key. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as ``sized_by``; it affects only the salt
    counts, never the result. ``condition`` is an additional join condition.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if fits_broadcast(lookup_df):
        return _join_with_condition(df, lookup_df, on, how, condition)
    _require_same_key_types(df, lookup_df, on)
    num_salts = _salt_count_per_key(df if sized_by is None else sized_by, on)
    salted = df.withColumn("_piece", _row_salt(spread_by, num_salts))
    replicated = lookup_df.withColumn("_piece", _explode_salts(num_salts))
    return _join_with_condition(
        salted, replicated, [*on, "_piece"], how, condition
    ).drop("_piece")


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: tuple[Sequence[str], Sequence[str]],
    how: str = "inner",
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join in which either side may be skewed.

    ``spread_by`` and ``sized_by`` are (left, right) pairs; see :func:`salted_lookup_join`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a balanced join cannot be a {how!r} join")
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, list(on), how)
    _require_same_key_types(left, right, on)
    (left_salt_cols, right_salt_cols), (left_sizing_df, right_sizing_df) = (
        spread_by,
        sized_by or (left, right),
    )
    num_left_salts = _salt_count_per_key(left_sizing_df, on)
    num_right_salts = (
        _salt_count_per_key(right_sizing_df, on)
        if how == "inner"
        else _salt_count_per_key(right, on, right_salt_cols)
    )
    salted_left = left.withColumns(
        {
            "_left": _row_salt(left_salt_cols, num_left_salts),
            "_right": _explode_salts(num_right_salts),
        }
    )
    salted_right = right.withColumns(
        {
            "_left": _explode_salts(num_left_salts),
            "_right": _row_salt(right_salt_cols, num_right_salts),
        }
    )
    join_keys = [*on, "_left", "_right"]
    if how == "inner":
        return salted_left.join(salted_right, join_keys).drop("_left", "_right")

    # A left row is replicated only if its key has a match, so unmatched replicas can be dropped.
    salted_left = salted_left.withColumn("_repeated", num_right_salts > 1)
    joined = salted_left.join(
        salted_right.withColumn("_matched", lit(True)), join_keys, "left"
    )
    filtered = joined.filter(col("_matched") | ~col("_repeated"))
    return filtered.drop("_left", "_right", "_matched", "_repeated")


def salted_conditional_left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column,
    spread_by: Sequence[str],
    row_hash: Column,
    representatives: Sequence[Column],
) -> DataFrame:
    """Left join on a key and an additional condition, where either side may be skewed.

    Once a key's right rows are salted, a left row with no match under one salt may still match
    under another. The caller therefore supplies ``representatives``: aggregates that select the
    ``row_hash`` of a few right rows per key, such that a left row with any match must match one of
    them. These rows all get salt 0, and only an unmatched row under that salt is kept and padded
    with nulls. ``spread_by`` names columns that distinguish left rows.
    """
    if fits_broadcast(right):
        return _join_with_condition(left, right, on, "left", condition)
    _require_same_key_types(left, right, on)
    num_left_salts = _salt_count_per_key(left, on)
    skew_info = _crowd(right, on, representatives)
    num_right_salts = coalesce(col("_crowd.pieces"), lit(1))
    should_salt = ~array_contains("_crowd.witnesses", row_hash)
    right_salt = coalesce(when(should_salt, pmod(row_hash, num_right_salts)), lit(0))
    salted_left = left.withColumn("_crowd", skew_info).withColumns(
        {
            "_left": _row_salt(spread_by, num_left_salts),
            "_right": _explode_salts(num_right_salts),
        }
    )
    salted_right = right.withColumn("_crowd", skew_info).withColumns(
        {
            "_left": _explode_salts(num_left_salts),
            "_right": right_salt,
            "_matched": lit(True),
        }
    )
    sides = (side.drop("_crowd") for side in (salted_left, salted_right))
    joined = _join_with_condition(*sides, [*on, "_left", "_right"], "left", condition)
    filtered = joined.filter(col("_matched") | (col("_right") == 0))
    return filtered.drop("_left", "_right", "_matched")


def _require_same_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> None:
    """Reject mismatched join key types, which hash differently and get inconsistent salt counts."""
    for name in on:
        if left.schema[name].dataType != right.schema[name].dataType:
            raise TypeError(f"join key {name!r} has a different type on each side")
