"""Record validation against a stored table's not-null, length and unique key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count,
    count_if,
    length,
    lit,
    nullif,
    size,
    sort_array,
    when,
    zeroifnull,
)

from shipgauge.functions.times import timestamp_literal
from shipgauge.operators.frames import unpivot_values, outer_join_all
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.schemas import Default, SchemaError, TableSpec

DUPLICATE_KEY = "duplicate_key"


class InvalidRecordsError(ValueError):
    """Raised when records violate table constraints and the caller chose not to quarantine them."""


def with_defaults(df: DataFrame, table: TableSpec, run_at: datetime) -> DataFrame:
    """Add defaults for the columns of ``table`` missing from ``df``. Existing nulls are kept."""
    defaults = {
        Default.NULL: None,
        Default.TRUE: True,
        Default.RUN_TIME: timestamp_literal(run_at),
    }
    input_types, default_cols = dict(df.dtypes), {}
    for field in table.fields:
        if field.name not in input_types:
            if field.required and field.default is Default.NULL:
                raise SchemaError(
                    f"{table.name}: {field.name} is required and has no default"
                )
            default_cols[field.name] = lit(defaults[field.default]).cast(field.type)
        elif input_types[field.name] != field.type:
            raise SchemaError(f"{table.name}: {field.name} should be {field.type}")
    return df.withColumns(default_cols)


def _violation_conditions(table: TableSpec) -> dict[str, Column]:
    """Map each row-level rule to a condition that is true when a row violates it."""
    conditions = {}
    for field in table.fields:
        value = col(field.name)
        if field.required:
            normalized = nullif(value, lit("")) if field.empty_is_null else value
            conditions[f"null:{field.name}"] = normalized.isNull()
        if field.max_length is not None:
            conditions[f"too_long:{field.name}"] = length(value) > field.max_length
    return conditions


def violations(table: TableSpec) -> Column:
    """Return a sorted array of a record's ``null:COLUMN`` and ``too_long:COLUMN`` violations."""
    conditions = _violation_conditions(table)
    labels = array(
        *(when(conditions[name], name).otherwise("") for name in sorted(conditions))
    )
    return array_remove(labels, "")


def is_valid() -> Column:
    """Return a predicate for rows with no ``violations``."""
    return size("violations") == 0


def with_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    return df.withColumn("violations", violations(table))


def _find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``_copies``, ignoring keys containing nulls."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("_copies"))
    )
    return key_counts.filter(col("_copies") > 1)


def flag_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add ``duplicate_key`` to the ``violations`` of every row that shares its key with another."""
    updated_violations = when(col("_copies").isNull(), col("violations")).otherwise(
        sort_array(array_append("violations", DUPLICATE_KEY))
    )
    joined = salted_lookup_join(
        df, _find_duplicate_keys(df, key_cols), key_cols, spread_by
    )
    return joined.withColumn("violations", updated_violations).select(df.columns)


def validate_table(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``violations`` to a complete table, checking row-level rules and key uniqueness."""
    return flag_duplicate_keys(with_violations(df, table), table.key, table.columns)


def rule_report(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per rule, with ``source``, ``rule``, ``violating_rows`` and ``row_count``."""
    conditions = _violation_conditions(table)
    counts = [
        df.agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(rule)
                for rule, condition in conditions.items()
            ),
        ),
        _find_duplicate_keys(df, table.key).agg(
            zeroifnull(F.sum("_copies")).alias(DUPLICATE_KEY)
        ),
    ]
    counts_by_rule = {rule: col(rule) for rule in (*conditions, DUPLICATE_KEY)}
    return outer_join_all(counts, []).select(
        lit(table.name).alias("source"),
        unpivot_values(counts_by_rule, "rule", "violating_rows"),
        "row_count",
    )


def find_feed_violations(feed: DataFrame, table: TableSpec) -> DataFrame:
    """Return the ``observation_id`` and ``violations`` of each invalid observation.

    A feed repeats records by design, so a key is a duplicate only within one poll.
    """
    key_cols = [*table.key, "collected_at"]
    validated = feed.select(
        "observation_id", *key_cols, violations(table).alias("violations")
    ).distinct()
    flagged = flag_duplicate_keys(validated, key_cols, ["observation_id"])
    return flagged.filter(~is_valid()).select("observation_id", "violations")
