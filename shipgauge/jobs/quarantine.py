"""Quarantine invalid input in full, with its rejection reason. Repeated records are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sha2, size, to_json

from shipgauge.schemas import FEED_BY_TABLE, PAGES_BY_TABLE, Field, TableSpec
from shipgauge.sources.warehouse import Warehouse

_VIOLATIONS = Field("violations", "array<string>")
_REASON = Field("reason", "string")


def _page_quarantine_spec(
    table: TableSpec, suffix: str, key: tuple[str, ...], *fields: Field
) -> TableSpec:
    page_spec = PAGES_BY_TABLE[table]
    lineage_fields = map(
        page_spec.field, ("poll_id", "page_id", "organization", "collected_at")
    )
    name = f"quarantine/{page_spec.name}_{suffix}"
    return TableSpec(
        name, (*lineage_fields, *fields), key, "collected_at", fixed_date=True
    )


def invalid_observations_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for invalid rows in ``table``'s feed."""
    feed_spec = FEED_BY_TABLE[table]
    return feed_spec.extended(_VIOLATIONS, name=f"quarantine/{feed_spec.name}")


def bad_pages(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for invalid pages from ``table``'s polls."""
    page_spec = PAGES_BY_TABLE[table]
    return page_spec.extended(_REASON, name=f"quarantine/{page_spec.name}")


def invalid_nodes_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for invalid nodes in ``table``'s valid pages."""
    fields = (
        Field("position", "bigint"),
        Field("record", f"struct<{table.ddl}>"),
        _VIOLATIONS,
    )
    return _page_quarantine_spec(table, "nodes", ("page_id", "position"), *fields)


def rejected_polls_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for polls rejected by ``table``'s collector."""
    return _page_quarantine_spec(table, "polls", ("poll_id",), _REASON, _VIOLATIONS)


def rejected_imports_spec(table: TableSpec) -> TableSpec:
    """Return the quarantine table spec for rows that could not be imported into ``table``."""
    lineage_fields = (
        Field("observation_id", "bigint"),
        Field("imported_at", "timestamp_ntz"),
    )
    fields = (Field("digest", "string"), *lineage_fields, *table.fields, _VIOLATIONS)
    name = f"quarantine/{table.name}_imports"
    return TableSpec(
        name, fields, ("digest", "imported_at"), "imported_at", fixed_date=True
    )


def set_aside_imports(
    warehouse: Warehouse, table: TableSpec, rejected: DataFrame
) -> None:
    """Quarantine rejected rows, identified by a row hash since their keys may be null or duplicated."""
    values = (col(name).cast("string") for name in ("observation_id", *table.columns))
    digest = sha2(to_json(array(*values)), 256)
    _insert_missing_rows(
        warehouse, rejected_imports_spec(table), rejected.withColumn("digest", digest)
    )


def quarantine_observations(
    warehouse: Warehouse, table: TableSpec, invalid: DataFrame
) -> None:
    """Quarantine invalid feed rows with their ``violations``."""
    _insert_missing_rows(warehouse, invalid_observations_spec(table), invalid)


def quarantine_pages(warehouse: Warehouse, table: TableSpec, pages: DataFrame) -> None:
    """Quarantine pages with a non-null ``fault``."""
    invalid = pages.filter(col("fault").isNotNull()).withColumnRenamed(
        "fault", "reason"
    )
    _insert_missing_rows(warehouse, bad_pages(table), invalid)


def quarantine_nodes(
    warehouse: Warehouse, table: TableSpec, validated: DataFrame
) -> None:
    """Quarantine nodes with non-empty ``violations``."""
    record = col("record").dropFields("seen")
    invalid = validated.filter(size("violations") > 0).withColumn("record", record)
    _insert_missing_rows(warehouse, invalid_nodes_spec(table), invalid)


def _insert_missing_rows(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    warehouse.table(spec).insert_missing(
        df.select(spec.columns).dropDuplicates(list(spec.key))
    )
