"""The warehouse: plain date-partitioned Parquet directories that any tool can read.

Inserts are written to new files. An update or delete rewrites only the file containing the row,
which is staged and then swapped in. Files are sorted by date, repository and timestamp, so queries
that filter on date or repository benefit from data skipping. A warehouse supports one writer at a
time. It is also a valid data directory, so any report can run against it.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    substring_index,
    when,
)

from shipgauge.functions.times import day_of, days_around, period_start
from shipgauge.parallel import run_in_parallel
from shipgauge.schemas import FACT_TABLES, TableSpec, with_provenance
from shipgauge.sources import files, swaps
from shipgauge.sources.files import ScratchDir, scratch_space
from shipgauge.sources.indexes import DateIndex
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.skipping import (
    MAX_LISTED_VALUES,
    collect_values_if_small,
    build_in_predicate,
)
from shipgauge.sources.tables import (
    PARTITION_COLUMNS,
    get_partition_start,
    read_table,
    table_path,
)

# Spark cannot skip data on TIMESTAMP_NTZ filters, so every row also stores its date in this column.
DAY_COLUMN = PARTITION_COLUMNS["day"]


@dataclass(frozen=True)
class Layout:
    """Partitioning and indexing settings for a warehouse's tables.

    ``grain`` is ``month`` or ``day``. A record's date can change between observations, so a merge
    looks up its keys in an index with ``index_buckets`` buckets. If the source never shifts a date
    by more than ``max_drift_days``, setting it makes that index unnecessary. ``file_rows`` caps the
    rows per file, which bounds how much data an update rewrites.
    """

    grain: str = "month"
    max_drift_days: int | None = None
    index_buckets: int = 8
    file_rows: int = 500_000

    def __post_init__(self) -> None:
        if self.grain not in PARTITION_COLUMNS:
            raise ValueError(f"the grain must be month or day, not {self.grain!r}")
        if self.max_drift_days is not None and self.max_drift_days < 0:
            raise ValueError(
                f"max_drift_days must not be negative: {self.max_drift_days}"
            )
        if min(self.index_buckets, self.file_rows) < 1:
            raise ValueError(f"index_buckets and file_rows must be positive: {self}")


def read_layout(spark: SparkSession, root: str) -> Layout | None:
    """Return the layout of the warehouse at ``root``, or None if there is none."""
    layout_json = files.read_text(spark, f"{root}/_layout")
    return Layout(**json.loads(layout_json)) if layout_json else None


class Warehouse(OutputFolder):
    """A directory of tables and run reports. It is created on first use and persists its layout."""

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, root)
        stored_layout = read_layout(spark, self.root)
        self.layout = layout or stored_layout or Layout()
        self.turn = threading.Lock()
        if stored_layout and stored_layout.grain != self.layout.grain:
            raise ValueError(
                f"{self.root!r} is already partitioned by {stored_layout.grain}"
            )
        if stored_layout != self.layout:
            files.write_text(
                spark, self.path("_layout"), json.dumps(asdict(self.layout))
            )

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table exists, even if it is empty."""
        return Table(self, spec).is_created()

    def read(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        """Read a table, returning no rows if it is missing. See ``read_table`` for ``since``."""
        if self.has(spec):
            return read_table(self.spark, self.root, spec, since)
        return Table(self, spec).no_rows()

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, first rolling back any interrupted write."""
        table = Table(self, with_provenance(spec) if spec in FACT_TABLES else spec)
        table.recover()
        return table

    @property
    def database(self) -> str:
        """The SQL database the tables are registered in, or an empty string if there is none."""
        return files.read_text(self.spark, self.path("_database"))

    def remember_database(self, name: str) -> None:
        files.write_text(self.spark, self.path("_database"), name)


class Table:
    """A date-partitioned table in a warehouse."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.path = table_path(warehouse.root, spec)
        self.partition_column = PARTITION_COLUMNS[warehouse.layout.grain]
        self.partitioned_name = f"{spec.name}_by_period"
        self._key = list(spec.key)
        self._is_polled = spec in map(with_provenance, FACT_TABLES)

    # Reading.

    def is_created(self) -> bool:
        """Return whether the first write has completed, even if it wrote no rows."""
        return files.exists(self.spark, f"{self.path}/_created")

    def has_partitions(self) -> bool:
        return files.has_child(self.spark, self.path, f"{self.partition_column}=*")

    def no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS `{field.name}`"
            for field in self.spec.fields
        )
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def read(
        self,
        days: Collection[date] | None = None,
        repositories: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, pushing down the optional ``days`` and ``repositories`` filters."""
        if days is not None:
            df = self._read_days(days).select(self.spec.columns)
        elif self.has_partitions():
            df = read_table(self.spark, self.warehouse.root, self.spec)
        else:
            df = self.no_rows()
        return df.filter(self.is_of(repositories=repositories))

    def is_of(
        self,
        days: Collection[date] | None = None,
        repositories: Collection[str] | None = None,
    ) -> Column:
        """Build a filter predicate on ``days`` and ``repositories``. None matches any value."""
        predicate = lit(True)
        for column, values in (
            (f"date({self.spec.dated_by})", days),
            ("repository", repositories),
        ):
            if values is not None:
                predicate &= build_in_predicate(column, values)
        return predicate

    def days_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct dates in ``df``. The result is small: at most one value per day."""
        return df.agg(collect_set(day_of(self.spec.dated_by))).first()[0]

    def _partitions_of(self, days: Collection[date]) -> list[str]:
        """Return the names of the existing partition directories that cover ``days``."""
        periods = {
            get_partition_start(day, self.warehouse.layout.grain) for day in days
        }
        names = (f"{self.partition_column}={period}" for period in sorted(periods))
        return [
            name for name in names if files.exists(self.spark, f"{self.path}/{name}")
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given partitions or files, adding ``_file``. No other directory is listed."""
        if not paths:
            placeholder_columns = {DAY_COLUMN: lit(None).cast("date"), "_file": lit("")}
            return self.no_rows().withColumns(placeholder_columns)
        reader = self.spark.read.schema(f"{self.spec.ddl}, {DAY_COLUMN} date")
        file = substring_index("_metadata.file_path", "/", -2)
        return reader.parquet(*(f"{self.path}/{path}" for path in paths)).withColumn(
            "_file", file
        )

    def _read_days(self, days: Collection[date]) -> DataFrame:
        # With daily partitions the column exists only in the directory name, so it reads as null.
        may_match = col(DAY_COLUMN).isNull() | build_in_predicate(DAY_COLUMN, days)
        return self._scan(self._partitions_of(days)).filter(
            may_match & self.is_of(days)
        )

    # Indexes and key lookups.

    def index(self, columns: Sequence[str]) -> DateIndex:
        """Return the index on ``columns``, building it on first use. Later writes maintain it."""
        index = DateIndex(self.warehouse, self.spec, columns)
        if not index.is_built():
            self._build(index)
        return index

    def rebuild_indexes(self) -> None:
        """Rebuild every index from the current rows, using the layout's current bucket count."""
        for index in DateIndex.all_of(self.warehouse, self.spec):
            self._build(index)

    def days_holding(self, keys_df: DataFrame) -> list[date]:
        """Return a superset of the dates of stored rows that match ``keys_df`` on its columns."""
        return (
            self.index(keys_df.columns).days_of(keys_df)
            if self.has_partitions()
            else []
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``, which must have unique keys.

        Only dates that can contain those keys are read. The semi-join lets Spark broadcast a small
        batch and avoid shuffling the table.
        """
        return self.read(self._days_to_search(df)).join(df, self._key, "semi")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Keys must be unique."""
        return (
            df.join(self.matching(df), self._key, "anti")
            if self.has_partitions()
            else df
        )

    @property
    def _drift(self) -> int | None:
        """The maximum number of days between two versions of a row, or None if unknown."""
        if self.spec.fixed_date:
            return 0
        return self.warehouse.layout.max_drift_days if self._is_polled else None

    def _days_to_search(self, df: DataFrame) -> Collection[date]:
        if self._drift is None:
            return self.days_holding(df.select(self._key))
        return days_around(self.days_of(df), self._drift, self._drift)

    def _files_holding(self, df: DataFrame, days: Collection[date]) -> list[str]:
        """Return the files containing the stored rows in ``df``, whose dates are in ``days``.

        The collected result is no larger than the file listing that any scan needs.
        """
        partitions = self._partitions_of(days)
        paths = [
            path
            for partition in partitions
            for path in self._files(self.path, partition)
        ]
        if len(paths) <= len(partitions):
            return paths
        files_df = (
            self._read_days(days).join(df, self._key, "semi").select("_file").distinct()
        )
        return sorted(row[0] for row in files_df.collect())

    def _build(self, index: DateIndex) -> None:
        df = self.read() if self.has_partitions() else None
        index.build(df, self.warehouse.layout.index_buckets)

    # Staging changes.

    def stage(self, versions: DataFrame, scratch: ScratchDir) -> StagedChanges:
        """Materialize a change set from each key's nullable ``row`` and ``previous`` structs."""
        row = col("row")
        previous = col("previous")
        change = col("change")
        cases = {
            "inserted": previous.isNull(),
            "removed": row.isNull(),
            "updated": row != previous,
        }
        change_type = coalesce(
            *(when(condition, name) for name, condition in cases.items())
        )
        new_days, old_days = (
            collect_set(when(change.isNotNull(), day_of(version[self.spec.dated_by])))
            for version in (row, previous)
        )
        metrics = {name: count_if(change == name) for name in cases}
        metrics |= {"days": array_union(new_days, old_days), "old_days": old_days}
        versions = versions.select(row, previous, change_type.alias("change"))
        versions, observed = scratch.save_observed(versions, metrics)
        return StagedChanges(self, versions, **observed)

    def stage_insertion(self, df: DataFrame, scratch: ScratchDir) -> StagedChanges:
        """Stage ``df`` as inserts. Keys must be unique and not already in the table."""
        return self.stage(self._as_new(df), scratch)

    def stage_replacement(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        scratch: ScratchDir,
        ignoring: Sequence[str] = (),
    ) -> StagedChanges:
        """Stage the changes that replace the stored rows in ``old_df`` with ``new_df``.

        Rows that differ only in the ``ignoring`` columns are left unchanged.
        """
        key = self._key
        row_struct = struct(*self.spec.columns)
        versions = new_df.select(*key, row_struct.alias("row")).join(
            old_df.select(*key, row_struct.alias("previous")), key, "full"
        )
        row, previous = col("row"), col("previous")
        if ignoring:
            row = row.dropFields(*ignoring)
            previous = previous.dropFields(*ignoring)
        return self.stage(versions.filter(~row.eqNullSafe(previous)), scratch)

    def unchanged(self) -> StagedChanges:
        """Return an empty change set."""
        return StagedChanges(self, self._as_new(self.no_rows()))

    def _as_new(self, df: DataFrame) -> DataFrame:
        return df.select(
            struct(*self.spec.columns).alias("row"),
            lit(None).cast(f"struct<{self.spec.ddl}>").alias("previous"),
            lit("inserted").alias("change"),
        )

    # Writing.

    def create(self) -> None:
        """Mark the table as created, keeping any existing rows."""
        if not self.is_created():
            files.write_text(self.spark, f"{self.path}/_created")

    def append(self, df: DataFrame) -> None:
        """Append rows atomically. Keys must be unique and not already in the table."""
        self._swap_in(df, [], self._as_new(df))
        self.create()

    def insert_missing(self, df: DataFrame) -> None:
        """Append the rows of ``df`` whose key is not in the table. Keys must be unique."""
        self.append(self.missing(df))

    def apply(self, changes: StagedChanges) -> None:
        """Apply staged changes atomically, rewriting only the files that contain a changed row."""
        if changes.days:
            df = changes.new_rows
            if replaced_paths := self._files_holding(
                changes.old_rows, changes.old_days
            ):
                unchanged_df = self._scan(replaced_paths).join(
                    changes.old_rows, self._key, "anti"
                )
                df = unchanged_df.select(self.spec.columns).unionByName(df)
            self._swap_in(df, replaced_paths, changes.versions)
        self.create()

    def compact(self, days: Collection[date]) -> None:
        """Compact the partitions that cover ``days`` into appropriately sized files."""
        if partitions := self._partitions_of(days):
            self._swap_in(self._scan(partitions), partitions)

    def recover(self) -> None:
        """Roll back any incomplete change left by a failed writer."""
        if swaps.roll_back_swap(self.spark, self.path):
            self._refresh_catalog()

    def _swap_in(
        self, df: DataFrame, replaced: Sequence[str], versions: DataFrame | None = None
    ) -> None:
        """Write ``df`` in place of the ``replaced`` files or partitions, keeping all other data.

        The changed ``versions`` are indexed and new partitions are registered in the catalog before
        the rows become visible. If the swap then fails, the extra entries are harmless.
        """
        spark = self.spark
        staging_root = self.warehouse.path("_staging")
        indexes = [] if versions is None else self._indexes()
        index_updates = (
            partial(index.add, self._entering(index, versions)) for index in indexes
        )
        with scratch_space(spark, staging_root, keep_on_failure=True) as staging:
            run_in_parallel(
                spark,
                partial(self._partitioned(df).parquet, staging.path),
                *index_updates,
            )
            staged_entries = files.list_children(spark, staging.path)
            partitions = [
                name
                for name in staged_entries
                if name.startswith(self.partition_column)
            ]
            self._announce(partitions)
            added = [
                name
                for partition in partitions
                if partition not in replaced
                for name in self._entries_to_move(staging.path, partition)
            ]
            superseded_path = self.warehouse.superseded_path()
            swaps.swap_entries(
                spark, self.path, [*replaced, *added], staging.path, superseded_path
            )
        self._refresh_catalog()

    def _entries_to_move(self, staging_path: str, partition: str) -> list[str]:
        """Return the paths to move: the directory for a new partition, else its staged files."""
        is_new = not files.exists(self.spark, f"{self.path}/{partition}")
        return [partition] if is_new else self._files(staging_path, partition)

    def _files(self, base_path: str, partition: str) -> list[str]:
        names = files.list_children(self.spark, f"{base_path}/{partition}")
        return [f"{partition}/{name}" for name in names]

    def _indexes(self) -> list[DateIndex]:
        """Return all indexes, first ensuring a polled table with unknown drift has a key index."""
        if self._is_polled and self._drift is None:
            self.index(self._key)
        return DateIndex.all_of(self.warehouse, self.spec)

    def _entering(self, index: DateIndex, versions: DataFrame) -> DataFrame:
        """Return the rows that need a new entry in ``index``.

        Most updates change neither the indexed columns nor the date.
        """
        row = col("row")
        previous = col("previous")
        time_col = self.spec.dated_by
        new_entry, old_entry = (
            struct(
                *(version[name] for name in index.columns), day_of(version[time_col])
            )
            for version in (row, previous)
        )
        return versions.filter(row.isNotNull() & (new_entry != old_entry)).select(
            "row.*"
        )

    def _partitioned(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that rebalances to split large partitions and coalesce small ones."""
        partition_col = self.partition_column
        time_col = self.spec.dated_by
        layout = self.warehouse.layout
        date_cols = {
            partition_col: period_start(time_col, layout.grain),
            DAY_COLUMN: day_of(time_col),
        }
        rebalanced_df = (
            df.select(self.spec.columns)
            .withColumns(date_cols)
            .hint("rebalance", partition_col)
        )
        sort_cols = [
            *date_cols,
            *(name for name in ("repository", time_col) if name in self.spec.columns),
        ]
        writer = rebalanced_df.sortWithinPartitions(sort_cols).write
        return writer.option("maxRecordsPerFile", layout.file_rows).partitionBy(
            partition_col
        )

    # Catalog maintenance for tables registered in a SQL database.

    def _registered(self, *names: str) -> list[str]:
        database = self.warehouse.database
        qualified_names = (f"`{database}`.`{name}`" for name in names if database)
        return [
            name for name in qualified_names if self.spark.catalog.tableExists(name)
        ]

    def _announce(self, partitions: Sequence[str]) -> None:
        clauses = " ".join(
            "PARTITION ({} = '{}')".format(*name.split("=")) for name in partitions
        )
        for name in self._registered(self.partitioned_name) if partitions else ():
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")

    def _refresh_catalog(self) -> None:
        for name in self._registered(self.spec.name, self.partitioned_name):
            self.spark.catalog.refreshTable(name)


@dataclass(frozen=True)
class StagedChanges:
    """A change set that is staged but not yet applied to a table, and the dates it affects.

    ``versions`` has the new ``row``, the ``previous`` row, and the ``change`` type if they differ.
    ``old_days`` are the original dates of the updated or removed rows.
    """

    table: Table
    versions: DataFrame
    inserted: int = 0
    updated: int = 0
    removed: int = 0
    days: Sequence[date] = ()
    old_days: Sequence[date] = ()

    @property
    def written(self) -> int:
        return self.inserted + self.updated

    @property
    def new_rows(self) -> DataFrame:
        return self._rows("row", "inserted", "updated")

    @property
    def old_rows(self) -> DataFrame:
        return self._rows("previous", "updated", "removed")

    @property
    def changed_rows(self) -> DataFrame:
        """The old and new versions of every changed row."""
        return self.new_rows.unionByName(self.old_rows)

    @cached_property
    def repositories(self) -> set[str] | None:
        """The repositories of the changed rows, or None if there are too many to collect."""
        if not self.days or self.written + self.removed > MAX_LISTED_VALUES:
            return None if self.days else set()
        return collect_values_if_small(self.changed_rows.select("repository"))

    def result(
        self, days: Collection[date], repositories: Collection[str] | None = None
    ) -> DataFrame:
        """Return the rows for ``days`` and ``repositories`` as if the changes were applied."""
        new_df = self.new_rows.filter(self.table.is_of(days, repositories))
        return self.untouched(days, repositories).unionByName(new_df)

    def untouched(
        self, days: Collection[date], repositories: Collection[str] | None = None
    ) -> DataFrame:
        """Return the stored rows for ``days`` and ``repositories`` unaffected by the changes."""
        stored_df = self.table.read(days, repositories)
        if self.updated or self.removed:
            return stored_df.join(self.old_rows, list(self.table.spec.key), "anti")
        return stored_df

    def apply(self) -> None:
        self.table.apply(self)

    def _rows(self, version_col: str, *change_types: str) -> DataFrame:
        return self.versions.filter(col("change").isin(*change_types)).select(
            f"{version_col}.*"
        )
