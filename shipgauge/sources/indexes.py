"""Secondary indexes that map a table's keys or commits to the dates on which they appear.

Tables are partitioned by date, but a batch looks up records by key, and a record's date can shift
by months between polls. An index stores a hash and a date for each row. It is partitioned by hash
bucket, sorted by hash and written with Bloom filters, so a lookup scans only the matching buckets
and, within them, only the row groups that may contain its hashes.

A lookup may return false positives but never false negatives. Entries are written before their rows
and never deleted, so an interrupted run, a record whose date changed or a hash collision costs only
an extra read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from posixpath import dirname

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from shipgauge.functions.times import day_of
from shipgauge.schemas import TableSpec
from shipgauge.sources import files
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.skipping import collect_values_if_small, build_in_predicate

_INDEX_DIR = "_indexes"
_ENTRY_SCHEMA = "hash bigint, date date"
_ADDITIONS_PER_MERGE = 16
_SMALL_FILE_BYTES = 4 << 20
# With this few buckets, a batch too large to collect hits all of them, so pruning would not help.
_FEW_BUCKETS = 128

# A row group of this size has a 32 KB Bloom filter, which is all that a lookup miss has to read.
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 16_000,
    "parquet.page.row.count.limit": 1_000,
    "parquet.enable.dictionary#hash": False,
    "parquet.bloom.filter.enabled#hash": True,
    "parquet.bloom.filter.fpp#hash": 0.001,
    "parquet.bloom.filter.max.bytes": 32 << 10,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class DateIndex:
    """A hash index from the values of ``columns`` to the dates on which a table contains them."""

    def __init__(
        self, folder: OutputFolder, spec: TableSpec, columns: Sequence[str]
    ) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.spec = spec
        self.columns = columns
        self.path = folder.path(".".join([f"{_INDEX_DIR}/{spec.name}", *columns]))

    @classmethod
    def all_of(cls, folder: OutputFolder, spec: TableSpec) -> list[DateIndex]:
        """Return a table's existing indexes, which its writers must keep up to date."""
        names = (
            name.split(".")
            for name in files.list_children(folder.spark, folder.path(_INDEX_DIR))
        )
        return [
            cls(folder, spec, columns)
            for table, *columns in names
            if table == spec.name
        ]

    def is_built(self) -> bool:
        return files.exists(self.spark, self.path)

    def build(self, rows: DataFrame | None, num_buckets: int) -> None:
        """Build the index from all the table's ``rows``, if any. A partial index is never visible."""
        with files.scratch_space(self.spark, self.folder.path("_staging")) as scratch:
            staging_dir = f"{scratch.path}/index"
            if rows is not None:
                self._write(self._entries_of(rows), staging_dir, num_buckets)
            files.write_text(self.spark, f"{staging_dir}/_buckets", str(num_buckets))
            if self.is_built():
                files.move(self.spark, self.path, self.folder.superseded_path())
            files.move(self.spark, staging_dir, self.path)

    def add(self, rows: DataFrame) -> None:
        """Index rows that are about to be written, and periodically compact small files."""
        self._write(self._entries_of(rows), self.path, self._buckets)
        counter_path = f"{self.path}/_additions"
        num_additions = int(files.read_text(self.spark, counter_path) or 0) + 1
        files.write_text(self.spark, counter_path, str(num_additions))
        if num_additions % _ADDITIONS_PER_MERGE == 0:
            self._merge_small_files()

    def days_of(self, keys_df: DataFrame) -> list[date]:
        """Return every date that contains a key in ``keys_df``. May include false positives."""
        hashes_df = self._distinct(keys_df.select(self._hash()))
        num_buckets = self._buckets
        bucket_ids = range(num_buckets)
        if (hashes := collect_values_if_small(hashes_df)) is not None:
            bucket_ids = {value % num_buckets for value in hashes}
        elif num_buckets > _FEW_BUCKETS:
            bucket_ids = hashes_df.agg(
                collect_set(pmod("hash", lit(num_buckets)))
            ).first()[0]
        bucket_dirs = {f"bucket={bucket_id}" for bucket_id in bucket_ids}
        if not (
            existing_dirs := bucket_dirs.intersection(
                files.list_children(self.spark, self.path)
            )
        ):
            return []
        index_df = self._read(existing_dirs)
        matched_df = (
            index_df.filter(build_in_predicate("hash", hashes))
            if hashes
            else index_df.join(hashes_df, "hash", "semi")
        )
        return [row.date for row in matched_df.select("date").distinct().collect()]

    @property
    def _buckets(self) -> int:
        return int(files.read_text(self.spark, f"{self.path}/_buckets"))

    def _hash(self) -> Column:
        """Hash the indexed columns, casting first as equal values of different types hash differently."""
        cast_columns = (
            col(name).cast(self.spec.field(name).type) for name in self.columns
        )
        return xxhash64(*cast_columns).alias("hash")

    def _distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate unless indexing by the unique key. A commit can be deployed many times a day."""
        return rows if tuple(self.columns) == self.spec.key else rows.distinct()

    def _entries_of(self, rows: DataFrame) -> DataFrame:
        return self._distinct(
            rows.select(self._hash(), day_of(self.spec.dated_by).alias("date"))
        )

    def _read(self, names: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _write(self, entries: DataFrame, path: str, num_buckets: int) -> None:
        bucketed_df = entries.withColumn("bucket", pmod("hash", lit(num_buckets)))
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "hash"
        )
        files.append(
            sorted_df.write.options(**_PARQUET_OPTIONS).partitionBy("bucket"), path
        )

    def _merge_small_files(self) -> None:
        """Compact small files. New files are written before old ones move, so no entry is ever missing."""
        sizes = files.file_sizes(self.spark, self.path, "bucket=*")
        small_files = [name for name, size in sizes.items() if size < _SMALL_FILE_BYTES]
        files_per_bucket = Counter(map(dirname, small_files))
        if small_files := [
            name for name in small_files if files_per_bucket[dirname(name)] > 1
        ]:
            self._write(self._read(small_files).distinct(), self.path, self._buckets)
            superseded_dir = self.folder.superseded_path()
            for name in small_files:
                files.move(
                    self.spark, f"{self.path}/{name}", f"{superseded_dir}/{name}"
                )
