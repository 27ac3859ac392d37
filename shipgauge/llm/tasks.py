"""Helpers for distributing corpus operators' work and materializing intermediate results."""

from __future__ import annotations

import io
import math
import re
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from shipgauge.llm.arrays import text_slices
from shipgauge.llm.workers import begin_task, release_memory
from shipgauge.operators.skew import salted_lookup_join
from shipgauge.sources import files

MAX_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 32
_MOST_TASKS = 100_000
_MIN_FILL_RATIO = 1 / 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONTEXTS_WITH_PACKAGE: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    context = spark.sparkContext
    if context in _CONTEXTS_WITH_PACKAGE:
        return
    package = Path(__file__).parents[1]
    if package.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = files.new_unique_path(spark, "library") + ".zip"
        files.write_bytes(spark, path, archive.getvalue())
        context.addPyFile(files.qualify_path(spark, path))
    _CONTEXTS_WITH_PACKAGE.add(context)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def enable_settings(
    spark: SparkSession, *settings: str
) -> AbstractContextManager[None]:
    """Temporarily enable boolean session settings."""
    return configured(spark, dict.fromkeys(settings, "true"))


def retry_indeterminate_stages(spark: SparkSession) -> AbstractContextManager[None]:
    """Rerun downstream stages if recomputing a lost task's output gives a different result."""
    prefix = "spark.sql.shuffle.orderIndependentChecksum"
    return enable_settings(
        spark, f"{prefix}.enabled", f"{prefix}.enableFullRetryOnMismatch"
    )


def stored(rows: DataFrame, scratch: files.ScratchDir | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, release their shuffle files and read them back.

    Without ``scratch``, the data is retained so that lazily evaluated results can still read it.
    """
    with enable_settings(rows.sparkSession, _SHUFFLE_CLEANUP_KEY):
        return scratch.save(rows) if scratch else files.checkpointed(rows)


def materialize_with_metrics(
    rows: DataFrame, aggregates: Mapping[str, Column], scratch: files.ScratchDir
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` like :func:`stored`, computing ``aggregates`` in the same pass."""
    with enable_settings(rows.sparkSession, _SHUFFLE_CLEANUP_KEY):
        return scratch.save_observed(rows, aggregates)


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def total_text_bytes(rows: DataFrame, name: str = "text") -> int:
    return rows.agg(F.sum(octet_length(name))).first()[0] or 0


def shard_count(spark: SparkSession, amount: float, per_shard: float) -> int:
    """Return the number of shards to use for ``amount``.

    Uses at least one shard per shuffle partition, unless that would make the shards too small.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_shards = amount / per_shard
    return max(
        math.ceil(min_shards),
        min(partitions, math.ceil(min_shards / _MIN_FILL_RATIO)),
        1,
    )


def task_count(spark: SparkSession, shards: int) -> int:
    """Return the task count: one per shard, up to a cap beyond which tasks process several."""
    return min(
        shards, max(_MOST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def select_columns_like(reference: DataFrame, rows: DataFrame) -> DataFrame:
    """Select the columns of ``reference`` from ``rows``, in order, escaping special characters."""
    return rows.select(*(f"`{name.replace('`', '``')}`" for name in reference.columns))


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    text: str = "text",
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Apply ``func`` to slices of ``rows`` that hold about ``slice_bytes`` of text each."""
    job_id = uuid.uuid4().hex

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task(job_id)
        for batch in batches:
            for batch_slice in text_slices(batch, text, slice_bytes):
                yield from func(batch_slice)
            release_memory()

    distribute_package(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    columns: str,
    text: str = "text",
) -> DataFrame:
    """Add or replace ``columns`` (a DDL string) by calling ``compute`` on slices of ``rows``."""
    new_fields = StructType.fromDDL(columns)
    new_names = {name.lower() for name in new_fields.names}
    retained_indices = [
        i for i, name in enumerate(rows.columns) if name.lower() not in new_names
    ]
    # Spark would parse a dotted column name as a nested field path when passing it to Python.
    sanitized = rows.toDF(
        *(re.sub("[.`]", f"_{i}_", name) for i, name in enumerate(rows.columns))
    )
    schema = StructType([*(sanitized.schema[i] for i in retained_indices), *new_fields])

    def append_columns(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [*batch.select(retained_indices).columns, *compute(batch)],
            names=schema.names,
        )

    result = map_texts(sanitized, append_columns, schema, text)
    return result.toDF(*(rows.columns[i] for i in retained_indices), *new_fields.names)


def map_shards(
    rows: DataFrame,
    shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    by: Sequence[str] = ("shard",),
) -> DataFrame:
    """Apply ``func`` to each ``by`` group. The caller must ensure group sizes are bounded."""
    job_id = uuid.uuid4().hex

    def process_group(table):
        begin_task(job_id)
        release_memory()
        return func(table)

    distribute_package(rows.sparkSession)
    partitioned = rows.repartition(task_count(rows.sparkSession, shards), *by)
    return partitioned.groupBy(*by).applyInArrow(process_group, schema)


def is_broadcastable(df: DataFrame, row_bytes: Column | int = 16) -> bool:
    """Return whether ``df`` fits in ``MAX_BROADCAST_BYTES``. Runs a job to estimate its size."""
    total_bytes = df.agg(
        F.sum(lit(row_bytes).cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_bytes: Column | int = 16,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join wide ``rows`` to a narrow, cheap-to-read ``lookup``, avoiding a shuffle if possible.

    The lookup table is sized using ``row_bytes`` and broadcast if within ``MAX_BROADCAST_BYTES``.
    Otherwise both sides are shuffled, and skewed keys are salted with the ``spread_by`` columns.
    """
    if is_broadcastable(lookup, row_bytes):
        return rows.join(broadcast(lookup), list(on), how)
    if spread_by:
        return salted_lookup_join(rows, lookup, on, spread_by, how)
    return rows.join(lookup, list(on), how)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row with the longest text for each ``doc_id``. Only duplicate ids are shuffled."""
    id_counts = documents.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = stored(id_counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return documents
    unique_docs, duplicate_docs = (
        select_columns_like(
            documents,
            join_lookup(documents, duplicate_ids, ["doc_id"], how, row_bytes=8),
        )
        for how in ("anti", "semi")
    )
    sort_key = struct(length(text_or_empty()), xxhash64(to_json(struct("*"))))
    longest = duplicate_docs.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return unique_docs.union(longest.select("row.*"))
