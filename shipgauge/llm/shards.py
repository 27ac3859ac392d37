"""Search every shard of a corpus with every query in a set, in a single job.

Each shard or query block is a row whose ``parcel`` column holds the payload: a compressed Arrow
table of bounded size. A task indexes each of its shards once, then searches it block by block.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from shipgauge.llm import tasks
from shipgauge.llm.workers import begin_task, release_memory

SearchFn = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

_BLOCK_BYTES_PER_TASK = 32 << 20
_MIN_TASKS_PER_CORE = 4
_PAYLOAD_PARQUET_CONF = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.block.row.count.limit": "1",
}


def serialize_payload(rows: pa.RecordBatch) -> pa.Array:
    """Serialize ``rows`` to compressed Arrow IPC, returned as a single-element binary array."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def opened(parcel: pa.Buffer | bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel, options=options).read_next_batch()


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int, max_rows: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``size`` bytes or ``max_rows``, whichever is smaller."""
    buffer, buffer_bytes = [], 0.0
    for batch in batches:
        row_bytes = max(batch.nbytes / max(len(batch), 1), size / max_rows)
        while len(batch):
            buffer.append(batch.slice(0, math.ceil((size - buffer_bytes) / row_bytes)))
            batch = batch.slice(len(buffer[-1]))
            buffer_bytes = buffer_bytes + len(buffer[-1]) * row_bytes
            if buffer_bytes >= size:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0.0
    if buffer:
        yield pa.concat_batches(buffer)


def to_payloads(rows: DataFrame, size: int, max_rows: float = math.inf) -> DataFrame:
    """Batch ``rows`` with :func:`rebatch` and serialize each batch, without a shuffle."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, size, max_rows):
            yield pa.record_batch({"parcel": serialize_payload(batch)})

    tasks.distribute_package(rows.sparkSession)
    return rows.mapInArrow(serialize_batches, "parcel binary")


def use_small_buffers(
    spark: SparkSession, batch_bytes: int = 1 << 20
) -> AbstractContextManager[None]:
    """Limit Arrow batches to about ``batch_bytes`` and disable vectored Parquet reads.

    Spark copies whole batches and vectored reads to off-heap buffers that are not freed promptly.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
        "parquet.hadoop.vectored.io.enabled": "false",
    }
    return tasks.configured(spark, settings)


def use_payload_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Write each payload to its own row group, without recompression, so it can be read alone.

    By default, Parquet would put up to 100 payloads in one page and buffer that page off-heap.
    """
    return tasks.configured(spark, _PAYLOAD_PARQUET_CONF)


def search_shards(
    shards: DataFrame,
    blocks: DataFrame,
    build_search: Callable[[pa.RecordBatch], SearchFn],
    schema: str,
) -> DataFrame:
    """Build a search function for each shard and run it on every query block.

    Both inputs must be materialized. If the blocks total at most ``MAX_BROADCAST_BYTES``, they are
    broadcast and the shards are searched in place. Otherwise, each task reads some shards and a
    bounded subset of the blocks from their files. Neither side is ever shuffled.
    """
    spark = shards.sparkSession
    job_id = uuid.uuid4().hex
    tasks.distribute_package(spark)

    def search_with_broadcast(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        begin_task(job_id)
        for shard in (payload for batch in batches for payload in batch["parcel"]):
            search = build_search(opened(shard.as_buffer()))
            for block in broadcast_blocks.value:
                yield from search(opened(block))
            del search
            release_memory()

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_task(job_id)
        search, current_shard = None, None
        for shard, block in (pair for batch in batches for pair in zip(*batch.columns)):
            if (payload := shard.as_py()) != current_shard:
                search, current_shard = None, payload
                search = build_search(opened(current_shard))
            yield from search(opened(block.as_buffer()))
            release_memory()
        del search
        release_memory()

    if tasks.is_broadcastable(blocks, octet_length("parcel")):
        payloads = blocks.select("parcel").toArrow()["parcel"].to_pylist()
        broadcast_blocks = spark.sparkContext.broadcast(payloads)
        return shards.select("parcel").mapInArrow(search_with_broadcast, schema)
    return _cross_join_blocks(shards, blocks).mapInArrow(search_pairs, schema)


def _cross_join_blocks(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair every ``shard`` with every ``block``. Each task buffers blocks and streams shards."""
    spark = shards.sparkSession
    block_bytes = blocks.agg(F.sum(octet_length("parcel"))).first()[0] or 1
    block_partitions = math.ceil(block_bytes / _BLOCK_BYTES_PER_TASK)
    target_tasks = max(
        shards.count(), _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The join runs one task per partition pair, so use fewer shard partitions as the blocks grow.
    shard_partitions = math.ceil(
        tasks.task_count(spark, target_tasks) / block_partitions
    )
    streamed = shards.select(col("parcel").alias("shard")).coalesce(shard_partitions)
    buffered = blocks.select(col("parcel").alias("block")).coalesce(block_partitions)
    return streamed.crossJoin(buffered.hint("shuffle_replicate_nl"))
