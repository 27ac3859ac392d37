"""Run multiple streams through one ``foreachBatch`` function with a shared checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shipgauge.operators.frames import union_all_by_name
from shipgauge.schemas import TableSpec
from shipgauge.sources.warehouse import Warehouse

POLL_INTERVAL = "5 minutes"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of unioned streams. Each row has a struct per table; only one is non-null."""

    number: int
    arrived: DataFrame

    def rows(self, table: TableSpec) -> DataFrame:
        """Return this batch's rows for ``table``."""
        return self.arrived.filter(col(table.name).isNotNull()).select(
            f"{table.name}.*"
        )


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"5 minutes"``, or ``availableNow`` for ``None``."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start(
    warehouse: Warehouse,
    name: str,
    streams: Mapping[TableSpec, DataFrame],
    process_batch: Callable[[MicroBatch], None],
    every: str | None,
) -> StreamingQuery:
    """Start one query over all ``streams``, so that the warehouse has a single writer.

    The checkpoint is stored in the warehouse to keep it consistent with the tables. Its path is
    built from ``name`` and the names of the streamed tables.
    """
    tables = sorted(streams, key=lambda table: table.name)
    unioned_df = union_all_by_name(
        streams[table].select(struct("*").alias(table.name)) for table in tables
    )
    writer = unioned_df.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(MicroBatch(batch_id, df))
    )
    checkpoint = warehouse.path(
        "-".join([f"checkpoints/{name}", *(t.name for t in tables)])
    )
    return with_trigger(writer, every).start(checkpointLocation=checkpoint)
