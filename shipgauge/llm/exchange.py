"""Shuffle large numbers of small records to their shards, batched into compressed messages.

One row per record would cost several times the bytes and the time. Batching only helps if each
message holds many records, so no task partitions its records more than ``FANOUT`` ways. With more
shards than that, records are first routed to a range of shards, where tasks merge and repartition
them. Each ``FANOUT``-fold increase in data adds one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shipgauge.llm import arrays, tasks

FANOUT = 8192
MESSAGE_SCHEMA = "shard int, kind string, parcel binary"


def _with_shard_field(dtype: np.dtype) -> np.dtype:
    return np.dtype([("shard", "i4"), ("record", dtype)])


@dataclass(frozen=True)
class Exchange:
    """Routes records to ``shards`` shards. ``layouts`` maps each record kind to its dtype."""

    shards: int
    layouts: Mapping[str, np.dtype]
    fanout: int

    @classmethod
    def to(
        cls, num_shards: int, words_per_record: int = 1, **dtypes: np.dtype
    ) -> Exchange:
        """Create an exchange, with a lower fanout when texts yield fewer records to fill messages."""
        return cls(num_shards, dtypes, max(FANOUT // words_per_record, 2))

    @property
    def _spans(self) -> list[int]:
        """The number of shards in a message's destination range before each shuffle."""
        num_shuffles = next(n for n in count(1) if self.fanout**n >= self.shards)
        stage_fanout = math.ceil(self.shards ** (1 / num_shuffles))
        return [stage_fanout**remaining for remaining in reversed(range(num_shuffles))]

    def send(self, kind: str, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Hash-partition ``records`` by their 64-bit ``keys`` into ``MESSAGE_SCHEMA`` rows."""
        shard_ids = arrays.splitmix64(np.ascontiguousarray(keys)) % self.shards
        return self._dealt(kind, records, shard_ids, self._spans[0])

    def deliver(
        self,
        messages_df: DataFrame,
        process_shard: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_shard`` to each shard's messages, which it can unpack with :meth:`open`."""
        for span, next_span in pairwise(self._spans):
            # Group by source partition so a retried task routes its records the same way, even if
            # it batches them differently.
            keyed_df = messages_df.withColumn("part", spark_partition_id() % span)
            relay = partial(self._relayed, span=next_span)
            messages_df = tasks.map_shards(
                keyed_df, self.shards, relay, MESSAGE_SCHEMA, by=("shard", "part")
            )
        return tasks.map_shards(messages_df, self.shards, process_shard, schema)

    def open(self, messages: pa.Table, kind: str) -> np.ndarray:
        return self._records(messages, kind, self.layouts[kind])

    def _records(self, messages: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
        rows = zip(messages["kind"].to_pylist(), messages["parcel"])
        return arrays.unpack_records(
            (payload for row_kind, payload in rows if row_kind == kind), dtype
        )

    def _dealt(
        self, kind: str, records: np.ndarray, shard_ids: np.ndarray, span: int
    ) -> pa.RecordBatch:
        range_ids = (shard_ids // span).astype(np.min_scalar_type(self.shards))
        order = np.argsort(range_ids, kind="stable")
        if span > 1:
            records = arrays.to_structured_array(
                _with_shard_field(records.dtype), shard_ids, records
            )
        records = records.take(order)
        bounds = arrays.run_bounds(range_ids[order])
        payloads = arrays.pack_records(
            records[start:end] for start, end in pairwise(bounds)
        )
        destinations = range_ids[order[bounds[:-1]]].astype(np.int32)
        columns = {
            "shard": destinations,
            "kind": pa.repeat(kind, len(payloads)),
            "parcel": payloads,
        }
        return pa.record_batch(columns)

    def _relayed(self, messages: pa.Table, span: int) -> pa.Table:
        """Repartition messages into narrower shard ranges, independent of their arrival order."""
        messages, batches = messages.sort_by("parcel"), []
        for kind, dtype in self.layouts.items():
            records = self._records(messages, kind, _with_shard_field(dtype))
            batches.append(self._dealt(kind, records["record"], records["shard"], span))
        return pa.Table.from_batches(batches)
