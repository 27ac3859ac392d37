"""Fault injection helpers that simulate a node failure at a chosen write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, SparkSession

from shipgauge.sources import files


class SimulatedCrash(Exception):
    """The simulated stop."""


@contextmanager
def stopped_at(
    table: str, after_writing: bool = False, is_lost: bool = True
) -> Iterator[None]:
    """Inject a crash just before or after the first write to ``table`` and assert the block fails.

    Moving a file into the table counts as a write. If ``is_lost`` is true, later moves into or
    out of the table also fail, so the job cannot roll back.
    """
    write = DataFrameWriter.parquet
    move = files.move
    crashes = []
    suffixes = (f"/{table}", f"/{table}.parquet")

    def run_with_fault(action: Callable[[], None], is_target: bool) -> None:
        if after_writing or not is_target:
            action()
        if is_target:
            crashes.append(SimulatedCrash(f"simulated stop at {table}"))
            raise crashes[-1]

    def patched_write(writer: DataFrameWriter, path: str) -> None:
        run_with_fault(lambda: write(writer, path), path.endswith(suffixes))

    def patched_move(spark: SparkSession, source: str, target: str) -> None:
        moves_out, moves_in = (
            any(f"{s}/" in f"{p}/" for s in suffixes) for p in (source, target)
        )
        if crashes and is_lost and (moves_out or moves_in):
            raise crashes[0]
        is_target = moves_in and "/_superseded/" not in target and not crashes
        run_with_fault(lambda: move(spark, source, target), is_target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_write)
        patch.setattr(files, "move", patched_move)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="simulated stop"
        ):
            yield
