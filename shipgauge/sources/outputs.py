"""Output directories, where each run either overwrites earlier results or writes a new version."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shipgauge.sources import files, swaps

logger = logging.getLogger(__name__)

_MARKER_FILE = "_shipgauge"


@dataclass(frozen=True)
class StagedOutput:
    """A staging ``folder`` for new outputs, and the ``names`` of the outputs they replace."""

    folder: str
    names: list[str]


class OutputFolder:
    """An output directory managed exclusively by this library.

    It must be new, be empty, or contain the marker file from an earlier run. A mistyped path
    therefore fails instead of overwriting unrelated files.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not str(root).strip():
            raise ValueError("the output location is blank")
        self.spark, self.root = spark, str(root)
        if not files.exists(spark, self.path(_MARKER_FILE)):
            if files.has_child(spark, self.root):
                raise FileExistsError(
                    f"{self.root!r} holds files that shipgauge did not write"
                )
            files.write_text(spark, self.path(_MARKER_FILE))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def numbered_path(self, prefix: str) -> str:
        """Return the path for ``prefix`` with the first unused numeric suffix."""
        paths = (self.path(f"{prefix}{number}") for number in count(1))
        return next(path for path in paths if not files.exists(self.spark, path))

    def next_version(self) -> OutputFolder:
        """Create the next versioned subdirectory for a run's outputs: ``v1``, ``v2`` and so on."""
        version = OutputFolder(self.spark, self.numbered_path("v"))
        logger.info("writing to %s", version.root)
        return version

    def superseded_path(self) -> str:
        """Return a unique backup path for replaced files. Nothing reads it after the run ends."""
        return files.new_unique_path(self.spark, "run", self.path("_superseded"))

    @contextmanager
    def replacing(self, names: Iterable[str] = ()) -> Iterator[StagedOutput]:
        """Yield a staging area and commit its named outputs together on exit.

        The block may add more names. If it raises, the existing outputs are left unchanged.
        """
        swaps.roll_back_swap(self.spark, self.root)
        with files.scratch_space(
            self.spark, self.root, keep_on_failure=True
        ) as scratch:
            yield (staged := StagedOutput(scratch.path, list(names)))
            superseded_dir = self.superseded_path()
            swaps.swap_entries(
                self.spark, self.root, staged.names, scratch.path, superseded_dir
            )

    def read_back(self, name: str, df: DataFrame) -> DataFrame:
        """Read the output ``name`` using the schema and column order of its source ``df``."""
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the output ``name`` with ``df`` and read it back."""
        with self.replacing([name]) as staged:
            df.write.parquet(f"{staged.folder}/{name}")
        return self.read_back(name, df)
