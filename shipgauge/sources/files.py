"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any location that Spark can write to.
"""

from __future__ import annotations

import functools
import secrets
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_child(spark: SparkSession, folder: str, pattern: str = "*") -> bool:
    """Check whether ``folder`` exists and contains an entry matching the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path, glob_filter)) > 0


def _list_statuses(spark: SparkSession, folder: str) -> list[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map each ``subdir/file`` to its size in bytes, for subdirectories matching ``pattern``."""
    return {
        f"{name}/{status.getPath().getName()}": status.getLen()
        for name in list_children(spark, folder)
        if fnmatchcase(name, pattern)
        for status in _list_statuses(spark, f"{folder}/{name}")
    }


def append(writer: DataFrameWriter, path: str) -> None:
    """Append Parquet files to a directory."""
    # With the default attempt ID, this job would also commit files left behind by a killed job.
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    ).parquet(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target path must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source!r} to {target!r}")


def stored_columns(df: DataFrame) -> list[set[str]]:
    """Return the lowercase column names of the first and last Parquet input files.

    Only the file footers are read, so no Spark job is triggered.
    """
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    column_sets = []
    uri_cls = getattr(spark._jvm, "java.net.URI")
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    for index in {0, len(paths) - 1} if len(paths) else ():
        path = path_cls(uri_cls(paths[index]))
        try:
            footer = reader_cls.readFooter(spark._jsc.hadoopConfiguration(), path)
        except Py4JJavaError:
            # Defer corrupt file errors to the scan, so only jobs that read the file fail.
            continue
        schema = footer.getFileMetaData().getSchema()
        column_sets.append(
            {schema.getFieldName(i).lower() for i in range(schema.getFieldCount())}
        )
    return column_sets


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _create_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="shipgauge-")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors see and none takes with it.

    Only a session on a single machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_temp_dir()


def new_unique_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Generate a unique path under ``parent``, which defaults to the shared directory."""
    return f"{parent or get_shared_dir(spark)}/shipgauge_{purpose}_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class ScratchDir:
    """A directory for the intermediate results of one run."""

    spark: SparkSession
    path: str

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads the saved copy.

        Unlike a cache, the copy survives executor loss and is unaffected by later changes to the
        source tables.
        """
        path = new_unique_path(self.spark, "rows", self.path)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_observed(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, Column],
        keep: Column | None = None,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`save`, but also compute ``aggregates`` over all rows without an extra job.

        Only rows matching ``keep`` are saved. The aggregates are observed in the write tasks, whose
        metrics Spark counts only once even if a task is rerun.
        """
        observation = Observation()
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        return self.save(rows if keep is None else rows.filter(keep)), observation.get


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory, retaining the files for lazy evaluation."""
    return ScratchDir(rows.sparkSession, get_shared_dir(rows.sparkSession)).save(rows)


def create_persistent_scratch(spark: SparkSession, purpose: str) -> ScratchDir:
    """Return a new scratch directory under the shared directory, retained for lazy evaluation."""
    return ScratchDir(spark, new_unique_path(spark, purpose))


@contextmanager
def scratch_space(
    spark: SparkSession, parent: str | None = None, keep_on_failure: bool = False
) -> Iterator[ScratchDir]:
    """Yield a new scratch directory and delete it on exit. Readers of ``parent`` ignore it."""
    path = (
        f"{parent}/_scratch_{uuid.uuid4().hex}"
        if parent
        else new_unique_path(spark, "scratch")
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    keep = keep_on_failure
    try:
        yield ScratchDir(spark, path)
        keep = False
    finally:
        if not keep:
            fs.delete(hadoop_path, True)
