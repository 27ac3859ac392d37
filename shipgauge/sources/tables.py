"""Table readers. A data directory stores each table as ``<name>.parquet``, a file or a directory.

Raw responses may instead be landed as JSON Lines with the same columns, under ``<name>.jsonl``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipgauge.functions.times import as_utc
from shipgauge.schemas import RAW_TABLES, OBSERVATION_ORDER_TYPE, SchemaError, TableSpec
from shipgauge.sources import files
from shipgauge.sources.swaps import require_no_pending_swap

# The partition column for each warehouse grain.
PARTITION_COLUMNS = {"month": "period_month", "day": "period_day"}

_STREAM_OPTIONS = {
    "mode": "FAILFAST",
    # By default Spark would ignore a file that lands with a modification time over a week old.
    "maxFileAge": "36500d",
    # Split a backlog into several micro-batches so that an interruption does not lose all progress.
    "maxBytesPerTrigger": 256 * 2**30,
}


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def _resolve_storage(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[str, str]:
    """Return a table's path relative to ``data_dir`` and its file format."""
    if spec in RAW_TABLES and files.exists(spark, f"{data_dir}/{spec.name}.jsonl"):
        if files.exists(spark, table_path(data_dir, spec)):
            raise ValueError(
                f"{data_dir!r} holds {spec.name} both as Parquet and as JSON lines"
            )
        return f"{spec.name}.jsonl", "json"
    return f"{spec.name}.parquet", "parquet"


def get_partition_start(value: date, grain: str) -> date:
    """Return the start date of the partition containing a date or timestamp."""
    day = as_utc(value).date() if isinstance(value, datetime) else value
    return day.replace(day=1) if grain == "month" else day


def _require_columns(df: DataFrame, spec: TableSpec) -> None:
    """Raise on missing columns, which an explicit schema would read as null. Provenance is optional."""
    required_columns = [
        field.name for field in spec.fields if field.type != OBSERVATION_ORDER_TYPE
    ]
    for stored_columns in files.stored_columns(df):
        if missing := [name for name in required_columns if name not in stored_columns]:
            raise SchemaError(f"{spec.name} lacks these columns: {', '.join(missing)}")


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, since: date | None = None
) -> DataFrame:
    """Read a table with its declared schema, without inference. Raise if it is partially written.

    ``since`` is the earliest date the caller needs. It only prunes older warehouse partitions, so
    the caller must still filter the rows.
    """
    require_tables(spark, data_dir, [spec])
    name, file_format = _resolve_storage(spark, data_dir, spec)
    df = spark.read.load(f"{data_dir}/{name}", file_format, spec.ddl, mode="FAILFAST")
    require_no_pending_swap(spark, f"{data_dir}/{name}")
    if file_format == "parquet":
        _require_columns(df, spec)
    for grain, column in PARTITION_COLUMNS.items():
        if since and column in df.columns:
            df = df.filter(col(column) >= get_partition_start(since, grain).isoformat())
    return df.select(spec.columns)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec, since: date | None = None
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec, since) for spec in specs]


def read_stream(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table as a stream that picks up new files, after validating the existing ones."""
    read_table(spark, data_dir, spec)
    name, file_format = _resolve_storage(spark, data_dir, spec)
    # The file source accepts a single file only when its path is a glob pattern.
    pattern = f"{data_dir}/{{{name}}}"
    stream_df = spark.readStream.load(pattern, file_format, spec.ddl, **_STREAM_OPTIONS)
    return stream_df.select(spec.columns)


def has_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    name, _ = _resolve_storage(spark, data_dir, spec)
    return files.exists(spark, f"{data_dir}/{name}")


def require_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> None:
    """Raise ``FileNotFoundError`` if any of the tables is missing."""
    if missing := [spec.name for spec in specs if not has_table(spark, data_dir, spec)]:
        raise FileNotFoundError(
            f"{data_dir!r} lacks these tables: {', '.join(missing)}"
        )


def check_schema(spark: SparkSession, data_dir: str, spec: TableSpec) -> None:
    """Raise on missing columns or type mismatches, which an explicit schema alone would not catch."""
    stored_types = dict(spark.read.parquet(table_path(data_dir, spec)).dtypes)
    mismatches = [
        f"{field.name} should be {field.type} but is {stored_types.get(field.name, 'missing')}"
        for field in spec.fields
        if stored_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaError(f"{spec.name}: {'; '.join(mismatches)}")
