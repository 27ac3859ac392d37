"""Run reports: ``(dimension, name, count)`` rows that a job writes to the warehouse.

Reports are tables rather than log lines because a per-repository breakdown is unbounded. A run is
identified by a timestamp or a streaming batch ID. Rerunning a timestamped run adds an ``attempt``
that covers only the remaining work and leaves earlier reports unchanged. A micro-batch is reported
exactly once, even if it is retried.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shipgauge.operators.frames import unpivot_values, union_all_by_name
from shipgauge.sources import files
from shipgauge.sources.warehouse import Warehouse


def entries_from_metrics(dimension: str, metrics: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one report row per column."""
    values = {name: col(name).cast("bigint") for name in metrics.columns}
    entries = unpivot_values(values, "name", "count")
    return metrics.select(lit(dimension).alias("dimension"), entries)


def entries_from_counts(
    spark: SparkSession, dimension: str, counts: Mapping[str, int]
) -> DataFrame:
    """Build report rows from counts already on the driver."""
    columns = (lit(count).alias(name) for name, count in counts.items())
    return entries_from_metrics(
        dimension, spark.range(1, numPartitions=1).select(*columns)
    )


def entries_from_skip_counts(
    spark: SparkSession, skip_counts: Mapping[str, int]
) -> DataFrame:
    """Build a report row for each collector filter that dropped at least one node."""
    return entries_from_counts(spark, "skipped", skip_counts).filter(col("count") > 0)


def save_report_rows(
    warehouse: Warehouse, job: str, run_id: datetime | int, df: DataFrame
) -> DataFrame:
    """Write a DataFrame with any schema as a run report and read it back."""
    run_label = f"{run_id:%Y%m%dT%H%M%S}" if isinstance(run_id, datetime) else run_id
    path = warehouse.numbered_path(f"reports/{job}/run={run_label}/attempt=")
    df.write.parquet(path)
    return warehouse.spark.read.schema(df.schema).parquet(path)


def write_report(
    warehouse: Warehouse, job: str, run_id: datetime | int, *sections: DataFrame
) -> None:
    """Write the ``(dimension, name, count)`` rows of all ``sections`` as a run report."""
    entries = union_all_by_name(sections).select("dimension", "name", "count")
    save_report_rows(warehouse, job, run_id, entries.hint("rebalance"))


def _staged_report_path(warehouse: Warehouse, job: str, batch_id: int) -> str:
    return warehouse.path(f"_staging/{job}_report_{batch_id}")


def _batch_report_path(warehouse: Warehouse, job: str, batch_id: int) -> str:
    return warehouse.path(f"reports/{job}/run={batch_id}/attempt=1")


def stage_report(
    warehouse: Warehouse, job: str, batch_id: int, *sections: DataFrame
) -> None:
    """Stage a batch's report. Only the first attempt sees all changes, so retries keep its report."""
    spark = warehouse.spark
    staged_path = _staged_report_path(warehouse, job, batch_id)
    if files.exists(spark, staged_path) or files.exists(
        spark, _batch_report_path(warehouse, job, batch_id)
    ):
        return
    entries = union_all_by_name(sections).select("dimension", "name", "count")
    temp_path = files.new_unique_path(spark, "report", warehouse.path("_staging"))
    entries.hint("rebalance").write.parquet(temp_path)
    files.move(spark, temp_path, staged_path)


def publish_report(warehouse: Warehouse, job: str, batch_id: int) -> None:
    """Publish the staged report of a committed batch."""
    if files.exists(
        warehouse.spark, staged_path := _staged_report_path(warehouse, job, batch_id)
    ):
        files.move(
            warehouse.spark, staged_path, _batch_report_path(warehouse, job, batch_id)
        )


def read_reports(warehouse: Warehouse, job: str) -> DataFrame:
    """Read all of a job's reports, partitioned by ``run`` and ``attempt``."""
    return warehouse.spark.read.parquet(warehouse.path(f"reports/{job}"))
