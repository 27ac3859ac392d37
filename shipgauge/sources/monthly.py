"""Incremental publishing of datasets partitioned by month.

Each partition has a fingerprint: its row count and the sum of its row hashes, both independent of
row order and file layout. Publishing compares the new fingerprints with the published ones, writes
only the changed partitions and swaps them in, for all datasets or none. Downstream tools can then
refresh just the partitions that have new files.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, xxhash64

from shipgauge.functions.times import period_start
from shipgauge.parallel import parallel_map
from shipgauge.sources import files
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.skipping import build_in_predicate
from shipgauge.sources.tables import PARTITION_COLUMNS

logger = logging.getLogger(__name__)

_MONTH_COLUMN = PARTITION_COLUMNS["month"]
_FINGERPRINTS_FILE = "_fingerprints"
# A row's partition directory name as Spark writes it, including the default for a null month.
_PARTITION_DIR_EXPR = f"concat('{_MONTH_COLUMN}=', coalesce(string({_MONTH_COLUMN}), '__HIVE_DEFAULT_PARTITION__'))"


def _row_hash(df: DataFrame) -> Column:
    """Hash the non-partition columns along with their null flags, since xxhash64 skips nulls."""
    columns = [df[name] for name in df.columns if name != _MONTH_COLUMN]
    return xxhash64(*columns, *(column.isNull() for column in columns))


def _fingerprints(df: DataFrame) -> dict[str, str]:
    """Return each partition's fingerprint. With one row per month, collecting them is safe."""
    fingerprint = concat_ws(":", count("*"), F.sum(_row_hash(df).cast("decimal(28,0)")))
    return dict(df.groupBy(expr(_PARTITION_DIR_EXPR)).agg(fingerprint).collect())


@dataclass(frozen=True)
class _MonthlyDataset:
    """A dataset to publish under ``output``. Its ``rows`` include the month partition column."""

    output: OutputFolder
    name: str
    rows: DataFrame

    def prepare(self, staging_dir: str) -> list[str]:
        """Write the changed data to ``staging_dir`` and return the relative paths to replace."""
        old_fingerprints = self._published()
        new_fingerprints = _fingerprints(self.rows) if old_fingerprints else {}
        if not new_fingerprints:
            self._write(staging_dir, self.rows, new_fingerprints)
            return [self.name]
        changed_partitions = sorted(
            {name for name, _ in old_fingerprints.items() ^ new_fingerprints.items()}
        )
        logger.info("%s: %d months changed", self.name, len(changed_partitions))
        self._write(
            staging_dir,
            self.rows.filter(
                build_in_predicate(_PARTITION_DIR_EXPR, changed_partitions)
            ),
            new_fingerprints,
        )
        return [
            f"{self.name}/{entry}"
            for entry in (*changed_partitions, _FINGERPRINTS_FILE)
        ]

    def _published(self) -> dict[str, str]:
        """Return the published partitions' fingerprints, or an empty dict if the schema changed.

        The first publish skips fingerprinting to avoid evaluating its rows twice, so the second
        computes those fingerprints from the published files.
        """
        spark = self.output.spark
        path = self.output.path(self.name)
        manifest = json.loads(
            files.read_text(spark, f"{path}/{_FINGERPRINTS_FILE}") or "{}"
        )
        if manifest.get("columns") != self.rows.schema.simpleString():
            return {}
        fingerprints = manifest["months"] or _fingerprints(
            spark.read.schema(self.rows.schema).parquet(path)
        )
        partitions = (
            name
            for name in files.list_children(spark, path)
            if name.startswith(_MONTH_COLUMN)
        )
        return {name: fingerprints.get(name, "unknown") for name in partitions}

    def _write(
        self, staging_dir: str, df: DataFrame, fingerprints: Mapping[str, str]
    ) -> None:
        spark = self.output.spark
        path = f"{staging_dir}/{self.name}"
        df.hint("rebalance", _MONTH_COLUMN).write.partitionBy(_MONTH_COLUMN).parquet(
            path
        )
        if not fingerprints and not files.has_child(spark, path, f"{_MONTH_COLUMN}=*"):
            # An empty dataset has no partitions, so write an empty file to give readers the schema.
            df.drop(_MONTH_COLUMN).limit(0).write.mode("append").parquet(path)
        manifest = {"columns": df.schema.simpleString(), "months": fingerprints}
        files.write_text(
            spark, f"{path}/{_FINGERPRINTS_FILE}", json.dumps(manifest, sort_keys=True)
        )


def publish_monthly_partitions(
    tables: Mapping[str, DataFrame],
    date_columns: Mapping[str, str],
    output: OutputFolder,
) -> dict[str, DataFrame]:
    """Incrementally publish each table, partitioned by the month of its column in ``date_columns``.

    Returns the tables read back from the output. Partitions that no longer have rows are dropped,
    and a table whose schema has changed is fully rewritten.
    """

    def stage_table(name: str) -> list[str]:
        with_month_df = tables[name].withColumn(
            _MONTH_COLUMN, period_start(date_columns[name], "month")
        )
        return _MonthlyDataset(output, name, with_month_df).prepare(staged.folder)

    with output.replacing() as staged:
        for names in parallel_map(output.spark, tables, stage_table).values():
            staged.names.extend(names)
    return {name: output.read_back(name, df) for name, df in tables.items()}
