"""Tests that publishing rewrites only the monthly partitions that changed."""

from pathlib import Path

import pytest
from pyspark.sql.functions import upper
from shipgauge.sources.monthly import publish_monthly_partitions
from shipgauge.sources.outputs import OutputFolder
from tests.comparing import assert_matches_sql, assert_same_rows, list_data_files
from tests.faults import stopped_at
from tests.records import at, deployment, incident, pull_request, table

JANUARY = at("01-31 23:00")
FEBRUARY = at("02-01 01:00")
MARCH = at("03-10")
ROWS = [(JANUARY, "a", None), (FEBRUARY, "b", "c"), (MARCH, "d", "e"), (None, "f", "g")]


def list_published_files(root):
    paths = (Path(path).relative_to(root) for path in list_data_files(root))
    return {path for path in paths if not path.parts[0].startswith("_")}


def get_partition_dirs(paths):
    return {str(path.parent).replace("period_month=", "") for path in paths}


def publish(spark, root, rows, transform=lambda df: df):
    input_df = transform(
        table(spark, "time timestamp_ntz, one string, other string", rows)
    )
    written = publish_monthly_partitions(
        {"rows": input_df}, {"rows": "time"}, OutputFolder(spark, root)
    )
    assert_same_rows(written["rows"], input_df)


@pytest.mark.parametrize(
    ("rows", "month"),
    [
        ([(JANUARY, None, "a"), *ROWS[1:]], "2024-01-01"),
        ([*ROWS, ROWS[1], ROWS[1]], "2024-02-01"),
        ([*ROWS[:2], ROWS[3]], "2024-03-01"),
        ([*ROWS[::-1], (at("04-01"), "h", "i")], "2024-04-01"),
        ([*ROWS, (None, "h", "i")], "__HIVE_DEFAULT_PARTITION__"),
    ],
    ids=["null moves", "row repeats", "month goes", "month comes", "no month"],
)
def test_only_changed_partition_is_rewritten(spark, tmp_path, rows, month):
    publish(spark, tmp_path, ROWS)
    files_before = list_published_files(tmp_path)
    publish(spark, tmp_path, rows)
    assert get_partition_dirs(files_before ^ list_published_files(tmp_path)) == {
        f"rows/{month}"
    }


def test_publish_handles_empty_input_reload_and_schema_change(spark, tmp_path):
    for rows in (ROWS, [], ROWS):
        publish(spark, tmp_path, rows)
        assert spark.read.parquet(str(tmp_path / "rows")).count() == len(rows)
    publish(spark, tmp_path, ROWS, lambda df: df.withColumnRenamed("one", "renamed"))


def test_missing_partition_is_rewritten(spark, tmp_path):
    for _ in range(2):
        publish(spark, tmp_path / "output", ROWS)
    (tmp_path / "output/rows/period_month=2024-03-01").rename(tmp_path / "elsewhere")
    publish(spark, tmp_path / "output", ROWS)


@pytest.mark.parametrize("is_lost", [False, True])
def test_interrupted_publish_rolls_back_without_affecting_next_run(
    spark, tmp_path, is_lost
):
    def uppercase_column(df):
        return df.withColumn("one", upper("one"))

    publish(spark, tmp_path, ROWS)
    files_before = list_published_files(tmp_path)
    with stopped_at("period_month=2024-02-01", after_writing=True, is_lost=is_lost):
        publish(spark, tmp_path, ROWS, uppercase_column)
    assert is_lost or list_published_files(tmp_path) == files_before
    publish(spark, tmp_path, ROWS)
    assert list_published_files(tmp_path) == files_before
    publish(spark, tmp_path, ROWS, uppercase_column)
