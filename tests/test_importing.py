"""Tests for import writes, rejected rows and scan counts, using synthetic data."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shipgauge.jobs import importing, quarantine
from shipgauge.jobs.storing import import_history
from shipgauge.schemas import DEPLOYMENT_FEED, DEPLOYMENTS
from tests.comparing import values
from tests.records import at, deployment, create_df, to_observations, write_input_tables


def run_import(warehouse, feed):
    feed_df = create_df(warehouse.spark, DEPLOYMENT_FEED, feed)
    return importing.import_with_defaults(
        warehouse, {DEPLOYMENTS: feed_df}, at("03-01")
    )


def collect_quarantined_rows(warehouse):
    rejected_df = warehouse.read(quarantine.rejected_imports_spec(DEPLOYMENTS))
    return values(rejected_df, "observation_id", "violations")


@pytest.fixture
def inspect_refused(warehouse, monkeypatch, nothing_is_small):
    """Provide a helper that imports a feed and returns ``inspect(rejected_df)``."""

    def run(feed, inspect):
        results = []

        def capture_rejected(_warehouse, _spec, rejected_df):
            results.append(inspect(rejected_df))

        monkeypatch.setattr(importing, "set_aside_imports", capture_rejected)
        run_import(warehouse, feed)
        return results[0]

    return run


def test_rejected_rows_are_identified_in_one_pass(inspect_refused):
    feed = to_observations(deployment(), deployment(status="FAILURE"), deployment(None))
    plan = inspect_refused(
        feed, lambda df: df._jdf.queryExecution().executedPlan().toString()
    )
    # The incoming, existing and new rows are each scanned once.
    assert plan.count("FileScan") == 3 and "LeftAnti" not in plan


@pytest.mark.parametrize("deployment_id", ["D1", None])
def test_skewed_key_duplicates_are_spread_across_tasks(
    inspect_refused, configure, deployment_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    first, duplicate = to_observations(
        deployment(), deployment(deployment_id, status="FAILURE")
    )
    partition_sizes = inspect_refused(
        [first, *[duplicate] * 8_000],
        lambda df: values(df.groupBy(spark_partition_id()).count(), "count"),
    )
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 4_000


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_handles_nulls_duplicate_rows_and_duplicate_ids(
    warehouse, tmp_path, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    history = [deployment("old", status=None)] * 2
    import_history(
        warehouse,
        write_input_tables(tmp_path / "in", {DEPLOYMENTS: history}),
        [DEPLOYMENTS],
    )
    observations = [
        (1, deployment("old", status=None)),
        (2, deployment("old")),
        (3, deployment("mended", commit_sha=None)),
        (4, deployment("mended", status=None)),
        (5, deployment("mended", status=None)),
        (6, deployment(None)),
        (7, deployment("never valid", environment="x" * 51)),
        (8, deployment("tied")),
        (8, deployment("tied", status="FAILURE")),
        (9, deployment("")),
        (None, deployment("", status="ERROR")),
    ]
    feed = [
        row | {"observation_id": observation_id} for observation_id, row in observations
    ]
    for expected_count in (3, 0):
        assert run_import(warehouse, feed * 2) == {"deployments": expected_count}
        assert values(warehouse.read(DEPLOYMENTS), "deployment_id", "status") == [
            ("", "ERROR"),
            ("mended", None),
            ("old", None),
            ("old", None),
            ("tied", "FAILURE"),
        ]
        assert collect_quarantined_rows(warehouse) == [
            (2, ["duplicate_key"]),
            (3, ["null:commit_sha"]),
            (6, ["null:deployment_id"]),
            (7, ["too_long:environment"]),
            (8, ["duplicate_key"]),
            (9, ["duplicate_key"]),
        ]


def test_import_with_no_valid_rows(warehouse, nothing_is_small):
    assert run_import(warehouse, []) == {"deployments": 0}
    assert collect_quarantined_rows(warehouse) == []
    assert run_import(warehouse, to_observations(deployment(None))) == {
        "deployments": 0
    }
    assert collect_quarantined_rows(warehouse) == [(1, ["null:deployment_id"])]
