"""Tests that live version history is the same with and without skew handling (synthetic data)."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from shipgauge.operators import versions
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.skew import is_hot_key
from shipgauge.plans.versions import live_version_history
from shipgauge.plans.versions_sql import LIVE_VERSION_HISTORY
from shipgauge.schemas import DEPLOYMENTS
from shipgauge.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.records import NOON, deployment, create_df, write_input_tables


def hours_after_noon(hours):
    return None if hours is None else NOON + timedelta(hours=hours)


def build_deployment_timeline(events, **overrides):
    return [
        deployment(name, commit_sha=sha, created_at=hours_after_noon(h), **overrides)
        for name, sha, h in events
    ]


@pytest.fixture(params=["short", "crowded"])
def history_of(request, spark, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(versions, "_MAX_WINDOW_ROWS", 0)
    return lambda rows: versions.live_version_history(
        create_df(spark, DEPLOYMENTS, rows)
    )


def test_short_timelines_are_shuffled_once(spark, awkward_data, nothing_is_small):
    history_df = versions.live_version_history(
        read_table(spark, awkward_data, DEPLOYMENTS)
    )
    plan = history_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


def test_skewed_timelines_are_shuffled_by_commit_once(spark, monkeypatch, configure):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(versions, "_MAX_WINDOW_ROWS", 10)
    rows = build_deployment_timeline((f"D{n}", f"{n % 20}", n) for n in range(40))
    history_df = versions.live_version_history(create_df(spark, DEPLOYMENTS, rows))
    plan = history_df._jdf.queryExecution().executedPlan().toString()
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\((.*)\)", plan)
    assert "Join" not in plan and sum("commit_sha" in key for key in shuffle_keys) == 1
    # Each of the two timeline passes shuffles both its rows and its hourly aggregates.
    assert sum("_hour" in key for key in shuffle_keys) == 4
    assert values(history_df.filter("rollback"), "deployment_id") == ["D20"]


def test_hot_commit_bypasses_window_functions(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    window_inputs = []
    original_fn = versions._with_debuts
    monkeypatch.setattr(
        versions, "_with_debuts", lambda df: window_inputs.append(df) or original_fn(df)
    )
    rng = random.Random(3)
    rows = build_deployment_timeline(
        (f"D{n}", rng.choice("AAAAABCD"), rng.randrange(200)) for n in range(1_600)
    )
    data_dir = write_input_tables(tmp_path, {DEPLOYMENTS: rows})
    assert_matches_sql(
        live_version_history(spark, data_dir), LIVE_VERSION_HISTORY, data_dir
    )
    assert values(union_all_by_name(window_inputs).select("commit_sha").distinct()) == [
        "B",
        "C",
        "D",
    ]


def test_handles_mix_of_skewed_and_short_timelines(spark, tmp_path, nothing_is_small):
    rng = random.Random(1)
    rows = [
        deployment(
            f"D{n}",
            repository="acme/mono" if n % 3 == 0 else f"acme/{n % 40}",
            commit_sha=rng.choice("AABCD"),
            created_at=hours_after_noon(rng.randrange(200)),
        )
        for n in range(3_000)
    ]
    data_dir = write_input_tables(tmp_path, {DEPLOYMENTS: rows})
    assert_matches_sql(
        live_version_history(spark, data_dir), LIVE_VERSION_HISTORY, data_dir
    )

    materialized_dfs = []
    versions.live_version_history(
        create_df(spark, DEPLOYMENTS, rows),
        lambda df: materialized_dfs.append(df) or df,
    )
    assert values(materialized_dfs[0].select("repository").distinct()) == ["acme/mono"]


def test_detects_hot_keys_by_row_fraction_or_row_count(spark):
    row_id = col("id")
    key = when(row_id < 8_000, -1).when(row_id < 8_300, -2).otherwise(row_id)
    df = spark.range(40_000).select(key.alias("key"))
    for max_rows, expected_keys in ((10_000, [-1]), (200, [-2, -1])):
        hot_df = df.filter(is_hot_key(df, ["key"], max_rows) & (col("key") < 0))
        assert values(hot_df.distinct()) == expected_keys


def test_handles_nulls_and_duplicate_rows(history_of):
    null_sha_events = [
        ("1", None, 0),
        ("2", "A", 1),
        ("3", None, 2),
        ("4", "A", 3),
        ("5", "B", 4),
    ]
    null_time_events = [
        ("6", "A", None),
        ("7", "A", 0),
        ("8", "B", 1),
        ("9", "A", 2),
        ("9", "A", 2),
    ]
    null_repo_events = [("a", "A", 0), ("b", "B", 1), ("c", "A", 2)]
    rows = build_deployment_timeline(null_sha_events) + build_deployment_timeline(
        null_time_events, environment="qa"
    )
    history_df = history_of(
        rows + build_deployment_timeline(null_repo_events, repository=None)
    )
    assert values(history_df.drop("repository", "environment")) == [
        ("2", "A", hours_after_noon(1), hours_after_noon(2), 1, None, False),
        ("3", None, hours_after_noon(2), hours_after_noon(4), 2, "A", False),
        ("5", "B", hours_after_noon(4), None, 1, "A", False),
        ("8", "B", hours_after_noon(1), hours_after_noon(2), 1, "A", False),
        ("9", "A", hours_after_noon(2), None, 2, "B", True),
        ("a", "A", hours_after_noon(0), hours_after_noon(1), 1, None, False),
        ("b", "B", hours_after_noon(1), hours_after_noon(2), 1, "A", False),
        ("c", "A", hours_after_noon(2), None, 1, "B", False),
    ]


def test_history_is_empty_without_successful_deployments(history_of):
    assert values(history_of([deployment(status=None)])) == []


@pytest.mark.parametrize("max_rows", [0, 4])
def test_splitting_timelines_preserves_results_on_edge_cases(
    spark, monkeypatch, max_rows
):
    rng = random.Random(2)
    rows = [
        deployment(
            f"D{n}",
            repository=rng.choice([None, "", *"abcdef"]),
            environment=rng.choice([None, "qa", "QA"]),
            commit_sha=rng.choice([None, "", *"AABC"]),
            created_at=hours_after_noon(rng.choice([None, *range(12)])),
        )
        for n in range(600)
    ]
    deployments_df = create_df(spark, DEPLOYMENTS, rows + rows[::7])
    expected_df = versions.live_version_history(deployments_df)
    monkeypatch.setattr(versions, "_MAX_WINDOW_ROWS", max_rows)
    assert_same_rows(expected_df, versions.live_version_history(deployments_df))
