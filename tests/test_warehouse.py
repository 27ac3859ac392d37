"""Tests for warehouse merge I/O, failure recovery, and schema and directory validation."""

from datetime import date
from hashlib import sha1
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from shipgauge.jobs import derived, upkeep
from shipgauge.jobs.feeds import store_feeds
from shipgauge.jobs.storing import import_history, ensure_derived_table
from shipgauge.operators.merges import MergePolicy
from shipgauge.schemas import (
    DAILY_METRICS,
    DEPLOYMENTS,
    FEED_BY_TABLE,
    INCIDENTS,
    LEAD_TIMES,
    PULL_REQUESTS,
    SchemaError,
)
from shipgauge.sources.files import exists, scratch_space, get_shared_dir
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.swaps import UnfinishedWrite
from shipgauge.sources.tables import read_stream, read_table
from shipgauge.sources.warehouse import Layout, Warehouse
from tests.comparing import list_data_files, values
from tests.faults import stopped_at
from tests.records import (
    NOON,
    at,
    deployment,
    create_df,
    incident,
    to_observations,
    pull_request,
    write_input_tables,
)

JANUARY = at("01-10")
FEBRUARY = at("02-10")
MARCH = at("03-10")


def store(warehouse, table, *records, policy=MergePolicy.LATEST):
    feed_df = create_df(
        warehouse.spark, FEED_BY_TABLE[table], to_observations(*records)
    )
    return store_feeds(warehouse, {table: feed_df}, {table: policy}, NOON)


def test_update_rewrites_only_affected_partition(warehouse):
    store(
        warehouse,
        INCIDENTS,
        incident(1, created_at=JANUARY),
        incident(2, created_at=FEBRUARY),
    )
    january_partition = Path(warehouse.table(INCIDENTS).path, "period_month=2024-01-01")
    files_before = list_data_files(january_partition)
    store(
        warehouse,
        INCIDENTS,
        incident(2, created_at=FEBRUARY, title="New", collected_at=MARCH),
    )
    assert files_before and list_data_files(january_partition) == files_before
    assert values(warehouse.read(INCIDENTS), "title") == ["Checkout is down", "New"]


def test_merging_unchanged_rows_writes_no_files(warehouse):
    store(warehouse, INCIDENTS, incident())
    files_before = list_data_files(warehouse.root)
    assert store(warehouse, INCIDENTS, incident()) == {"incidents": 0}
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize("grain", ["month", "day"])
def test_update_can_move_last_row_out_of_partition(spark, tmp_path, grain):
    warehouse = Warehouse(spark, tmp_path, Layout(grain))
    store(warehouse, PULL_REQUESTS, pull_request(merged_at=JANUARY))
    store(warehouse, PULL_REQUESTS, pull_request(merged_at=MARCH, collected_at=MARCH))
    assert values(warehouse.read(PULL_REQUESTS), "merged_at") == [MARCH]


def test_merge_prunes_partitions_beyond_max_drift(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, Layout("day", max_drift_days=1))
    store(
        warehouse,
        INCIDENTS,
        incident(1, created_at=JANUARY),
        incident(2, created_at=MARCH),
    )
    table = warehouse.table(INCIDENTS)
    for data_file in list_data_files(Path(table.path, "period_day=2024-01-10")):
        Path(data_file).write_text("corrupted on purpose: opening this file fails")

    shifted_incident = incident(
        2, created_at=at("03-11"), title="New", collected_at=MARCH
    )
    store(warehouse, INCIDENTS, shifted_incident)
    days = [date(2024, 3, 10), date(2024, 3, 11)]
    assert values(table.read(days), "created_at", "title") == [(MARCH, "New")]


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    store(warehouse, INCIDENTS, incident(1))
    files_before = list_data_files(warehouse.table(INCIDENTS).path)
    feed_df = create_df(
        spark,
        FEED_BY_TABLE[INCIDENTS],
        to_observations(incident(1, title="New"), incident(2)),
    )
    title = when(col("issue_number") == 2, raise_error("made-up fault")).otherwise(
        "New"
    )
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        feeds = {INCIDENTS: feed_df.withColumn("title", title)}
        store_feeds(warehouse, feeds, {INCIDENTS: MergePolicy.LATEST}, NOON)
    assert list_data_files(warehouse.table(INCIDENTS).path) == files_before


def test_insert_only_partition_keeps_existing_files(warehouse):
    store(
        warehouse,
        INCIDENTS,
        incident(1, created_at=JANUARY),
        incident(2, created_at=MARCH),
    )
    march_partition = Path(warehouse.table(INCIDENTS).path, "period_month=2024-03-01")
    files_before = list_data_files(march_partition)
    shifted_incident = incident(1, created_at=MARCH, title="New", collected_at=MARCH)
    store(warehouse, INCIDENTS, shifted_incident, incident(3, created_at=MARCH))
    assert files_before < list_data_files(march_partition)
    assert values(warehouse.read(INCIDENTS), "issue_number", "created_at", "title") == [
        (1, JANUARY, "New"),
        (2, MARCH, "Checkout is down"),
        (3, MARCH, "Checkout is down"),
    ]


@pytest.mark.parametrize("is_lost", [False, True])
@pytest.mark.parametrize("after_writing", [False, True])
def test_read_after_interrupted_write_returns_old_rows_or_raises(
    warehouse, after_writing, is_lost
):
    store(
        warehouse,
        INCIDENTS,
        incident(1, created_at=JANUARY),
        incident(2, created_at=FEBRUARY),
    )
    rows_before = values(warehouse.read(INCIDENTS))
    changes = (
        incident(n, title="New", created_at=MARCH, collected_at=MARCH)
        for n in (1, 2, 3)
    )
    with stopped_at("incidents", after_writing, is_lost):
        store(warehouse, INCIDENTS, *changes)
    if is_lost:
        with pytest.raises(UnfinishedWrite):
            read_table(warehouse.spark, warehouse.root, INCIDENTS)
        warehouse.table(INCIDENTS)
    assert values(read_table(warehouse.spark, warehouse.root, INCIDENTS)) == rows_before


def test_orphaned_task_files_are_not_committed(warehouse):
    store(warehouse, INCIDENTS, incident(1))
    path = Path(warehouse.table(INCIDENTS).path)
    orphaned_dir = path / "_temporary/0/task_1_0001_m_000000/period_month=2024-01-01"
    (data_file,) = list_data_files(path)
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-0.parquet").write_bytes(Path(data_file).read_bytes())
    store(warehouse, INCIDENTS, incident(2))
    assert values(warehouse.read(INCIDENTS), "issue_number") == [1, 2]


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by all tasks in the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_small_batch_does_not_shuffle_historical_data(
    spark, tmp_path, warehouse, configure
):
    commits = [sha1(b"%d" % number).hexdigest() for number in range(40_000)]
    history = {
        DEPLOYMENTS: [deployment(commit, commit_sha=commit) for commit in commits],
        PULL_REQUESTS: [
            pull_request(n, merge_commit_sha=sha) for n, sha in enumerate(commits)
        ],
    }
    configure("spark.sql.autoBroadcastJoinThreshold", 50_000)
    byte_totals = [get_shuffle_write_bytes(spark)]
    import_history(
        warehouse, write_input_tables(tmp_path / "history", history), history
    )
    ensure_derived_table(warehouse, derived.LEAD_TIMES, NOON)
    byte_totals.append(get_shuffle_write_bytes(spark))
    store(
        warehouse,
        DEPLOYMENTS,
        deployment("new", commit_sha=commits[0]),
        policy=MergePolicy.EARLIEST,
    )
    store(warehouse, PULL_REQUESTS, pull_request(-1, merge_commit_sha=commits[1]))
    assert warehouse.read(LEAD_TIMES).count() == len(commits) + 2
    assert (
        get_shuffle_write_bytes(spark) - byte_totals[1]
        < (byte_totals[1] - byte_totals[0]) / 100
    )


def test_daily_rollup_updates_when_deployment_date_changes(warehouse):
    ensure_derived_table(warehouse, derived.DAILY_METRICS, NOON)
    first = deployment(status="pending", created_at=JANUARY)
    second = deployment(created_at=MARCH)
    for version in (first, second):
        store(warehouse, DEPLOYMENTS, version, policy=MergePolicy.FIRST_TERMINAL)
    rollup_df = warehouse.read(DAILY_METRICS)
    assert values(rollup_df, "date", "successful_deployments") == [(MARCH.date(), 1)]


def test_rebuild_removes_derived_rows_from_aborted_job(spark, warehouse):
    for table in derived.DERIVED_TABLES:
        ensure_derived_table(warehouse, table, NOON)
    store(warehouse, PULL_REQUESTS, pull_request())
    store(warehouse, DEPLOYMENTS, deployment("kept"))

    def read_derived_rows():
        return [values(warehouse.read(table.spec)) for table in derived.DERIVED_TABLES]

    rows_before = read_derived_rows()
    with stopped_at("deployments"):
        store(warehouse, DEPLOYMENTS, deployment("abandoned", created_at=MARCH))
    assert list(map(len, read_derived_rows())) == [2, 2, 2]
    upkeep.rebuild(spark, warehouse.root, MARCH)
    assert read_derived_rows() == rows_before


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    for number in range(3):
        store(warehouse, INCIDENTS, incident(number))
    table = warehouse.table(INCIDENTS)
    rows_before = values(table.read())
    assert len(list_data_files(table.path)) == 3
    upkeep.compact(spark, warehouse.root, date(2023, 12, 1), date(2024, 1, 31))
    assert len(list_data_files(table.path)) == 1 and values(table.read()) == rows_before


def test_warehouse_persists_layout(spark, tmp_path):
    Warehouse(spark, tmp_path, Layout("day"))
    Warehouse(spark, tmp_path, Layout("day", max_drift_days=3))
    assert Warehouse(spark, tmp_path).layout == Layout("day", max_drift_days=3)
    with pytest.raises(ValueError, match="already partitioned by day"):
        Warehouse(spark, tmp_path, Layout("month"))


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_readers_reject_missing_column(spark, tmp_path, read):
    df = create_df(spark, DEPLOYMENTS, [deployment()]).drop("status")
    df.write.parquet(str(tmp_path / "a folder/deployments.parquet"))
    with pytest.raises(SchemaError, match="lacks these columns: status"):
        read(spark, str(tmp_path / "a folder"), DEPLOYMENTS)


@pytest.mark.parametrize("kind", [Warehouse, OutputFolder])
def test_rejects_directory_with_unmanaged_files(spark, tmp_path, kind):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        kind(spark, tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.drop("status"), "status should be string but is missing"),
        (
            lambda df: df.withColumn("created_at", lit("x")),
            "timestamp_ntz but is string",
        ),
    ],
)
def test_import_history_rejects_schema_mismatch(
    spark, tmp_path, warehouse, change, message
):
    df = change(create_df(spark, DEPLOYMENTS, [deployment()]))
    df.write.parquet(str(tmp_path / "deployments.parquet"))
    with pytest.raises(SchemaError, match=message):
        import_history(warehouse, str(tmp_path), [DEPLOYMENTS])
    assert not warehouse.has(DEPLOYMENTS)


def test_scratch_space_uses_shared_dir_and_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3 and exists(spark, scratch.path)
        raise ZeroDivisionError
    assert scratch.path.startswith(get_shared_dir(spark))
    assert not exists(spark, scratch.path)


def test_shared_dir_requires_configured_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
