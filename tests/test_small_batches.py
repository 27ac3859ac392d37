"""Tests that small-batch cost scales with batch size rather than history size (synthetic data)."""

import shutil
from contextlib import contextmanager
from datetime import date, timedelta
from hashlib import sha1
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, expr, lit, pmod, xxhash64

from shipgauge.jobs import derived, upkeep
from shipgauge.jobs.storing import ensure_derived_table
from shipgauge.operators.merges import MergePolicy
from shipgauge.plans.collection import collect_all_and_summarize
from shipgauge.schemas import (
    DAILY_METRICS,
    DEPLOYMENTS,
    INCIDENTS,
    LEAD_TIMES,
    PULL_REQUESTS,
)
from shipgauge.sources import indexes, skipping
from shipgauge.sources.warehouse import Layout, Warehouse
from tests.comparing import assert_same_rows, list_data_files, values
from tests.faults import stopped_at
from tests.records import (
    NOON,
    at,
    deployment,
    incident,
    pull_request,
    table,
    write_input_tables,
)
from tests.test_warehouse import store

ROW_COUNT = 120_000
LATER = at("03-10")


def commit(number):
    return sha1(b"%d" % number).hexdigest()


def record_timestamp(number):
    """Return a record's timestamp, spacing records across the year before ``NOON``."""
    return NOON - timedelta(minutes=4 * number)


def deployed(number, **changes):
    defaults = {"commit_sha": commit(number), "created_at": record_timestamp(number)}
    defaults["repository"] = f"acme/{number % 50}"
    return deployment(commit(-number), **defaults | changes)


def merged(number, **changes):
    defaults = {"merge_commit_sha": commit(number), "title": commit(-number)}
    defaults |= {
        "merged_at": record_timestamp(number + 90),
        "created_at": record_timestamp(number + 900),
    }
    return pull_request(number, **defaults | changes)


@pytest.fixture(scope="module")
def template(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("history")
    tables = {
        DEPLOYMENTS: map(deployed, range(ROW_COUNT)),
        PULL_REQUESTS: map(merged, range(ROW_COUNT)),
    }
    data_dir = write_input_tables(base_dir / "data", tables)
    upkeep.init(
        spark, str(base_dir / "warehouse"), data_dir, index_buckets=16, file_rows=4_000
    )
    ensure_derived_table(
        Warehouse(spark, base_dir / "warehouse"), derived.LEAD_TIMES, NOON
    )
    return base_dir / "warehouse"


@pytest.fixture
def history(spark, template, tmp_path):
    return Warehouse(spark, shutil.copytree(template, tmp_path / "warehouse"))


def size(names):
    return sum(Path(name).stat().st_size for name in names)


def list_live_files(warehouse):
    return list_data_files(warehouse.root) - list_data_files(
        warehouse.path("_superseded")
    )


def get_bytes_read(spark):
    fs_stats = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


@contextmanager
def unreadable(names):
    """Temporarily corrupt the given files so that reading them inside the block fails."""
    original_contents = {Path(name): Path(name).read_bytes() for name in names}
    assert original_contents
    for path in original_contents:
        path.write_text("not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def assert_derived_tables_match_rebuild(warehouse):
    for derived_table in (
        table for table in derived.DERIVED_TABLES if warehouse.has(table.spec)
    ):
        dfs = warehouse.read(derived_table.spec), derived_table.build(warehouse, NOON)
        checksum = (F.count("*"), bit_xor(xxhash64("*")))
        assert_same_rows(*(df.drop("calculated_at").agg(*checksum) for df in dfs))


def test_small_batch_io_is_small_fraction_of_warehouse_size(spark, history, configure):
    spark.conf.set("parquet.hadoop.vectored.io.enabled", True)
    # Hadoop FileSystem statistics exclude bytes from vectored reads.
    configure("parquet.hadoop.vectored.io.enabled", False)
    files_before = list_live_files(history)
    bytes_read = [get_bytes_read(spark)]
    total_bytes = size(files_before)
    history.read(DEPLOYMENTS).write.format("noop").mode("overwrite").save()
    bytes_read.append(get_bytes_read(spark))
    assert (
        bytes_read[1] - bytes_read[0]
        > size(list_data_files(history.table(DEPLOYMENTS).path)) * 0.9
    )

    batch = deployed(70_000), deployed(-1, commit_sha=commit(40_000)), deployed(-2)
    write_counts = store(history, DEPLOYMENTS, *batch, policy=MergePolicy.EARLIEST)
    assert write_counts == {
        "deployments": 2,
        "deployment_metrics_daily": 2,
        "lead_times": 1,
    }
    assert get_bytes_read(spark) - bytes_read[1] < total_bytes / 20
    assert size(list_live_files(history) - files_before) < total_bytes / 200


def test_upsert_across_month_partitions_rewrites_one_file(history):
    table_path = history.table(PULL_REQUESTS).path
    for title, merged_at in (
        ("moved", at("01-05")),
        ("moved back", record_timestamp(60_000)),
    ):
        files_before = list_data_files(table_path)
        collected_at = LATER + timedelta(hours=len(title))
        updated_pr = merged(
            100_000, title=title, merged_at=merged_at, collected_at=collected_at
        )
        store(history, PULL_REQUESTS, updated_pr)
        (replaced_file,) = files_before - list_data_files(table_path)
        assert len(list_data_files(Path(replaced_file).parent) & files_before) >= 1
        stored_df = history.read(PULL_REQUESTS)
        actual = values(stored_df.filter("pr_number = 100000"), "title", "merged_at")
        assert actual == [(title, merged_at)] and stored_df.count() == ROW_COUNT


def test_inserting_new_keys_reads_no_table_files(history):
    with unreadable(list_data_files(history.table(PULL_REQUESTS).path)):
        assert (
            store(history, PULL_REQUESTS, merged(-1), merged(-2))["pull_requests"] == 2
        )


def test_batch_prunes_unrelated_index_buckets_and_partitions(spark, history):
    bucket = (
        spark.range(1).select(pmod(xxhash64(lit(commit(50_000))), lit(16))).first()[0]
    )
    index_files = list_data_files(history.path("_indexes/deployments.commit_sha"))
    index_files |= list_data_files(
        history.path("_indexes/pull_requests.merge_commit_sha")
    )
    pruned_files = {path for path in index_files if f"/bucket={bucket}/" not in path}
    partitions = {
        f"period_month={record_timestamp(number):%Y-%m}-01"
        for number in (-1, 50_000, 95_000)
    }
    for spec in (DEPLOYMENTS, PULL_REQUESTS, LEAD_TIMES):
        table_files = list_data_files(history.table(spec).path)
        pruned_files |= {
            path for path in table_files if Path(path).parent.name not in partitions
        }

    with unreadable(pruned_files):
        updated_pr = merged(95_000, merge_commit_sha=commit(50_000), collected_at=LATER)
        store(history, PULL_REQUESTS, updated_pr)
        store(history, DEPLOYMENTS, deployed(-1, commit_sha=commit(50_000)))
    lead_times_df = history.read(LEAD_TIMES).filter("pr_number = 95000")
    assert values(lead_times_df, "deployment_id") == sorted(
        [commit(1), commit(-50_000)]
    )
    assert_derived_tables_match_rebuild(history)


def test_new_deployment_recomputes_rollup_only_for_its_repository(
    spark, tmp_path, monkeypatch, configure
):
    group_keys = [
        (f"acme/{n:02}", env) for n in range(30) for env in ("production", "staging")
    ] * 5
    rows = [
        deployment(str(n), repository=r, environment=e)
        for n, (r, e) in enumerate(group_keys)
    ]
    data_dir = write_input_tables(tmp_path / "data", {DEPLOYMENTS: rows})
    upkeep.init(spark, str(tmp_path / "warehouse"), data_dir, file_rows=100)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    input_counts = []
    original_rollup = derived._rollup
    table_files = sorted(list_data_files(warehouse.table(DEPLOYMENTS).path))
    repos = [
        repo
        for path in table_files
        for repo in pq.read_table(path)["repository"].to_pylist()
    ]
    assert len(table_files) == 3 and repos == sorted(repos)

    def spy_rollup(deployments, run_at):
        input_counts.append(deployments.count())
        return original_rollup(deployments, run_at)

    monkeypatch.setattr(derived, "_rollup", spy_rollup)
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    store(warehouse, DEPLOYMENTS, deployment("new", repository="acme/07"))
    assert input_counts == [6]
    assert sorted(values(warehouse.read(DAILY_METRICS), "total_deployments")) == [
        5
    ] * 59 + [6]


def test_date_and_repository_filters_skip_parquet_pages(spark, warehouse):
    row_id = col("id")
    exprs = {
        name: lit(value)
        for name, value in deployment().items()
        if isinstance(value, str)
    }
    exprs["deployment_id"], exprs["repository"] = row_id, concat(
        lit("it's/"), row_id % 7
    )
    exprs["created_at"] = expr("TIMESTAMP_NTZ '2024-01-01' + id % 3 * INTERVAL 1 DAY")
    target = warehouse.table(DEPLOYMENTS)
    columns = {
        f.name: exprs.get(f.name, lit(None)).cast(f.type) for f in target.spec.fields
    }
    target.append(spark.range(420_000).withColumns(columns))

    filtered_df = target.read([date(2024, 1, 2)], ["it's/3"]).select("deployment_id")
    assert len(filtered_df.collect()) == 20_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000


def test_batch_exceeding_in_list_limit_produces_same_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(skipping, "MAX_LISTED_VALUES", 1)
    for derived_table in derived.DERIVED_TABLES:
        ensure_derived_table(warehouse, derived_table, NOON)
    numbers = range(0, ROW_COUNT, 9_000)
    store(warehouse, DEPLOYMENTS, *map(deployed, numbers))
    store(warehouse, PULL_REQUESTS, *map(merged, numbers))
    monkeypatch.setattr(indexes, "_FEW_BUCKETS", 1)
    updated_prs = (
        merged(n, merge_commit_sha=commit(0), collected_at=LATER) for n in numbers[::2]
    )
    store(warehouse, PULL_REQUESTS, *updated_prs)
    assert values(warehouse.read(LEAD_TIMES), "pr_number") == list(numbers)
    assert_derived_tables_match_rebuild(warehouse)


def test_index_compacts_small_files_and_ignores_non_key_updates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(indexes, "_ADDITIONS_PER_MERGE", 3)
    warehouse = Warehouse(spark, tmp_path, Layout(index_buckets=1))
    for number in range(3):
        store(
            warehouse,
            INCIDENTS,
            incident(number, created_at=record_timestamp(20_000 * number)),
        )
    files_before = list_data_files(warehouse.path("_indexes"))
    store(
        warehouse,
        INCIDENTS,
        *(incident(n, title="New", collected_at=LATER) for n in range(3)),
    )
    assert (
        len(files_before) == 1
        and list_data_files(warehouse.path("_indexes")) == files_before
    )
    assert values(warehouse.read(INCIDENTS), "title") == ["New"] * 3


@pytest.mark.parametrize("after_writing", [False, True])
def test_index_entry_is_written_before_row(warehouse, after_writing):
    store(warehouse, INCIDENTS, incident(1))
    with stopped_at("incidents.repository.issue_number", after_writing):
        store(warehouse, INCIDENTS, incident(2))
    assert values(warehouse.read(INCIDENTS), "issue_number") == [1]
    assert [
        store(warehouse, INCIDENTS, incident(2))["incidents"] for _ in range(2)
    ] == [1, 0]


def test_index_is_built_lazily_and_rebuilt_with_new_bucket_count(spark, tmp_path):
    def list_buckets():
        return {
            Path(path).parent.name for path in list_data_files(tmp_path / "_indexes")
        }

    bounded_drift_warehouse = Warehouse(spark, tmp_path, Layout(max_drift_days=1))
    store(bounded_drift_warehouse, INCIDENTS, *map(incident, range(40)))
    assert not list_buckets()
    for num_buckets in (2, 3):
        upkeep.init(spark, str(tmp_path), index_buckets=num_buckets)
        upkeep.rebuild(spark, str(tmp_path), NOON)
        warehouse = Warehouse(spark, tmp_path)
        store(
            warehouse,
            INCIDENTS,
            incident(num_buckets, created_at=LATER, collected_at=LATER),
        )
        assert (
            warehouse.read(INCIDENTS).count() == 40
            and len(list_buckets()) == num_buckets
        )


def test_concurrent_collectors_keep_shared_derived_tables_consistent(
    spark, awkward_data, warehouse
):
    upkeep.init(spark, warehouse.root, awkward_data)
    for derived_table in derived.DERIVED_TABLES:
        ensure_derived_table(warehouse, derived_table, NOON)
    collect_all_and_summarize(spark, awkward_data, warehouse.root)
    assert_derived_tables_match_rebuild(warehouse)


@pytest.mark.parametrize("count", [0, 3, 25, 150])
def test_in_predicate_matches_exactly_the_listed_values(spark, count):
    names = ["it's", "back\\slash", "${user}", "会員", "", *map(str, range(200))]
    df = table(spark, "name string", [(name,) for name in names])
    assert values(
        df.filter(skipping.build_in_predicate("name", names[:count]))
    ) == sorted(names[:count])
