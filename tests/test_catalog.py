"""Tests for catalog tables, views and SQL table functions, including partition pruning."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import month
from shipgauge.jobs import upkeep
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS
from shipgauge.sources import catalog
from shipgauge.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.records import at, deployment, incident, pull_request, write_input_tables
from tests.test_warehouse import store

FEBRUARY_RANGE_SQL = "DATE '2024-02-01', DATE '2024-02-29'"
TIMES = [
    at("01-31 23:59"),
    at("02-01"),
    at("02-29 23:00"),
    at("03-01 01:00"),
    at("05-05"),
]


@pytest.fixture(scope="module", params=["month", "day"])
def registered(spark, tmp_path_factory, request):
    base_dir = tmp_path_factory.mktemp("registered")
    tables = {
        DEPLOYMENTS: [
            deployment(str(n), created_at=time) for n, time in enumerate(TIMES)
        ],
        PULL_REQUESTS: [
            pull_request(n, merged_at=time) for n, time in enumerate(TIMES)
        ],
        INCIDENTS: [incident(n, created_at=time) for n, time in enumerate(TIMES)],
    }
    history_dir = write_input_tables(base_dir / "data", tables)
    upkeep.init(spark, str(base_dir / "warehouse"), history_dir, grain=request.param)
    warehouse = Warehouse(spark, base_dir / "warehouse")
    catalog.register(warehouse, f"by_{request.param}")
    spark.catalog.setCurrentDatabase(warehouse.database)
    yield warehouse
    spark.catalog.setCurrentDatabase("default")


def count_discovered_files(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def test_month_query_lists_only_matching_partitions(spark, registered):
    spark.catalog.refreshTable("deployments_by_period")
    before = count_discovered_files(spark)
    df = spark.sql(f"FROM deployments_between({FEBRUARY_RANGE_SQL})")
    assert values(df, "deployment_id") == ["1", "2"]
    assert (
        count_discovered_files(spark) - before
        == {"month": 1, "day": 2}[registered.layout.grain]
    )


def test_tables_and_table_functions_match_declared_schema(spark, registered):
    for spec in catalog.TABLES:
        expected_dtypes = [(field.name, field.type) for field in spec.fields]
        for source in (spec.name, f"{spec.name}_between({FEBRUARY_RANGE_SQL})"):
            assert spark.sql(f"FROM {source}").dtypes == expected_dtypes


@pytest.mark.parametrize("spec", catalog.TABLES, ids=lambda spec: spec.name)
def test_table_function_prunes_partitions(
    spark, registered, configure, nothing_is_small, spec
):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    full_df = spark.table(spec.name)
    filtered_df = spark.sql(f"FROM {spec.name}_between({FEBRUARY_RANGE_SQL})")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert (
        ">= 2024-02-01" in filters and "<= 2024-02-29" in filters and "Join" not in plan
    )
    assert_same_rows(filtered_df, full_df.filter(month(spec.dated_by) == 2))


@pytest.mark.parametrize("view", catalog.VIEWS)
def test_view_scans_each_table_at_most_twice(spark, registered, nothing_is_small, view):
    df = spark.table(view)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final_plan = re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan)
    scan_counts = Counter(re.findall(r"FileScan parquet ([\w.]+)", final_plan))
    assert len(scan_counts) == 2 and max(scan_counts.values()) <= 2


@pytest.mark.parametrize(
    ("view", "deployed_at"),
    list(zip(catalog.VIEWS, ["deployed_at", "deployment_time"])),
)
def test_date_range_view_prunes_deployment_and_incident_partitions(
    spark, registered, configure, nothing_is_small, view, deployed_at
):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    full_df = spark.table(view)
    filtered_df = spark.sql(f"FROM {view}_between({FEBRUARY_RANGE_SQL})")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(
        r"FileScan \S+ \S+\.(?:deployments|incidents).*PartitionFilters: (.*)", plan
    )
    assert scans and all(">= 2024-02-01" in scan.partition("]")[0] for scan in scans)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert filtered_df.dtypes == full_df.dtypes
    assert_same_rows(filtered_df, full_df.filter(month(deployed_at) == 2))


def test_incident_after_end_date_still_joins_to_its_release(spark, registered):
    df = spark.sql(f"FROM vw_cfr_analysis_between({FEBRUARY_RANGE_SQL})")
    assert values(df, "deployment_id", "issue_number") == [("1", 1), ("2", 2), ("2", 3)]


def test_catalog_reflects_writes_after_registration(spark, registered):
    july_sql = "FROM pull_requests_between(DATE '2024-07-01', DATE '2024-07-04')"
    assert spark.sql(july_sql).isEmpty()
    for day, expected in ((4, [7]), (5, [])):
        record = pull_request(
            7, merged_at=at(f"07-0{day}"), collected_at=at(f"07-0{day}")
        )
        store(registered, PULL_REQUESTS, record)
        assert values(spark.sql(july_sql), "pr_number") == expected
    upkeep.compact(spark, registered.root, at("07-01").date(), at("07-31").date())
    assert spark.table("pull_requests_by_period").count() == len(TIMES) + 1
