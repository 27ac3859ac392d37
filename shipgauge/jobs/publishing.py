"""Jobs that publish results for downstream users and tools, overwriting the previous output."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from shipgauge.functions.times import day_of, period_start
from shipgauge.operators import (
    audits,
    failure_rates,
    frequency,
    incident_links,
    restores,
)
from shipgauge.operators.dashboard import (
    DeliveryTables,
    SlicerSelection,
    executive_page,
)
from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.incident_links import (
    WINDOW_HOURS,
    cfr_analysis,
    recent_incident_pairs,
)
from shipgauge.operators.lead_statistics import (
    count_commits,
    lead_time_histogram,
    lead_time_tier,
    median_lead_time,
)
from shipgauge.operators.lead_times import (
    commit_overlap,
    lead_time_analysis,
    lead_time_samples,
)
from shipgauge.parallel import parallel_map, run_in_parallel
from shipgauge.schemas import DAILY_METRICS, FACT_TABLES, REPOSITORIES
from shipgauge.sources.files import ScratchDir
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.tables import has_table, read_table, read_tables

# Event-time column of each dashboard dataset.
MODEL_TIMES = {
    "deployments": "created_at",
    "pull_requests": "created_at",
    "incidents": "created_at",
    "vw_lead_time_analysis": "pr_created_at",
    "vw_cfr_analysis": "deployment_time",
}


def publish_tables(
    tables: Mapping[str, DataFrame], output: OutputFolder
) -> dict[str, DataFrame]:
    """Write the tables to folders named after them, all or nothing, and read them back."""

    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{replacement.folder}/{name}")

    with output.replacing(tables) as replacement:
        parallel_map(output.spark, tables, write_table)
    return {name: output.read_back(name, df) for name, df in tables.items()}


def dashboard_pages(
    tables: DeliveryTables,
    selection: SlicerSelection,
    as_of: datetime,
    scratch: ScratchDir,
    window_hours: int = WINDOW_HOURS,
) -> dict[str, DataFrame]:
    """Build the five dashboard pages' datasets for a slicer selection, keyed by ``page/dataset``.

    The lead time datasets share one table of commit counts, and the change failure rate datasets
    share one table of daily counts. Both are materialized in ``scratch``.
    """
    deployments, incidents, all_time_incidents = selection
    pr_inputs = (tables.pull_requests, deployments)
    cfr_inputs = (deployments, all_time_incidents)
    repo_keys = ["repository"]
    daily_keys = [*repo_keys, "environment", day_of("created_at").alias("date")]
    restore_times = restores.median_restore_time(incidents, repo_keys)
    with_week = deployments.withColumn("week", period_start("created_at", "week"))
    daily_counts, commit_counts = run_in_parallel(
        scratch.spark,
        partial(
            scratch.save,
            failure_rates.failure_counts(*cfr_inputs, daily_keys, window_hours),
        ),
        partial(
            count_commits, tables.pull_requests, with_week, repo_keys, ["week"], scratch
        ),
    )
    rates = failure_rates.with_failure_rate(
        failure_rates.roll_up_failure_counts(daily_counts, [*repo_keys, "environment"])
    )
    return {
        "executive/scorecard_and_trends": executive_page(
            daily_counts, incidents, commit_counts, "week"
        ),
        "frequency/deployment_trend": frequency.deployment_trend(deployments),
        "frequency/deployment_share": frequency.deployment_share(deployments),
        "frequency/deployment_success_rate": frequency.deployment_success_rate(
            deployments, repo_keys
        ),
        "lead_time/lead_time_histogram": lead_time_histogram(commit_counts),
        "lead_time/lead_time_tier": lead_time_tier(
            median_lead_time(commit_counts, repo_keys)
        ),
        "lead_time/pr_correlation_rate": audits.pr_correlation_rate(*pr_inputs),
        "failure_rate/cfr_tier": failure_rates.cfr_tier(rates),
        "failure_rate/cfr_by_product": incident_links.cfr_by_product(
            *cfr_inputs, window_hours
        ),
        "failure_rate/incident_details": incident_links.deployment_incidents(
            *cfr_inputs, window_hours
        ),
        "restore/restore_time_tier": restores.restore_time_tier(restore_times).drop(
            "incidents"
        ),
        "restore/incidents_by_state": audits.incidents_by_state(incidents),
        "restore/incident_timeline": restores.incident_timeline(incidents, as_of),
    }


def dashboard_model(tables: DeliveryTables) -> dict[str, DataFrame]:
    """Return the datasets a BI tool imports: the three fact tables and both analysis views."""
    deployments, pull_requests, incidents = tables
    return tables._asdict() | {
        "vw_lead_time_analysis": lead_time_analysis(pull_requests, deployments),
        "vw_cfr_analysis": cfr_analysis(deployments, incidents),
    }


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register a snapshot of a data folder's tables and both analysis views as temporary views."""
    views = dashboard_model(DeliveryTables(*read_tables(spark, data_dir, *FACT_TABLES)))
    for spec in (REPOSITORIES, DAILY_METRICS):
        if has_table(spark, data_dir, spec):
            views[spec.name] = read_table(spark, data_dir, spec)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def describe_model(model: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct repositories per month for each :func:`dashboard_model` dataset."""
    combined = union_all_by_name(
        model[name].select(
            lit(name).alias("dataset"),
            period_start(time_col, "month").alias("month"),
            "repository",
        )
        for name, time_col in MODEL_TIMES.items()
    )
    return combined.groupBy("dataset", "month").agg(
        count("*").alias("row_count"),
        count_distinct("repository").alias("repositories"),
    )


def verification_report(
    tables: DeliveryTables, as_of: datetime, scratch: ScratchDir
) -> dict[str, DataFrame]:
    """Build fourteen result sets that verify all four metrics are being collected.

    All use the same ``as_of`` and table snapshot: a DataFrame lists its files when it is read, so
    files that land while the report is being written are excluded. The commit join and the
    deployment-incident join are each computed once and materialized in ``scratch``.
    """
    deployments, pull_requests, incidents = tables
    shared_dfs = (
        commit_overlap(pull_requests, deployments),
        failure_rates.counts_by_recent_release(deployments, incidents, as_of),
    )
    overlap, counts = run_in_parallel(
        scratch.spark, *(partial(scratch.save, df) for df in shared_dfs)
    )
    totals = failure_rates.roll_up_failure_counts(counts)
    profiles = {
        f"{name}_profile": audits.collection_profile({name: df}, as_of)
        for name, df in tables._asdict().items()
    }
    return profiles | {
        "recent_deployments": audits.recent_deployments(deployments, ["collected_at"]),
        "recent_pull_requests": audits.recent_pull_requests(
            pull_requests, ["collected_at"]
        ),
        "recent_incidents": audits.recent_incidents(incidents, ["collected_at"]),
        "deployment_outcomes": frequency.deployment_outcomes(deployments, as_of),
        "incidents_by_state": audits.incidents_by_state(incidents),
        "pr_correlation_rate": audits.correlation_rate(overlap),
        "lead_time_samples": lead_time_samples(pull_requests, deployments),
        "recent_incident_pairs": recent_incident_pairs(deployments, incidents, as_of),
        "daily_change_failure_rate": failure_rates.daily_rates_from_counts(counts),
        "restore_time_by_repository": restores.restore_time_by_repository(incidents),
        "overall_summary": audits.summary_from_counts(overlap, totals, incidents),
    }
