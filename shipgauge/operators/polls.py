"""Collection metrics derived from raw API pages: poll health, missing pages and skipped records.

Pages can be ingested twice. Deduplication runs after parsing, on a narrow projection, so response
bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    transform,
    when,
    zeroifnull,
)

from shipgauge.functions.issues import (
    LEGACY_PRODUCT_HEADING,
    SEVERITY_HEADING,
    extract_form_field,
)
from shipgauge.operators.sightings import observations_from_pages, skip_reason
from shipgauge.operators.timelines import with_running_values
from shipgauge.schemas import DEPLOYMENTS, INCIDENTS, PULL_REQUESTS, TableSpec
from shipgauge.settings import DEFAULT_SETTINGS, CollectorSettings
from shipgauge.sources.pages import (
    API_ERRORS,
    HTTP_FAILURE,
    NODES_PER_LISTING,
    UNREADABLE,
)

_PAGE_CLASSES = {
    "http_failures": HTTP_FAILURE,
    "error_pages": API_ERRORS,
    "unreadable_pages": UNREADABLE,
}


def flatten_pages(pages: DataFrame, table: TableSpec) -> DataFrame:
    """Flatten valid pages to one unfiltered, unvalidated row per node, with page and poll IDs."""
    observations = observations_from_pages(pages, table)
    deduplicated = observations.select(
        "page_id", "position", "poll_id", *table.columns
    ).distinct()
    return deduplicated.drop("position")


def poll_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Return the poll time and page counts by fault type per ``source``, organization and poll."""
    poll_keys = ["source", "organization", "poll_id"]
    fault = col("fault")
    return (
        parsed_pages.select(*poll_keys, "page_id", "collected_at", "fault")
        .distinct()
        .groupBy(*poll_keys)
        .agg(
            F.min("collected_at").alias("polled_at"),
            count("*").alias("pages"),
            *(
                count_if(fault == kind).alias(name)
                for name, kind in _PAGE_CLASSES.items()
            ),
            (count("fault") > 0).alias("failed"),
        )
    )


def poll_health(outcomes: DataFrame) -> DataFrame:
    """Aggregate :func:`poll_outcomes` per source and organization.

    Includes the longest gap between successful polls.
    """
    by = ["source", "organization"]
    count_cols = ["pages", *_PAGE_CLASSES]
    counts_by_timestamp = outcomes.groupBy(*by, "polled_at").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        count("*").alias("polls"),
        count_if("failed").alias("failed_polls"),
        F.max(when(~col("failed"), col("polled_at"))).alias("good_at"),
    )
    gap = (col("good_at") - col("good_before")).cast("bigint")
    # If multiple successful polls all share one timestamp, the gap is null but should be 0 seconds.
    has_multiple_successes = F.sum("polls") - F.sum("failed_polls") > 1
    return (
        with_running_values(
            counts_by_timestamp, by, ["polled_at"], previous={"good_before": "good_at"}
        )
        .groupBy(*by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*count_cols, "polls", "failed_polls")
            ),
            F.max("good_at").alias("last_good_poll"),
            when(has_multiple_successes, zeroifnull(F.max(gap))).alias(
                "longest_gap_seconds"
            ),
        )
    )


def incomplete_polls(parsed_pages: DataFrame) -> DataFrame:
    """Return polls with no valid pages, missing pages or unfinished pagination."""
    poll_keys = ["source", "poll_id"]
    page_number = col("page_number")
    is_valid = col("is_good")
    page_metadata = struct("page_number", "page_id", "organization", "collected_at")
    pages = parsed_pages.select(
        *poll_keys,
        page_metadata.alias("place"),
        isnull("fault").alias("is_good"),
        "has_next_page",
    )
    pagination = struct("page_number", "page_id", "has_next_page")
    summary = (
        pages.select("*", "place.*")
        .groupBy(*poll_keys)
        .agg(
            F.min("place").alias("first"),
            F.max(when(is_valid, pagination)).alias("last"),
            count_distinct(when(is_valid, col("page_id"))).alias("good_pages"),
            count_distinct(when(~is_valid, col("page_id"))).alias("bad_pages"),
            count_distinct(when(is_valid & (page_number >= 1), page_number)).alias(
                "delivered"
            ),
        )
    )
    last_page = col("last.page_number")
    has_next_page = col("last.has_next_page")
    missing_pages = when(last_page < 1, 0).otherwise(last_page - col("delivered"))
    reason = (
        when(col("good_pages") == 0, "no_good_page")
        .when(missing_pages > 0, "gap")
        .when(~has_next_page.eqNullSafe(False), "unfinished")
    )
    return summary.filter(reason.isNotNull()).select(
        *poll_keys,
        "first.organization",
        "first.collected_at",
        reason.alias("reason"),
        "good_pages",
        "bad_pages",
        last_page.alias("last_page"),
        has_next_page,
        missing_pages.alias("missing_pages"),
    )


def _count_outcomes(
    observations: DataFrame, reason: Column, id_col: str, count_alias: str
) -> DataFrame:
    outcome = coalesce(reason, lit("kept")).alias("outcome")
    return (
        observations.select("page_id", "position", "repository", outcome, id_col)
        .distinct()
        .groupBy("repository", "outcome")
        .agg(count("*").alias("sightings"), count_distinct(id_col).alias(count_alias))
    )


def deployment_skip_reasons(
    pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count observations and distinct deployments per repository and filter outcome."""
    observations = observations_from_pages(pages, DEPLOYMENTS)
    reason = skip_reason(DEPLOYMENTS, settings)
    return _count_outcomes(observations, reason, "deployment_id", "deployments")


def pull_request_skip_reasons(
    pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count observations and distinct pull requests per repository and filter outcome."""
    observations = observations_from_pages(pages, PULL_REQUESTS)
    reason = skip_reason(PULL_REQUESTS, settings)
    return _count_outcomes(observations, reason, "pr_number", "pull_requests")


def issue_skip_reasons(
    pages: DataFrame, settings: CollectorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count observations and distinct issues per repository and filter outcome."""
    missing_created_at = col("created_at").isNull()
    reason = when(missing_created_at, "no_time").otherwise(
        skip_reason(INCIDENTS, settings)
    )
    return _count_outcomes(
        observations_from_pages(pages, INCIDENTS), reason, "issue_number", "issues"
    )


def incident_form_fields(pages: DataFrame) -> DataFrame:
    """Extract product and severity from each issue's latest observation.

    No age or label filters apply. ``older_product`` comes from the legacy issue form heading, which
    the collector does not read.
    """
    form_fields = struct(
        "product",
        extract_form_field("body_text", LEGACY_PRODUCT_HEADING).alias("older_product"),
        extract_form_field("body_text", SEVERITY_HEADING).alias("severity"),
    )
    return (
        observations_from_pages(pages, INCIDENTS)
        .dropna(subset=list(INCIDENTS.key))
        .select(*INCIDENTS.key, "seen", form_fields.alias("answers"))
        .groupBy(*INCIDENTS.key)
        .agg(max_by("answers", "seen").alias("answers"))
        .select(*INCIDENTS.key, "answers.*")
    )


def listing_sizes() -> Column:
    """Reduce each listing of a parsed page to its ``repository`` and its ``nodes`` count."""

    def with_node_count(listing: Column) -> Column:
        return listing.withField(
            "nodes", coalesce(array_size(listing["nodes"]), lit(0))
        )

    return transform("listings", with_node_count)


def summarize_page_coverage(listings: DataFrame) -> DataFrame:
    """Count listings, nodes and listings at the node limit per ``source`` and repository.

    A full listing means that the poll may have missed older records.
    """
    return listings.groupBy("source", "repository").agg(
        count("*").alias("listings"),
        F.sum("nodes").alias("nodes"),
        count_if(col("nodes") >= NODES_PER_LISTING).alias("full_listings"),
    )
