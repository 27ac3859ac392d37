"""Coverage reporting for API responses landed as JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from shipgauge.operators.frames import union_all_by_name
from shipgauge.operators.polls import listing_sizes, summarize_page_coverage
from shipgauge.schemas import PAGES_BY_TABLE
from shipgauge.sources.files import scratch_space
from shipgauge.sources.outputs import OutputFolder
from shipgauge.sources.pages import read_landed_pages


def landed_page_coverage(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Summarize landed data per source and repository, flagging possible truncation by the API limit.

    ``landing_dir`` has one folder named after each page table, with one raw response body per line.
    The lines are parsed once. A new version under ``output_dir`` receives the invalid lines as
    ``quarantine`` and the summary as ``coverage``.
    """
    is_invalid = col("fault").isNotNull()
    lines = union_all_by_name(
        read_landed_pages(spark, f"{landing_dir}/{page_spec.name}", table).select(
            lit(page_spec.name).alias("source"),
            "file",
            col("fault").alias("reason"),
            when(is_invalid, col("body")).alias("line"),
            listing_sizes().alias("listings"),
        )
        for table, page_spec in PAGES_BY_TABLE.items()
    )
    output = OutputFolder(spark, output_dir).next_version()
    with scratch_space(spark) as scratch:
        lines = scratch.save(lines)
        output.publish(
            "quarantine", lines.filter(col("reason").isNotNull()).drop("listings")
        )
        listings = lines.select("source", inline("listings"))
        return output.publish("coverage", summarize_page_coverage(listings))
