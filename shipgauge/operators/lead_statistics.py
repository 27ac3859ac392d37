"""Lead time statistics over all pull request and deployment pairs that share a commit.

The two tables are joined once and materialized as a table of counts from which every metric is
derived. Cost scales with the number of input rows rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shipgauge.functions.tiers import LEAD_TIME_TIERS, lead_tier
from shipgauge.functions.times import MINUTES_PER_HOUR, minute_index, period_start
from shipgauge.operators.differences import summarize_differences
from shipgauge.operators.frames import outer_join_all, union_all_by_name
from shipgauge.operators.lead_times import work_start_time
from shipgauge.operators.quantiles import MEDIAN, weighted_quantiles
from shipgauge.operators.skew import two_sided_salted_join, salted_lookup_join
from shipgauge.sources.files import ScratchDir, create_persistent_scratch

HISTOGRAM_EDGES = (0, 1, 24, 168, 720)

# Commits above this row count in both tables skip the join, capping it at this many pairs per row.
_MAX_JOINED_CHANGES = 64


def _find_skewed_commits(rows: DataFrame, commit: str) -> DataFrame:
    """Return the ``commit_hash`` of each skewed commit. Hash collisions only affect performance."""
    counts = rows.groupBy(xxhash64(commit).alias("commit_hash")).count()
    return counts.filter(col("count") > _MAX_JOINED_CHANGES).select("commit_hash")


def _select_commit_minutes(
    rows: DataFrame, commit: str, timestamp: Column, columns: Sequence[str]
) -> DataFrame:
    minute = minute_index(timestamp).alias("minute")
    weight = lit(1).cast("bigint").alias("weight")
    return rows.select(col(commit).alias("commit_sha"), *columns, minute, weight)


def _count_per_minute(df: DataFrame, skewed_commits: DataFrame, how: str) -> DataFrame:
    """Count rows per minute for ``skewed_commits`` (``semi``) or all other commits (``anti``)."""
    group_cols = df.drop("weight").columns
    counts = df.groupBy(group_cols).agg(F.sum("weight").alias("weight"))
    hashed_df = counts.withColumn("commit_hash", xxhash64("commit_sha"))
    return salted_lookup_join(
        hashed_df, skewed_commits, ["commit_hash"], group_cols, how
    ).drop("commit_hash")


def _join_on_commit(
    starts: DataFrame, ends: DataFrame, by: Sequence[str], has_skewed_starts: bool
) -> DataFrame:
    """Join on commit SHA. ``ends`` may always be skewed, ``starts`` only if ``has_skewed_starts``."""
    starts = starts.withColumnRenamed("minute", "start")
    ends = ends.drop("weight")
    if has_skewed_starts:
        pairs = two_sided_salted_join(
            ends, starts, ["commit_sha"], (["deployment_id"], starts.columns)
        )
    else:
        pairs = salted_lookup_join(
            ends, starts, ["commit_sha"], ["deployment_id"], "inner"
        )
    return pairs.select(*by, (col("minute") - col("start")).alias("minutes"), "weight")


@dataclass(frozen=True)
class CommitCounts:
    """Materialized counts from which all of a job's lead time metrics are derived.

    Rows whose ``kind`` is ``pair`` hold pair counts by group and ``minutes``. Commits that are skewed
    in both tables would produce too many pairs to join. Their pull requests and deployments are
    counted per ``minute`` instead, as ``start`` and ``end`` rows respectively.
    """

    rows: DataFrame
    pull_requests: DataFrame
    change_by: Sequence[str]
    has_unpaired: bool
    folder: ScratchDir

    def lead_minutes(
        self,
        by: Sequence[str] = (),
        *,
        regroup: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fractions: Mapping[str, Fraction] = MEDIAN,
        thresholds: Sequence[int] = (),
    ) -> DataFrame:
        """Return lead times as ``minutes``, with each row's pair count as ``weight``.

        ``by`` lists stored grouping columns from either the pull requests or the deployments.
        ``regroup`` can map these groups to others, such as repositories to teams.

        Per group, the total weight, the quantiles at ``fractions`` and the weight below each of
        ``thresholds`` are exact. Do not derive other statistics from the result, because pairs for
        commits that are skewed in both tables are only summarized.
        """
        pair_counts = regroup(self._of_kind("pair", *by, "minutes"))
        if not self.has_unpaired:
            return pair_counts
        is_grouped_by_pr = set(by) <= set(self.change_by)
        grouped_kind, ungrouped_kind = (
            ("start", "end") if is_grouped_by_pr else ("end", "start")
        )
        counts_by_kind = {
            grouped_kind: regroup(
                self._of_kind(grouped_kind, "commit_sha", *by, "minute")
            ),
            ungrouped_kind: self._of_kind(ungrouped_kind, "commit_sha", "minute"),
        }
        return summarize_differences(
            counts_by_kind["start"],
            counts_by_kind["end"],
            "commit_sha",
            pair_counts,
            self.folder,
            fractions.values(),
            thresholds,
        )

    def _of_kind(self, kind: str, *columns: str) -> DataFrame:
        return self.rows.filter(col("kind") == kind).select(*columns, "weight")


def count_commits(
    pull_requests: DataFrame,
    deployments: DataFrame,
    change_by: Sequence[str] = (),
    deployment_by: Sequence[str] = (),
    scratch: ScratchDir | None = None,
) -> CommitCounts:
    """Join the tables on commit and count lead times, keeping each table's grouping columns.

    The counts are written eagerly. Without ``scratch`` they go to a new directory under
    ``spark.checkpoint.dir``, which is retained so lazy results can read it. No other artifacts are
    left behind, regardless of the input data.
    """
    scratch_dir = scratch or create_persistent_scratch(
        pull_requests.sparkSession, "commit_counts"
    )
    starts = _select_commit_minutes(
        pull_requests, "merge_commit_sha", work_start_time(), change_by
    )
    ends = _select_commit_minutes(
        deployments, "commit_sha", col("created_at"), [*deployment_by, "deployment_id"]
    )
    skewed_in_prs = _find_skewed_commits(pull_requests, "merge_commit_sha")
    skewed_in_both = skewed_in_prs.intersect(
        _find_skewed_commits(deployments, "commit_sha")
    )
    has_skewed_starts = not skewed_in_prs.isEmpty()
    has_unpaired = has_skewed_starts and not skewed_in_both.isEmpty()
    counts_by_kind = {}
    if has_unpaired:
        counts_by_kind["start"] = _count_per_minute(starts, skewed_in_both, "semi")
        counts_by_kind["end"] = _count_per_minute(
            ends.drop("deployment_id"), skewed_in_both, "semi"
        )
        starts = _count_per_minute(starts, skewed_in_both, "anti")
    group_cols = [*change_by, *deployment_by]
    grouped_pairs = _join_on_commit(
        starts, ends, group_cols, has_skewed_starts
    ).groupBy(*group_cols, "minutes")
    counts_by_kind["pair"] = grouped_pairs.agg(F.sum("weight").alias("weight"))
    counts = scratch_dir.save(
        union_all_by_name(
            df.withColumn("kind", lit(kind)) for kind, df in counts_by_kind.items()
        )
    )
    return CommitCounts(counts, pull_requests, change_by, has_unpaired, scratch_dir)


def lead_time_histogram(
    commits: CommitCounts, edges: Sequence[int] = HISTOGRAM_EDGES
) -> DataFrame:
    """Count pairs per lead time bucket, including empty buckets.

    ``edges`` are in hours. The first and last buckets are open-ended.
    """
    if not edges or any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError(f"edges must be given in strictly rising order: {edges}")
    bounds = list(pairwise([None, *edges, None]))
    thresholds = [edge * MINUTES_PER_HOUR for edge in edges]
    bucket = sum((col("minutes") >= threshold).cast("int") for threshold in thresholds)
    buckets = [
        struct(
            lit(index).alias("bucket"),
            lit(lower).cast("int").alias("from_hours"),
            lit(upper).cast("int").alias("to_hours"),
            zeroifnull(F.sum(when(col("bucket") == index, col("weight")))).alias(
                "pairs"
            ),
        )
        for index, (lower, upper) in enumerate(bounds)
    ]
    return (
        commits.lead_minutes(fractions={}, thresholds=thresholds)
        .withColumn("bucket", bucket)
        .agg(array(*buckets).alias("buckets"))
        .select(inline("buckets"))
    )


def median_lead_time(commits: CommitCounts, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``pairs`` count and exact ``median_lead_hours`` for each pull request group.

    The median is null for groups with no pairs.
    """
    medians = weighted_quantiles(commits.lead_minutes(by), by, "minutes", "weight")
    pr_counts = commits.pull_requests.groupBy(*by).agg(
        count("*").alias("pull_requests")
    )
    return outer_join_all([pr_counts, medians], by).select(
        *by,
        zeroifnull("count").alias("pairs"),
        (col("median") / MINUTES_PER_HOUR).alias("median_lead_hours"),
    )


def lead_time_tier(medians: DataFrame) -> DataFrame:
    """Add ``tier`` to the result of :func:`median_lead_time`."""
    return medians.withColumn("tier", lead_tier("median_lead_hours", LEAD_TIME_TIERS))


def approx_lead_time_percentiles(
    pull_requests: DataFrame,
    deployments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute lead time percentiles per deployment month and environment.

    Values are interpolated between adjacent ranks. Unlike a quantile sketch, per-minute counts do
    not require processing every pair and have no rank error.
    """
    group_cols = ["month", "environment"]
    fractions = {
        f"p{percentile}_minutes": Fraction(percentile, 100)
        for percentile in percentiles
    }
    deployments_with_month = deployments.withColumn(
        "month", period_start("created_at", "month")
    )
    commits = count_commits(
        pull_requests, deployments_with_month, deployment_by=group_cols
    )
    lead_times = commits.lead_minutes(group_cols, fractions=fractions)
    quantiles = weighted_quantiles(
        lead_times, group_cols, "minutes", "weight", fractions
    )
    return quantiles.withColumnRenamed("count", "pairs")
