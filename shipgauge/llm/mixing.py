"""Mix the sources of a corpus to target weights using weighted fair queueing.

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish
time is the cumulative size of its queue, including itself, divided by the source's target. Sorting
all queues by that time interleaves them so that the target proportions hold throughout the mix,
not just overall. The mix is truncated at the budget.

Only built-in Spark expressions over ids and sizes are used. Prefix sums are computed over range
partitions of a global sort, so neither one huge source nor millions of small ones cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shipgauge.llm import tasks
from shipgauge.sources.files import ScratchDir, create_persistent_scratch, scratch_space

RANGE_ROWS = 2_000_000

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A training schedule and the statistics used to build it.

    * ``sources``: each ``source`` with its ``weight``, ``source_size`` and ``target``.
    * ``queued``: each input row's ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``,
      plus a unique row id, ``ticket``.
    * ``schedule``: one row per use of a document, with its 0-based ``position``, ``ticket``,
      ``doc_id``, ``source``, 0-based ``epoch``, virtual ``finish`` time, ``start`` word offset in
      the mix, and number of words ``taken``. Only the last document can be truncated.
    """

    sources: DataFrame
    queued: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row with its total words ``taken`` and number of ``copies`` used."""
        metrics = {"taken": F.sum("taken"), "copies": F.count("*")}
        usage_df = self.schedule.groupBy("ticket").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        return (
            self.queued.join(usage_df, "ticket", "left")
            .fillna(0, list(metrics))
            .drop("ticket")
        )


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(tasks.text_or_empty(text), lit(_WORD)).cast("long")


def _with_prefix_sums(
    rows: DataFrame,
    count: int,
    order: Sequence[Column | str],
    value_cols: Mapping[str, Column],
    scratch: ScratchDir,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``value_cols``. ``count`` is a row count estimate.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions (one row per partition). Spark resamples the range boundaries for every
    job, so the partitioned rows are materialized before the offsets are computed.
    """
    spark = rows.sparkSession
    num_partitions = tasks.task_count(
        spark, tasks.shard_count(spark, count, RANGE_ROWS)
    )
    partitioned = rows.repartitionByRange(num_partitions, *order).withColumn(
        "range", spark_partition_id()
    )
    row_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: zeroifnull(F.sum(col).over(row_window))
        for name, col in value_cols.items()
    }
    partitioned = tasks.stored(partitioned.withColumns(local_sums), scratch)

    range_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("range").agg(
        *(F.sum(col).alias(name) for name, col in value_cols.items())
    )
    offsets = struct(
        *(zeroifnull(F.sum(name).over(range_window)).alias(name) for name in value_cols)
    )
    joined = partitioned.join(
        broadcast(totals.select("range", offsets.alias("carried"))), "range"
    )
    global_sums = {name: F.col(name) + F.col("carried")[name] for name in value_cols}
    return joined.withColumns(global_sums).drop("range", "carried")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _with_weights(
    sources: DataFrame,
    count: int,
    weights: DataFrame | Sequence[float],
    scratch: ScratchDir,
) -> DataFrame:
    """Add a ``weight`` to each source, defaulting to 0 if no positive, finite weight is given."""
    if isinstance(weights, DataFrame):
        source_weights = weights.select(
            F.col("source").cast("string"), F.col("weight").cast("double")
        )
        source_weights = source_weights.filter(F.col("weight") < float("inf")).groupBy(
            _source_key()
        )
        keyed = sources.select("*", _source_key())
        weighted = keyed.join(
            source_weights.agg(F.max("weight").alias("weight")), "key", "left"
        )
    else:
        order = [asc_nulls_last("source")]
        value_cols = {"number": lit(1)}
        weight_index = (F.col("number") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        weighted = _with_prefix_sums(sources, count, order, value_cols, scratch)
        weighted = weighted.withColumn("weight", when(weight < float("inf"), weight))
    valid_weight = greatest("weight", lit(0.0)).alias("weight")
    return weighted.select("source", "source_size", valid_weight)


def _with_targets(
    sources: DataFrame, count: int, budget: int, max_epochs: int, scratch: ScratchDir
) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity.

    This is water-filling. Sources are sorted by size per unit of weight, descending, so the last
    to be exhausted comes first. Each yields a candidate level: the allocation per unit of weight
    for it and all earlier sources, assuming all later ones are exhausted. No candidate exceeds the
    true level and one equals it, so taking the maximum avoids iterating.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = when(weight > 0, size * max_epochs).otherwise(0)
    order = [desc(try_divide(size, weight)), "source"]
    value_cols = {
        "size_before": size,
        "supply_before": capacity,
        "weight_before": weight,
    }
    cumulative = _with_prefix_sums(sources, count, order, value_cols, scratch)
    capacity_after = (
        sources.agg(F.sum(capacity)).scalar() - F.col("supply_before") - capacity
    )
    candidate_level = when(
        weight > 0, (budget - capacity_after) / (F.col("weight_before") + weight)
    )
    level = (
        cumulative.select(candidate_level.alias("guess")).agg(F.max("guess")).first()[0]
        or 0.0
    )
    return cumulative.withColumn(
        "target", least(capacity.cast("double"), weight * level)
    )


def _build_source_queues(
    doc_sizes: DataFrame, count: int, sources: DataFrame, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Shuffle each source, adding a unique ``ticket`` and the total size ``ahead`` in its queue."""
    source_stats = sources.select(_source_key(), "source_size", "target", "size_before")
    row_bytes = zeroifnull(octet_length("key.source")) + 48
    keyed = doc_sizes.select("*", _source_key())
    rows = tasks.join_lookup(
        keyed, source_stats, ["key"], "inner", row_bytes, ["doc_id", "size"]
    ).drop("key")
    order = [
        "size_before",
        xxhash64(lit(seed), "doc_id", "size"),
        "doc_id",
        "size",
        "source",
    ]
    value_cols = {"ticket": lit(1), "ahead": F.col("size")}
    queued = _with_prefix_sums(rows, count, order, value_cols, scratch)
    return queued.withColumn("ahead", F.col("ahead") - F.col("size_before")).drop(
        "size_before"
    )


def _schedule_epochs(
    queued: DataFrame, count: int, budget: int, max_epochs: int, scratch: ScratchDir
) -> DataFrame:
    """Repeat each queue per epoch, order by virtual finish time and truncate at the budget."""
    size = F.col("size")
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    exploded = queued.filter((size > 0) & (F.col("target") > 0)).withColumn(
        "epoch", epochs
    )
    finish_time = (
        F.col("epoch") * F.col("source_size") + F.col("ahead") + size
    ) / F.col("target")
    id_cols = ["ticket", "doc_id", "source", "epoch"]
    candidates = exploded.select(*id_cols, size, finish_time.alias("finish"))
    order = ["finish", "ticket", "epoch"]
    value_cols = {"position": lit(1), "start": size}
    scheduled = _with_prefix_sums(
        candidates, count * max_epochs, order, value_cols, scratch
    )
    taken = least(size, budget - F.col("start")).alias("taken")
    within_budget = scheduled.filter(F.col("start") < budget)
    return within_budget.select("position", *id_cols, "finish", "start", taken)


def mix(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Sample ``budget`` words (default: the corpus size) from ``documents`` by source weight.

    ``documents`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. Pass ``size``
    to use a measure other than words, such as stored token counts. ``weights`` is a DataFrame with
    ``source`` and ``weight``, or a list assigned round-robin to the sources in code point order,
    nulls last.

    No document is used more than ``max_epochs`` times. A target is therefore capped at that
    multiple of its source's size, and the excess is redistributed to the other sources by weight.
    If all are exhausted, the mix falls short of the budget. In any prefix of the mix, a source lags
    its share by less than one of its documents. The result is deterministic for a given ``seed``,
    regardless of input partitioning.

    Null is treated as a separate source. Sources without a positive, finite weight and documents
    whose size is null or 0 are never sampled. If a source has several weights, the maximum is used.
    Every row is queued separately, even with a null or duplicate id. Ties in finish time are broken
    by ``ticket``.
    """
    has_weights = isinstance(weights, DataFrame) or len(weights) > 0
    if max_epochs < 1 or (budget or 0) < 0 or not has_weights:
        raise ValueError(
            "a mix needs weights, at least one epoch and a budget of 0 or more"
        )
    spark = documents.sparkSession
    size_col = greatest((word_count() if size is None else size).cast("long"), lit(0))
    doc_sizes = documents.select(
        "doc_id", F.col("source").cast("string"), size_col.alias("size")
    )
    persistent_scratch = create_persistent_scratch(spark, "mix")
    with scratch_space(spark) as scratch:
        doc_sizes = tasks.stored(doc_sizes, scratch)
        source_aggs = F.sum("size").alias("source_size"), F.count("*").alias("rows")
        metrics = {
            "names": F.count("*"),
            "rows": F.sum("rows"),
            "words": F.sum("source_size"),
        }
        sources = doc_sizes.groupBy("source").agg(*source_aggs)
        sources, metric_values = tasks.materialize_with_metrics(
            sources, metrics, scratch
        )
        num_sources, num_rows, total_size = (
            metric_values[name] or 0 for name in metrics
        )
        budget = total_size if budget is None else budget
        sources = _with_weights(sources, num_sources, weights, scratch)
        sources = _with_targets(sources, num_sources, budget, max_epochs, scratch)
        sources = tasks.stored(sources, persistent_scratch)
        queued = _build_source_queues(
            doc_sizes, num_rows, sources, seed, persistent_scratch
        )
    schedule = _schedule_epochs(
        queued, num_rows, budget, max_epochs, persistent_scratch
    )
    allocations = sources.select("source", "weight", "source_size", "target")
    return Mix(allocations, queued.drop("ahead"), schedule)
