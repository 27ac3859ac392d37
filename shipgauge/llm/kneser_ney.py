"""Interpolated Kneser-Ney language models for toxic and ordinary text, estimated in Spark.

Both models back off from bigrams to unigram continuation counts (distinct preceding words), and
from unigrams to stem counts (distinct words per stem). At each level, the probability under a class
is

    ((count - discount) * share + backoff mass * class prior * lower-order probability) / their sum,

where the counts and the backoff mass freed by discounting are pooled over both classes. The models
differ in each class's ``share`` of an n-gram. The empirical share is noisy for rare n-grams, and
most n-grams are rare, so the share is a posterior mean that uses the lower-order share as its prior
and moves toward the empirical share as the count grows. No n-gram is pruned, however rare or
ordinary.

The output is a single table that grows with the corpus. A text's toxic-to-ordinary log-likelihood
ratio is the sum of the ``term`` values of its bigrams, unigrams and stems.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    rint,
    shiftright,
    zeroifnull,
)

from shipgauge.llm import arrays, tasks
from shipgauge.llm.exchange import MESSAGE_SCHEMA, Exchange
from shipgauge.llm.term_sums import KeyOccurrences
from shipgauge.llm.words import hash_strings, tokenize_terms
from shipgauge.operators.frames import union_all_by_name
from shipgauge.sources.files import ScratchDir

# Fractional counts and logarithms use fixed point so that sums are independent of row order.
FIXED_POINT_SCALE = 1 << 28

# Words and stems are 31-bit hashes. Key layout, from the high bits: type, first word, second word.
_WORD_BITS = 31
_WORD_MASK = (1 << _WORD_BITS) - 1
_WORD, _STEM = (kind << 2 * _WORD_BITS for kind in (1, -1))
_STEM_BYTES = 5

# The context packs the word preceding the bigram with the class label in the lowest bit.
_OCCURRENCE = np.dtype([("pair", "i8"), ("context", "u4")])
_SHARD_BYTES = 8 << 20
_COUNT_COLUMNS = ["key", "count", "toxic", "followers"]
_CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    ``pair_discount`` is the absolute discount for bigrams, and ``discount`` for unigrams and stems.
    With a discount of 1, a singleton bigram contributes only through its words' counts, which keeps
    the models from memorizing the training data. Each entry of ``leanings`` is a factor by which an
    n-gram's odds may differ from the lower-order odds, in either direction, and its prior weight
    relative to no difference. Occurrences cluster by topic, so an n-gram's effective sample size is
    bounded by ``max_evidence``.
    """

    pair_discount: float = 1.0
    discount: float = 0.75
    leanings: tuple[tuple[float, float], ...] = ((2, 1e-2), (1000, 3e-4))
    max_evidence: float = 100.0

    def __post_init__(self) -> None:
        if not (0 < self.pair_discount <= 1 and 0 < self.discount <= 1):
            raise ValueError(f"discounts must be above 0 and at most 1: {self}")


@dataclass(frozen=True)
class LogRatios:
    """Log-ratio ``terms`` (columns ``key``, ``term``, ``count``) and a per-word ``constant``."""

    terms: DataFrame
    constant: int


def _hash_strings(strings: pa.Array) -> np.ndarray:
    return hash_strings(strings) & _WORD_MASK


def _hash_stems(words: pa.Array) -> np.ndarray:
    stems = pc.binary_slice(words.cast(pa.binary()), 0, _STEM_BYTES).dictionary_encode()
    return _hash_strings(stems.dictionary)[stems.indices.to_numpy()]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Run ``tokenize_terms`` and append an empty boundary token (code 0) to each text."""
    vocabulary, codes, offsets = tokenize_terms(texts)
    vocabulary = pa.concat_arrays([pa.array([""], vocabulary.type), vocabulary])
    terminated_codes = np.insert(codes.astype(np.int64) + 1, offsets[1:], 0)
    return vocabulary, terminated_codes, offsets + np.arange(len(offsets))


def keys_of(texts: pa.Array) -> tuple[list[KeyOccurrences], np.ndarray]:
    """Return the stem, unigram and bigram occurrences in ``texts`` and each text's word count."""
    vocabulary, codes, offsets = _tokenize(texts)
    text_indices = arrays.parent_indices(offsets)
    text_bits = len(texts).bit_length()

    def count_per_text(
        term_codes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed = np.sort((term_codes << text_bits) | text_indices)
        bounds = arrays.run_bounds(packed)
        packed = packed[bounds[:-1]]
        return packed >> text_bits, packed & ((1 << text_bits) - 1), np.diff(bounds)

    word_hashes = _hash_strings(vocabulary)
    unigram_postings = count_per_text(codes)
    bigrams, *bigram_postings = count_per_text(
        np.roll(codes, 1) * len(word_hashes) + codes
    )
    is_new = arrays.run_starts(bigrams)
    first, second = np.divmod(bigrams[is_new], len(word_hashes))
    return [
        KeyOccurrences(_STEM | _hash_stems(vocabulary), *unigram_postings),
        KeyOccurrences(_WORD | word_hashes, *unigram_postings),
        KeyOccurrences(
            (word_hashes[first] << _WORD_BITS) | word_hashes[second],
            np.cumsum(is_new) - 1,
            *bigram_postings,
        ),
    ], np.diff(offsets) - 1


# N-gram counting.


def _distinct(occurrences: np.ndarray) -> np.ndarray:
    sort_key = arrays.splitmix64(occurrences["pair"].copy()) + occurrences["context"]
    occurrences = occurrences.take(np.argsort(sort_key))
    return occurrences[arrays.run_starts(occurrences["pair"], occurrences["context"])]


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | int, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def _count_shard_ngrams(
    table: pa.Table, exchange: Exchange, discount: float
) -> pa.Table:
    """Return a shard's partial unigram counts and the bigram counts that exceed ``discount``.

    Each distinct bigram adds 1 to its first word's ``followers`` and 1 to its second word's
    ``count``. It also adds the toxic fraction of its occurrences to the second word's ``toxic``.
    """
    occurrences = _distinct(exchange.open(table, "occurrences"))
    bigrams, inverse, counts = np.unique(
        occurrences["pair"], return_inverse=True, return_counts=True
    )
    toxic_counts = FIXED_POINT_SCALE * _sum_by_group(
        inverse[occurrences["context"] & 1 == 1], 1, len(bigrams)
    )
    words, inverse = np.unique(
        [bigrams >> _WORD_BITS, bigrams & _WORD_MASK], return_inverse=True
    )
    first, second = inverse.reshape(2, len(bigrams))
    increments = ((second, 1), (second, toxic_counts // counts), (first, 1))
    unigram_table = pa.table(
        [
            _WORD | words,
            *(_sum_by_group(*increment, len(words)) for increment in increments),
        ],
        _COUNT_COLUMNS,
    )
    bigram_table = pa.table(
        [bigrams, counts, toxic_counts, np.zeros_like(bigrams)], _COUNT_COLUMNS
    )
    return pa.concat_tables([unigram_table, bigram_table.filter(counts > discount)])


def _count_ngrams(examples: DataFrame, discount: float) -> DataFrame:
    """Aggregate total and toxic counts by ``key``, sharding by bigram to avoid frequent-word skew.

    Bigram occurrences are deduplicated by class and preceding word, so duplicate texts add no
    weight.
    """
    num_shards = tasks.shard_count(
        examples.sparkSession, tasks.total_text_bytes(examples), _SHARD_BYTES
    )
    exchange = Exchange.to(num_shards, occurrences=_OCCURRENCE)

    def partition_by_bigram(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary, codes, offsets = _tokenize(batch["text"])
        word_hashes = _hash_strings(vocabulary)[codes]
        labels = batch["toxic"].to_numpy().repeat(np.diff(offsets))
        contexts = (
            2 * np.where(np.roll(codes, 1) == 0, 0, np.roll(word_hashes, 2)) + labels
        )
        bigrams = (np.roll(word_hashes, 1) << _WORD_BITS) | word_hashes
        occurrences = _distinct(
            arrays.to_structured_array(_OCCURRENCE, bigrams, contexts)
        )
        yield exchange.send("occurrences", occurrences, occurrences["pair"])

    messages = tasks.map_texts(examples, partition_by_bigram, MESSAGE_SCHEMA)
    count_shard = partial(_count_shard_ngrams, exchange=exchange, discount=discount)
    partial_counts = exchange.deliver(
        messages, count_shard, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:])
    )


def _map_words_to_stems(examples: DataFrame) -> DataFrame:
    def extract_stems(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary = _tokenize(batch["text"])[0]
        yield pa.record_batch(
            {
                "key": _WORD | _hash_strings(vocabulary),
                "parent": _STEM | _hash_stems(vocabulary),
            }
        )

    stems = tasks.map_texts(
        examples, extract_stems, "key long, parent long", slice_bytes=4 << 20
    )
    return stems.groupBy("key").agg(F.min("parent").alias("parent"))


# Estimation. At each level, rows hold a discounted count and a lower-order probability per class.


def _with_discounted_counts(
    df: DataFrame, discount: float, smoothing: Smoothing
) -> DataFrame:
    """Update the toxic ``odds`` from each row's counts and split its discounted count by class."""
    priors = {1.0: 1.0}
    for factor, prior in smoothing.leanings:
        priors |= {factor: prior, 1 / factor: prior}
    count, odds = col("count"), col("odds")
    weight = smoothing.max_evidence / (smoothing.max_evidence + count)
    # For each factor: log(unnormalized posterior * the ordinary share implied by that factor).
    log_weights = {
        f"support_{index}": math.log(prior)
        + weight * col("toxic") / FIXED_POINT_SCALE * math.log(factor)
        - (weight * count + 1) * log1p(odds * factor)
        for index, (factor, prior) in enumerate(priors.items())
    }
    factor_weights = [
        exp(col(name) - greatest(lit(-math.inf), *log_weights)) for name in log_weights
    ]
    odds_ratio = sum(
        factor_weight * factor for factor_weight, factor in zip(factor_weights, priors)
    ) / sum(factor_weights)
    updated = df.withColumns(log_weights).withColumn("odds", odds * odds_ratio)
    ordinary_count = (count - discount) / (1 + odds)
    discounted_counts = {
        "kept_ordinary": ordinary_count,
        "kept_toxic": ordinary_count * odds,
    }
    return updated.withColumns(discounted_counts).drop("toxic", *log_weights)


@dataclass(frozen=True)
class _Context:
    """Per-class discounted totals, pooled backoff mass and class priors for one distribution."""

    kept: Mapping[str, Column | float]
    freed: Column | float
    shares: Mapping[str, float]

    def probability(
        self,
        class_name: str,
        discounted_count: Column | float,
        lower_prob: Column | float,
    ) -> Column | float:
        backoff_mass = self.freed * self.shares[class_name]
        return (discounted_count + backoff_mass * lower_prob) / (
            self.kept[class_name] + backoff_mass
        )

    def of_rows(self) -> dict[str, Column]:
        return {
            name: self.probability(name, col(f"kept_{name}"), col(f"lower_{name}"))
            for name in _CLASSES
        }

    def backoff_ratio(self) -> Column | float:
        return self.probability("toxic", 0, 1) / self.probability("ordinary", 0, 1)

    def own_ratio(self) -> Column:
        """Return a row's multiplier on the backoff ratio, using :func:`_compute_gains` columns."""
        ordinary, toxic = (
            1 + col(f"gain_{name}") / (self.freed * self.shares[name])
            for name in _CLASSES
        )
        return toxic / ordinary


def _compute_gains(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each class's gain: its discounted count divided by its lower-order probability."""
    gains = (
        (col(f"kept_{name}") / col(f"lower_{name}")).alias(f"gain_{name}")
        for name in _CLASSES
    )
    return df.select("key", "count", *extra_columns, *gains)


def _discounted_count_sums() -> dict[str, Column]:
    return {name: coalesce(F.sum(f"kept_{name}"), lit(0.0)) for name in _CLASSES}


def _join_backoff_level(
    df: DataFrame, backoff_level: DataFrame, lower_probs: Mapping[str, Column]
) -> DataFrame:
    """Join each row to the odds and ``lower_probs`` of its ``parent`` in ``backoff_level``."""
    prob_columns = (
        probability.alias(f"lower_{name}") for name, probability in lower_probs.items()
    )
    parents = backoff_level.select(col("key").alias("parent"), "odds", *prob_columns)
    return tasks.join_lookup(df, parents, ["parent"], "inner", 32, ["key"]).drop(
        "parent"
    )


def _terms(df: DataFrame, ratio: Column) -> DataFrame:
    return df.select(
        "key", rint(log(ratio) * FIXED_POINT_SCALE).cast("long").alias("term"), "count"
    )


def estimate_log_ratios(
    examples: DataFrame, smoothing: Smoothing, scratch: ScratchDir
) -> LogRatios:
    """Fit both models on ``examples``, which has a ``text`` column and a 0/1 ``toxic`` label."""
    key, count = col("key"), col("count")
    counts = tasks.stored(_count_ngrams(examples, smoothing.pair_discount), scratch)
    bigrams = counts.filter(key < _WORD)
    unigrams = counts.filter(key >= _WORD)
    toxic_prior = (F.sum(col("toxic") / FIXED_POINT_SCALE) + 0.5) / (F.sum(count) + 1)
    unigrams = unigrams.join(_map_words_to_stems(examples), "key")
    unigrams, metrics = tasks.materialize_with_metrics(
        unigrams, {"share": toxic_prior}, scratch
    )
    if metrics["share"] is None:
        return LogRatios(_terms(counts, lit(1)), 0)
    class_priors = {"ordinary": 1 - metrics["share"], "toxic": metrics["share"]}

    def estimate_level(df: DataFrame) -> tuple[DataFrame, _Context, int]:
        df = _with_discounted_counts(df, smoothing.discount, smoothing)
        df, totals = tasks.materialize_with_metrics(
            df, _discounted_count_sums() | {"rows": F.count("*")}, scratch
        )
        return (
            df,
            _Context(totals, smoothing.discount * totals["rows"], class_priors),
            totals["rows"],
        )

    # Reserve one out-of-vocabulary outcome for unseen stems, and one per stem for unseen words.
    stems = unigrams.groupBy(col("parent").alias("key")).agg(
        F.count("*").alias("count"), F.sum(expr("toxic div count")).alias("toxic")
    )
    prior_odds = lit(class_priors["toxic"] / class_priors["ordinary"])
    stems, stem_context, num_stems = estimate_level(
        stems.withColumn("odds", prior_odds)
    )
    stems = stems.withColumns(
        {f"lower_{name}": lit(1 / (num_stems + 1)) for name in _CLASSES}
    )
    per_word_probs = {
        name: probability / (count + 1)
        for name, probability in stem_context.of_rows().items()
    }
    unigrams, unigram_context, _ = estimate_level(
        _join_backoff_level(unigrams, stems, per_word_probs)
    )

    bigrams = bigrams.withColumn("parent", key.bitwiseAND(_WORD_MASK) + _WORD)
    bigrams = _with_discounted_counts(
        _join_backoff_level(bigrams, unigrams, unigram_context.of_rows()),
        smoothing.pair_discount,
        smoothing,
    )
    history = (shiftright(key, _WORD_BITS) + _WORD).alias("history")
    bigrams = tasks.stored(
        _compute_gains(bigrams, "kept_ordinary", "kept_toxic"), scratch
    ).select("*", history)
    history_totals = bigrams.groupBy(col("history").alias("key"))
    history_totals = history_totals.agg(
        *(total.alias(name) for name, total in _discounted_count_sums().items())
    )
    backoff_mass = smoothing.pair_discount * col("followers")
    bigram_context = _Context(
        {name: zeroifnull(name) for name in _CLASSES}, backoff_mass, class_priors
    )
    follower_counts = unigrams.select(key.alias("history"), "followers")
    bigrams = tasks.join_lookup(
        bigrams, follower_counts, ["history"], "inner", spread_by=["key"]
    )

    # Each word is also the history of the next word, so its term includes that backoff ratio too.
    unigrams = _compute_gains(unigrams, "followers").withColumn(
        "own", unigram_context.own_ratio()
    )
    combined_ratio = col("own") * bigram_context.backoff_ratio()
    terms = [
        _terms(_compute_gains(stems), stem_context.own_ratio()),
        _terms(unigrams.join(history_totals, "key", "left"), combined_ratio),
        _terms(bigrams, bigram_context.own_ratio()),
    ]
    unseen_log_ratio = math.log(
        stem_context.backoff_ratio() * unigram_context.backoff_ratio()
    )
    return LogRatios(
        union_all_by_name(terms), round(unseen_log_ratio * FIXED_POINT_SCALE)
    )
