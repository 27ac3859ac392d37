"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict patterns with validators produce the *base* spans, which are always included. Looser patterns
then generate candidates, which may overlap. Boosted trees score each candidate on its format and
context, and those that meet the calibrated threshold for their kind are added.

All corpus processing, including tree inference, uses Spark SQL expressions: no Python runs on the
executors and there is no shuffle.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from shipgauge.llm import spans
from shipgauge.llm.boosting import BoostedTrees
from shipgauge.llm.calibration import (
    fit_logistic,
    logistic,
    find_threshold_for_precision,
)
from shipgauge.llm.pii_examples import generate_annotated_sentences
from shipgauge.llm.tasks import text_or_empty, unique_column_name

KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(\[?\.\]?{_OCTET}){{3}}$")


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        return when(
            index % 2 == 1, translate(digit, "123456789", "246813579")
        ).otherwise(digit)

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    luhn_sum = aggregate(terms, lit(0), lambda acc, term: acc + term.try_cast("int"))
    return length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class _PiiDetector:
    """A regex with an optional validator. ``hint`` is a cheap prefilter found in every match."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def found(self, text: Column) -> Column:
        matches = spans.find_matches(text, self.pattern, self.kind)
        if self.accepts:
            matches = F.filter(matches, lambda match: self.accepts(match["value"]))
        return when(text.rlike(self.hint), matches).otherwise(array())


# The possessive quantifiers and lookbehinds do not change what matches. They keep the search linear
# on long runs of letters or digits and avoid stack overflows.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_BASE_DETECTORS = (
    _PiiDetector(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _PiiDetector(
        "ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    _PiiDetector("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    _PiiDetector("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

_NAME = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_TLD_PATTERN = "(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|ch|eu|ca|au|br|jp|ru)"
# A prefilter that starts with a single character class scans prose several times faster.
_EMAIL_HINT_CHARS = r"[0-9:@.\[({ ]"
_EMAIL_HINT_WORDS = rf"(?i:(?<=\.){_TLD_PATTERN}\b|dot[ \])}}]|at[\])}}])"
_EMAIL_HINT = rf"{_EMAIL_HINT_CHARS}(?:(?<=@)|{_EMAIL_HINT_WORDS})"
_LEFT_BOUNDARY = r"(?<![\w+])(?<![0-9][.:/-])"
_CANDIDATE_DETECTORS = (
    _PiiDetector(
        "email",
        _EMAIL_HINT,
        rf"(?i)(?<!{_NAME}){_NAME}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    ),
    _PiiDetector(
        "ip",
        r"\.\]?[0-9]",
        rf"{_LEFT_BOUNDARY}\d{{1,3}}(?:(?:\.|\[\.\])\d{{1,3}}){{3}}(?!\d)",
    ),
    _PiiDetector(
        "ip", ":", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){1,7}(?![\w:])"
    ),
    _PiiDetector(
        "card",
        r"\d",
        r"(?<!\w)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    _PiiDetector(
        "phone",
        r"\d",
        _LEFT_BOUNDARY + r"(?:\+\d[ -]?)?(?:\(\d{3}\) ?|\d{3}\W)\d{3}\W\d{4}\b",
    ),
    _PiiDetector(
        "phone",
        r"\d",
        _LEFT_BOUNDARY + r"(?:\(\d{2,5}\) ?|\+)?\d{2,15}(?:[ ./-]\d{2,8}){0,4}\b",
    ),
)
_ANY_HINT = rf"{_EMAIL_HINT_CHARS}(?:(?<=[0-9:@])|{_EMAIL_HINT_WORDS})"

# Context keywords that precede each kind of PII, and those that precede non-PII numbers.
_PII_CONTEXT_PATTERNS = {
    "email": "mail|write to|contact|reach|courriel|correo",
    "ip": r"\bip|address|host|client|server|from\W*$",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"\bcall|\bt[eé]l|phone|mobil|\bcell|\bfax|\bdial",
}
_NON_PII_CONTEXT_PATTERN = r"order|invoice|isbn|version|serial|tracking|page|total|\b(id|ref|sku|build)\b|[$€£]"


def _extract_features(match: Column) -> Column:
    kind = match["kind"]
    value = match["value"]
    before = lower(match["before"])
    count_patterns = (
        r"\d",
        r"\d+",
        r"\p{L}",
        " ",
        r"\.",
        "-",
        "/",
        ":",
        "::",
        r"[\[({]",
        "@",
        r"\bdot\b",
    )
    features = [
        *(kind == name for name in KINDS),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        F.ascii(_extract_digits(value)),
        value.startswith("+"),
        value.rlike(r"^(19|20)\d\d\D|\D(19|20)\d\d$"),
        value.rlike(rf"(?i)\W{_TLD_PATTERN}$"),
        _is_card_number(value),
        _is_ip_address(value),
        coalesce(
            *(
                when(kind == name, before.rlike(pattern))
                for name, pattern in _PII_CONTEXT_PATTERNS.items()
            )
        ),
        before.rlike(_NON_PII_CONTEXT_PATTERN),
        match["after"].rlike("^[.:/-][0-9]"),
    ]
    return array(*(feature.cast("int") for feature in features))


def _match_to_span(match: Column) -> Column:
    return struct(*(match[name].alias(name) for name in ("kind", "start", "end")))


def _find_base_spans(text: Column) -> Column:
    base_spans = transform(
        concat(*(detector.found(text) for detector in _BASE_DETECTORS)), _match_to_span
    )
    return when(text.rlike("[0-9@]"), base_spans).otherwise(array())


def _generate_candidates(text: Column) -> Column:
    """Return candidate spans with ``kind``, ``start``, ``end`` and ``features`` fields."""
    matches = concat(*(detector.found(text) for detector in _CANDIDATE_DETECTORS))
    candidates = transform(
        matches,
        lambda match: _match_to_span(match).withField(
            "features", _extract_features(match)
        ),
    )
    return when(text.rlike(_ANY_HINT), candidates).otherwise(array())


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with linear margin-to-log-odds calibration and per-kind probability cutoffs."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def selected(self, candidates_col: str) -> Column:
        """Return the spans in ``candidates_col`` that meet the threshold for their kind."""
        log_odds = (
            f"{self.slope!r}D * ({self.trees.sql('c.features')}) + {self.intercept!r}D"
        )
        when_clauses = " ".join(
            f"WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        meets_threshold = (
            f"1 / (1 + exp(-({log_odds}))) >= CASE c.kind {when_clauses} END"
        )
        return transform(
            expr(f"filter({candidates_col}, c -> {meets_threshold})"), _match_to_span
        )


def train(
    annotated: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> SpanModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Up to ``max_candidates`` candidates are sampled by hash. Three quarters are used to train the
    trees. The rest are held out to calibrate scores and tune each kind's threshold to reach
    ``precision``.
    """
    candidates = annotated.select(
        xxhash64("text").alias("draw"),
        "spans",
        inline(_generate_candidates(text_or_empty())),
    )

    def contains_candidate(span: Column) -> Column:
        return (span["start"] <= col("start")) & (col("end") <= span["end"])

    # Partial matches inside a ground-truth span are ambiguous, so exclude them from training.
    is_exact_match = coalesce(
        array_contains("spans", struct("kind", "start", "end")), lit(False)
    )
    with_labels = candidates.withColumn(
        "is_true", when(is_exact_match, 1).when(~exists("spans", contains_candidate), 0)
    )
    labelled = with_labels.filter(col("is_true").isNotNull())
    sample = labelled.orderBy("draw", "start", "features").limit(max_candidates)
    rows = sample.select(
        pmod("draw", lit(4)) == 0, "kind", "features", "is_true"
    ).collect()
    if len({(row[0], row[3]) for row in rows}) < 4:
        raise ValueError(
            "too few true and false candidates to fit and calibrate a model"
        )
    is_holdout, kinds, features, labels = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    kinds, labels = kinds[is_holdout], labels[is_holdout]
    margins = trees.margins(features[is_holdout])
    slope, intercept = fit_logistic(margins, labels, np.ones(len(labels)))
    scores = logistic(slope * margins + intercept)
    thresholds = {
        kind: find_threshold_for_precision(
            scores[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def generate_training_data(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate synthetic annotated sentences with the schema that :func:`train` expects."""
    records = lit(json.dumps(generate_annotated_sentences(count, seed)))
    parsed = from_json(records, f"array<struct<text: string, spans: {_SPANS_SCHEMA}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


@functools.lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> SpanModel:
    """Train a fallback model on synthetic data. Prefer one trained on the target corpus."""
    return train(generate_training_data(spark, 5000))


def _with_spans(
    documents: DataFrame, model: SpanModel | None, base_col: str, spans_col: str
) -> DataFrame:
    model = model or default_model(documents.sparkSession)
    candidates_col = unique_column_name(documents, "added")

    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span["kind"])
        return struct(rank.alias("rank"), span.alias("span"))

    # Keep base spans even when they are nested in a longer candidate.
    outermost_spans = spans.drop_nested_spans(concat(base_col, candidates_col))
    ranked_spans = array_sort(
        transform(concat(base_col, outermost_spans), add_sort_key)
    )
    distinct_spans = spans.bind_once(
        ranked_spans["span"],
        lambda ordered: F.filter(
            ordered, lambda span, i: ~span.eqNullSafe(get(ordered, i - 1))
        ),
    )
    text = text_or_empty()
    with_candidates = documents.withColumns(
        {base_col: _find_base_spans(text), candidates_col: _generate_candidates(text)}
    )
    return (
        with_candidates.withColumn(candidates_col, model.selected(candidates_col))
        .withColumn(spans_col, distinct_spans)
        .drop(candidates_col)
    )


def find_pii(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Detect PII in ``text``, adding ``base_spans`` (strict matches) and ``spans`` (all matches).

    Both columns are arrays of ``kind``, ``start`` and exclusive ``end``, in code points, sorted by
    kind in ``KINDS`` order and then by start. Base spans are the leftmost non-overlapping matches
    of each kind, excluding those that fail validation. Candidates nested in another span are
    dropped.

    Each row is processed independently, including duplicates. Null or empty text has no spans.
    Existing columns with either name are overwritten.
    """
    return _with_spans(documents, model, "base_spans", "spans")


def redact(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each :func:`find_pii` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Null text, text without spans and all other columns are left unchanged.
    """
    base_col, spans_col = (
        unique_column_name(documents, name) for name in ("base_spans", "spans")
    )

    def make_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    redacted = spans.replaced(col("text"), col(spans_col), make_placeholder)
    return (
        _with_spans(documents, model, base_col, spans_col)
        .withColumn("text", redacted)
        .drop(base_col, spans_col)
    )
