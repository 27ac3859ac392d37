"""Column expressions for parsing issue labels and form fields."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    exists,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
)

from shipgauge.functions.times import ColumnOrName, as_column

# An issue is a production incident if it has a label from each of these two lists.
INCIDENT_LABELS = ("incident", "production-incident")
PRODUCTION_LABELS = ("production", "environment:production", "env:production")

# Headings of the incident form.
PRODUCT_HEADING = "### Product Affected"
LEGACY_PRODUCT_HEADING = "### Product"
SEVERITY_HEADING = "### Severity"

# from_json coerces numbers to strings and ignores trailing content; this pattern rejects both.
_JSON_STRING_ARRAY_PATTERN = r'^\s*+\[(?:[\s,]|null|"(?:[^"\\]|\\.)*+")*+\]\s*+\z'


def parse_labels(labels_json: ColumnOrName) -> Column:
    """Parse a JSON array of strings into label names. Return null for any other input."""
    labels_json = as_column(labels_json)
    return when(
        labels_json.rlike(_JSON_STRING_ARRAY_PATTERN),
        from_json(labels_json, "array<string>"),
    )


def distinct_labels(labels: Column) -> Column:
    """Lowercase the labels and remove nulls and duplicates."""
    return array_distinct(transform(array_compact(labels), lambda label: lower(label)))


def has_label(labels: ColumnOrName, target_labels: Iterable[str]) -> Column:
    """Check whether any label equals one of ``target_labels``, ignoring case."""
    normalized_targets = [label.lower() for label in target_labels]
    return coalesce(
        exists(labels, lambda label: lower(label).isin(normalized_targets)), lit(False)
    )


def extract_form_field(body: ColumnOrName, heading: str) -> Column:
    """Return the first non-blank line after the first line that ends in ``heading``, or null.

    Lines are delimited by line feeds and trimmed of Unicode whitespace. Blank lines are skipped,
    so an empty field yields the next heading.
    """
    pattern = rf"(?U){re.escape(heading)}[\s&&[^\n]]*+\n\s*+([^\n]*\S)"
    return nullif(regexp_extract(body, pattern, 1), lit(""))
