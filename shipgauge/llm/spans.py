"""Column expressions for text spans, using zero-based code point offsets and exclusive ends.

All expressions operate within a single row, so they need no shuffle or unique row key.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

CONTEXT_CHARS = 40

_CHUNK_SIZE = 256


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the cumulative results of ``combine`` over an integer array.

    Appending copies the array, so long results are built in chunks.
    """

    def scan_element(acc: Column, value: Column) -> Column:
        return array_append(acc, combine(element_at(acc, -1), value))

    def scan_array(values: Column) -> Column:
        def scan_chunk(acc: Column, start: Column) -> Column:
            chunk = F.slice(values, start, _CHUNK_SIZE)
            chunk_results = aggregate(chunk, array(element_at(acc, -1)), scan_element)
            return concat(acc, F.slice(chunk_results, 2, _CHUNK_SIZE))

        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE))
        return aggregate(starts, array(lit(0)).cast("array<int>"), scan_chunk)

    return bind_once(values, scan_array)


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as an array of structs.

    The fields are ``kind``, ``value``, ``start``, ``end``, ``before`` and ``after``. The last two
    hold the surrounding context, up to the adjacent match. Offsets are derived from match and gap
    lengths, so the text is scanned twice regardless of the number of matches.
    """

    def locate_matches(parts: Column) -> Column:
        def build_match(ends: Column, value: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                value.alias("value"),
                (ends[index + 1] - length(value)).alias("start"),
                ends[index + 1].alias("end"),
                right(parts["gaps"][index], lit(CONTEXT_CHARS)).alias("before"),
                left(parts["gaps"][index + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        matches = parts["found"]
        steps = transform(
            matches, lambda value, i: length(parts["gaps"][i]) + length(value)
        )
        return bind_once(
            prefix_scan(steps, operator.add),
            lambda ends: transform(
                matches, lambda value, index: build_match(ends, value, index)
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return bind_once(
        struct(matches.alias("found"), split(text, pattern).alias("gaps")),
        locate_matches,
    )


def drop_nested_spans(spans: Column) -> Column:
    """Sort ``spans`` by start and drop any nested in another, keeping the first of equal spans."""

    def add_sort_keys(span: Column, index: Column) -> Column:
        sort_keys = {"start": span["start"], "shortness": -span["end"], "number": index}
        return struct(
            *(key.alias(name) for name, key in sort_keys.items()), span.alias("span")
        )

    def drop_nested(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span["end"] > max_ends[i]
            ),
        )

    return bind_once(sort_array(transform(spans, add_sort_keys))["span"], drop_nested)


def replaced(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of ``text`` that remains after :func:`drop_nested_spans`.

    Seeking to an offset requires scanning the string, so the text is split into chunks once and
    the gaps between spans are read from those chunks.
    """

    def apply_replacements(sorted_spans: Column, chunks: Column) -> Column:
        def get_previous_end(index: Column) -> Column:
            return coalesce(get(sorted_spans, index - 1)["end"], lit(0))

        def build_segment(span: Column, index: Column) -> Column:
            start = get_previous_end(index)
            skip = start % _CHUNK_SIZE
            gap = greatest(span["start"] - start, lit(0))
            first, count = (
                (chars / _CHUNK_SIZE).cast("int") + 1 for chars in (start, skip + gap)
            )
            chunk_text = array_join(F.slice(chunks, first, count), "")
            return concat(substr(chunk_text, skip + 1, gap), replacement(span))

        tail = substr(text, get_previous_end(size(sorted_spans)) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def replace_if_any(sorted_spans: Column) -> Column:
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)
        new_text = bind_once(
            chunks, lambda bound: apply_replacements(sorted_spans, bound)
        )
        return when(size(sorted_spans) > 0, new_text).otherwise(text)

    return bind_once(drop_nested_spans(spans), replace_if_any)
