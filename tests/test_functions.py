"""Tests for time, ratio, state, tier, label and form field functions against plain Python."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from shipgauge.functions import issues, ratios, states, tiers, times
from tests.records import table


def evaluate_column(spark, schema, rows, column):
    return [row[0] for row in table(spark, schema, rows).select(column).collect()]


def assert_column_values(spark, schema, expected, column):
    """Check ``column`` against ``expected``, which maps inputs (scalars or tuples) to results."""
    rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    assert (
        dict(zip(expected, evaluate_column(spark, schema, rows, column), strict=True))
        == expected
    )


ANY_TIME = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))


@given(st.lists(st.tuples(ANY_TIME, ANY_TIME), min_size=30))
def test_minutes_between_counts_boundaries_crossed(spark, spans):
    def floor_minute(timestamp):
        return timestamp.replace(second=0, microsecond=0)

    expected = {
        (a, b): (floor_minute(b) - floor_minute(a)) // timedelta(minutes=1)
        for a, b in spans
    }
    assert_column_values(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        expected,
        times.minutes_between("a", "b"),
    )


def test_hours_between_counts_boundaries_and_ignores_dst(spark):
    expected = {
        (datetime(2024, 1, 1, 10, 59, 59), datetime(2024, 1, 1, 11)): 1,
        (datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10, 59, 59)): 0,
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 3, 30)): 1,
        (datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 59)): -1,
    }
    assert_column_values(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        expected,
        times.hours_between("a", "b"),
    )


def test_parse_time_requires_full_timestamp_with_timezone(spark):
    expected = {
        "2024-02-01T09:30:00Z": datetime(2024, 2, 1, 9, 30),
        "2024-02-01T09:30:00.25+02:00": datetime(2024, 2, 1, 7, 30, 0, 250_000),
        "2023-03-12T02:30:00Z": datetime(2023, 3, 12, 2, 30),
        **dict.fromkeys(
            ["2024-02-30T09:30:00Z", "2024-02-01", "2024", "now", "", None]
        ),
    }
    assert_column_values(spark, "text string", expected, times.parse_time(col("text")))


def test_week_starts_on_monday_across_year_boundary(spark):
    expected = {
        datetime(2023, 1, 1, 23): date(2022, 12, 26),
        datetime(2023, 1, 2): date(2023, 1, 2),
    }
    assert_column_values(
        spark, "time timestamp_ntz", expected, times.period_start("time", "week")
    )
    with pytest.raises(ValueError, match="grain"):
        times.period_start("time", "fortnight")


def test_timezone_aware_datetime_is_converted_to_utc():
    evening = datetime(2024, 1, 1, 22, tzinfo=timezone(timedelta(hours=-5)))
    assert (
        times.as_utc(evening)
        == times.as_utc(evening.astimezone(UTC))
        == datetime(2024, 1, 2, 3)
    )


@given(st.lists(st.tuples(st.integers(0, 10**13), st.integers(1, 10**13)), min_size=30))
def test_percentages_round_half_up_at_any_magnitude(spark, counts):
    counts = [
        *((min(pair), max(pair)) for pair in counts),
        (29, 20_000),
        (1, 800),
        (2, 3),
    ]
    expected = {
        (part, total): (Decimal(100 * part) / total).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        for part, total in counts
    }
    assert_column_values(
        spark, "a bigint, b bigint", expected, ratios.rounded_percent("a", "b")
    )


def test_rounding_and_integer_division_are_symmetric_around_zero(spark):
    expected = {
        1: Decimal("0.02"),
        -1: Decimal("-0.02"),
        -45: Decimal("-0.75"),
        None: None,
    }
    assert_column_values(
        spark, "minutes bigint", expected, ratios.rounded_hours("minutes")
    )
    assert_column_values(
        spark,
        "a int, b int",
        {(91, 2): 45, (-91, 2): -45},
        ratios.integer_divide("a", "b"),
    )


def test_percentages_handle_zero_or_null_denominator(spark):
    assert_column_values(
        spark, "a bigint, b bigint", {(0, 0): None}, ratios.rounded_percent("a", "b")
    )
    assert_column_values(
        spark,
        "a bigint, b bigint",
        {(0, 0): 0.0, (0, None): 0.0},
        ratios.percent("a", "b"),
    )


def test_is_release_ignores_only_case_and_trailing_spaces(spark):
    expected = {
        ("Production  ", "success "): True,
        (" production", "SUCCESS"): False,
        ("production\t", "SUCCESS"): False,
        ("production", None): False,
    }
    assert_column_values(
        spark, "environment string, status string", expected, states.is_release()
    )


def test_frequency_tier_thresholds(spark):
    expected = {
        (181, 180): "Elite",
        (180, 180): "High",
        (6, 180): "High",
        (6, 181): "Medium",
        (1, 180): "Medium",
        (1, 181): "Low",
        (0, None): "No Data",
    }
    assert_column_values(
        spark, "count bigint, days int", expected, tiers.frequency_tier("count", "days")
    )


def test_failure_tier_upper_bounds_are_inclusive(spark):
    expected = {(1, 20): "Elite", (2, 20): "High", (3, 20): "Medium", (3, 19): "Low"}
    expected[0, 0] = "No Data"
    assert_column_values(
        spark, "hit bigint, total bigint", expected, tiers.failure_tier("hit", "total")
    )


@pytest.mark.parametrize(
    ("tier", "limits"),
    [(tiers.lead_tier, (24, 168, 720)), (tiers.restore_tier, (1, 24, 168))],
)
def test_duration_tier_upper_bounds_are_exclusive(spark, tier, limits):
    expected = {None: "No Data", -5.0: "Elite"}
    for index, limit in enumerate(limits):
        expected |= {
            limit - 0.01: tiers.TIERS[index],
            float(limit): tiers.TIERS[index + 1],
        }
    assert_column_values(spark, "hours double", expected, tier("hours"))


def test_labels_must_be_a_json_list_of_strings(spark):
    expected = {
        '["Incident", "s\\u00e9v \\"1\\""]': ["Incident", 'sév "1"'],
        ' [ "a" , null ] ': ["a", None],
        "[]": [],
        **dict.fromkeys(
            ["a, b", "[1]", "['a']", '["a"] x', '["a",]', '[["a"]]', '"a"', "", None]
        ),
    }
    assert_column_values(
        spark, "labels string", expected, issues.parse_labels("labels")
    )


def test_long_strings_are_parsed_without_truncation(spark):
    labels_json = '["' + '","'.join(["x"] * 100_000) + '"]'
    count = size(issues.parse_labels("text"))
    assert evaluate_column(spark, "text string", [(labels_json,)], count) == [100_000]
    body = "log line\n" * 50_000 + "### Severity" + " \n" * 50_000 + "y " * 50_000
    length = F.length(issues.extract_form_field("text", issues.SEVERITY_HEADING))
    assert evaluate_column(spark, "text string", [(body,)], length) == [99_999]


FORM_FRAGMENTS = [
    "### Product Affected",
    "### Product",
    "\n",
    "\r\n",
    " ",
    "\u00a0",
    "\u2028",
    "Shop",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FORM_FRAGMENTS), min_size=4).map("".join), min_size=60
    )
)
def test_form_field_is_first_non_blank_line_after_heading(spark, bodies):
    def extract_product(body):
        lines = [line.strip() for line in body.split("\n") if line.strip()]
        matches = (
            value for line, value in zip(lines, lines[1:]) if line.endswith("Affected")
        )
        return next(matches, None)

    expected = {body: extract_product(body) for body in bodies} | {
        "### Product Affected\r\n\r\nShop\t\r\nx": "Shop",
        "### Product Affected\n\n### Severity\n\nHigh": "### Severity",
        **dict.fromkeys(["### Product\n\nShop", "Product Affected\nShop", None]),
    }
    assert_column_values(
        spark,
        "body string",
        expected,
        issues.extract_form_field("body", issues.PRODUCT_HEADING),
    )
