"""Tests for PII detection and redaction.

Base spans are checked against reference regexes, and added spans by held-out precision and recall.
All addresses and numbers are synthetic.
"""

import random
import re
import time
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from shipgauge.llm import pii
from tests.comparing import values
from tests.llm.corpus import documents


def passes_luhn(digits: str) -> bool:
    doubled = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, m) for kind in patterns for m in re.finditer(patterns[kind], text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "a@b.cd",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "é🚀",
        "\n",
        "_x",
        "1.2.3.4",
        "256",
        "007",
        "(",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "+1 (555) 555-0100",
        "5500-0000-0000-0004",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@" + "b." * 20_000,
        "x@y.zz 1.1.1.1 " * 700,
    ]
    results = pii.find_pii(
        documents(spark, enumerate(texts)).withColumn("spans", lit(0))
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        assert list(map(tuple, row.base_spans)) == base_spans(row.text), row.text
        assert set(row.base_spans) <= set(row.spans) and len(set(row.spans)) == len(
            row.spans
        )
        assert row.spans == sorted(
            row.spans, key=lambda s: (pii.KINDS.index(s.kind), s.start)
        )


def test_held_out_precision_and_recall(spark):
    rows = pii.find_pii(
        pii.generate_training_data(spark, 1500, seed=7).toDF("text", "true")
    ).collect()
    is_correct = [
        span in row.true
        for row in rows
        for span in set(row.spans) - set(row.base_spans)
    ]
    is_recalled = [span in row.spans for row in rows for span in row.true]
    assert len(is_correct) > 300 and sum(is_correct) / len(is_correct) > 0.95
    assert sum(is_recalled) / len(is_recalled) > 0.95


# Handwritten examples whose formats and context words are absent from the synthetic training data.
HELD_OUT_PII = (
    ("you can reach", "o_neil+news [at] uni-bonn [dot] ch"),
    ("questions go to", "søren@køge.example.nl"),
    ("signed", "j.doe{at}corp{dot}example{dot}info"),
    ("or try", "Maria.Lopez (AT) example (DOT) com"),
    ("the server at", "2a02:6b8:b010:9020:1::2"),
    ("it beacons to", "203.0[.]113.77"),
    ("paid with", "5500.0000.0000.0004"),
    ("her Amex is", "3782.822463.10005"),
    ("just dial", "020 7946 0958"),
    ("his cell is", "(212)555-0147"),
    ("Tél. :", "01.23.45.67.89"),
    ("Mobil:", "0151-23456789"),
)
HELD_OUT_NON_PII = (
    "see section 4.2.1 of",
    "the score was 21-17 21-19",
    "build 20240115.4471",
    "at 48.8566, 2.3522",
    "ref 4000123412341235",
    "it costs € 1 299 000",
    "use std::vector here",
    "meet at noon. De facto",
    "install lodash@4.17.21",
    "from 1914-1918",
    "John 3:16",
    "SKU 884-22-19",
)


def test_precision_and_recall_on_unseen_formats_injected_into_sample(
    spark, sample_data
):
    texts = pq.read_table(f"{sample_data}/documents.parquet")["text"].to_pylist()
    examples = [*HELD_OUT_PII, *((phrase, "") for phrase in HELD_OUT_NON_PII)]
    rows, expected = [], set()
    for doc_id, (text, (context, value)) in enumerate(zip(texts, cycle(examples))):
        first_word, _, rest = text.partition(" ")
        rows.append((doc_id, f"{first_word} {context} {value} {rest}"))
        start = len(first_word) + len(context) + 2
        expected |= {(doc_id, start, start + len(value))} if value else set()
    results = pii.find_pii(documents(spark, rows)).drop("text").collect()
    added = {
        (row.doc_id, *span[1:])
        for row in results
        for span in {*row.spans} - {*row.base_spans}
    }
    assert len(added & expected) >= 0.95 * max(len(expected), len(added))


def test_redaction(spark):
    cases = {
        "Write to kim@example.com or 🚀 10.0.0.1.": "Write to [EMAIL] or 🚀 [IP].",
        "kim [at] example [dot] org": "[EMAIL]",
        "renée.77@mail.example.com!": "[EMAIL]!",
        "ring (415) 555-0100 today": "ring [PHONE] today",
        "4111111111111111 5500000000000004": "[CARD] [CARD]",
        "+1 (826) 555-0100 190.137.223.204 up": "[PHONE] [IP] up",
        "from 2001:db8::8a2e:7334": "from [IP]",
    }
    non_pii = [
        "On 2024-01-15 at 12:30:45",
        "order 4111111111111112",
        "version 2.0.1",
        "",
        None,
    ]
    cases |= {text: text for text in non_pii}
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, "a@b.de")]
    input_df = documents(spark, rows).withColumns(
        {n: lit(n) for n in ("spans", "added")}
    )
    redacted_df = pii.redact(input_df)
    assert redacted_df.columns == input_df.columns
    expected = [(n, cases.get(text, "[EMAIL]"), "spans", "added") for n, text in rows]
    assert sorted(values(redacted_df), key=str) == sorted(expected, key=str)


def test_redaction_time_is_comparable_to_detection_on_long_text_with_many_spans(spark):
    gaps = [
        "é🚀\n" * (n % 7) + "word " * (n % 11 + 90 * (n % 500 == 0))
        for n in range(16_000)
    ]
    input_df = documents(
        spark, [(1, "".join(f"{gap}kim@mail.example.com " for gap in gaps))]
    )
    spans_df = pii.find_pii(input_df)
    redacted_df = pii.redact(input_df)
    timestamps = [time.perf_counter()]
    assert len(spans_df.collect()[0].spans) == len(gaps)
    timestamps.append(time.perf_counter())
    assert redacted_df.collect()[0].text == "".join(f"{gap}[EMAIL] " for gap in gaps)
    assert time.perf_counter() - timestamps[1] < 4 * (timestamps[1] - timestamps[0])


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    pii.redact(spark.range(3).select(col("id").cast("string").alias("text"))).explain()
    assert not re.findall("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input(spark):
    assert pii.find_pii(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too few"):
        pii.train(pii.generate_training_data(spark, 0))
