"""Tests for detecting license notices embedded in synthetic text."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from shipgauge.llm import licenses
from shipgauge.llm.license_texts import TEMPLATES
from tests.comparing import values
from tests.llm.corpus import documents, apply_random_edits, prose

SCANNER = licenses.LicenseScanner(TEMPLATES, licenses.CUE_PATTERN, 0.8)
MIT = TEMPLATES[0][1]


def test_each_template_matches_its_own_license():
    rng = random.Random(1)
    for license_id, wording in TEMPLATES:
        notice = textwrap.fill(
            wording, 50, subsequent_indent="# ", break_on_hyphens=False
        ).upper()
        text = f"{prose(rng, 300)}\n{notice}\n{prose(rng, 300)}"
        (match,) = SCANNER.scan(text)
        assert (match.license, match.similarity) == (license_id, 1.0)
        assert text[match.start : match.end] == notice.rstrip(".")


def test_reports_missing_and_added_words():
    (match,) = SCANNER.scan(
        MIT.replace("free of charge", "for a fee").replace("merge, ", "")
    )
    assert match.license == "MIT" and 0.5 < match.reduction < 1
    assert (match.missing, match.added) == (
        ["free", "of", "charge", "merge"],
        ["for", "a", "fee"],
    )


@pytest.mark.parametrize(
    "text",
    [
        "This is not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Released under the Artistic License.",
        "under the BSD 4-Clause License",
        "She lost her driving license, and all seats are reserved.",
        "Eine License mit Foto.",
        "She studied software under MIT professors.",
        "It is no longer\nreleased under the MIT License.",
        MIT.replace("is hereby", "is not hereby"),
    ],
)
def test_no_false_positives_on_similar_text(text):
    assert SCANNER.scan(text) == []


GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation; "
)
WORDINGS = {
    GNU + "version 2 of the License.": ["GPL-2.0-only"],
    GNU + "version 3 of the License only.": ["GPL-3.0-only"],
    GNU + "either version 2 of the License.": ["GPL-2.0-only"],
    GNU + "version 3 of the License, or later.": ["GPL-3.0-or-later"],
    GNU
    + "either version 2, or (at your option) any later version.": ["GPL-2.0-or-later"],
    GNU.replace("General", "Lesser General")
    + "version 3 of the License.": ["LGPL-3.0-only"],
    "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear.": ["BSD-3-Clause-Clear"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) AND ISC": [
        "GPL-2.0+",
        "ISC",
    ],
    "Licensed under the Apache License 2.0.": ["Apache-2.0"],
    "Released under the terms of the MIT license.": ["MIT"],
    "License: MIT": ["MIT"],
    "Licensed under GPLv3.": ["GPL-3.0"],
    "Licensed under the LGPLv2.1+": ["LGPL-2.1-or-later"],
    "Distributed under the GNU AGPL version 3 only.": ["AGPL-3.0-only"],
    "Do not copy\nAll rights reserved.": ["LicenseRef-All-Rights-Reserved"],
}


@pytest.mark.parametrize("wording", WORDINGS, ids=lambda wording: wording[-45:])
def test_identifies_license_from_common_wordings(wording):
    assert [notice.license for notice in SCANNER.scan(wording)] == WORDINGS[wording]


class ExhaustiveScanner(licenses.LicenseScanner):
    """Matches every template against the full text, with no cue or compression prefiltering."""

    def _blocks(self, text):
        yield 0, len(text)

    def _ranked(self, words):
        return [(1.0, template) for template in self._templates]


def test_prefiltered_scan_matches_exhaustive_scan():
    rng = random.Random(3)
    exhaustive = ExhaustiveScanner(TEMPLATES, "", 0.8)
    wordings = [*WORDINGS, *(wording for _, wording in TEMPLATES)]
    for wording in wordings * 2:
        edited = apply_random_edits(rng.choice(wordings), rng, rng.randint(0, 2))
        text = "\n".join(
            f"{prose(rng, rng.randint(1, 90))}\n{n}" for n in (wording, edited)
        )
        actual, expected = (
            [n.license for n in scanner.scan(text)] for scanner in (SCANNER, exhaustive)
        )
        assert actual == expected and actual, text


def test_detects_many_notices_in_long_text():
    lines = [
        "Licensed under CC BY-NC 4.0.",
        "All rights reserved.",
        "Under the MIT licence!",
    ] * 60
    actual = [notice.license for notice in SCANNER.scan("\n".join(lines))]
    assert actual == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"] * 60


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(2), 300_000) + " Released under the MIT License."
    rows = [(1, None), (2, ""), (3, MIT), (3, MIT), (None, long_text)]
    scanned_df = licenses.scan(documents(spark, rows).withColumn("licenses", lit(1)))
    actual = values(scanned_df, "doc_id", "licenses.license")
    assert actual == [(1, []), (2, []), (3, ["MIT"]), (3, ["MIT"]), (None, ["MIT"])]
    assert licenses.scan(documents(spark, [])).collect() == []
