"""Detect license notices in documents using conditional compression.

A text block that contains a notice compresses much better when that notice is used as a raw
Zstandard dictionary. Blocks around license keywords are compressed with every template, templates
are ranked by bytes saved, and the top candidates are verified by word-level alignment. Verification
distinguishes templates that compress similarly, such as two versions of a license. SPDX tags name
their licenses explicitly and are parsed directly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import pairwise, permutations
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from shipgauge.llm import tasks
from shipgauge.llm.license_texts import TEMPLATES
from shipgauge.llm.workers import get_worker_cached

CUE_PATTERN = (
    "licen[sc]|copyright|reserved|permission|distribut|warrant|software|conditions|domain|commons|"
    r"\bcc[ -]?(?:by|0)|gpl|\b(?:mpl|bsd|apache)|released"
)

_NEGATIONS = frozenset(("not", "never"))
# A negation extends across a line break only if the sentence continues in lowercase.
_GAP = r"(?:[^\S\n]+|\s+(?=(?-i:[a-z])))"
_NEGATION_PATTERN = re.compile(
    rf"(?i)(?:\bnot|\bnever|n't|\bno longer){_GAP}(?:\w+{_GAP}){{0,2}}.\Z"
)
# Match a token, skipping optional filler words: "the terms of the GPLv3" becomes "GPL 3".
_WORD = re.compile(
    r"(?i)(?:\b(?:the|terms\W+of)\W+|(?:version|v)\W*(?=\d))*+"
    r"([^\W\d_]+?(?=v\d)|[^\W\d_]+|\d+(?:\.\d+)*|(?<=\d)\+)"
)
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
    "+": "or later",
}
_SPDX_NAME = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
_SPDX_TAG = re.compile(
    r"(?i:SPDX-License-Identifier):[ \t(]*"
    rf"({_SPDX_NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_SPDX_NAME})*)"
)
_SPDX_PART = re.compile(
    rf"\b(?:WITH[ \t(]+{_SPDX_NAME}|(?:AND|OR)(?=[ \t(]))|({_SPDX_NAME})"
)

_WORD_GAP = " " * 2
_SIBLING_WORDS = 2
_SHORT_NOTICE_WORDS = 12
_BARE_NAME_WORDS = 4
_MARGIN_CHARS = 200
_MIN_REDUCTION = 0.3
_NOTICES_SCHEMA = (
    "licenses array<struct<license: string, start: int, end: int, reduction: double, "
    "similarity: double, missing: array<string>, added: array<string>>>"
)


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    reduction: float
    similarity: float
    missing: list[str]
    added: list[str]


class _Token(NamedTuple):
    word: str
    start: int
    end: int


def _tokenize(text: str) -> list[_Token]:
    words = (
        (match[1].lower().removesuffix(".0"), match.span(1))
        for match in _WORD.finditer(text)
    )
    return [
        _Token(part, *span)
        for word, span in words
        for part in _SPELLINGS.get(word, word).split()
    ]


def _find_spdx_notices(text: str) -> Iterator[Notice]:
    """Yield a notice for each license in SPDX tag expressions, skipping ``WITH`` exceptions."""
    for tag in _SPDX_TAG.finditer(text):
        for part in _SPDX_PART.finditer(text, *tag.span(1)):
            if part[1]:
                start = tag.start() if part.start() == tag.start(1) else part.start()
                yield Notice(part[1], start, part.end(), 1.0, 1.0, [], [])


def _join_with_gaps(words: Sequence[str]) -> bytes:
    """Join words with padding so even a two-word notice is too long for the compressor to skip."""
    return _WORD_GAP.join(["", *words, ""]).encode()


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    # A negative level disables entropy coding of literals, so savings reflect matches alone.
    return zstandard.ZstdCompressor(level=-1, dict_data=raw_dict, write_dict_id=False)


class _Template:
    def __init__(self, license_id: str, text: str):
        self.license = license_id
        self.words = [token.word for token in _tokenize(text)]
        self.is_short = len(self.words) < _SHORT_NOTICE_WORDS
        self.is_label = self.is_short and ":" in text
        encoded = _join_with_gaps(self.words)
        self.compress = _build_compressor(encoded).compress
        self.own_saving = max(
            len(_build_compressor().compress(encoded)) - len(self.compress(encoded)), 1
        )


def _find_distinguishing_words(templates: Sequence[_Template]) -> dict[str, set[str]]:
    """Map each license to the words that distinguish it from other licenses' similar templates.

    Adding or removing such a word, like "lesser", "later" or "only", changes the license.
    """
    distinguishing_words = {template.license: set(_NEGATIONS) for template in templates}
    word_sets = [(template.license, set(template.words)) for template in templates]
    for (license_id, words), (other_id, other_words) in permutations(word_sets, 2):
        if (
            license_id != other_id
            and len(difference := words ^ other_words) <= _SIBLING_WORDS
        ):
            if len(words & other_words) > _SIBLING_WORDS:
                distinguishing_words[license_id] |= {
                    word for word in difference if not word[0].isdigit()
                }
    # Words that vary between templates of the same license cannot distinguish it from others.
    for (license_id, words), (other_id, other_words) in permutations(word_sets, 2):
        if license_id == other_id and len(words ^ other_words) <= _SIBLING_WORDS:
            distinguishing_words[license_id] -= words ^ other_words
    return distinguishing_words


def _find_best_alignment(matches: list[Match]) -> list[Match]:
    """Return the consecutive matches that maximize matched words minus an insertion penalty."""
    best_alignment = matches[:0]
    best_score = 0.0
    start = 0
    score = 0.0
    for index, match in enumerate(matches):
        if index:
            score -= (match.b - matches[index - 1].b - matches[index - 1].size) / 2
        if score <= 0:
            start, score = index, 0.0
        score += match.size
        if score > best_score:
            best_alignment = matches[start : index + 1]
            best_score = score
    return best_alignment


class LicenseScanner:
    """Scans individual texts for notices matching ``templates``, given as (license id, text)."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        cue_pattern: str,
        min_similarity: float,
    ):
        self._templates = [_Template(*template) for template in templates]
        self._deciding = _find_distinguishing_words(self._templates)
        self._cues = re.compile(cue_pattern, re.IGNORECASE)
        if not all(self._cues.search(text) for _, text in templates):
            raise ValueError("every template needs a word that the cues match")
        self._min_similarity = min_similarity
        self._overlap = 2 * max(len(text) for _, text in templates)
        self._compress = _build_compressor().compress
        self._in_block = functools.lru_cache(maxsize=1024)(self._notices_in_block)

    def scan(self, text: str) -> list[Notice]:
        """Return the notices in ``text`` in order, keeping the longer of any two that overlap."""
        candidates = [
            notice._replace(start=start + notice.start, end=start + notice.end)
            for start, end in self._blocks(text)
            for notice in self._in_block(text[start:end])
        ]
        candidates += _find_spdx_notices(text)
        deduplicated: list[Notice] = []
        for notice in sorted(
            candidates, key=lambda notice: (notice.start, -notice.end)
        ):
            if not deduplicated or notice.start >= deduplicated[-1].end:
                deduplicated.append(notice)
            elif (
                notice.end - notice.start
                > deduplicated[-1].end - deduplicated[-1].start
            ):
                deduplicated[-1] = notice
        return [
            n
            for n in deduplicated
            if not _NEGATION_PATTERN.search(text, max(n.start - 40, 0), n.start + 1)
        ]

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around cue matches, chunking long ones with an overlap longer than a notice."""
        spans: list[list[int]] = []
        for cue in self._cues.finditer(text):
            if not spans or cue.start() - _MARGIN_CHARS > spans[-1][1]:
                spans.append([max(cue.start() - _MARGIN_CHARS, 0), 0])
            spans[-1][1] = cue.end() + _MARGIN_CHARS
        for span_start, span_end in spans:
            for start in range(
                span_start, max(span_end - self._overlap, span_start + 1), self._overlap
            ):
                yield start, min(start + 2 * self._overlap, span_end)

    def _notices_in_block(self, block: str) -> list[Notice]:
        """Find the best verified template match, then repeat on the tokens to either side of it."""
        notices, stack = [], [_tokenize(block)]
        while stack:
            tokens = stack.pop()
            if not tokens or not self._cues.search(
                block, tokens[0].start, tokens[-1].end
            ):
                continue
            words = [token.word for token in tokens]
            best_notice, best_score = None, 0
            for reduction, template in self._ranked(words):
                if len(template.words) > best_score:
                    score, notice = self._confirmed(template, reduction, words, tokens)
                    is_label = notice and ":" in block[notice.start : notice.end]
                    if score > best_score and (is_label or not template.is_label):
                        best_notice, best_score = notice, score
            if best_notice:
                notices.append(best_notice)
                stack.append(
                    [token for token in tokens if token.end <= best_notice.start]
                )
                stack.append(
                    [token for token in tokens if token.start >= best_notice.end]
                )
        return notices

    def _ranked(self, words: list[str]) -> list[tuple[float, _Template]]:
        """Rank candidate templates by bytes saved, with each saving relative to an exact match."""
        block = _join_with_gaps(words)
        baseline_size = len(self._compress(block))
        savings = [
            (baseline_size - len(template.compress(block)), template)
            for template in self._templates
        ]
        savings.sort(key=lambda entry: -entry[0])
        reductions = (
            (bytes_saved / template.own_saving, template)
            for bytes_saved, template in savings
        )
        return [entry for entry in reductions if entry[0] >= _MIN_REDUCTION]

    def _confirmed(
        self,
        template: _Template,
        reduction: float,
        words: list[str],
        tokens: list[_Token],
    ) -> tuple[float, Notice | None]:
        """Verify a template by word alignment. Return its score and notice, or ``(0, None)``."""
        if template.is_short and not set(words).issuperset(template.words[1:]):
            return 0, None
        matcher = SequenceMatcher(None, template.words, words, autojunk=False)
        matches = _find_best_alignment(matcher.get_matching_blocks()[:-1])
        matched_indices = {
            index for match in matches for index in range(match.a, match.a + match.size)
        }
        missing = [
            word
            for index, word in enumerate(template.words)
            if index not in matched_indices
        ]
        added = [
            word
            for left, right in pairwise(matches)
            for word in words[left.b + left.size : right.b]
        ]
        similarity = len(matched_indices) / (
            len(matched_indices) + max(len(missing), len(added) / 2)
        )
        lacks_version = any(word[0].isdigit() for word in missing)
        # In a short notice, only the first word may be missing.
        lacks_name = template.is_short and len(missing) > (0 not in matched_indices)
        is_invalid = (
            lacks_version
            or lacks_name
            or (added and len(matched_indices) <= _BARE_NAME_WORDS)
        )
        is_other_license = not self._deciding[template.license].isdisjoint(
            missing + added
        )
        if similarity < self._min_similarity or is_invalid or is_other_license:
            return 0, None
        start = tokens[matches[0].b].start
        end = tokens[matches[-1].b + matches[-1].size - 1].end
        notice = Notice(
            template.license, start, end, reduction, similarity, missing, added
        )
        return (
            len(matched_indices) - len(missing) / len(template.words) - len(added) / 2,
            notice,
        )


def scan(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cue_pattern: str = CUE_PATTERN,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column with the notices found in ``text``. Does not shuffle.

    Each notice has its ``license``, its ``start`` and exclusive ``end`` in code points, the size
    ``reduction`` that made it a candidate, its word-level ``similarity``, and the words ``missing``
    from and ``added`` to the template. Matching ignores case, line breaks, filler words such as
    "the", and punctuation other than the colon in "License: MIT". Matches with a different version,
    or after a negation such as "not", are rejected. ``cue_pattern`` selects the blocks to scan.

    Rows are scanned independently, including duplicates. Null or empty text yields no notices. Ties
    between templates are broken by bytes saved, then by template order. An existing ``licenses``
    column is replaced.
    """
    scanner_args = tuple(map(tuple, templates)), cue_pattern, min_similarity
    LicenseScanner(*scanner_args)
    words_type = pa.list_(pa.string())
    field_types = [
        pa.string(),
        pa.int32(),
        pa.int32(),
        pa.float64(),
        pa.float64(),
        words_type,
        words_type,
    ]
    notices_type = pa.list_(pa.struct(list(zip(Notice._fields, field_types))))

    def scan_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        scanner = get_worker_cached(LicenseScanner, *scanner_args)
        texts = batch["text"]
        cue_mask = pc.match_substring_regex(
            texts, cue_pattern, ignore_case=True
        ).to_pylist()
        notices = [
            scanner.scan(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return [pa.array(notices, notices_type)]

    return tasks.with_computed_columns(documents, scan_batch, _NOTICES_SCHEMA)
