"""Detect license texts and notices using conditional compression.

Context windows around license keywords are compressed once without a dictionary, and once with each
template as a raw zstandard dictionary. A template that occurs in the window saves about as many
bytes as it does on its own text. The templates with the largest reductions are then compared word
by word, because a single changed word, such as a version or a "not", barely affects the compressed
size but changes the license.

The scan is a single pass without a shuffle.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskdesk.llm.license_templates import (
    CATEGORIES,
    RESERVED,
    RESTRICTED,
    TEMPLATES,
    LicenseTemplate,
)

# Keyword stems used as a prefilter. Every standard template contains at least one.
LICENSE_KEYWORD_PATTERN = r"licen[sc]|copyright|reserved|permission|redistribut|unencumbered|commons|\bcc[ -]?(0|by\b)"

# Context size on each side of a keyword. The savings from a short notice can be lost in the noise
# of a wide window, so every keyword also gets a narrow one.
_CONTEXT_CHARACTERS = (400, 60)
_MIN_SAVED_BYTES = 3

# Lower levels choose their entropy coding heuristically, adding noise that masks short notices.
_COMPRESSION_LEVEL = 12

_WORD_PATTERN = re.compile(r"^\W*\d\.\s|(\d+(?:\.\d+)+|[vV](?=\d)|\w+)", re.MULTILINE)
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
}
_STOP_WORDS = frozenset({"a", "the", "of", "terms", "v", "version"})

# Words in a one-line notice that do not identify a specific license.
_GENERIC_WORDS = frozenset({"under", "license", "spdx", "identifier"})

# Negation words invalidate the notice that follows. Critical words, like numbers, change what is
# permitted or which license is referenced.
_NEGATION_WORDS = frozenset({"not", "never", "neither", "nor"})
_CRITICAL_WORDS = _NEGATION_WORDS.union(
    "no non only without except prohibited commercial noncommercial".split(),
    "sharealike noderivatives nc nd sa lesser library affero".split(),
)

# Usage restrictions that override an open license when they follow its notice in the same sentence.
_RESTRICTION_PATTERN = re.compile(
    r"[^.\n]{0,80}?\b(non-?commercial|(no|not for|except for) commercial|commons clause"
    r"|(personal|academic|research|educational) (use|purposes) only)\b",
    re.IGNORECASE,
)

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reduction": pa.float64(),
        "similarity": pa.float64(),
        "missing": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
    }
)


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    winners: int = 12,
    min_similarity: float = 0.9,
) -> DataFrame:
    """Add ``findings``, the confirmed ``licenses`` and their most restrictive ``category``.

    A finding is a text span, in zero-based code point offsets, that matches a template with at
    least ``min_similarity``. It lists the words ``missing`` from and ``added`` to the template. It
    is ``confirmed`` unless one of those is a number or changes the meaning, a negation directly
    precedes it, or the rest of its sentence restricts an open license (e.g. "for research use
    only"). Null or empty text has no findings, and ``category`` is null if none is confirmed.

    In a short notice, a single missing, added or replaced word drops the score below
    ``min_similarity``. Such a near miss is reported as an unconfirmed finding, unless only generic
    words like "under license" match.

    Only the text around ``keyword_pattern`` matches is scanned, so every template must match it.
    """
    for template in templates:
        if not re.search(keyword_pattern, template.text, re.IGNORECASE):
            raise ValueError(f"no cue would lead to the template of {template.license}")

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, keyword_pattern, winners, min_similarity)
        for texts in batches:
            keyword_mask = pc.match_substring_regex(
                texts, keyword_pattern, ignore_case=True
            ).to_pylist()
            batch_findings = [
                (
                    scanner.scan(str(texts[row].as_buffer(), "utf-8", "replace"))
                    if has_keyword
                    else []
                )
                for row, has_keyword in enumerate(keyword_mask)
            ]
            yield pa.array(batch_findings, pa.list_(_FINDING_TYPE))

    findings = F.arrow_udf(scan_batches, from_arrow_type(pa.list_(_FINDING_TYPE)))(
        "text"
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    confirmed_categories = F.array_intersect(
        F.lit(list(CATEGORIES)), confirmed["category"]
    )
    summary_columns = {
        "licenses": F.sort_array(F.array_distinct(confirmed["license"])),
        "category": F.try_element_at(confirmed_categories, F.lit(-1)),
    }
    return docs.withColumn("findings", findings).withColumns(summary_columns)


def _tokenize(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Return lowercase (word, start, end) tokens, without stop words, list numbers or ".0" suffixes."""
    tokens = []
    for match in _WORD_PATTERN.finditer(text, start, end):
        word = (match[1] or "").lower().removesuffix(".0")
        if word and word not in _STOP_WORDS:
            tokens.append((_CANONICAL_SPELLINGS.get(word, word), *match.span()))
    return tokens


def _passages(
    keyword_spans: Sequence[tuple[int, int]], context_chars: int
) -> list[list[int]]:
    """Return the context windows around the keywords, merging any that overlap."""
    windows: list[list[int]] = []
    for start, end in keyword_spans:
        if windows and start - context_chars <= windows[-1][1]:
            windows[-1][1] = end + context_chars
        else:
            windows.append([max(0, start - context_chars), end + context_chars])
    return windows


def _unconfirm_if_restricted(finding: dict, text: str, search_end: int) -> dict:
    """Return the finding, unconfirmed if a restriction before ``search_end`` limits an open license."""
    restriction = _RESTRICTION_PATTERN.match(text, finding["end"], search_end)
    if restriction is None or finding["category"] in (RESTRICTED, RESERVED):
        return finding
    return finding | {
        "confirmed": False,
        "added": finding["added"] + restriction[1].lower().split(),
    }


def _remove_overlaps(
    findings: Iterable[dict], existing: Sequence[dict] = ()
) -> list[dict]:
    """Return findings that overlap neither each other nor ``existing``, sorted by offset.

    ``existing`` must already be sorted by offset.
    """
    selected, last_end = [], 0
    for finding in sorted(
        findings, key=lambda f: (f["start"], -f["end"], -f["similarity"])
    ):
        next_index = bisect_right(existing, finding["start"], key=lambda f: f["end"])
        is_disjoint = (
            next_index == len(existing)
            or finding["end"] <= existing[next_index]["start"]
        )
        if is_disjoint and finding["start"] >= last_end:
            selected.append(finding)
            last_end = finding["end"]
    return selected


def _encode(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.template = template
        self.words = [
            word for word, _, _ in _tokenize(template.text, 0, len(template.text))
        ]
        content = _encode(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
        self.full_saving = max(
            1, len(baseline_compressor.compress(content)) - self.size_of(content)
        )

    def size_of(self, content: bytes) -> int:
        return len(self._compressor.compress(content))

    def compare(self, words: Sequence[str]) -> tuple[slice, list[str], list[str]]:
        """Align the template with ``words`` and return (matched span, missing words, added words)."""
        template_words = self.words
        anchor = SequenceMatcher(
            None, words, template_words, autojunk=False
        ).find_longest_match()
        padding = 2 + len(template_words) // 5
        offset = max(0, anchor.a - anchor.b - padding)
        window = words[offset : anchor.a - anchor.b + len(template_words) + padding]
        blocks = SequenceMatcher(
            None, window, template_words, autojunk=False
        ).get_matching_blocks()
        alignment = {
            offset + block.a + i: block.b + i
            for block in blocks
            for i in range(block.size)
        }
        span = slice(min(alignment, default=0), max(alignment, default=-1) + 1)
        matched_indices = set(alignment.values())
        missing = [
            word
            for index, word in enumerate(template_words)
            if index not in matched_indices
        ]
        added = [
            words[index]
            for index in range(span.start, span.stop)
            if index not in alignment
        ]
        return span, missing, added

    def is_near_miss(self, missing: Sequence[str], added: Sequence[str]) -> bool:
        """Return whether at most one word is missing and one added, and the rest identify the license."""
        return max(len(missing), len(added)) <= 1 and bool(
            {*self.words} - {*missing} - _GENERIC_WORDS
        )


class LicenseScanner:
    """Matches license templates against one text at a time; see ``scan_licenses``."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        keyword_pattern: str,
        winners: int,
        min_similarity: float,
    ) -> None:
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._wordings = [
            _CompiledTemplate(template, self._plain) for template in templates
        ]
        self._cues = re.compile(keyword_pattern, re.IGNORECASE)
        self._winners = winners
        self._min_similarity = min_similarity
        self._stride = 2 * max(
            (len(compiled.words) for compiled in self._wordings), default=1
        )

    def scan(self, text: str) -> list[dict]:
        """Return findings sorted by offset. Long context windows are scanned in overlapping blocks."""
        findings, keyword_spans = [], [
            match.span() for match in self._cues.finditer(text)
        ]
        for start, end in chain(
            *(
                _passages(keyword_spans, context_chars)
                for context_chars in _CONTEXT_CHARACTERS
            )
        ):
            tokens = _tokenize(text, start, end)
            for block_start in range(
                0, max(1, len(tokens) - self._stride), self._stride
            ):
                findings += self._scan_block(
                    tokens[block_start : block_start + 2 * self._stride]
                )
        matches = _remove_overlaps(
            f for f in findings if f["similarity"] >= self._min_similarity
        )
        near_misses = _remove_overlaps(
            (f for f in findings if f["similarity"] < self._min_similarity), matches
        )
        limits = [*(finding["start"] for finding in matches[1:]), len(text)]
        matches = [
            _unconfirm_if_restricted(finding, text, limit)
            for finding, limit in zip(matches, limits)
        ]
        return sorted(matches + near_misses, key=lambda finding: finding["start"])

    def rank(self, words: Sequence[str]) -> list[tuple[float, _CompiledTemplate]]:
        """Return the top ``winners`` templates, ranked by bytes saved relative to ``full_saving``."""
        content = _encode(words)
        baseline_size = len(self._plain.compress(content))
        reductions = [
            (saved_bytes / compiled.full_saving, compiled)
            for compiled in self._wordings
            if (saved_bytes := baseline_size - compiled.size_of(content))
            >= _MIN_SAVED_BYTES
        ]
        return sorted(reductions, key=lambda pair: -pair[0])[: self._winners]

    def _scan_block(self, tokens: list[tuple[str, int, int]]) -> Iterator[dict]:
        """Yield the best template match, then recursively scan the tokens on either side of it."""
        words = [word for word, _, _ in tokens]
        best_match, best_score = None, (False, 0)
        for reduction, candidate in self.rank(words) if words else []:
            span, missing, added = candidate.compare(words)
            num_matched, mismatches = (
                len(candidate.words) - len(missing),
                missing + added,
            )
            similarity = num_matched / max(1, num_matched + len(mismatches))
            is_similar = similarity >= self._min_similarity
            margin = num_matched - len(mismatches)
            is_match = margin > 0 and (
                is_similar or candidate.is_near_miss(missing, added)
            )
            if not is_match or (is_similar, margin) <= best_score:
                continue
            best_score = is_similar, margin
            is_negated = not _NEGATION_WORDS.isdisjoint(words[: span.start][-2:])
            has_critical_change = any(
                word in _CRITICAL_WORDS or word[0].isdigit() for word in mismatches
            )
            best_match = span, {
                "license": candidate.template.license,
                "category": candidate.template.category,
                "confirmed": is_similar and not (is_negated or has_critical_change),
                "start": tokens[span.start][1],
                "end": tokens[span.stop - 1][2],
                "reduction": reduction,
                "similarity": similarity,
                "missing": missing,
                "added": added,
            }
        if best_match is not None:
            span, finding = best_match
            yield finding
            yield from self._scan_block(tokens[: span.start])
            yield from self._scan_block(tokens[span.stop :])
