"""Span-level language identification.

Each word's script determines its candidate languages, which are scored by character n-grams. The
Viterbi algorithm then finds the best label sequence for the text, with a penalty for each language
switch. Training and prediction each scan the texts once, and only fixed-size n-gram counts are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from riskdesk.llm.frames import sum_arrays
from riskdesk.llm.words import (
    GOLDEN_RATIO_64,
    Tokenizer,
    WordCache,
    WordBatch,
    map_words,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

UNDETERMINED = "und"

# Maps the first code point of each major Unicode range to the script of its letters.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0x20000: "Han",
}
_SCRIPTS = list(dict.fromkeys(_SCRIPT_RANGES.values()))
_RANGE_STARTS = np.array(list(_SCRIPT_RANGES))
_RANGE_SCRIPTS = np.array(
    [_SCRIPTS.index(script) for script in _SCRIPT_RANGES.values()]
)
_NON_LETTER_SCRIPT = len(_SCRIPTS)

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02

# Relative to a word's best score: the floor for candidate languages, and the script mismatch score.
_LEAST_SCORE, _WRONG_SCRIPT_SCORE = -6.0, -100.0

_CACHE_BYTES = 32 << 20
_CELLS_PER_CHUNK = 4 << 20

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of the n-gram buckets, and flags for the scripts used."""

    languages: Sequence[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` (lang, start, end) in code points.

        ``lang`` is the language whose spans contain the most letters, with ties broken by name.
        ``score`` is its fraction of the letters, weighted by span confidence. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        chunk_bytes = _CELLS_PER_CHUNK // max(4, len(self.languages))
        return map_words(
            text,
            lambda: _LanguagePredictor(self, switch_penalty).label,
            _RESULT_TYPE,
            chunk_bytes,
        )


def fit_language_model(
    docs: DataFrame, *, bucket_bits: int = 17, model_bytes: int = 256 << 20
) -> LanguageModel:
    """Fit a model by counting n-grams and scripts in the rows with non-null text and lang.

    The counts use 8 * 2 ** ``bucket_bits`` bytes per language in every task. Raises ``ValueError``
    if the total exceeds ``model_bytes``. Rows labeled ``und`` are excluded.
    """
    labeled_df = docs.select("text", "lang").filter(docs["lang"] != UNDETERMINED)
    num_buckets = 1 << bucket_bits
    max_languages = model_bytes >> (bucket_bits + 3)
    languages = sorted(
        row.lang for row in labeled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer bucket_bits or more model_bytes"
        )
    shape = len(languages), num_buckets + _NON_LETTER_SCRIPT + 1

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape).reshape(-1)
        lang_names = pa.array(languages, pa.string())
        for batch, words in Tokenizer(1 << 20).scan(batches):
            lang_ids = (
                pc.index_in(batch["lang"], lang_names)
                .to_numpy()
                .astype(np.int64)[words.owners()]
            )
            word_lang_keys = words.hashes + lang_ids.view(np.uint64)
            _, word_indices, freqs = np.unique(
                word_lang_keys, return_index=True, return_counts=True
            )
            ngrams, sizes, scripts = _extract_word_features(
                words, word_indices, bucket_bits
            )
            row_offsets = lang_ids[word_indices] * shape[1]
            freqs = freqs * (scripts != _NON_LETTER_SCRIPT) * 1.0
            np.add.at(counts, row_offsets + num_buckets + scripts, freqs)
            row_offsets = np.repeat(row_offsets, sizes)
            freqs = np.repeat(freqs, sizes)
            for buckets in ngrams:
                np.add.at(counts, row_offsets + buckets, freqs)
        return counts

    counts = sum_arrays(labeled_df, count_features, shape)
    has_letters = counts.any(axis=1)
    ngram_counts = counts[has_letters, :num_buckets]
    script_counts = counts[has_letters, num_buckets:]
    ngram_counts[:, 0] = 0
    probabilities = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background = (probabilities.sum(axis=0) + 1 / num_buckets) / (
        len(probabilities) + 1
    )
    log_probabilities = np.log(probabilities + _SMOOTHING * background)
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    uses_script |= ~uses_script.any(axis=0)
    return LanguageModel(
        [language for language, has_data in zip(languages, has_letters) if has_data],
        np.ascontiguousarray(log_probabilities.T, np.float32),
        uses_script.T,
    )


def decode_language_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a batch of texts and return each span's first word index and language.

    ``scores`` has one row per word, and text t covers rows ``bounds[t]`` to ``bounds[t + 1]``.
    Texts are packed by descending length so that each step is vectorized across the batch.
    """
    word_counts = np.diff(bounds)
    length_rank = np.argsort(np.argsort(-word_counts))
    positions = concat_ranges(0, word_counts)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(length_rank, word_counts)
    path_scores = np.empty(scores.shape[::-1], np.float32)
    path_scores[:, packed_indices] = scores.T
    step_offsets = step_offsets.tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )

    path_scores = path_scores.take(packed_indices, axis=1)
    is_span_start = np.roll(
        path_scores - path_scores.max(axis=0) < -penalty, 1, axis=1
    ) | (positions == 0)
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32), axis=1
    )
    lang_by_start = np.full(len(scores), -1)
    first_words, ends = bounds[:-1], bounds[1:]
    while (is_active := first_words < ends).any():
        first_words = first_words[is_active]
        last_words = ends[is_active] - 1
        lang_ids = path_scores[:, last_words].argmax(axis=0)
        ends = backpointers[lang_ids, last_words]
        lang_by_start[ends] = lang_ids
    span_starts = np.flatnonzero(lang_by_start >= 0)
    return span_starts, lang_by_start[span_starts]


def _extract_word_features(
    words: WordBatch, word_indices: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the n-gram buckets, padded lengths and scripts of the selected words.

    Each word is padded with a blank on both sides. Column j holds the n-grams that start at position
    j, with bucket 0 for those that run past the end. The whole-word hash replaces the unigram of the
    leading blank.
    """
    sizes = words.ends[word_indices] - words.starts[word_indices] + 2
    offsets = lengths_to_offsets(sizes)
    code_points = words.folded[concat_ranges(words.starts[word_indices] - 1, sizes)]
    code_points[offsets[:-1]] = code_points[offsets[1:] - 1] = 0
    scripts = _RANGE_SCRIPTS[
        np.searchsorted(_RANGE_STARTS, code_points, side="right") - 1
    ]
    scripts[~np.strings.isalpha(code_points.view("<U1"))] = _NON_LETTER_SCRIPT

    remaining = np.repeat(offsets[1:], sizes) - np.arange(len(code_points))
    hashes = np.ones(len(code_points), np.uint64)
    ngrams = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.intp)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = hashes * GOLDEN_RATIO_64 + np.roll(code_points, -shift)
        ngrams[shift] = (mix64(hashes) >> (64 - bucket_bits)) * (remaining > shift)
    ngrams[0, offsets[:-1]] = words.hashes[word_indices] >> (64 - bucket_bits)
    return ngrams, sizes, np.minimum.reduceat(scripts, offsets[:-1])


class _LanguagePredictor:
    """Applies a model within a single task and caches word scores."""

    def __init__(self, model: LanguageModel, penalty: float) -> None:
        self._model, self._penalty = model, penalty
        self._names = pa.array([*model.languages, UNDETERMINED])
        score_template = np.zeros(len(model.languages), np.float32)
        self._scores = WordCache(self._score_words, score_template, _CACHE_BYTES)

    def _score_words(self, words: WordBatch, word_indices: np.ndarray) -> np.ndarray:
        """Return language scores relative to each word's best score, or NaN if it has no letters."""
        log_probs = self._model.log_probabilities
        ngrams, sizes, scripts = _extract_word_features(
            words, word_indices, len(log_probs).bit_length() - 1
        )
        char_scores = (
            sum(log_probs.take(buckets, axis=0) for buckets in ngrams)
            / _MAX_NGRAM_LENGTH
        )
        is_candidate = self._model.uses_script[scripts]
        scores = np.where(
            is_candidate,
            np.add.reduceat(char_scores, lengths_to_offsets(sizes)[:-1]),
            -np.inf,
        )
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), _LEAST_SCORE)
        scores[~is_candidate] = _WRONG_SCRIPT_SCORE
        scores[scripts == _NON_LETTER_SCRIPT] = np.nan
        return scores

    def label(self, words: WordBatch) -> pa.Array:
        num_languages = len(self._model.languages)
        if not num_languages:
            result = {"lang": UNDETERMINED, "score": 0.0, "spans": []}
            return pa.array([result] * words.texts, _RESULT_TYPE)
        scores = self._scores(words)
        valid_indices = np.flatnonzero(~np.isnan(scores[:, 0]))
        scores = scores.take(valid_indices, axis=0)
        bounds = np.searchsorted(valid_indices, words.bounds)
        starts = words.starts[valid_indices]
        ends = words.ends[valid_indices]
        first_words, lang_ids = decode_language_spans(scores, bounds, self._penalty)

        text_indices = np.searchsorted(bounds, first_words, side="right") - 1
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[
            np.arange(len(first_words)), lang_ids
        ] / likelihoods.sum(axis=1)
        span_lengths = np.add.reduceat(ends - starts, first_words)
        letter_counts, weighted_counts = np.zeros((2, words.texts, num_languages))
        np.add.at(letter_counts, (text_indices, lang_ids), span_lengths)
        np.add.at(weighted_counts, (text_indices, lang_ids), span_lengths * confidence)
        primary_lang = letter_counts.argmax(axis=1)
        score = weighted_counts[np.arange(words.texts), primary_lang] / np.maximum(
            1, letter_counts.sum(axis=1)
        )
        primary_lang[~letter_counts.any(axis=1)] = num_languages

        text_offsets = words.text_starts[text_indices]
        last_words = np.append(first_words, len(scores))[1:] - 1
        columns = [
            self._names.take(lang_ids),
            starts[first_words] - text_offsets,
            ends[last_words] - text_offsets,
        ]
        spans = pa.ListArray.from_arrays(
            np.searchsorted(first_words, bounds),
            pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE)),
        )
        columns = [self._names.take(primary_lang), score, spans]
        return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))
