"""Context-aware toxicity scoring with fuzzy lexicon matching.

Every word is matched against the lexicon by a Levenshtein automaton. A hit's score is the
probability that its spelling is abusive times a context factor: quoted or reported insults are
downweighted, and those addressed to the reader are upweighted. A logistic model computes the text's
score from the top hits, the hit density and the highest-scoring window. None of these features
grows with text length alone. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskdesk.llm.lexicon import Lexicon, FuzzyMatcher
from riskdesk.llm.words import (
    GOLDEN_RATIO_64,
    Tokenizer,
    WordCache,
    WordBatch,
    map_words,
    lengths_to_offsets,
    concat_ranges,
)

# Coefficients used in the absence of labels: the intercept, then the weights of the top hits,
# the hit density and the highest-scoring window.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 1.0, 2.0)

_TOP_HIT_COUNT = 3
_WINDOW_WORDS = 100
_DENSITY_PADDING_WORDS = 30
_CACHE_BYTES = 16 << 20
_MIN_WEIGHT = 0.02

_HIT_TYPE = pa.struct(
    {
        "term": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "weight": pa.float64(),
        "context": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "hits": pa.list_(_HIT_TYPE)})


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ContextRules:
    """Multipliers applied to a hit's weight based on the ``window`` words on either side."""

    window: int = 12
    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 1.5
    quotation_marks: str = '"“”„«»'
    # Cue words for reported speech and direct address in English, German, French and Spanish.
    reporting_words: str = (
        "said says wrote called quoted quote word term slur insult reported "
        "sagte schrieb nannte zitat wort beleidigung dit écrit appelé citation insulte "
        "dijo escribió llamó palabra insulto"
    )
    addressing_words: str = (
        "you your yourself dich dir dein bist toi vous êtes eres usted"
    )

    def scorer(self) -> Callable[[WordBatch, np.ndarray, np.ndarray], np.ndarray]:
        """Return a function mapping (words, hit indices, text indices) to context factors."""
        reporting_hashes, addressing_hashes = (
            np.sort(Tokenizer().split([cues]).hashes)
            for cues in (self.reporting_words, self.addressing_words)
        )

        def score_context(
            words: WordBatch, hit_indices: np.ndarray, text_indices: np.ndarray
        ) -> np.ndarray:
            windows = hit_indices[:, None] + np.arange(-self.window, self.window + 1)
            windows = windows.clip(
                words.bounds[text_indices, None],
                words.bounds[text_indices + 1, None] - 1,
            )
            is_reported, is_addressed = (
                (find_sorted(cues, words.hashes[windows]) >= 0).any(axis=1)
                for cues in (reporting_hashes, addressing_hashes)
            )
            is_quoted = self._is_quoted(words, hit_indices, text_indices)
            factor = np.where(
                is_quoted, self.quoted, np.where(is_addressed, self.addressed, 1.0)
            )
            return np.where(is_reported, self.reported * factor, factor)

        return score_context

    def _is_quoted(
        self, words: WordBatch, hit_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether the nearest quotation marks around each hit open and close a quote."""
        is_mark = np.logical_or.reduce(
            [words.points == ord(mark) for mark in self.quotation_marks]
        )
        mark_offsets = np.flatnonzero(is_mark)
        if len(mark_offsets) < 2:
            return np.zeros(len(hit_indices), bool)
        is_opening = words.folded[mark_offsets + 1] != 0
        next_word = np.searchsorted(words.starts, mark_offsets)
        next_mark = np.searchsorted(next_word, hit_indices, side="right").clip(
            1, len(mark_offsets) - 1
        )
        words_before = hit_indices - next_word[next_mark - 1]
        words_after = next_word[next_mark] - 1 - hit_indices
        return (
            (is_opening[next_mark - 1] & ~is_opening[next_mark])
            & (np.minimum(words_before, words_after) >= 0)
            & (np.maximum(words_before, words_after) <= self.window)
            & (mark_offsets[next_mark - 1] >= words.text_starts[text_indices])
            & (mark_offsets[next_mark] < words.text_starts[text_indices + 1])
        )


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is absent."""
    if not sorted_values.size:
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_values, values) % len(sorted_values)
    return np.where(sorted_values[indices] == values, indices, -1)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the log odds that each spelling is abusive, and logistic model coefficients.

    A spelling's prior is its term's ``exact_odds``, or ``variant_odds`` if it is misspelled.
    The ``spellings`` (sorted hashes) seen in labelled texts add their ``evidence`` to the prior,
    which suppresses false positives on benign words that resemble a term. A stem has no exact
    spelling, so its two priors are equal.
    """

    lexicon: Lexicon
    exact_odds: np.ndarray
    variant_odds: np.ndarray
    spellings: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(0))
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS
    context: ContextRules = ContextRules()

    def assess(self, text: Column | str) -> Column:
        """Return a struct column of ``score`` (0 to 1) and ``hits``, with spans in code points.

        Null and empty texts get the same score as any other text with no hits.
        """
        return map_words(text, lambda: ToxicityScorer(self).assess, _RESULT_TYPE)


@dataclass(frozen=True)
class _Hits:
    words: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray
    contexts: np.ndarray


class ToxicityScorer:
    """Applies a model within a single task, caching lexicon matches."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._score_context = model.context.scorer()
        self._terms = pa.array(model.lexicon.terms, pa.string())
        self._evidence = np.append(model.evidence, 0)
        self.match = WordCache(
            FuzzyMatcher(model.lexicon).nearest, np.zeros(2, np.int32), _CACHE_BYTES
        )

    def assess(self, words: WordBatch) -> pa.Array:
        hits = self._hits(words, np.zeros(words.texts))
        scores = sigmoid(
            self._summarize(words, hits) @ np.array(self._model.coefficients)
        )
        text_offsets = words.text_starts[hits.owners]
        spans = (
            words.starts[hits.words] - text_offsets,
            words.ends[hits.words] - text_offsets,
        )
        columns = [
            self._terms.take(hits.terms),
            *spans,
            hits.edits,
            hits.weights,
            hits.contexts,
        ]
        hits_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(hits.owners, minlength=words.texts)),
            pa.StructArray.from_arrays(columns, fields=list(_HIT_TYPE)),
        )
        return pa.StructArray.from_arrays(
            [scores, hits_per_text], fields=list(_RESULT_TYPE)
        )

    def features(self, words: WordBatch, held_out_evidence: np.ndarray) -> np.ndarray:
        """Return leave-one-out features, excluding the evidence each text contributed."""
        return self._summarize(words, self._hits(words, held_out_evidence))

    def _hits(self, words: WordBatch, held_out_evidence: np.ndarray) -> _Hits:
        model, matches = self._model, self.match(words)
        hit_indices = np.flatnonzero(matches[:, 0] >= 0)
        term_ids, edits = matches[hit_indices].T
        text_indices = np.searchsorted(words.bounds, hit_indices, side="right") - 1
        log_odds = np.where(
            edits == 0, model.exact_odds[term_ids], model.variant_odds[term_ids]
        )
        evidence = self._evidence[
            find_sorted(model.spellings, words.hashes[hit_indices])
        ]
        weights = sigmoid(log_odds + evidence - held_out_evidence[text_indices])
        filtered = [
            array[weights >= _MIN_WEIGHT]
            for array in (hit_indices, text_indices, term_ids, edits, weights)
        ]
        return _Hits(*filtered, self._score_context(words, *filtered[:2]))

    @staticmethod
    def _summarize(words: WordBatch, hits: _Hits) -> np.ndarray:
        scores = hits.weights * hits.contexts
        total_scores = np.bincount(hits.owners, scores, words.texts)
        window_ends = np.minimum(
            hits.words + _WINDOW_WORDS, words.bounds[hits.owners + 1]
        )
        prefix_sums = np.append(0, np.cumsum(scores))
        window_sums = (
            prefix_sums[np.searchsorted(hits.words, window_ends)] - prefix_sums[:-1]
        )
        score_order = np.lexsort((-scores, hits.owners))
        # Deduplicate spellings before taking the top hits, since any word recurs in a long text.
        spelling_keys = (
            words.hashes[hits.words] + hits.owners.astype(np.uint64) * GOLDEN_RATIO_64
        )
        unique_hits = score_order[
            np.sort(np.unique(spelling_keys[score_order], return_index=True)[1])
        ]
        is_top_hit = (
            concat_ranges(0, np.bincount(hits.owners[unique_hits])) < _TOP_HIT_COUNT
        )
        top_hit_sums = np.bincount(
            hits.owners[unique_hits], scores[unique_hits] * is_top_hit, words.texts
        )
        max_window_sums = np.zeros(words.texts)
        np.maximum.at(max_window_sums, hits.owners, window_sums.round(9))
        density_pct = 100 * total_scores / (words.counts + _DENSITY_PADDING_WORDS)
        columns = (
            np.ones(words.texts),
            np.log1p(top_hit_sums),
            np.sqrt(density_pct),
            np.log1p(max_window_sums),
        )
        return np.stack(columns, axis=1)


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs_df.filter(model.assess("text")["score"] < threshold)
