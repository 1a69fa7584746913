"""Training of a ``ToxicityModel``'s lexicon and weights from labelled documents."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskdesk.llm.frames import lookup, uniform_hash
from riskdesk.llm.lexicon import SUFFIX_WILDCARD, MAX_SUFFIX_LENGTH, Lexicon
from riskdesk.llm.toxicity import (
    DEFAULT_COEFFICIENTS,
    ToxicityScorer,
    ContextRules,
    ToxicityModel,
    find_sorted,
    sigmoid,
)
from riskdesk.llm.words import GOLDEN_RATIO_64, Tokenizer, WordBatch
from riskdesk.workspace import materialize

# Priors: the expected number of recurring words that are abusive; the log odds that a seed term
# is abusive; the probability that a misspelling of an abusive term is abusive; and the rate of
# clean texts among those containing an abusive word, relative to their overall rate.
_EXPECTED_TERMS = 30
_SEED_TERM_LOG_ODDS = 4.0
_MISSPELLING_PROBABILITY = 0.8
_CLEAN_RATIO = 0.05

_MIN_TERM_LOG_ODDS = -2.0
_MAX_TERM_LENGTH = 60
_MIN_STEM_LENGTH = 3
_MIN_INFLECTED_FORMS = 3
_ROWS_PER_FLUSH = 1 << 20


@dataclass(frozen=True)
class _EvidenceWeights:
    """The log odds added to a word by each toxic or clean text that contains it."""

    toxic: float
    clean: float

    def of_counts(self) -> Column:
        return F.col("toxic") * self.toxic + F.col("clean") * self.clean


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    given_terms: Sequence[str] = (),
    context: ContextRules = ContextRules(),
    max_edits: int = 2,
    max_labelled: int = 500_000,
    max_terms: int = 5_000,
    max_spellings: int = 500_000,
) -> ToxicityModel:
    """Fit a model to the (doc_id, text) rows with a ``toxic`` label (0 or 1) in ``labels_df``.

    At most ``max_labelled`` documents are sampled by id hash, and the model keeps their
    ``max_spellings`` most frequent spellings. The lexicon is never truncated: learning more than
    ``max_terms`` terms raises ``ValueError``. The words in ``given_terms`` seed the lexicon, as
    stems if followed by ``*``, and are its only terms when there are no labels. Null ids, labels
    and texts are ignored. Ids are deduplicated and count as toxic if any of their labels is toxic.
    Texts are also deduplicated and count as toxic if at least half of their documents are toxic.
    """
    labelled_df = materialize(_labelled_texts(docs_df, labels_df, max_labelled))
    num_toxic, num_texts = labelled_df.agg(F.count_if("toxic"), F.count("*")).first()
    toxic_rate = (num_toxic + 1) / (num_texts + 2)
    evidence = _EvidenceWeights(
        log((1 - _CLEAN_RATIO * (1 - toxic_rate)) / toxic_rate), log(_CLEAN_RATIO)
    )

    terms = dict.fromkeys(_normalize_terms(given_terms), _SEED_TERM_LOG_ODDS)
    learned_words = _learn_words(labelled_df, evidence, max_terms)
    stems = _learn_stems(labelled_df, evidence, max_terms)
    # A low-confidence word is better scored as an inflected form of its stem.
    learned_words = {
        word: log_odds
        for word, log_odds in learned_words.items()
        if log_odds >= _SEED_TERM_LOG_ODDS
        or log_odds >= _max_stem_log_odds(word, stems)
    }
    _check_term_limit(len(learned_words) + len(stems), max_terms)
    terms |= {term: 0.0 for term in learned_words if term not in terms}
    terms |= {stem: log_odds for stem, log_odds in stems.items() if stem not in terms}
    log_odds = np.array(list(terms.values()))
    model = ToxicityModel(
        Lexicon(list(terms), max_edits), log_odds, log_odds, context=context
    )
    model = _fit_spelling_odds(
        model, labelled_df, evidence, learned_words, max_spellings
    )
    return replace(model, coefficients=_fit_coefficients(model, labelled_df, evidence))


def _normalize_terms(terms: Sequence[str]) -> list[str]:
    words = Tokenizer().split(terms)
    stem_mask = words.points[words.ends] == ord(SUFFIX_WILDCARD)
    return [
        words.spell(i) + (SUFFIX_WILDCARD if is_stem else "")
        for i, is_stem in enumerate(stem_mask)
    ]


def _max_stem_log_odds(word: str, stems: dict[str, float]) -> float:
    return max(
        stems.get(word[:-suffix_len] + SUFFIX_WILDCARD, -inf)
        for suffix_len in range(1, MAX_SUFFIX_LENGTH + 1)
    )


def _labelled_texts(docs_df: DataFrame, labels_df: DataFrame, limit: int) -> DataFrame:
    valid_labels_df = labels_df.dropna(subset=["doc_id", "toxic"])
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    # Downsample first to bound the input of the single task that applies the limit.
    downsampled_df = doc_labels_df.filter(
        uniform_hash("doc_id") * doc_labels_df.count() < 2 * limit
    )
    sample_df = materialize(downsampled_df.orderBy(uniform_hash("doc_id")).limit(limit))
    texts_df = docs_df.select("doc_id", "text").dropna()
    matched = lookup(texts_df, F.col("doc_id"), sample_df, "label", salt_by="text")
    matched = matched.filter(F.isnotnull("label")).groupBy("doc_id", "label.toxic")
    grouped_by_text = matched.agg(F.min("text").alias("text")).groupBy("text")
    return grouped_by_text.agg((2 * F.count_if("toxic") >= F.count("*")).alias("toxic"))


def _constant_tags(words: WordBatch) -> np.ndarray:
    return np.zeros(len(words.hashes), np.int32)


def _hash_word_text_pairs(words: WordBatch) -> np.ndarray:
    """Return a hash of each (word, text index) pair."""
    return words.hashes + words.owners().astype(np.uint64) * GOLDEN_RATIO_64


def _inflected_stems(tokenizer: Tokenizer, words: WordBatch) -> WordBatch:
    """Return the stems with multiple inflected forms in the same text, once per form."""
    unique_words = words.only(
        np.sort(np.unique(_hash_word_text_pairs(words), return_index=True)[1])
    )
    stems = tokenizer.stems(unique_words, _MIN_STEM_LENGTH, MAX_SUFFIX_LENGTH)
    _, inverse, form_counts = np.unique(
        _hash_word_text_pairs(stems), return_inverse=True, return_counts=True
    )
    return stems.only(np.flatnonzero(form_counts[inverse] > 1))


def _count_texts(
    labelled_df: DataFrame,
    make_tagger: Callable[
        [], Callable[[WordBatch], np.ndarray]
    ] = lambda: _constant_tags,
    units: Callable[[Tokenizer, WordBatch], WordBatch] = lambda tokenizer, words: words,
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``word`` (a hash from ``units``).

    ``make_tagger`` builds each task's word tagging function; words tagged -1 are excluded.
    """

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = [("toxic", "sum"), ("clean", "sum")]
        groups = pa.concat_tables(tables).group_by(["word", "tag"], use_threads=False)
        totals = groups.aggregate(sums)
        return totals.rename_columns(["word", "tag", "toxic", "clean"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = make_tagger()
        tokenizer = Tokenizer()
        buffer = []
        for batch, whole_words in tokenizer.scan(batches):
            words = units(tokenizer, whole_words)
            tags, text_indices = tagger(words), words.owners()
            word_indices = np.flatnonzero(tags >= 0)
            word_indices = word_indices[
                np.unique(
                    _hash_word_text_pairs(words)[word_indices], return_index=True
                )[1]
            ]
            toxic = (
                batch["toxic"].cast(pa.int8()).to_numpy()[text_indices[word_indices]]
            )
            key_columns = {
                "word": words.hashes[word_indices].view(np.int64),
                "tag": tags[word_indices],
            }
            buffer.append(pa.table(key_columns | {"toxic": toxic, "clean": 1 - toxic}))
            if sum(map(len, buffer)) >= _ROWS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "word long, tag int, toxic long, clean long"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    return partial_counts_df.groupBy("word", "tag").agg(*sums)


def _candidates(
    counts_df: DataFrame, evidence: _EvidenceWeights
) -> tuple[float, DataFrame]:
    """Return the prior log odds for a word and the counts of words with sufficient evidence."""
    recurring_df = materialize(
        counts_df.filter(F.col("toxic") + F.col("clean") > 1).drop("tag")
    )
    # The larger the vocabulary, the more words occur only in toxic texts by chance.
    prior = log(_EXPECTED_TERMS / (_EXPECTED_TERMS + recurring_df.count()))
    has_enough_evidence = evidence.of_counts() > max(0, _MIN_TERM_LOG_ODDS - prior)
    return prior, recurring_df.filter((F.col("toxic") > 1) & has_enough_evidence)


def _decode_words(words: WordBatch) -> pa.Array:
    """Decode each word to a string, or to null if it exceeds the maximum term length."""
    _, first_indices, inverse = np.unique(
        words.hashes, return_index=True, return_inverse=True
    )
    terms = [
        term if len(term) <= _MAX_TERM_LENGTH else None
        for term in map(words.spell, first_indices)
    ]
    return pa.array(terms, pa.string()).take(inverse)


def _group_by_candidate(
    occurrences_df: DataFrame, candidates_df: DataFrame, salt_by: str
) -> GroupedData:
    """Join word occurrences to the candidates and group them by ``term`` and its counts."""
    joined_df = lookup(
        occurrences_df.dropna(), F.col("word"), candidates_df, "counts", salt_by=salt_by
    )
    return joined_df.filter(F.isnotnull("counts")).groupBy(
        "term", "counts.toxic", "counts.clean"
    )


def _learn_words(
    labelled_df: DataFrame, evidence: _EvidenceWeights, limit: int
) -> dict[str, float]:
    """Return the words that predict toxicity and their log odds, highest first.

    A word's toxic count is capped at its number of distinct neighbours on each side. Otherwise a
    toxic text with many near-duplicates would add all its rare words to the lexicon.
    """
    prior, candidates_df = _candidates(_count_texts(labelled_df), evidence)

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, words in Tokenizer().scan(batches):
            hashes = words.hashes.view(np.int64)
            text_indices = words.owners()
            indices = np.arange(len(hashes))
            # At a text boundary, use the opposite neighbour in place of the missing one.
            before = np.maximum(indices - 1, words.bounds[text_indices])
            after = np.minimum(indices + 1, words.bounds[text_indices + 1] - 1)
            yield pa.record_batch(
                {
                    "word": hashes,
                    "term": _decode_words(words),
                    "before": hashes[np.where(before == indices, after, before)],
                    "after": hashes[np.where(after == indices, before, after)],
                }
            )

    schema = "word long, term string, before long, after long"
    grouped_by_term = _group_by_candidate(
        labelled_df.filter("toxic").mapInArrow(extract_occurrences, schema),
        candidates_df,
        "before",
    )
    capped_toxic_count = F.least(
        F.count_distinct("before"), F.count_distinct("after"), "counts.toxic"
    )
    adjusted_evidence = (
        capped_toxic_count * evidence.toxic + F.col("counts.clean") * evidence.clean
    )
    return _rank_terms(
        grouped_by_term.agg(adjusted_evidence.alias("evidence")), prior, limit
    )


def _learn_stems(
    labelled_df: DataFrame, evidence: _EvidenceWeights, limit: int
) -> dict[str, float]:
    """Return the stems that predict toxicity and their log odds, highest first.

    An insult can have many inflected forms, each too rare to learn alone. A single word may share
    the prefix by chance, so only texts with several forms count. Evidence is scaled down to at
    most one toxic text per form, so that near-duplicates of one text cannot produce a stem.
    """
    prior, candidates_df = _candidates(
        _count_texts(labelled_df, units=_inflected_stems), evidence
    )

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        for _, words in tokenizer.scan(batches):
            stems = _inflected_stems(tokenizer, words)
            hashes = stems.hashes.view(np.int64)
            forms = words.hashes[np.searchsorted(words.starts, stems.starts)].view(
                np.int64
            )
            yield pa.record_batch(
                {"word": hashes, "term": _decode_words(stems), "form": forms}
            )

    occurrences_df = labelled_df.filter("toxic").mapInArrow(
        extract_occurrences, "word long, term string, form long"
    )
    adjusted_evidence = evidence.of_counts() * F.least(
        F.lit(1), F.col("forms") / F.col("toxic")
    )
    stems_df = (
        _group_by_candidate(occurrences_df, candidates_df, "form")
        .agg(F.count_distinct("form").alias("forms"))
        .filter(F.col("forms") >= _MIN_INFLECTED_FORMS)
        .select(
            F.concat("term", F.lit(SUFFIX_WILDCARD)).alias("term"),
            adjusted_evidence.alias("evidence"),
        )
    )
    return _rank_terms(stems_df, prior, limit)


def _rank_terms(terms_df: DataFrame, prior: float, limit: int) -> dict[str, float]:
    """Return the log odds of each ``term`` with sufficient ``evidence``, highest first."""
    log_odds_df = terms_df.select("term", (F.col("evidence") + prior).alias("odds"))
    # One extra row is enough to detect that the limit is exceeded.
    rows = log_odds_df.filter(F.col("odds") >= _MIN_TERM_LOG_ODDS).take(limit + 1)
    _check_term_limit(len(rows), limit)
    return dict(sorted(rows, key=lambda row: (-row.odds, row.term)))


def _check_term_limit(num_terms: int, limit: int) -> None:
    if num_terms > limit:
        raise ValueError(f"the labels support more than max_terms={limit} terms")


def _fit_spelling_odds(
    model: ToxicityModel,
    labelled_df: DataFrame,
    evidence: _EvidenceWeights,
    learned_words: dict[str, float],
    limit: int,
) -> ToxicityModel:
    """Fit the evidence for observed spellings and each term's log odds for unseen variants."""

    def make_tagger() -> Callable[[WordBatch], np.ndarray]:
        match = ToxicityScorer(model).match
        return lambda words: match(words)[:, 0]

    observed_spellings = (
        _count_texts(labelled_df, make_tagger)
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), "word")
        .limit(limit)
        .select("word", "tag", evidence.of_counts().alias("evidence"))
        .toArrow()
    )
    hashes = observed_spellings["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    term_ids, log_odds = (
        observed_spellings[name].to_numpy()[order] for name in ("tag", "evidence")
    )

    terms = model.lexicon.terms
    is_stem = np.array([term.endswith(SUFFIX_WILDCARD) for term in terms], bool)
    exact_indices = np.where(
        is_stem, -1, find_sorted(hashes, Tokenizer().split(terms).hashes)
    )
    for index, spelling in zip(exact_indices, terms):
        if index >= 0 and spelling in learned_words:
            log_odds[index] = learned_words[spelling]
    is_variant = exact_indices[term_ids] != np.arange(len(hashes))
    variant_counts = np.bincount(term_ids[is_variant], minlength=len(terms))
    abusive_counts = np.bincount(
        term_ids[is_variant & (log_odds > 0)], minlength=len(terms)
    )
    term_probs = sigmoid(model.exact_odds + np.append(log_odds, 0)[exact_indices])
    variant_probs = (
        term_probs * (abusive_counts + _MISSPELLING_PROBABILITY) / (variant_counts + 1)
    ).clip(1e-6, 1 - 1e-6)
    variant_odds = np.log(variant_probs / (1 - variant_probs))
    exact_odds = np.where(is_stem, variant_odds, model.exact_odds)
    return replace(
        model,
        exact_odds=exact_odds,
        variant_odds=variant_odds,
        spellings=hashes,
        evidence=log_odds,
    )


def _fit_coefficients(
    model: ToxicityModel, labelled_df: DataFrame, evidence: _EvidenceWeights
) -> tuple[float, ...]:
    """Fit a logistic regression on leave-one-out features, L2-regularized towards the defaults."""
    feature_names = [f"feature_{i}" for i in range(len(DEFAULT_COEFFICIENTS))]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch, words in Tokenizer().scan(batches):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            features = scorer.features(
                words, np.where(is_toxic, evidence.toxic, evidence.clean)
            )
            yield pa.record_batch([is_toxic, *features.T], ["toxic", *feature_names])

    schema = ", ".join(["toxic boolean", *(f"{name} double" for name in feature_names)])
    feature_table = labelled_df.mapInArrow(extract_features, schema).toArrow()
    feature_table = feature_table.sort_by(
        [(name, "ascending") for name in feature_table.column_names]
    )
    inputs = np.stack(
        [feature_table[name].to_numpy() for name in feature_names], axis=1
    )
    labels = feature_table["toxic"].to_numpy()
    prior = np.array(DEFAULT_COEFFICIENTS)

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, -1, 1) * (inputs @ weights)
        return np.logaddexp(0, margins).sum() + np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + np.eye(len(prior))
        step = np.linalg.solve(hessian, inputs.T @ (probs - labels) + weights - prior)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())
