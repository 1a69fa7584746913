"""Latent semantic analysis of TF-IDF passage vectors, using randomized SVD over the full corpus.

Passages are 32-word sliding windows with a stride of 16. The passage-term matrix A is never
materialized or shuffled: each corpus scan multiplies a thin matrix by A'A, with each task handling
its own passages. Terms are hashed into a fixed number of buckets, so memory use does not grow with
the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskdesk.llm.frames import sum_arrays
from riskdesk.llm.words import Tokenizer, WordBatch, lengths_to_offsets, concat_ranges

PASSAGE_WORDS = 32
_PASSAGE_STRIDE = PASSAGE_WORDS // 2

_TERM_BITS = 18
PADDING_TERM = 1 << _TERM_BITS

_OVERSAMPLING = 8
_ROWS_IN_CACHE = 512
_FAN_IN = 8


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts.

    Passage i consists of rows ``first[i]`` and ``first[i] + 1`` of ``halves``, padded with
    ``PADDING_TERM``. It starts at word ``starts[i]`` of text ``owners[i]``, and ``terms[i]`` holds
    its sorted terms.
    """

    halves: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> Passages:
        word_counts = words.counts
        passage_counts = np.where(
            word_counts > 0, np.maximum(1, (word_counts - 1) // _PASSAGE_STRIDE), 0
        )
        half_offsets = lengths_to_offsets(passage_counts + (word_counts > 0))
        halves = np.full(half_offsets[-1] * _PASSAGE_STRIDE, PADDING_TERM, np.int32)
        halves[concat_ranges(half_offsets[:-1] * _PASSAGE_STRIDE, word_counts)] = (
            words.hashes >> (64 - _TERM_BITS)
        )
        halves = halves.reshape(-1, _PASSAGE_STRIDE)
        first_rows = concat_ranges(half_offsets[:-1], passage_counts)
        terms = np.sort(np.hstack([halves[first_rows], halves[first_rows + 1]]), axis=1)
        text_indices = np.repeat(np.arange(words.texts), passage_counts)
        return cls(
            halves,
            first_rows,
            text_indices,
            concat_ranges(0, passage_counts) * _PASSAGE_STRIDE,
            terms,
        )

    def holding(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each (text index, word position) pair."""
        last_passage = np.searchsorted(self.owners, text_indices, side="right") - 1
        return np.minimum(
            np.searchsorted(self.owners, text_indices) + positions // _PASSAGE_STRIDE,
            last_passage,
        )

    def is_new_term(self) -> np.ndarray:
        """Return a mask over ``terms`` marking the first occurrence of each term in its passage."""
        return np.diff(self.terms, axis=1, prepend=np.int32(-1)) != 0

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norms of the TF-IDF vectors.

        Each term count n is squared by summing the first n odd numbers.
        """
        positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
        repeats = positions - np.maximum.accumulate(
            self.is_new_term() * positions, axis=1
        )
        return np.sqrt(
            ((2 * repeats + 1) * np.square(idf.take(self.terms))).sum(axis=1)
        )


@dataclass(frozen=True)
class TermWeights:
    """Inverse document frequency (IDF) of each term, treating each corpus passage as a document."""

    idf: np.ndarray
    passages: int

    @classmethod
    def count(cls, docs: DataFrame) -> TermWeights:
        def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            doc_freqs = np.zeros(PADDING_TERM + 1, np.int64)
            num_passages = 0
            for _, words in Tokenizer().scan(batches):
                passages = Passages.of(words)
                np.add.at(doc_freqs, passages.terms[passages.is_new_term()], 1)
                num_passages += len(passages.first)
            doc_freqs[PADDING_TERM] = num_passages
            return doc_freqs

        doc_freqs = sum_arrays(
            docs.select("text"), count_doc_freqs, (PADDING_TERM + 1,)
        )
        idf = np.log((doc_freqs[PADDING_TERM] + 1) / (doc_freqs + 1)) + 1
        idf[PADDING_TERM] = 0
        return cls(idf.astype(np.float32), int(doc_freqs[PADDING_TERM]))


class LatentSpace:
    """Projects passages onto ``basis``, which has one row per term in ``vocabulary``.

    Out-of-vocabulary terms project to zero but still contribute to a passage's norm.
    """

    def __init__(
        self, idf: np.ndarray, vocabulary: np.ndarray, basis: np.ndarray
    ) -> None:
        self.idf = idf
        self._row_of = np.full(len(idf), len(vocabulary), np.int32)
        self._row_of[vocabulary] = np.arange(len(vocabulary))
        self._weights = idf[vocabulary, None]
        self._vectors = np.ascontiguousarray(self._weights * basis, np.float32)

    def weights_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF weight for each word hash."""
        return self.idf[hashes >> (64 - _TERM_BITS)]

    def project(self, passages: Passages, norms: np.ndarray) -> np.ndarray:
        """Compute A B, the projection of the normalized TF-IDF vectors A onto the basis B."""
        rows = self._row_of.take(passages.halves)
        in_vocabulary = rows < len(self._vectors)
        half_vectors = _sum_runs(
            self._vectors, rows[in_vocabulary], np.count_nonzero(in_vocabulary, axis=1)
        )
        projected = (half_vectors[:-1] + half_vectors[1:]).take(passages.first, axis=0)
        projected /= norms[:, None]
        return projected

    def add_gram_product(self, passages: Passages, total: np.ndarray) -> None:
        """Add the Gram matrix product A'A B to ``total`` in place."""
        norms = passages.norms(self.idf)
        scaled = self.project(passages, norms)
        scaled /= norms[:, None]
        by_second_half = np.zeros(
            (len(passages.halves) + 1, scaled.shape[1]), np.float32
        )
        by_second_half[passages.first + 1] = scaled
        vectors = by_second_half[1:] + by_second_half[:-1]
        rows = self._row_of.take(passages.halves).ravel()
        positions = np.flatnonzero(rows < len(total))
        sorted_keys = np.sort(
            rows[positions].astype(np.int64) << 32 | positions // _PASSAGE_STRIDE
        )
        rows, counts = np.unique(sorted_keys >> 32, return_counts=True)
        vector_indices = sorted_keys & 0xFFFFFFFF
        # Tree reduction: sum each term's vectors in groups of up to _FAN_IN until one remains.
        while rows.size:
            num_groups = -(-counts // _FAN_IN)
            offsets = lengths_to_offsets(num_groups)
            lengths = np.minimum(
                np.repeat(counts, num_groups) - concat_ranges(0, num_groups) * _FAN_IN,
                _FAN_IN,
            )
            vectors = _sum_runs(vectors, vector_indices, lengths)
            done = num_groups == 1
            total[rows[done]] += self._weights[rows[done]] * vectors[offsets[:-1][done]]
            rows, counts = rows[~done], num_groups[~done]
            vector_indices = concat_ranges(offsets[:-1][~done], counts)


def fit_latent_space(
    docs: DataFrame,
    queries: Passages,
    weights: TermWeights,
    rank: int,
    num_passes: int,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space from the top right singular vectors of the corpus and query passages.

    The vocabulary is limited to query terms, since no other term can increase similarity to a query.
    The queries and the corpus get equal total weight. Runs ``num_passes`` steps of subspace iteration
    from a random initialization; the last step yields the factors by Nystrom approximation.
    """
    vocabulary = np.setdiff1d(queries.terms, [PADDING_TERM])
    shape = len(vocabulary), min(len(vocabulary), rank + _OVERSAMPLING)
    sketch = np.random.default_rng(seed).standard_normal(shape)
    for _ in range(num_passes):
        test_matrix = np.linalg.qr(sketch).Q
        space = LatentSpace(weights.idf, vocabulary, test_matrix)
        query_product = np.zeros(shape)
        space.add_gram_product(queries, query_product)
        corpus_product = _gram_product(docs, space, shape)
        sketch = query_product / len(queries.first) + corpus_product / max(
            1, weights.passages
        )
    eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
    return LatentSpace(weights.idf, vocabulary, basis)


def _gram_product(
    docs: DataFrame, space: LatentSpace, shape: tuple[int, int]
) -> np.ndarray:
    def compute_partial_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for _, words in Tokenizer().scan(batches):
            space.add_gram_product(Passages.of(words), total)
        return total

    return sum_arrays(docs.select("text"), compute_partial_product, shape)


def _sum_runs(
    vectors: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum ``vectors[indices]`` over short consecutive segments of the given ``lengths``.

    Segments are processed longest first so that each step updates only those still active.
    """
    sums = np.empty((len(lengths), vectors.shape[1]), vectors.dtype)
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(-lengths)
    for batch_start in range(0, len(order), _ROWS_IN_CACHE):
        segments = order[batch_start : batch_start + _ROWS_IN_CACHE]
        steps = np.arange(lengths[segments[0]])[:, None]
        rows_by_step = indices.take(offsets[segments] + steps, mode="clip")
        batch_sums = np.zeros((len(segments), vectors.shape[1]), vectors.dtype)
        for rows, num_active in zip(
            rows_by_step, np.count_nonzero(lengths[segments] > steps, axis=1).tolist()
        ):
            batch_sums[:num_active] += vectors.take(rows[:num_active], axis=0)
        sums[segments] = batch_sums
    return sums
