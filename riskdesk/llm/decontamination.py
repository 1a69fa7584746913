"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

The corpus is scanned three times without shuffling the text: to count term frequencies, to fit the
latent space, and to compare each passage with the benchmark passages by cosine similarity. Each
candidate is then aligned with the full item by word-level longest common subsequence (LCS).

Surrounding words can dilute the cosine similarity of a short quotation, so a text is also a
candidate if it exactly matches ``min_run`` consecutive words of an item, or an entire item.
"""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskdesk.llm.frames import lookup, temp_column_names
from riskdesk.llm.latent_space import (
    PADDING_TERM,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
    fit_latent_space,
)
from riskdesk.llm.word_runs import NgramIndex, longest_common_ngram
from riskdesk.llm.words import Tokenizer, WordBatch, map_words
from riskdesk.workspace import materialize

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "cosine": pa.float64(),
            "overlap": pa.float64(),
            "longest_run": pa.int64(),
            "has_answer": pa.bool_(),
        }
    )
)
_PASSAGES_PER_MATMUL = 1024
_PAIRS_PER_CHECK = 8192

# Upper bound on the rounding error in a ratio of float32 weights.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds and candidate retrieval settings.

    ``overlap`` is the fraction of an item's words that appear in order in the text, unweighted or
    IDF-weighted, whichever is lower. A leak requires at least ``min_words`` such words and one of:
    ``min_overlap``; ``min_overlap_with_answer`` with the answer nearby; ``min_run`` consecutive
    words. If an item has no answer, its last ``closing_words`` words are used as the answer. Exact
    matches of ``min_run`` words or of an entire item are always found; a paraphrased item is only
    checked if one of its passages reaches ``min_cosine``.

    The benchmark is indexed in blocks of about ``block_bytes``, which limits the data collected and
    sent to executors. Each block requires ``svd_passes`` corpus scans, plus one for the search.
    """

    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_run: int = 13
    min_words: int = 6
    closing_words: int = 5
    min_cosine: float = 0.25
    rank: int = 128
    svd_passes: int = 1
    block_bytes: int = 512 << 10


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add a ``leaks`` column to (doc_id, text) rows with the best match for each leaked item.

    ``benchmark`` has the columns item_id, text and optionally answer. Each match contains the
    item_id, its span as zero-based code point offsets, the cosine similarity, overlap and longest
    run, and whether the answer was found. Matching ignores case and punctuation. Null and empty
    texts have no leaks, items shorter than ``min_words`` never match, and items are deduplicated.
    """
    return _with_leaks(docs, benchmark, criteria, "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leaks."""
    (leaks_col,) = temp_column_names(docs, "leaks")
    return (
        _with_leaks(docs, benchmark, criteria, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria, output_col: str
) -> DataFrame:
    """Add the leaks from all benchmark blocks as ``output_col``.

    A task loads one index at a time, so every block except the last materializes its matches,
    without the document text.
    """
    empty_leaks = F.array().cast(from_arrow_type(_LEAKS_TYPE))
    digest = F.md5("text")
    leaks = empty_leaks
    match_dfs = []
    for block_idx, block_leaks in enumerate(
        _iter_leak_columns(docs, benchmark, criteria)
    ):
        if block_idx:
            matches_df = docs.select(
                digest.alias("digest"), F.explode(leaks).alias("leak")
            )
            match_dfs.append(materialize(matches_df))
        leaks = block_leaks
    if not match_dfs:
        return docs.withColumn(output_col, leaks)
    leaks_agg = F.sort_array(F.collect_set("leak")).alias("leaks")
    leaks_df = materialize(
        reduce(DataFrame.union, match_dfs).groupBy("digest").agg(leaks_agg)
    )
    (previous_col,) = temp_column_names(docs, "earlier")
    all_leaks = F.concat(F.coalesce(f"{previous_col}.leaks", empty_leaks), leaks)
    joined_df = lookup(docs, digest, leaks_df, previous_col, salt_by="doc_id")
    return joined_df.withColumn(output_col, all_leaks).drop(previous_col)


def _iter_leak_columns(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that detects its items in ``text``."""
    weights = TermWeights.count(docs)
    for items in _iter_benchmark_blocks(benchmark, criteria):
        words = Tokenizer().split([item.text for item in items])
        passages = Passages.of(words)
        if len(passages.first):
            space = fit_latent_space(
                docs, passages, weights, criteria.rank, criteria.svd_passes
            )
            index = BenchmarkIndex(items, words, space, criteria)
            yield map_words("text", lambda index=index: index.search, _LEAKS_TYPE)


def _iter_benchmark_blocks(
    benchmark: DataFrame, criteria: LeakCriteria
) -> Iterator[list[Row]]:
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    items_df = benchmark.where(F.isnotnull("text")).select(
        "item_id", "text", F.coalesce(answer, F.lit("")).alias("answer")
    )
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // criteria.block_bytes)
    for block_idx in range(num_blocks):
        in_block = F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_idx
        yield items_df.where(in_block).distinct().sort(*items_df.columns).collect()


def longest_common_subsequence(
    query: Sequence[Hashable], text: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (query index, text index) pairs of an LCS that ends as early as possible.

    Uses a bit-parallel algorithm: each column of the dynamic programming table is one integer,
    with a bit set wherever the LCS length increases.
    """
    masks: dict[Hashable, int] = {}
    for position, word in enumerate(query):
        masks[word] = masks.get(word, 0) | 1 << position
    state = all_ones = (1 << len(query)) - 1
    columns = [0]
    for word in text:
        matches = state & masks.get(word, 0)
        state = (state + matches | state - matches) & all_ones
        columns.append(state ^ all_ones)
    length = columns[-1].bit_count()
    i = len(query)
    j = bisect_left(columns, length, key=int.bit_count)
    pairs = []
    while len(pairs) < length:
        if query[i - 1] == text[j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif columns[j] >> (i - 1) & 1:
            j -= 1
        else:
            i -= 1
    return pairs[::-1]


class BenchmarkIndex:
    """Search index over one block of benchmark items and their latent passage vectors."""

    def __init__(
        self,
        items: Sequence[Row],
        words: WordBatch,
        space: LatentSpace,
        criteria: LeakCriteria,
    ) -> None:
        self._space, self._criteria = space, criteria
        self._ids = [item.item_id for item in items]
        self._words = [
            hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        self._weights = np.split(space.weights_of(words.hashes), words.bounds[1:-1])
        answers = Tokenizer().split([item.answer for item in items])
        self._answers = [
            answer.tolist() or item_words[-criteria.closing_words :]
            for answer, item_words in zip(
                np.split(answers.hashes, answers.bounds[1:-1]), self._words
            )
        ]
        self._runs = NgramIndex(words, criteria.min_run, criteria.min_words)
        self._passages = Passages.of(words)
        self._norms = self._passages.norms(space.idf)
        # An item shorter than a passage has lower similarity, even to a passage that quotes it in full.
        fill_ratio = (self._passages.terms != PADDING_TERM).mean(axis=1)
        self._least_cosines = criteria.min_cosine * np.sqrt(fill_ratio)
        # Scale so that a dot product estimates cosine similarity as a multiple of the threshold.
        latent = space.project(self._passages, self._norms)
        scale = np.maximum(np.square(latent).sum(axis=1), 1e-9) * self._least_cosines
        self._probes = np.ascontiguousarray(latent.T / scale, np.float32)

    def search(self, words: WordBatch) -> pa.Array:
        """Return the list of leaks for each text in the batch."""
        best_leaks: list[dict[int, dict]] = [{} for _ in range(words.texts)]
        passages = Passages.of(words)
        norms = passages.norms(self._space.idf)
        similar = self._candidates(passages, norms)
        exact = self._quotations(words, passages, norms)
        for candidates in (similar, exact):
            last_seen = None
            for text_idx, item_idx, start, cosine in sorted(candidates):
                if (
                    last_seen is not None
                    and last_seen[:2] == (text_idx, item_idx)
                    and start <= last_seen[2]
                ):
                    continue
                last_seen = text_idx, item_idx, start + PASSAGE_WORDS // 2
                leak = self._align(words, text_idx, item_idx, start)
                if (
                    leak
                    and leak["overlap"]
                    > best_leaks[text_idx].get(item_idx, {"overlap": 0})["overlap"]
                ):
                    best_leaks[text_idx][item_idx] = leak | {"cosine": cosine}
        return pa.array([list(leaks.values()) for leaks in best_leaks], _LEAKS_TYPE)

    def _quotations(
        self, words: WordBatch, passages: Passages, norms: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield exact n-gram matches in the ``_candidates`` format, regardless of similarity."""
        text_indices, text_positions, item_indices, item_positions = self._runs.find(
            words
        ).T
        alignments = np.stack(
            [text_indices, item_indices, text_positions - item_positions]
        )
        unique_indices = np.unique(alignments, axis=1, return_index=True)[1]
        for offset in range(0, len(unique_indices), _PAIRS_PER_CHECK):
            batch = unique_indices[offset : offset + _PAIRS_PER_CHECK]
            text_rows = passages.holding(text_indices[batch], text_positions[batch])
            item_rows = self._passages.holding(
                item_indices[batch], item_positions[batch]
            )
            cosines = self._cosines(
                passages.terms[text_rows], norms[text_rows], item_rows
            )
            yield from zip(*alignments[:, batch].tolist(), cosines.tolist())

    def _candidates(
        self, passages: Passages, norms: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated start word, cosine) for similar passages.

        The latent estimate gets noisier as blocks grow, so it is verified against the exact cosine.
        """
        item_passages = self._passages
        latent = self._space.project(passages, norms)
        for batch_start in range(0, len(latent), _PASSAGES_PER_MATMUL):
            estimates = (
                latent[batch_start : batch_start + _PASSAGES_PER_MATMUL] @ self._probes
            )
            hits = np.flatnonzero(estimates >= 1)
            for i in range(0, len(hits), _PAIRS_PER_CHECK):
                text_rows, item_rows = np.divmod(
                    hits[i : i + _PAIRS_PER_CHECK], len(item_passages.first)
                )
                text_rows += batch_start
                cosines = self._cosines(
                    passages.terms[text_rows], norms[text_rows], item_rows
                )
                is_match = cosines >= self._least_cosines[item_rows]
                text_rows = text_rows[is_match]
                item_rows = item_rows[is_match]
                starts = passages.starts[text_rows] - item_passages.starts[item_rows]
                columns = (
                    passages.owners[text_rows],
                    item_passages.owners[item_rows],
                    starts,
                    cosines[is_match],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _cosines(
        self, terms: np.ndarray, norms: np.ndarray, item_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each text passage with its paired benchmark passage."""
        text_terms = np.ascontiguousarray(terms.T)
        matches = np.zeros(text_terms.shape, np.uint8)
        for item_terms in np.ascontiguousarray(self._passages.terms[item_rows].T):
            matches += (text_terms == item_terms).view(np.uint8)
        match_counts = np.ascontiguousarray(matches.T, np.int64)
        dot_products = (match_counts * np.square(self._space.idf[terms])).sum(axis=1)
        return dot_products / (norms * self._norms[item_rows])

    def _may_leak(self, item_idx: int, window: list[int]) -> bool:
        """Check whether the words in ``window`` could meet the criteria in their best-case order."""
        criteria = self._criteria
        weights = self._weights[item_idx]
        present = bytes(map(set(window).__contains__, self._words[item_idx]))
        if bytes([True]) * criteria.min_run in present:
            return True
        weighted_overlap = weights[np.frombuffer(present, bool)].sum() / weights.sum()
        max_overlap = min(
            present.count(True) / len(present),
            float(weighted_overlap) + _ROUNDING_TOLERANCE,
        )
        return max_overlap >= min(
            criteria.min_overlap, criteria.min_overlap_with_answer
        )

    def _align(
        self, words: WordBatch, text_idx: int, item_idx: int, start: int
    ) -> dict | None:
        """Align the item with the words around ``start`` and return a leak if the criteria are met."""
        item_words = self._words[item_idx]
        answer = self._answers[item_idx]
        criteria = self._criteria
        margin = PASSAGE_WORDS + len(item_words) // 4
        window_start = words.bounds[text_idx] + max(0, start - margin)
        window_end = (
            words.bounds[text_idx]
            + start
            + len(item_words)
            + len(answer)
            + margin
            + PASSAGE_WORDS // 2
        )
        window = words.hashes[
            window_start : min(window_end, words.bounds[text_idx + 1])
        ].tolist()
        if not self._may_leak(item_idx, window):
            return None
        pairs = longest_common_subsequence(item_words, window)
        if len(pairs) < criteria.min_words:
            return None
        weights = self._weights[item_idx]
        weighted_overlap = (
            weights[[position for position, _ in pairs]].sum() / weights.sum()
        )
        overlap = min(len(pairs) / len(item_words), float(weighted_overlap))
        # The LCS may split or skip the longest contiguous match, so compute that separately.
        ngram = longest_common_ngram(item_words, window)
        has_answer = any(
            window[i : i + len(answer)] == answer for i in range(len(window))
        )
        threshold = (
            criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
        )
        if overlap < threshold and len(ngram) < criteria.min_run:
            return None
        span_positions = [
            pairs[0][1],
            pairs[-1][1],
            *(ngram if len(ngram) >= criteria.min_run else ()),
        ]
        return {
            "item_id": self._ids[item_idx],
            "start": words.starts[window_start + min(span_positions)]
            - words.text_starts[text_idx],
            "end": words.ends[window_start + max(span_positions)]
            - words.text_starts[text_idx],
            "overlap": overlap,
            "longest_run": len(ngram),
            "has_answer": has_answer,
        }
