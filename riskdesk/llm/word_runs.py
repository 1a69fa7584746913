"""Exact word n-gram matching between texts and a set of reference items."""

from collections.abc import Iterator, Sequence

import numpy as np

from riskdesk.llm.words import GOLDEN_RATIO_64, WordBatch, concat_ranges

_FILTER_BITS = 21
_HASH_BYTES = 8


class NgramIndex:
    """Hash index of all n-grams of ``width`` words in the items.

    Shorter items are indexed whole, and items with fewer than ``min_words`` words are skipped.
    """

    def __init__(self, items: WordBatch, width: int, min_words: int) -> None:
        item_indices = items.owners()
        widths = np.where(
            items.counts >= min_words, np.minimum(items.counts, width), 0
        )[item_indices]
        self._widths = set(np.unique(widths).tolist()) - {0}
        hashes = np.zeros(len(item_indices), np.uint64)
        for length, ngram_hashes in _iter_ngram_hashes(items, self._widths):
            hashes[widths == length] = ngram_hashes[widths == length]
        in_bounds = (
            np.arange(len(item_indices)) + widths <= items.bounds[item_indices + 1]
        )
        positions = np.flatnonzero((widths > 0) & in_bounds)
        # Deduplicate n-grams within each item; one occurrence is enough for a match.
        keys = np.stack(
            [hashes[positions], item_indices[positions].astype(np.uint64)], axis=1
        )
        self._places = positions[np.unique(keys, axis=0, return_index=True)[1]]
        self._hashes, self._lengths = hashes[self._places], widths[self._places]
        self._bounds = items.bounds
        # Prefilter on the hash prefix to reject most n-grams without a binary search.
        self._is_taken = np.zeros(1 << _FILTER_BITS, bool)
        self._is_taken[self._hashes >> (64 - _FILTER_BITS)] = True

    def find(self, words: WordBatch) -> np.ndarray:
        """Return the start of each match as a (text, word offset, item, word offset) row."""
        matches = [np.zeros((0, 4), np.int64)]
        for _, ngram_hashes in _iter_ngram_hashes(words, self._widths):
            positions = np.flatnonzero(
                self._is_taken[ngram_hashes >> (64 - _FILTER_BITS)]
            )
            starts = np.searchsorted(self._hashes, ngram_hashes[positions])
            counts = (
                np.searchsorted(self._hashes, ngram_hashes[positions], side="right")
                - starts
            )
            positions = np.repeat(positions, counts)
            entries = concat_ranges(starts, counts)
            text_indices, text_offsets = _locate_words(words.bounds, positions)
            item_indices, item_offsets = _locate_words(
                self._bounds, self._places[entries]
            )
            rows = np.stack(
                [text_indices, text_offsets, item_indices, item_offsets], axis=1
            )
            matches.append(
                rows[
                    text_offsets + self._lengths[entries] <= words.counts[text_indices]
                ]
            )
        return np.concatenate(matches)


def longest_common_ngram(
    item_hashes: Sequence[int], text_hashes: Sequence[int]
) -> range:
    """Return the text positions of the longest n-gram shared with the item (the first on a tie)."""
    item_bytes, text_bytes = (
        np.array(hashes, np.uint64).tobytes() for hashes in (item_hashes, text_hashes)
    )
    longest, start = range(0), 0
    while (stop := start + len(longest) + 1) <= len(text_hashes):
        if text_bytes[start * _HASH_BYTES : stop * _HASH_BYTES] in item_bytes:
            longest = range(start, stop)
        else:
            start += 1
    return longest


def _iter_ngram_hashes(
    words: WordBatch, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the n-gram hash at every word position, ignoring text boundaries."""
    hashes = np.zeros(len(words.hashes), np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        last_word_hashes = words.hashes[width - 1 :]
        hashes = hashes * GOLDEN_RATIO_64
        hashes[: len(last_word_hashes)] += last_word_hashes
        if width in widths:
            yield width, hashes


def _locate_words(
    bounds: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word positions in a batch to text indices and word offsets within those texts."""
    text_indices = np.searchsorted(bounds, positions, side="right") - 1
    return text_indices, positions - bounds[text_indices]
