"""Vectorized tokenization of Arrow text batches into hashed words.

A word is a lowercased sequence of letters, digits and combining marks; each Chinese or Japanese
character is a separate word. Texts are processed in chunks, so a task's memory use depends on
the chunk size or its longest text rather than on the partition size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Hiragana, katakana and the unified ideographs, which are written without spaces.
_CJK_CODE_POINT_RANGE = 0x3040, 0x9FFF
_BYTES_PER_ROW = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive span, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts, stored as flat arrays.

    ``points`` holds the code points of all texts, and ``text_starts`` each text's offset into it.
    ``folded`` holds the same code points lowercased, with 0 outside words. Word i spans
    ``starts[i]:ends[i]`` in both arrays, and text t contains words ``bounds[t]:bounds[t + 1]``.
    """

    points: np.ndarray
    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(self.texts), self.counts)

    def only(self, word_indices: np.ndarray) -> WordBatch:
        """Return the same texts with only the words at ``word_indices``, which must ascend."""
        selected = {
            name: getattr(self, name)[word_indices]
            for name in ("starts", "ends", "hashes")
        }
        return replace(
            self, **selected, bounds=np.searchsorted(word_indices, self.bounds)
        )

    def spell(self, index: int) -> str:
        return (
            self.folded[self.starts[index] : self.ends[index]]
            .tobytes()
            .decode("utf-32-le")
        )


class Tokenizer:
    """Splits texts into hashed words, growing its case-folding and hashing tables on demand."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES) -> None:
        self._chunk_bytes = chunk_bytes
        self._folding = np.zeros(0, np.uint32)
        self._powers = np.ones(1, np.uint64)

    def split(self, texts: Sequence[str]) -> WordBatch:
        points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        max_code_point = int(points.max())
        folded = self._folding_up_to(max_code_point).take(points)
        in_word = folded != 0
        if max_code_point < _CJK_CODE_POINT_RANGE[0]:
            boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
            starts, ends = boundaries[0::2], boundaries[1::2]
        else:
            in_non_cjk_word = in_word & (
                (points < _CJK_CODE_POINT_RANGE[0])
                | (points > _CJK_CODE_POINT_RANGE[1])
            )
            is_boundary = ~(in_non_cjk_word[1:] & in_non_cjk_word[:-1])
            starts, ends = (
                np.flatnonzero(mask & is_boundary) + 1
                for mask in (in_word[1:], in_word[:-1])
            )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        hashes = self._hash(folded, starts, ends)
        bounds = np.searchsorted(starts, text_starts)
        return WordBatch(points, folded, text_starts, starts, ends, hashes, bounds)

    def chunks(self, texts: pa.Array) -> Iterator[tuple[slice, WordBatch]]:
        """Yield the row slice and words of each chunk. Null texts are treated as empty."""
        # Workers are reused across tasks, and Arrow's pool would retain its peak allocation.
        pa.default_memory_pool().release_unused()
        encoded = texts.cast(pa.large_binary())
        offsets = lengths_to_offsets(
            pc.binary_length(encoded).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < len(texts):
            stop = int(
                np.searchsorted(offsets[:-1], offsets[start] + self._chunk_bytes)
            )
            chunk = encoded[start:stop].to_pylist()
            decoded = [(text or b"").decode(errors="replace") for text in chunk]
            yield slice(start, stop), self.split(decoded)
            start = stop

    def scan(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, WordBatch]]:
        """Yield each chunk of a partition along with its tokenized ``text`` column."""
        for batch in batches:
            for row_slice, words in self.chunks(batch["text"]):
                yield batch[row_slice], words

    def stems(
        self, words: WordBatch, min_stem_length: int, max_suffix_length: int
    ) -> WordBatch:
        """Generate candidate stems by stripping 1 to ``max_suffix_length`` trailing characters.

        Stems shorter than ``min_stem_length`` are omitted.
        """
        stem_counts = (words.ends - words.starts - min_stem_length).clip(
            0, max_suffix_length
        )
        starts = np.repeat(words.starts, stem_counts)
        ends = np.repeat(words.ends, stem_counts) - concat_ranges(1, stem_counts)
        hashes = self._hash(words.folded, starts, ends)
        bounds = lengths_to_offsets(stem_counts)[words.bounds]
        return replace(words, starts=starts, ends=ends, hashes=hashes, bounds=bounds)

    def _folding_up_to(self, max_code_point: int) -> np.ndarray:
        if max_code_point >= len(self._folding):
            new_entries = [
                (
                    ord(character.lower()[0])
                    if unicodedata.category(character)[0] in "LNM"
                    else 0
                )
                for character in map(chr, range(len(self._folding), max_code_point + 1))
            ]
            self._folding = np.concatenate(
                [self._folding, np.array(new_entries, np.uint32)]
            )
        return self._folding

    def _hash(
        self, folded: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute polynomial hashes from prefix-sum differences, normalized to position 0."""
        size = len(folded)
        if size >= len(self._powers):
            self._powers = np.cumprod(
                np.full(size + self._chunk_bytes, GOLDEN_RATIO_64)
            )
        prefix_sums = folded * self._powers[:size]
        np.cumsum(prefix_sums, out=prefix_sums)
        inverse_power = np.uint64(pow(int(GOLDEN_RATIO_64), -size, 1 << 64))
        word_sums = prefix_sums[ends - 1] - prefix_sums[starts - 1]
        return mix64(word_sums * self._powers[size - starts] * inverse_power)


class WordCache:
    """Fixed-size, direct-mapped cache for an expensive per-word function.

    ``compute`` takes a word batch and word indices, and returns one row per index with the same
    shape and dtype as ``example``.
    """

    def __init__(
        self,
        compute: Callable[[WordBatch, np.ndarray], np.ndarray],
        example: np.ndarray,
        size: int,
    ) -> None:
        self._compute = compute
        self._bits = max(1, (size // (example.nbytes + 8)).bit_length() - 1)
        self._hashes = np.zeros(1 << self._bits, np.uint64)
        self._values = np.zeros((1 << self._bits, *example.shape), example.dtype)

    def __call__(self, words: WordBatch) -> np.ndarray:
        slots = (words.hashes >> (64 - self._bits)).astype(np.intp)
        values = self._values.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != words.hashes)
        if misses.size:
            hashes = words.hashes[misses]
            _, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            computed = self._compute(words, unique_misses)
            values[misses] = computed[inverse]
            self._hashes[slots[unique_misses]], self._values[slots[unique_misses]] = (
                words.hashes[unique_misses],
                computed,
            )
        return values


def map_words(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[WordBatch], pa.Array]],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a column from tokenized text with an Arrow UDF; only ``text`` is sent to Python.

    ``mapper_factory`` is called once per task and returns a function that maps a word batch to
    one value per text.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        tokenizer = Tokenizer(chunk_bytes)
        for texts in batches:
            values = [mapper(words) for _, words in tokenizer.chunks(texts)]
            yield pa.chunked_array(values, return_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type))(text)
