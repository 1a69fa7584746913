"""BagMinHash (Ertl, 2018) signatures for estimating weighted Jaccard similarity.

Each text is a bag of word shingles weighted by count. Every unit of a shingle's weight generates
points from a Poisson process, each point is assigned to a random slot, and each slot keeps its
earliest point. Two bags match in a slot exactly when its earliest point comes from shared weight.

Units are not simulated individually. They are grouped into the ranges (0, 1], (1, 2], (2, 4] and
so on, with one process per range whose points are distributed among its units. A process stops
once it passes the latest point in the signature. A bag of n shingles therefore needs about
n + m ln m points for m slots.
"""

from dataclasses import dataclass

import numpy as np

from riskdesk.llm.words import GOLDEN_RATIO_64, WordBatch, mix64, concat_ranges

_SHINGLE_BITS = 48
_POINTS_PER_ROUND = 1 << 14

# Bit layout of each point's 64-bit random value.
_SLOT_BITS, _UNIT_BITS, _TIME_BITS = 12, 20, 32

# Times are integer ticks, so their sums do not depend on the number of points drawn per round.
_TICK_SCALE = float(1 << 40)
_INFINITE_TIME = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles and their counts for a batch of texts, sorted by text index (``owners``)."""

    texts: int
    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the number of shingles in each text, including duplicates."""
        return np.bincount(self.owners, self.counts, self.texts).astype(np.int64)

    def tokens(self) -> np.ndarray:
        """Return one id per shingle occurrence, by text, so bag overlap becomes set intersection."""
        occurrence = concat_ranges(0, self.counts).astype(np.uint64)
        return (
            np.repeat(self.shingles, self.counts) + occurrence * GOLDEN_RATIO_64
        ).view(np.int64)


def build_shingle_bags(words: WordBatch, shingle_size: int) -> ShingleBags:
    """Hash and count shingles of ``shingle_size`` words. A shorter non-empty text is one shingle."""
    text_idx = words.owners()
    positions = np.arange(len(words.hashes))
    remaining = words.bounds[text_idx + 1] - positions
    hashes = words.hashes.copy()
    for offset in range(1, shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-offset] += words.hashes[offset:] * (remaining[:-offset] > offset)
    is_shingle_start = (remaining >= shingle_size) | (
        positions == words.bounds[text_idx]
    )
    shingles = mix64(hashes[is_shingle_start]) >> (64 - _SHINGLE_BITS)
    packed_keys = (
        text_idx[is_shingle_start].astype(np.uint64) << _SHINGLE_BITS | shingles
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    text_idx = (packed_keys >> _SHINGLE_BITS).astype(np.intp)
    return ShingleBags(
        words.texts, text_idx, packed_keys & ((1 << _SHINGLE_BITS) - 1), counts
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute one signature per text, as a row of 16-bit slot values."""
    if not 0 < num_slots <= 1 << _SLOT_BITS:
        raise ValueError(f"a signature has 1 to {1 << _SLOT_BITS} slots")
    num_levels = np.frexp(bags.counts - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(num_levels)), num_levels)
    level = concat_ranges(0, num_levels)
    lower_bound = (1 << level) >> 1
    rate = np.maximum(lower_bound, 1)
    text_idx = bags.owners[shingle_idx]
    seed = mix64(bags.shingles[shingle_idx] << 8 | level.astype(np.uint64))
    accept_threshold = (
        (bags.counts[shingle_idx] - lower_bound << _UNIT_BITS) // rate
    ).astype(np.uint64)
    mean_gap, current_time = _TICK_SCALE / rate, np.zeros(len(seed), np.int64)

    min_times = np.full((bags.texts, num_slots), _INFINITE_TIME)
    num_drawn = 0
    while seed.size:
        num_points = min(max(1, _POINTS_PER_ROUND // seed.size), 4 * num_slots)
        bits = mix64(
            np.arange(num_drawn, num_drawn + num_points, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
            + seed
        )
        uniform = ((bits >> (64 - _TIME_BITS)).view(np.int64) + 0.5) / (1 << _TIME_BITS)
        gaps = (np.log(uniform) * -mean_gap).astype(np.int64)
        times = current_time + (gaps.cumsum(axis=0) if num_points > 1 else gaps)
        slot = ((bits & ((1 << _SLOT_BITS) - 1)) * num_slots >> _SLOT_BITS).view(
            np.int64
        )
        is_accepted = (bits >> _SLOT_BITS) & ((1 << _UNIT_BITS) - 1) < accept_threshold
        flat_idx = text_idx * num_slots + slot
        arrivals = np.where(is_accepted, times, _INFINITE_TIME)
        np.minimum.at(min_times.reshape(-1), flat_idx.ravel(), arrivals.ravel())

        active_idx = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
        text_idx, seed, accept_threshold, mean_gap, current_time = (
            values[active_idx]
            for values in (text_idx, seed, accept_threshold, mean_gap, times[-1])
        )
        num_drawn += num_points
    return (mix64(min_times.view(np.uint64)) >> 48).astype("<u2")
