"""Balanced sharding by range partitioning, with boundaries chosen from size-weighted samples.

Records are ordered by a hash key, which also randomizes their order. Boundaries are estimated from
a sample, exact statistics are computed per range, and oversized ranges are resampled and split.
The data collected to the driver scales with the shard and partition counts, not the record count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.llm.frames import temp_column_names, uniform_hash
from riskdesk.operators.running import with_bucket_index
from riskdesk.operators.skew import get_salt_bucket_count
from riskdesk.workspace import materialize

# A sort key has the group hash in its high bits and this many bits of the id hash in its low bits.
_ID_BITS = 22
_RANGES_PER_SHARD = 8
_PIECES_PER_SUBDIVISION = 32
_SAMPLES_PER_PIECE = 16


@dataclass(frozen=True)
class _KeyRange:
    """Statistics for the records between two range boundaries."""

    first_key: int
    last_key: int
    size: int
    rows: int
    largest: int

    @property
    def is_one_group(self) -> bool:
        return self.first_key >> _ID_BITS == self.last_key >> _ID_BITS


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column | str,
    row_id: Column | str,
    tolerance: float = 0.01,
    largest_group: float = 0.05,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot`` (consecutive position in the shard).

    Records in the same ``group`` get adjacent slots. A group can span shards only if its total size
    exceeds both the largest record and ``largest_group`` times the mean shard size. Shard sizes
    deviate from the mean by at most the fraction ``tolerance``, or by one record or unsplit group.

    Null is treated as a regular group or id value, and sizes that are null or below 1 count as 1.
    Rows with the same group and id always share a shard. Small inputs may leave some shards empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, range_col = temp_column_names(df, "key", "range")
    group_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(group), _ID_BITS + 2), _ID_BITS
    )
    id_bits = F.shiftrightunsigned(F.xxhash64(row_id), 64 - _ID_BITS)
    keyed_df = df.withColumn(key_col, group_bits + id_bits)
    weight = F.greatest(size.cast("long"), F.lit(1))
    keys_df = materialize(
        keyed_df.select(F.col(key_col).alias("key"), weight.alias("size"))
    )

    ranges = _compute_range_stats(keys_df, [])
    for attempt in count():
        split_counts = _plan_range_splits(
            ranges,
            num_shards,
            get_salt_bucket_count(df.sparkSession),
            tolerance,
            largest_group,
        )
        if not split_counts:
            break
        boundaries = _sample_splitters(keys_df, ranges, split_counts, attempt)
        ranges = _compute_range_stats(
            keys_df, sorted(boundaries.union(_get_range_boundaries(ranges)))
        )

    shard_ids, slot_offsets = _assign_ranges_to_shards(ranges, num_shards)
    index_in_range = (
        F.row_number().over(
            Window.partitionBy(range_col).orderBy(key_col, row_id, weight)
        )
        - 1
    )
    shard_columns = {
        "shard": F.get(F.lit(np.array(shard_ids, np.int32)), range_col),
        "slot": F.get(F.lit(np.array(slot_offsets, np.int64)), range_col)
        + index_in_range,
    }
    return (
        _with_range(keyed_df, key_col, _get_range_boundaries(ranges), range_col)
        .withColumns(shard_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to ``<path>/shard=<n>/``, sorted by slot.

    A large shard is written by several tasks; reading its files in name order preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _get_range_boundaries(ranges: Sequence[_KeyRange]) -> list[int]:
    return [r.first_key for r in ranges[1:]]


def _with_range(
    df: DataFrame, key_col: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    return with_bucket_index(
        df,
        F.col(key_col),
        F.lit(np.array(boundaries, np.int64)),
        len(boundaries),
        output_col,
    )


def _compute_range_stats(
    keys_df: DataFrame, boundaries: Sequence[int]
) -> list[_KeyRange]:
    """Return statistics for each non-empty range, in key order."""
    aggregates = F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    stats_df = (
        _with_range(keys_df, "key", boundaries, "range")
        .groupBy("range")
        .agg(*aggregates)
    )
    return [_KeyRange(*row[1:]) for row in sorted(stats_df.collect())]


def _plan_range_splits(
    ranges: Sequence[_KeyRange],
    num_shards: int,
    parallelism: int,
    tolerance: float,
    largest_group: float,
) -> dict[int, int]:
    """Return a subrange count for each range too large for a task or a precise shard boundary."""
    total_size = sum(r.size for r in ranges)
    max_group_size = max(
        [largest_group * total_size / num_shards, *(r.largest for r in ranges)]
    )
    target_range_count = max(parallelism, _RANGES_PER_SHARD * num_shards)
    split_counts = {}
    for index, (key_range, end) in enumerate(
        zip(ranges, accumulate(r.size for r in ranges))
    ):
        if key_range.first_key == key_range.last_key or (
            key_range.is_one_group and key_range.size <= max_group_size
        ):
            continue
        spans_shards = (end - key_range.size) * num_shards // total_size != (
            end * num_shards - 1
        ) // total_size
        if key_range.size > 3 * total_size / parallelism or (
            spans_shards and key_range.size > tolerance * total_size / num_shards
        ):
            split_counts[index] = max(
                _PIECES_PER_SUBDIVISION,
                target_range_count * key_range.size // total_size,
            )
    return split_counts


def _sample_splitters(
    keys_df: DataFrame,
    ranges: Sequence[_KeyRange],
    split_counts: dict[int, int],
    seed: int,
) -> set[int]:
    """Estimate quantile boundaries for each oversized range from a size-weighted sample."""
    rates = [
        _SAMPLES_PER_PIECE * split_counts.get(i, 0) / r.size
        for i, r in enumerate(ranges)
    ]
    rate = F.get(F.lit(np.array(rates)), "range")
    # The explode blocks predicate pushdown, which would inline the binary search into the filter.
    sample = (
        _with_range(keys_df, "key", _get_range_boundaries(ranges), "range")
        .select("key", "size", F.explode(F.array(rate)).alias("rate"))
        .filter(uniform_hash("key", F.lit(seed)) < F.col("size") * F.col("rate"))
        .groupBy("key")
        .agg(F.sum(F.greatest("size", 1 / F.col("rate"))).alias("stands_for"))
        .toArrow()
        .sort_by("key")
    )
    sampled_keys = sample["key"].to_numpy()
    sample_weights = sample["stands_for"].to_numpy()
    boundaries = set()
    for index, num_splits in split_counts.items():
        key_range = ranges[index]
        start, end = np.searchsorted(
            sampled_keys, [key_range.first_key, key_range.last_key + 1]
        )
        # Splitting at the last key guarantees progress even if the sample missed the range.
        split_keys = [key_range.last_key]
        if start < end:
            cumulative_weights = np.cumsum(sample_weights[start:end])
            quantiles = cumulative_weights[-1] * np.arange(1, num_splits) / num_splits
            split_keys += sampled_keys[
                start + np.searchsorted(cumulative_weights, quantiles)
            ].tolist()
        boundaries.update(
            split_keys
            if key_range.is_one_group
            else _align_splitters_to_groups(split_keys)
        )
    return boundaries


def _align_splitters_to_groups(keys: Sequence[int]) -> list[int]:
    """Align boundaries to group starts, isolating any repeated group in its own range."""
    group_counts = Counter(key >> _ID_BITS for key in keys)
    next_groups = [
        group + 1 for group, occurrences in group_counts.items() if occurrences > 1
    ]
    return [group << _ID_BITS for group in [*group_counts, *next_groups]]


def _assign_ranges_to_shards(
    ranges: Sequence[_KeyRange], num_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its midpoint; return shard ids and slot offsets."""
    total_size = sum(r.size for r in ranges)
    shard_ids = []
    slot_offsets = []
    row_counts = Counter()
    for key_range, end in zip(ranges, accumulate(r.size for r in ranges)):
        shard = (2 * end - key_range.size) * num_shards // (2 * total_size)
        shard_ids.append(shard)
        slot_offsets.append(row_counts[shard])
        row_counts[shard] += key_range.rows
    return shard_ids, slot_offsets
