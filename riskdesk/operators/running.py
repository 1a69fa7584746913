"""Exact window aggregates over groups that are too large for one task.

A regular window sends each group to a single task. Here, hot groups are range-partitioned
into blocks by their sort order. Each block is windowed independently and then merged with
the totals of the group's other blocks. The rows are shuffled once, and the block totals
table has at most two rows per boundary, regardless of data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from riskdesk.functions.values import literal_array
from riskdesk.operators.skew import (
    sample_range_boundaries,
    find_hot_keys,
    isin_null_safe,
    get_salt_bucket_count,
)

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate from the first row of a group to ``last_row``, relative to the current row.

    ``merge`` combines the value from the block totals (null if there is none)
    with the value computed within the row's own block.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    last_row: int
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowAggregate:
    """Define a cumulative sum up to and including the current row."""
    return WindowAggregate(
        F.sum, value, 0, lambda prefix, local: F.coalesce(prefix + local, prefix, local)
    )


def running_row_number() -> WindowAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def preceding_max(value: Column | str) -> WindowAggregate:
    """Define a maximum over the rows preceding the current row."""
    return WindowAggregate(F.max, value, -1, F.greatest)


def group_sum(value: Column | str) -> WindowAggregate:
    """Define a sum over the whole group."""
    return WindowAggregate(F.sum, value, _END, F.coalesce)


def group_min(value: Column | str) -> WindowAggregate:
    """Define a minimum over the whole group."""
    return WindowAggregate(F.min, value, _END, F.coalesce)


def _plain(df: DataFrame, name: str) -> Column:
    """Return the column, with timestamps as epoch microseconds so time zones cannot shift samples."""
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return F.unix_micros(name).alias(name) if is_timestamp else F.col(name)


def compute_block_boundaries(
    df: DataFrame, order: Sequence[str], num_blocks: int
) -> list[Row]:
    """Return sort key boundaries that split a table into blocks of roughly equal size."""
    return sample_range_boundaries(
        df.select(*(_plain(df, name) for name in order)), num_blocks
    )


def with_block_id(
    df: DataFrame, order: Sequence[str], boundaries: Sequence[Row], output_col: str
) -> DataFrame:
    """Add a block id: the number of ``compute_block_boundaries`` values at or before each row."""
    sort_key = F.struct(*(_plain(df, column) for column in order))
    boundary_array = literal_array(
        [row.asDict() for row in boundaries], df.select(sort_key).schema[0].dataType
    )
    return with_bucket_index(df, sort_key, boundary_array, len(boundaries), output_col)


def with_bucket_index(
    df: DataFrame,
    value: Column,
    boundaries: Column,
    num_boundaries: int,
    output_col: str,
) -> DataFrame:
    """Add the number of ``boundaries`` less than or equal to ``value``, or 0 if it is null.

    ``boundaries`` must be a constant ascending array of length ``num_boundaries``.
    The binary search is unrolled so that Spark can generate code for it.
    """
    df = df.withColumn(output_col, F.lit(0))
    index = F.col(output_col)
    for bit in reversed(range(num_boundaries.bit_length())):
        step = 1 << bit
        should_advance = F.get(boundaries, index + (step - 1)) <= value
        df = df.withColumn(
            output_col, index + F.when(should_advance, step).otherwise(0)
        )
    return df


def with_running_aggregates(
    df: DataFrame, key: str | None, order: Sequence[str], **measures: WindowAggregate
) -> DataFrame:
    """Add one column per measure, ordered by ``order`` within each ``key`` or the whole table.

    ``order`` must be unique within a group. ``df`` is read several times, so an
    expensive input should be materialized first.
    """
    keys = [] if key is None else [key]
    boundaries = compute_block_boundaries(
        df, [*keys, *order], get_salt_bucket_count(df.sparkSession)
    )
    is_split = F.lit(True)
    if key is not None:
        hot_keys = find_hot_keys(boundary[key] for boundary in boundaries)
        is_split = isin_null_safe(_plain(df, key), hot_keys)
        boundaries = [boundary for boundary in boundaries if boundary[key] in hot_keys]
    if not boundaries:
        return with_window_aggregates(df, keys, order, measures)

    with_blocks = with_block_id(df, [*keys, *order], boundaries, "_block")
    totals = _compute_block_totals(with_blocks.filter(is_split), keys, measures)
    with_hot_blocks = with_blocks.withColumn(
        "_block", F.when(is_split, F.col("_block"))
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_totals.{name}")) for name in [*keys, "_block"]
    ]
    merged = {
        name: measure.merge(F.col(f"_totals.{name}"), F.col(name))
        for name, measure in measures.items()
    }
    return (
        with_window_aggregates(with_hot_blocks, [*keys, "_block"], order, measures)
        .join(F.broadcast(totals), join_condition, "left")
        .withColumns(merged)
        .drop("_block", "_totals")
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowAggregate],
) -> DataFrame:
    """Add the measures using a regular window, for groups known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            name: measure.aggregate(measure.value).over(
                window.rowsBetween(_START, measure.last_row)
            )
            for name, measure in measures.items()
        }
    )


def _compute_block_totals(
    df: DataFrame, keys: Sequence[str], measures: dict[str, WindowAggregate]
) -> DataFrame:
    """Aggregate over each block's preceding blocks, or all its group's blocks for group measures."""
    block_aggs = [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]
    window = Window.partitionBy(*keys).orderBy("_block")
    cross_block_aggs = [
        measure.aggregate(name)
        .over(window.rowsBetween(_START, _END if measure.last_row == _END else -1))
        .alias(name)
        for name, measure in measures.items()
    ]
    totals = (
        df.groupBy(*keys, "_block")
        .agg(*block_aggs)
        .select(*keys, "_block", *cross_block_aggs)
    )
    return totals.select(F.struct(*totals.columns).alias("_totals"))


def with_ranks(
    df: DataFrame, key: str, *tiebreak_cols: str, weight: str | None = None
) -> DataFrame:
    """Rank the ``value`` column within each key, for aggregating with ``exact_percentile``.

    Null values are not counted. If given, ``weight`` names a column with each row's frequency.
    """
    row_weight = F.when(
        F.col("value").isNotNull(), 1 if weight is None else F.col(weight)
    )
    order = ["value", *tiebreak_cols]
    return with_running_aggregates(
        df, key, order, last_rank=running_sum(row_weight), ranks=group_sum(row_weight)
    )


def exact_percentile(percent: int) -> Column:
    """Return the nearest-rank percentile: rank ceil(n * percent / 100) of n ascending values."""
    return F.min(
        F.when(F.col("last_rank") * 100 >= F.col("ranks") * percent, F.col("value"))
    )
