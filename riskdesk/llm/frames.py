"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskdesk.operators.skew import salted_join

# Maximum JSON-serialized size of a lookup table for a broadcast join.
BROADCAST_BYTES = 32 << 20

_VALUES_PER_SLICE = 4096
_PARTITIONS_PER_SUBTOTAL = 1024


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def lookup(
    df: DataFrame, key: Column, table: DataFrame, name: str, *, salt_by: str
) -> DataFrame:
    """Left join ``table`` as the struct column ``name``, matching ``key`` to its first column.

    The join is null-safe, and unmatched rows get a null struct. The table must have one row per key
    and should be materialized, because its size is computed first. A small table is broadcast to
    avoid shuffling ``df``; a larger one is joined with hot keys salted by the column ``salt_by``.
    """
    (join_key,) = temp_column_names(df, f"key_of_{name}")
    keyed_df = df.withColumn(join_key, key)
    lookup_df = table.select(
        F.col(table.columns[0]).alias(join_key), F.struct("*").alias(name)
    )
    table_bytes = lookup_df.agg(F.sum(F.octet_length(F.to_json(name)))).first()[0] or 0
    if table_bytes > BROADCAST_BYTES:
        return salted_join(
            keyed_df, lookup_df, join_key, "left", salt_by=salt_by, match_null=True
        ).drop(join_key)
    join_condition = F.col(join_key).eqNullSafe(F.col(name)[table.columns[0]])
    return keyed_df.join(
        F.broadcast(lookup_df.drop(join_key)), join_condition, "left"
    ).drop(join_key)


def sum_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting same-shape arrays.

    The arrays are sliced and aggregated in two stages; only the total is collected to the driver.
    """
    schema = "start long, values binary"

    def to_record_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if slices:
            serialized = [values.tobytes() for values in slices.values()]
            yield pa.record_batch({"start": list(slices), "values": serialized})

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.asarray(partition_fn(batches), np.float64).ravel()
        slices = {
            i: flat[i : i + _VALUES_PER_SLICE]
            for i in range(0, flat.size, _VALUES_PER_SLICE)
        }
        return to_record_batches(
            {start: values for start, values in slices.items() if values.any()}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_buffer())
        return to_record_batches(sums)

    total = np.zeros(shape)
    subtotal_id = F.floor(F.spark_partition_id() / _PARTITIONS_PER_SUBTOTAL)
    slices_df = df.mapInArrow(compute_slices, schema).withColumn(
        "subtotal", subtotal_id
    )
    for keys in (["start", "subtotal"], ["start"]):
        slices_df = slices_df.repartition(*keys).mapInArrow(sum_slices, schema)
    for start, values in slices_df.collect():
        total.reshape(-1)[start:][:_VALUES_PER_SLICE] = np.frombuffer(values)
    return total
