"""Skew-aware joins for data where one key accounts for a large share of the rows.

Hot keys are detected from a bounded sample. Sampling only affects how rows are
distributed across tasks, never the result.
"""

from collections import Counter
from collections.abc import Collection, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 200_000

_SALT_BUCKETS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 20_000
_SAMPLES_PER_BOUNDARY = 30


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets needed to hash evenly across shuffle partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(_SALT_BUCKETS_PER_PARTITION * num_partitions, _MAX_SALT_BUCKETS)


def compute_salt(column: Column | str, num_buckets: int) -> Column:
    """Return a salt from 0 to ``num_buckets - 1`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def sample_range_boundaries(rows: DataFrame, num_buckets: int) -> list[Row]:
    """Sample boundaries that split ``rows``, sorted by all columns, into similar-sized ranges."""
    fraction = min(
        1.0, max(num_buckets * _SAMPLES_PER_BOUNDARY, 1000) / max(rows.count(), 1)
    )
    sample = rows.sample(fraction, seed=0).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    return (
        [sample[len(sample) * i // num_buckets] for i in range(1, num_buckets)]
        if sample
        else []
    )


def find_hot_keys(boundary_keys: Iterable) -> dict:
    """Map each key that spans multiple range boundaries to its approximate bucket count."""
    return {
        key: count + 1 for key, count in Counter(boundary_keys).items() if count > 1
    }


def isin_null_safe(key: Column, values: Collection) -> Column:
    """Like ``isin``, but a null among the values matches a null key."""
    matches_non_null = key.isin([value for value in values if value is not None])
    return (key.isNull() | matches_non_null) if None in values else matches_non_null


def _join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], how: str, match_null: bool
):
    if not match_null:
        return rows.join(table, join_keys, how)
    right_keys = {key: f"_other_{key}" for key in join_keys}
    condition = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in join_keys]
    return rows.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    *,
    salt_by: Column | str,
    match_null: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a table that has few rows per join key.

    Rows with hot keys are salted by hashing ``salt_by``, and only those keys' rows in ``table``
    are replicated per salt bucket. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    ``rows`` is sampled first; if it is expensive to recompute, pass a cheaper DataFrame with
    the same hot keys as ``sample_from``.
    """
    sample_source_df = rows if sample_from is None else sample_from
    boundaries = sample_range_boundaries(
        sample_source_df.select(key), get_salt_bucket_count(rows.sparkSession)
    )
    hot_keys = find_hot_keys(boundary[key] for boundary in boundaries)
    if not hot_keys:
        return _join(rows, table, [key], how, match_null)
    num_buckets = max(hot_keys.values())
    is_hot = isin_null_safe(F.col(key), hot_keys)
    max_salt = F.when(is_hot, num_buckets - 1).otherwise(0)
    salt_col = f"_lane_{key}"
    salted_df = rows.withColumn(
        salt_col, F.when(is_hot, compute_salt(salt_by, num_buckets)).otherwise(0)
    )
    replicated_df = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )
    return _join(salted_df, replicated_df, [key, salt_col], how, match_null).drop(
        salt_col
    )


def collect_if_small(table: DataFrame) -> pa.Table | None:
    """Collect a narrow numeric table to Arrow, or return None if it exceeds ``BROADCAST_ROWS``."""
    head = table.limit(BROADCAST_ROWS + 1).toArrow()
    return head if head.num_rows <= BROADCAST_ROWS else None


def join_by_client(
    rows: DataFrame, clients: DataFrame | pa.Table, how: str, *, salt_by: str
) -> DataFrame:
    """Join rows to a typically small table with one row per client, using null-safe equality.

    To avoid shuffling ``rows``, the table is broadcast if ``collect_if_small`` can collect it
    or already has. Larger tables fall back to a salted join.
    """
    small_table = (
        clients if isinstance(clients, pa.Table) else collect_if_small(clients)
    )
    if small_table is None:
        return salted_join(
            rows, clients, "client_id", how, salt_by=salt_by, match_null=True
        )
    broadcast_df = F.broadcast(rows.sparkSession.createDataFrame(small_table))
    return _join(rows, broadcast_df, ["client_id"], how, match_null=True)
