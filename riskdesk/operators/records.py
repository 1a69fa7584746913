"""Look up and update records by id using joins."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskdesk import schemas
from riskdesk.functions.features import column_or_default
from riskdesk.operators.sieve import split_by_bloom_filter

# A batch's ids are grouped into about 2 ** _ID_BUCKET_BITS equal-width buckets, which are then
# merged into at most _MAX_ID_RANGES ranges.
_ID_BUCKET_BITS = 10
_MAX_ID_RANGES = 16


def build_id_range_filter(
    batch: DataFrame, id_bounds: tuple[int | None, int | None] | None = None
) -> Column:
    """Build a filter on a few ``id`` ranges covering the batch's ids, within ``id_bounds`` if given.

    The ranges exclude the largest gaps, so an old outlier id adds little cost. They are pushed down
    to Parquet statistics, skipping most of a table that is sorted or written in insertion order.
    """
    min_id, max_id = id_bounds or batch.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(
        "id", max(0, (max_id - min_id).bit_length() - _ID_BUCKET_BITS)
    )
    in_bounds = batch.filter(F.col("id").between(min_id, max_id))
    buckets = sorted(
        row[1:]
        for row in in_bounds.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    )
    if not buckets:
        return F.lit(False)
    gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    boundaries = [0, *sorted(gap_indices[: _MAX_ID_RANGES - 1]), len(buckets)]
    predicates = [
        f"id >= {buckets[start][0]} AND id <= {buckets[end - 1][1]}"
        for start, end in pairwise(boundaries)
    ]
    return F.expr(" OR ".join(predicates))


def fill_numeric_nulls(records: DataFrame) -> DataFrame:
    """Replace nulls in numeric columns with 0, matching what a record lookup returns."""
    numeric_cols = [
        field.name for field in schemas.NEEDS if isinstance(field.dataType, NumericType)
    ]
    return records.withColumns({name: column_or_default(name) for name in numeric_cols})


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per id by ``issued_at``, breaking ties by highest ``update_id``.

    Using an aggregation means hot ids are partially aggregated before the shuffle, and a
    streaming query keeps the latest updates as state.
    """
    order_cols = ["issued_at", "update_id"]
    value_cols = [name for name in updates.columns if name not in ("id", *order_cols)]
    latest = F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    return updates.groupBy("id").agg(latest).select("id", "latest.*")


def apply_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the score columns by id, even with null, and flag those records as ``updated``.

    ``updates`` must have at most one row per id. No rows are inserted and no other record
    columns change. Columns present only in ``updates`` are passed through.
    """
    passthrough_cols = [
        name for name in updates.columns if name not in schemas.NEEDS.names
    ]
    new_scores = updates.select(
        "id", F.struct(*schemas.SCORE_COLUMNS).alias("_new"), *passthrough_cols
    )
    is_updated = F.col("_new").isNotNull()
    merged_scores = {
        name: F.when(is_updated, F.col("_new")[name]).otherwise(F.col(name))
        for name in schemas.SCORE_COLUMNS
    }
    return (
        records.join(new_scores, "id", "left")
        .withColumns({**merged_scores, "updated": is_updated})
        .drop("_new")
    )


def apply_sparse_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Run ``apply_updates`` with a Bloom filter to avoid shuffling a mostly unchanged table."""
    candidates, unmatched = split_by_bloom_filter(records, updates.select("id"))
    unchanged = unmatched.withColumn("updated", F.lit(False))
    return apply_updates(candidates, updates).unionByName(
        unchanged, allowMissingColumns=True
    )
