"""Exact top-k inner product search with block-max pruning.

Vectors are range-partitioned by id into segments, which are split into small blocks. Each block
stores its vectors (the forward index) and the maximum and minimum weight of each term. For a given
query, these yield an upper bound on every score in the block. Blocks are scanned in descending
order of that bound, stopping at the first one that cannot beat the query's k-th best result.

Queries are hash-partitioned into buckets (lanes). A task holds one segment in memory and streams
one bucket in batches, so its input size is independent of the total number of vectors and queries.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.operators.running import compute_block_boundaries, with_block_id
from riskdesk.workspace import materialize

# Above this many tiles, a task processes several tiles sequentially.
_MAX_TASKS = 1 << 17

_QUERIES_PER_BATCH = 256
_LEAST = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    block_rows: int = 16,
    segment_rows: int = 16_384,
    lane_queries: int = 131_072,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``terms``, an array of signed integer weights. Shorter arrays
    are zero-padded, scores are clamped to 64 bits, and ties go to the smaller id. Rows with a null
    id, array or weight are ignored. Duplicate candidates can occupy several ranks, while queries
    are deduplicated. Memory per task scales with ``segment_rows``, and task runtime also with
    ``lane_queries``; neither affects the result.
    """
    if min(k, block_rows, segment_rows, lane_queries) < 1:
        raise ValueError(
            "k and the sizes of blocks, segments and lanes must be positive"
        )
    # A unique row id lets a heavily duplicated vec_id be split across segments.
    vectors_df = materialize(
        _filter_valid_vectors(candidates_df).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    boundaries = compute_block_boundaries(
        vectors_df, ["vec_id", "row"], -(-vectors_df.count() // segment_rows)
    )
    segments_df = with_block_id(
        vectors_df, ["vec_id", "row"], boundaries, "segment"
    ).drop("row")
    unique_queries_df = materialize(_filter_valid_vectors(queries_df).distinct())
    num_buckets = max(1, -(-unique_queries_df.count() // lane_queries))
    # A tile is a (segment, query bucket) pair, with id segment * num_buckets + bucket.
    num_tiles = (len(boundaries) + 1) * num_buckets
    first_tile = F.col("segment").cast("long") * num_buckets
    bucket = F.pmod(F.xxhash64("vec_id", "terms"), F.lit(num_buckets))
    tiled_vectors_df = segments_df.select(
        "vec_id",
        "terms",
        F.explode(F.sequence(first_tile, first_tile + num_buckets - 1)).alias("tile"),
    )
    tiled_queries_df = unique_queries_df.select(
        F.col("vec_id").alias("query_id"),
        F.xxhash64("terms").alias("variant"),
        "terms",
        F.explode(F.sequence(bucket, F.lit(num_tiles - 1), F.lit(num_buckets))).alias(
            "tile"
        ),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vectors, query_batches in _iter_segments_and_queries(batches):
            index = Segment(
                vectors["vec_id"].to_numpy(), _to_matrix(vectors["terms"]), block_rows
            )
            for batch in query_batches:
                excluded_ids = batch["query_id"].to_numpy() if exclude_own_id else None
                rows, ids, scores = index.search(
                    _to_matrix(batch["terms"]), excluded_ids, k
                )
                query_columns = {
                    name: batch[name].take(rows) for name in ("query_id", "variant")
                }
                yield pa.record_batch(query_columns | {"vec_id": ids, "score": scores})

    local_top_k_df = (
        tiled_vectors_df.unionByName(tiled_queries_df, allowMissingColumns=True)
        .repartition(min(2 * num_tiles - 1, _MAX_TASKS), "tile")
        .sortWithinPartitions("tile", F.asc_nulls_last("vec_id"))
        .mapInArrow(
            search_partition, "query_id long, variant long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = local_top_k_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


class Segment:
    """Block-max index over vectors already sorted by id. ``visits`` counts the blocks scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        num_blocks = -(-len(ids) // block_rows)
        # Pad the last block with copies of its last vector so that its bounds are unchanged.
        rows = np.arange(num_blocks * block_rows).reshape(num_blocks, block_rows)
        self._is_filled = rows < len(ids)
        rows = np.minimum(rows, len(ids) - 1)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self._magnitude = _magnitude(vectors)
        self.visits = 0

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query rows, ids, scores) for each query's top k, skipping its excluded id."""
        num_terms = min(queries.shape[1], self._forward.shape[2])
        exact_dtype = _select_exact_dtype(
            num_terms * _magnitude(queries) * self._magnitude
        )
        queries, forward, maxima, minima = (
            array[..., :num_terms].astype(exact_dtype)
            for array in (queries, self._forward, self._maxima, self._minima)
        )
        upper_bounds = _as_long(
            np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
        )
        block_order = np.argsort(~upper_bounds, axis=1, kind="stable")

        best_scores = np.full((len(queries), k), _LEAST)
        best_ids = np.full((len(queries), k), _GREATEST)
        active = np.arange(len(queries))
        for step in range(block_order.shape[1]):
            blocks = block_order[active, step]
            upper_bound = upper_bounds[active, blocks]
            kth_score = best_scores[active, -1]
            wins_tie = self._ids[blocks, 0] < best_ids[active, -1]
            can_improve = (upper_bound > kth_score) | (
                (upper_bound == kth_score) & wins_tie
            )
            active = active[can_improve]
            blocks = blocks[can_improve]
            if not active.size:
                break
            self.visits += active.size
            scores = _as_long((forward[blocks] @ queries[active, :, None])[..., 0])
            ids = self._ids[blocks]
            is_valid = self._is_filled[blocks]
            if excluded_ids is not None:
                is_valid &= ids != excluded_ids[active, None]
            scores[~is_valid] = _LEAST
            needs_merge = scores.max(axis=1) >= best_scores[active, -1]
            rows = active[needs_merge]
            scores = np.hstack([best_scores[rows], scores[needs_merge]])
            ids = np.hstack([best_ids[rows], ids[needs_merge]])
            top_indices = np.lexsort((ids, ~scores))[:, :k]
            best_scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
            best_ids[rows] = np.take_along_axis(ids, top_indices, axis=1)
        has_result = best_scores > _LEAST
        return np.nonzero(has_result)[0], best_ids[has_result], best_scores[has_result]


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("terms").cast("array<long>")
    )
    return typed_df.filter(F.isnotnull("vec_id") & F.forall("terms", F.isnotnull))


def _iter_segments_and_queries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, Iterator[pa.RecordBatch]]]:
    """Yield (vector table, query batches) per tile. A tile's vectors must precede its queries."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
        for batch in batches:
            is_query = batch["vec_id"].is_null().to_numpy(zero_copy_only=False)
            keys = 2 * batch["tile"].to_numpy().astype(np.int64) + is_query
            runs = np.unique(keys, return_index=True, return_counts=True)
            for key, start, num_rows in zip(*runs):
                run = batch.slice(start, num_rows)
                for offset in range(0, num_rows, _QUERIES_PER_BATCH):
                    yield divmod(key, 2), run.slice(offset, _QUERIES_PER_BATCH)

    current_tile = vectors = None
    for (tile, is_query), keyed_slices in groupby(
        iter_keyed_slices(), key=itemgetter(0)
    ):
        slices = map(itemgetter(1), keyed_slices)
        if not is_query:
            current_tile = tile
            vectors = pa.Table.from_batches(slices)
        elif tile == current_tile:
            yield vectors, slices


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _magnitude(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _select_exact_dtype(max_sum: int) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_sum`` exactly."""
    for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64)):
        if max_sum < 1 << bits:
            return dtype
    return object


def _as_long(values: np.ndarray) -> np.ndarray:
    """Clamp and cast to int64, reserving the minimum value as the sentinel for a missing score."""
    if values.dtype == object:
        values = np.clip(values, _LEAST + 1, _GREATEST)
    return values.astype(np.int64)
