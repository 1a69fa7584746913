from math import inf, nan

import numpy as np
import pytest

from riskdesk.llm.top_k import Segment, quantize, top_k
from riskdesk.workspace import create_small_dataframe
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.corpora import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, terms array<long>"


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    "spread", [2, 300, 10**6, 10**9], ids=["ties", "small", "large", "huge"]
)
def test_top_k_matches_brute_force_across_segments(spark, spread):
    matrix = np.random.default_rng(0).integers(-spread, spread, (400, 6))
    matrix[::3] = matrix[0]
    rows = [(7 * i - 900, vector) for i, vector in enumerate(matrix.tolist())]
    queries_df, candidates_df = (
        create_small_dataframe(spark, data, VECTOR_SCHEMA)
        for data in (rows[::10], rows[::-1])
    )
    result_df = top_k(queries_df, candidates_df, 5, block_rows=7, segment_rows=90)
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::10], rows, 5)
    assert "CartesianProduct" not in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)


@pytest.mark.parametrize("lane_queries", [2, 13])
def test_partitioned_queries_search_every_segment(spark, lane_queries):
    rows = list(enumerate(np.random.default_rng(1).integers(-9, 9, (150, 4)).tolist()))
    queries_df, candidates_df = (
        create_small_dataframe(spark, data, VECTOR_SCHEMA) for data in (rows[::5], rows)
    )
    result_df = top_k(
        queries_df, candidates_df, 3, segment_rows=60, lane_queries=lane_queries
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[::5], rows, 3)


def test_search_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(0)
    centroids = np.repeat(100 * np.eye(20, dtype=np.int64), 160, axis=0)
    vectors = centroids + rng.integers(-3, 4, centroids.shape)
    ids = np.arange(len(centroids))
    segment = Segment(ids, vectors, block_rows=16)
    _, _, scores = segment.search(vectors[::100], None, 5)
    assert (
        scores.tolist()
        == (-np.sort(-vectors[::100] @ vectors.T)[:, :5]).ravel().tolist()
    )
    assert segment.visits <= 32 * 10


def test_quantize_returns_null_for_vectors_with_null_or_non_finite_values(spark):
    rows = [
        ([-0.001, 0.999, 1.0],),
        ([],),
        (None,),
        ([1.0, None],),
        ([nan],),
        ([-inf],),
    ]
    quantized_df = create_small_dataframe(spark, rows, "v array<float>").select(
        quantize("v", 256)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [-1, 255, 256],
        [],
        None,
        None,
        None,
        None,
    ]


def test_top_k_handles_null_duplicate_ragged_and_empty_inputs(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [1, None])]
    vectors_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA), "segment", "score"
    )
    distinct_rows = [valid_rows[0], *valid_rows[2:]]
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 9)) == brute_force_top_k(
        distinct_rows, valid_rows, 9
    )
    assert top_k(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, 3).isEmpty()


def test_scores_are_clamped_on_int64_overflow(spark):
    rows = [(1, [2**62, 2**62]), (2, [2**62, -(2**62)]), (3, [4, 4])]
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2)
    ) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 0),
    ]
