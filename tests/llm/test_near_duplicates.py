"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskdesk.llm import bag_overlap, frames
from riskdesk.llm.bag_minhash import build_shingle_bags, compute_signatures
from riskdesk.llm.components import connected_components
from riskdesk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from riskdesk.llm.words import Tokenizer
from riskdesk.workspace import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    assert_columns_unchanged,
    count_shingles,
    create_documents_df,
    weighted_jaccard_similarity,
    add_conflicting_columns,
)


def sign(texts, width, slots):
    return compute_signatures(
        build_shingle_bags(Tokenizer().split(texts), width), slots
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by merging labels."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_clusters(texts):
    bags = list(map(count_shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if weighted_jaccard_similarity(bags[a], bags[b]) >= 0.8
    ]
    return find_connected_components(range(len(texts)), edges)


def make_near_threshold_corpus():
    """Build near-threshold texts: variants, an edit chain, a shared passage and repeated lines."""
    generator = TextGenerator()
    base = generator.text(150)
    passage = generator.text(90)
    line = generator.text(12)
    texts = [generator.edited(base, generator.randint(0, 6)) for _ in range(110)]
    texts += [
        f"{generator.text(generator.randint(2, 40))} {passage}" for _ in range(70)
    ]
    texts += [" ".join([line] * repeats) for repeats in (1, 2, 4, 5, 9, 10, 30)]
    texts.append(generator.text(120))
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 2))
    texts += [generator.text(60) for _ in range(20)]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "most", [1, 3, 40], ids=["sets", "small weights", "large weights"]
)
def test_minhash_estimates_weighted_jaccard_similarity(most):
    rng, z_scores = random.Random(most), []
    for trial in range(40):
        words = [f"w{trial}x{i}" for i in range(rng.randint(2, 60))]
        texts = [
            " ".join(w for w in words for _ in range(rng.randint(0, most)))
            for _ in "ab"
        ]
        sig_a, sig_b = sign([f"both {text}" for text in texts], width=1, slots=1024)
        jaccard = weighted_jaccard_similarity(
            *(count_shingles(f"both {text}", 1) for text in texts)
        )
        z_scores.append(
            (np.mean(sig_a == sig_b) - jaccard)
            / np.sqrt(jaccard * (1 - jaccard) / 1024 + 1e-9)
        )
    assert abs(np.mean(z_scores)) < 0.5 and 0.6 < np.std(z_scores) < 1.4


def test_signature_is_independent_of_other_texts_in_batch():
    generator = TextGenerator()
    texts = [generator.text(length) for length in (1, 6, 300, 20_000)] + [
        "so on and " * 500
    ]
    unbatched_signatures = np.vstack([sign([text], 5, 160) for text in texts])
    assert np.array_equal(sign(["", *texts], 5, 160)[1:], unbatched_signatures)


@pytest.mark.parametrize("task_links", [1000, 8], ids=["one task", "contracted"])
def test_connected_components_of_chain_and_star_graphs(spark, task_links):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)]
    edges += [(7, 7), (-1, -2)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), task_links
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(stats_df.drop("component")) == [
        (-2, -1, 2),
        (0, 40, 41),
        (100, 159, 60),
    ]


def test_deduplication_without_broadcast_keeps_lowest_id_per_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    texts = make_near_threshold_corpus()
    texts += texts[:1] * 100
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, texts))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(n,) for n in brute_force_clusters(texts).values()}
    )


def test_clusters_match_brute_force(spark):
    texts = make_near_threshold_corpus()
    expected = brute_force_clusters(texts)
    assert 40 < len(set(expected.values())) < 200
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts))
    assert dict(collect_sorted_rows(clusters_df, "doc_id", "class_id")) == expected


def test_splitting_hot_bucket_into_blocks_preserves_connectivity(spark):
    texts = make_near_threshold_corpus()
    nodes_df = create_documents_df(spark, texts).toDF("node", "text")
    members_df = nodes_df.selectExpr("0L AS bucket", "node", "node AS class")
    edges_df = bag_overlap.find_cross_cluster_edges(
        members_df, nodes_df, 0.8, 5, block_tokens=2000
    )
    assert find_connected_components(
        range(len(texts)), collect_sorted_rows(edges_df)
    ) == brute_force_clusters(texts)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator()
    text = generator.text(80)
    long_text = generator.text(200_000)
    boundary_words = generator.vocabulary[:9]
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, ""),
            (5, "?!"),
            (6, "Two words"),
            (7, "two, WORDS."),
        ],
        *[
            (8, text),
            (8, text),
            (None, text),
            (9, f"{text} more"),
            (8, "another text, same id"),
        ],
        *[
            (None, "no id"),
            (None, "no id"),
            (10, long_text),
            (11, generator.edited(long_text, 50)),
        ],
        *[(12, " ".join(boundary_words)), (13, " ".join(boundary_words[:8]))],
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA), "node", "digest", "_class"
    )
    clusters_df = cluster_near_duplicates(
        docs.withColumn("class_id", F.lit("replaced"))
    )
    assert collect_sorted_rows(
        clusters_df.select("class_id", "class_size").distinct()
    ) == [
        *[
            (None, 2),
            (1, 1),
            (2, 1),
            (3, 2),
            (5, 1),
            (6, 2),
            (8, 1),
            (8, 4),
            (10, 2),
            (12, 2),
        ]
    ]
    assert clusters_df.count() == len(rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        5,
        6,
        8,
        8,
        10,
        12,
    ]
    assert deduplicated_df.columns == docs.columns
    assert_columns_unchanged(deduplicated_df, docs)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
