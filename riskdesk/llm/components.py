"""Local and distributed connected components."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.frames import lookup
from riskdesk.workspace import materialize


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges (a, b) and the minimum node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def connected_components(
    edges_df: DataFrame, max_local_edges: int = 500_000
) -> DataFrame:
    """Return (node, component) for the edges (a, b). A component's id is one of its node ids.

    Each round merges every node into its neighbour with the lowest random priority, contracting
    the graph by a constant factor regardless of its diameter. Rounds are materialized to shared
    storage. Once at most ``max_local_edges`` edges remain, a single task resolves them.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    merge_dfs = []
    for seed in count():
        if edges_df.count() <= max_local_edges:
            break
        endpoints = F.array("a", "b")
        neighbours_df = edges_df.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        merge_df = materialize(
            neighbours_df.select("node", F.explode("ends").alias("other"))
            .groupBy("node")
            .agg(F.min_by("other", F.xxhash64("other", F.lit(seed))).alias("component"))
        )
        merge_dfs.append(merge_df)
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", merge_df, salt_by="b"),
            "b",
            merge_df,
            salt_by="a",
        )
        canonical_df = contracted_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges_df = materialize(canonical_df.filter(F.col("a") != F.col("b")).distinct())

    labels_df = materialize(
        edges_df.repartition(1).mapInArrow(
            _resolve_partition_components, "node long, component long"
        )
    )
    for merge_df in reversed(merge_dfs):
        labels_df = materialize(
            _relabel_nodes(merge_df, "component", labels_df, salt_by="node")
        )
    return labels_df


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, salt_by: str
) -> DataFrame:
    labelled_df = lookup(df, F.col(column), labels_df, "label", salt_by=salt_by)
    return labelled_df.withColumn(column, F.coalesce("label.component", column)).drop(
        "label"
    )


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
