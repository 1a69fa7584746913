"""Near-duplicate clustering using BagMinHash LSH banding and exact multiset overlap.

Two texts share an edge if the weighted Jaccard similarity of their word shingle multisets meets the
threshold, and each connected component is a cluster. Signatures only generate candidate pairs:
every edge is verified on the full texts, and all candidates that share a band are considered.

1. Exact duplicates are collapsed into one node before banding.
2. Each bucket's members are verified against its leader, the most central member. This takes linear
   work and merges a group of near duplicates regardless of its size.
3. Buckets whose other members still span multiple clusters are passed to ``bag_overlap``.

Computing signatures shuffles no text, and verification shuffles only texts that share a bucket.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.llm.bag_minhash import build_shingle_bags, compute_signatures
from riskdesk.llm.bag_overlap import find_cross_cluster_edges, weighted_jaccard
from riskdesk.llm.components import connected_components
from riskdesk.llm.frames import lookup, temp_column_names
from riskdesk.llm.words import WordBatch, map_words
from riskdesk.operators.skew import salted_join
from riskdesk.workspace import materialize

_BYTES_PER_SLOT = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity s share no band with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 3 in a million at the threshold. ``block_tokens`` limits
    the number of shingles in the blocks that one task compares; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_tokens: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (the minimum doc_id in the row's cluster) and ``class_size`` (its row count).

    Matching ignores case and punctuation. A text shorter than a shingle matches only texts with the
    same words, a text with no words matches only identical texts, and null text matches nothing.
    Repeated rows count as ordinary duplicates. ``class_id`` is null if every doc_id in the cluster
    is null.
    """
    clustered, cluster_col = _with_cluster(docs, _compute_clusters(docs, config))
    output_columns = {
        "class_id": F.coalesce(f"{cluster_col}.class_id", "doc_id"),
        "class_size": F.coalesce(f"{cluster_col}.class_size", F.lit(1)),
    }
    return clustered.withColumns(output_columns).drop(cluster_col)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with the minimum doc_id; see ``cluster_near_duplicates``."""
    clustered, cluster_col = _with_cluster(docs, _compute_clusters(docs, config))
    (status_col,) = temp_column_names(docs, "fate")
    cluster = F.col(cluster_col)
    is_representative = cluster["is_kept"] & cluster["class_id"].eqNullSafe(
        F.col("doc_id")
    )
    # Filters are not pushed down through a generator, so both branches reuse the same join shuffle.
    status = F.when(cluster.isNull(), "single").when(is_representative, "first")
    labeled = clustered.withColumn(status_col, F.explode(F.array(status)))
    representatives = labeled.filter(F.col(status_col) == "first").dropDuplicates(
        [cluster_col]
    )
    return (
        labeled.filter(F.col(status_col) == "single")
        .union(representatives)
        .drop(cluster_col, status_col)
    )


def _with_cluster(docs: DataFrame, clusters: DataFrame) -> tuple[DataFrame, str]:
    (cluster_col,) = temp_column_names(docs, "class")
    return (
        lookup(docs, F.md5("text"), clusters, cluster_col, salt_by="doc_id"),
        cluster_col,
    )


def _compute_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (digest, class_id, class_size, is_kept) for texts in clusters with multiple rows."""
    docs = docs.select("doc_id", "text").filter(F.isnotnull("text"))
    nodes = materialize(_build_signature_nodes(docs, config))
    members = materialize(_bucket_members(nodes, config))
    texts = materialize(_get_node_texts(docs, nodes.join(members, "node", "left_semi")))

    leader_pairs = materialize(_pair_with_bucket_leaders(members))
    leader_components = connected_components(
        _find_leader_edges(leader_pairs, texts, config)
    )
    clustered = lookup(
        leader_pairs, F.col("node"), leader_components, "led", salt_by="bucket"
    )
    clustered = clustered.select(
        "bucket", "node", F.coalesce("led.component", "node").alias("class")
    )
    cross_cluster_edges = find_cross_cluster_edges(
        materialize(clustered),
        texts,
        config.threshold,
        config.shingle_words,
        config.block_tokens,
    )
    components = connected_components(
        leader_components.toDF("a", "b").union(cross_cluster_edges)
    )

    duplicate_nodes = materialize(
        nodes.join(components, "node", "left")
        .filter(F.isnotnull("component") | (F.col("rows") > 1))
        .select(
            "digest",
            "doc_id",
            "rows",
            F.coalesce("component", "node").alias("component"),
        )
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    cluster_stats = materialize(
        duplicate_nodes.groupBy("component").agg(
            representative, F.sum("rows").alias("rows")
        )
    )
    return materialize(
        lookup(
            duplicate_nodes,
            F.col("component"),
            cluster_stats,
            "class",
            salt_by="digest",
        ).select(
            "digest",
            F.col("class.first.doc_id").alias("class_id"),
            F.col("class.rows").alias("class_size"),
            (F.col("digest") == F.col("class.first.digest")).alias("is_kept"),
        )
    )


def _build_signature_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one node per distinct text, with its minimum doc_id, row count and signature, if any."""
    shingle_size = config.shingle_words
    num_slots = config.bands * config.band_rows

    def compute_batch_signatures(words: WordBatch) -> pa.Array:
        signatures = compute_signatures(
            build_shingle_bags(words, shingle_size), num_slots
        )
        return pa.array(
            [row.tobytes() for row in signatures], pa.binary(), mask=words.counts == 0
        )

    signature = map_words("text", lambda: compute_batch_signatures, pa.binary())
    return (
        docs.select(
            F.md5("text").alias("digest"), "doc_id", signature.alias("signature")
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("rows"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (bucket, node, bucket_size) for LSH buckets that contain multiple nodes."""
    band_bytes = config.band_rows * _BYTES_PER_SLOT
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(config.bands)
    ]
    nodes_with_signature = nodes.filter(F.isnotnull("signature"))
    banded = nodes_with_signature.select(
        F.explode(F.array(*band_hashes)).alias("bucket"), "node"
    )
    shared_buckets = materialize(
        banded.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = lookup(banded, F.col("bucket"), shared_buckets, "shared", salt_by="node")
    return members.select(
        "bucket", "node", F.col("shared.count").alias("bucket_size")
    ).dropna()


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    node_keys = materialize(nodes.select("digest", "doc_id", "node"))
    return (
        lookup(docs, F.md5("text"), node_keys, "wanted", salt_by="doc_id")
        .filter(
            F.isnotnull("wanted") & F.col("wanted.doc_id").eqNullSafe(F.col("doc_id"))
        )
        .select("wanted.node", "text")
        .dropDuplicates(["node"])
    )


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return (bucket, node, leader) for every bucket member except the leader.

    The leader is the member with the largest total bucket size across all of its buckets.
    """
    total_bucket_size = F.sum("bucket_size").over(Window.partitionBy("node"))
    leaders = materialize(
        members.withColumn("mates", total_bucket_size)
        .groupBy("bucket")
        .agg(F.max(F.struct("mates", "node"))["node"].alias("leader"))
    )
    joined = lookup(members, F.col("bucket"), leaders, "led", salt_by="node")
    return joined.select("bucket", "node", "led.leader").filter(
        F.col("node") != F.col("leader")
    )


def _find_leader_edges(
    leader_pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    candidates = leader_pairs.select("node", "leader").distinct().join(texts, "node")
    leader_texts = texts.toDF("leader", "leader_text")
    text_pairs = salted_join(
        candidates,
        leader_texts,
        "leader",
        "inner",
        salt_by="node",
        sample_from=leader_pairs,
    )
    similarity = weighted_jaccard("text", "leader_text", config.shingle_words).alias(
        "overlap"
    )
    scored_pairs = text_pairs.select(
        F.col("node").alias("a"), F.col("leader").alias("b"), similarity
    )
    return scored_pairs.filter(F.col("overlap") >= config.threshold)
