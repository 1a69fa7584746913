"""Exact multiset overlap for given text pairs and within large buckets.

A bucket that still spans several clusters after its members are compared with its representative
can be huge, for example when a third of the corpus shares a passage or template. Instead of
enumerating all of its pairs:

1. Prune texts that share too few shingles with other clusters to reach the threshold. This
   eliminates buckets caused by a shared passage.
2. Partition the remaining texts into blocks of bounded size. Compare two blocks only if their
   text sizes allow a match and they do not both belong to the bucket's largest cluster.

Neither step introduces false negatives.
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskdesk.llm.bag_minhash import build_shingle_bags
from riskdesk.llm.components import local_connected_components
from riskdesk.llm.frames import lookup
from riskdesk.llm.words import Tokenizer, WordBatch, map_words, lengths_to_offsets
from riskdesk.workspace import materialize

_TEXTS_PER_BLOCK = 1024
_TOKENS_PER_MATMUL = 2048
_STRATUM_RATIO = 1.1
_ROUNDING_TOLERANCE = 1e-6


def _build_token_lists(words: WordBatch, shingle_size: int) -> pa.Array:
    bags = build_shingle_bags(words, shingle_size)
    return pa.ListArray.from_arrays(lengths_to_offsets(bags.weights()), bags.tokens())


def weighted_jaccard(
    left: Column | str, right: Column | str, shingle_size: int
) -> Column:
    """Compute the exact weighted Jaccard similarity of two texts; 0 if neither contains a word."""

    def compute_similarities(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tokenizer = Tokenizer()

        def iter_token_sets(texts: pa.Array) -> Iterator[np.ndarray]:
            for _, words in tokenizer.chunks(texts):
                bags = build_shingle_bags(words, shingle_size)
                yield from np.split(bags.tokens(), np.cumsum(bags.weights())[:-1])

        def jaccard(a: np.ndarray, b: np.ndarray) -> float:
            overlap = np.intersect1d(a, b, assume_unique=True).size
            return overlap / max(1, a.size + b.size - overlap)

        for left_texts, right_texts in batches:
            yield pa.array(
                map(jaccard, iter_token_sets(left_texts), iter_token_sets(right_texts)),
                pa.float64(),
            )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return F.arrow_udf(compute_similarities, "double").asNondeterministic()(left, right)


def find_cross_cluster_edges(
    members_df: DataFrame,
    texts_df: DataFrame,
    threshold: float,
    shingle_size: int,
    block_tokens: int,
) -> DataFrame:
    """Return edges (a, b) connecting all clusters that have similar texts in the same bucket.

    ``members_df`` has (bucket, node, class) and should be materialized; ``texts_df`` has (node, text).
    """
    # Search buckets with the same largest cluster ("main") together, so that a group of near
    # duplicates is searched once rather than once per band.
    mixed_buckets_df = materialize(
        members_df.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class"))["class"].alias("main"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    nodes_df = materialize(
        lookup(members_df, F.col("bucket"), mixed_buckets_df, "divided", salt_by="node")
        .filter(F.isnotnull("divided"))
        .groupBy("node", "class")
        .agg(F.collect_set("divided.main").alias("mains"))
    )
    if nodes_df.isEmpty():
        return nodes_df.select(F.col("node").alias("a"), F.col("class").alias("b"))
    candidates_df = materialize(
        _find_candidates(nodes_df, texts_df, threshold, shingle_size)
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold)

    tiles = _assign_tiles(candidates_df, threshold, block_tokens).groupBy(
        "first_block", "second_block"
    )
    return tiles.applyInArrow(find_edges, "a long, b long")


def _find_candidates(
    nodes_df: DataFrame, texts_df: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return texts that overlap other clusters enough to match, with their shared ``tokens``."""
    bag = map_words(
        "text",
        lambda: lambda words: _build_token_lists(words, shingle_size),
        pa.list_(pa.int64()),
    )
    tokens_df = materialize(
        lookup(
            texts_df,
            F.col("node"),
            nodes_df.select("node", "class"),
            "known",
            salt_by="node",
        )
        .filter(F.isnotnull("known"))
        .select("known.*", bag.alias("bag"))
        .select("node", "class", F.size("bag").alias("weight"), "bag")
        .select("node", "class", "weight", F.explode_outer("bag").alias("token"))
    )
    shared_tokens_df = materialize(
        tokens_df.groupBy("token")
        .agg((F.min("class") != F.max("class")).alias("is_shared"))
        .filter("is_shared")
        .select("token")
    )
    return (
        lookup(tokens_df, F.col("token"), shared_tokens_df, "shared", salt_by="node")
        .filter(F.isnotnull("shared"))
        .groupBy("node", "weight")
        .agg(F.collect_list("token").alias("tokens"))
        .filter(F.size("tokens") / F.col("weight") >= threshold)
        .join(nodes_df, "node")
    )


def _assign_tiles(
    candidates_df: DataFrame, threshold: float, block_tokens: int
) -> DataFrame:
    """Replicate each candidate once per tile (pair of blocks) that it belongs to.

    Candidates are grouped by ``main``. A small group forms a single block. A large group is
    stratified using ``reach``, the maximum weight of a text that a member could still match,
    and each stratum is hash-partitioned into blocks.
    """
    max_match_weight = (
        F.size("tokens") * (1 + 1 / threshold) - F.col("weight") + _ROUNDING_TOLERANCE
    )
    is_main = F.col("class") == F.col("main")
    size_bin = F.floor(F.log(F.least("weight", max_match_weight)) / log(_STRATUM_RATIO))
    exploded_df = candidates_df.select(
        "node", "class", "weight", "tokens", F.explode("mains").alias("main")
    )
    exploded_df = exploded_df.withColumn(
        "stratum", F.xxhash64("main", is_main, size_bin)
    )

    load = F.greatest(F.size("tokens") / block_tokens, F.lit(1 / _TEXTS_PER_BLOCK))
    stratum = F.struct(
        "stratum", "is_main", "least", "reach", F.ceil("load").alias("blocks")
    )

    def can_match(other: Column) -> Column:
        sizes_compatible = (F.col("least") <= other["reach"]) & (
            other["least"] <= F.col("reach")
        )
        return sizes_compatible & ~(F.col("is_main") & other["is_main"])

    group_window = Window.partitionBy("main")
    plans_df = materialize(
        exploded_df.groupBy("main", "stratum", is_main.alias("is_main"))
        .agg(
            F.sum(load).alias("load"),
            F.min("weight").alias("least"),
            F.max(max_match_weight).alias("reach"),
        )
        .withColumn("family_load", F.sum("load").over(group_window))
        .withColumn("strata", F.collect_list(stratum).over(group_window))
        .filter(F.col("family_load") > 2)
        .withColumns({"blocks": F.ceil("load"), "meets": F.filter("strata", can_match)})
        .select("stratum", "blocks", "meets")
    )

    def get_block_ids(other: Column) -> Column:
        block_indices = F.sequence(F.lit(0), other["blocks"] - 1)
        return F.transform(
            block_indices, lambda block_idx: F.xxhash64(other["stratum"], block_idx)
        )

    is_large = F.isnotnull("plan")
    block_idx = F.pmod(F.xxhash64("node"), F.col("plan.blocks"))
    block_id = F.when(is_large, F.xxhash64("stratum", block_idx)).otherwise(
        F.col("main")
    )
    paired_block_ids = F.coalesce(
        F.flatten(F.transform("plan.meets", get_block_ids)), F.array(block_id)
    )
    return (
        lookup(exploded_df, F.col("stratum"), plans_df, "plan", salt_by="node")
        .select(
            "class",
            "weight",
            "tokens",
            block_id.alias("block"),
            F.explode(paired_block_ids).alias("other"),
        )
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Match texts in one or two blocks by matrix multiplication and return a spanning forest."""
    columns = {
        name: tile[name].to_numpy() for name in tile.column_names if name != "tokens"
    }
    block_masks = [
        columns["block"] == columns[name] for name in ("first_block", "second_block")
    ]
    text_idx = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["tokens"]).to_numpy()
    )
    token_idx = np.unique(
        pc.list_flatten(tile["tokens"]).to_numpy(), return_inverse=True
    )[1]
    in_first, in_second = (
        np.bincount(token_idx, mask[text_idx]) > 0 for mask in block_masks
    )
    is_shared = in_first & in_second & (np.bincount(token_idx) > 1)
    text_idx, token_idx = (
        text_idx[is_shared[token_idx]],
        (np.cumsum(is_shared) - 1)[token_idx[is_shared[token_idx]]],
    )

    overlap = np.zeros((block_masks[0].sum(), block_masks[1].sum()))
    chunk_ids, offsets = np.divmod(token_idx, _TOKENS_PER_MATMUL)
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(tile), offsets[in_chunk].max() + 1), np.float32)
        incidence[text_idx[in_chunk], offsets[in_chunk]] = 1
        overlap += incidence[block_masks[0]] @ incidence[block_masks[1]].T
    union = np.add.outer(*(columns["weight"][mask] for mask in block_masks)) - overlap
    matches = np.nonzero(np.divide(overlap, union, out=overlap) >= threshold)

    clusters, cluster_idx = np.unique(columns["class"], return_inverse=True)
    adjacency = np.zeros((len(clusters), len(clusters)), bool)
    adjacency[
        cluster_idx[block_masks[0]][matches[0]], cluster_idx[block_masks[1]][matches[1]]
    ] = True
    nodes, roots = local_connected_components(
        *np.nonzero(np.triu(adjacency | adjacency.T, 1))
    )
    return pa.table(
        {"a": clusters[nodes[nodes != roots]], "b": clusters[roots[nodes != roots]]}
    )
