"""Jobs that run the corpus operators on a directory of tables with production settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.llm import mixing, sharding, top_k, web_archives
from riskdesk.llm.corpus import (
    MAX_EPOCHS,
    MIXTURE_VOLUME,
    SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    is_language_holdout,
    is_toxicity_holdout,
    read_table,
    stored_size,
    train_toxicity_model,
)
from riskdesk.llm.decontamination import find_leaks
from riskdesk.llm.language_id import fit_language_model
from riskdesk.llm.licenses import scan_licenses
from riskdesk.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from riskdesk.workspace import get_job_folder


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag all but the first in each cluster."""
    docs = read_table(spark, data_dir, "documents")
    clustered_df = cluster_near_duplicates(
        docs, SimilarityConfig(threshold, shingle_words)
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clustered_df.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category and the matched text."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licenses", "category", "findings")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or paraphrased benchmark items, and locate the matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    is_contaminated = (F.size("leaks") > 0).alias("contaminated")
    return find_leaks(docs, benchmark).select("doc_id", is_contaminated, "leaks")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a term-based toxicity model, excluding the holdout set, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, data_dir).assess("text")["score"].alias("score")
    scored_df = docs.select("doc_id", is_toxicity_holdout().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model, excluding the holdout set, and label every document."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = is_language_holdout()
    prediction = (
        fit_language_model(docs.filter(~is_holdout)).identify("text").alias("result")
    )
    labeled_df = docs.select("doc_id", is_holdout.alias("held_out"), prediction)
    return labeled_df.select("doc_id", "held_out", "result.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by size in bytes.

    ``law`` names the balancing strategy. ``grown_shard`` is null because byte-balanced shards are
    recomputed when a shard is added. ``text_crc32`` lets a loader verify data integrity; null text
    is treated as empty and has checksum 0.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        checksum.alias("text_crc32"),
        F.xxhash64("text").alias("group"),
    )
    sharded_df = sharding.assign_shards(
        metadata_df, shards, size=F.col("size"), group="group", row_id="doc_id"
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the exact top-k nearest neighbors of sampled query vectors by integer inner product.

    Components are quantized to floor(scale * x). Vectors whose ID is divisible by ``query_every``
    are used as queries, and each is compared with all other vectors.
    """
    quantized = top_k.quantize("embedding", scale).alias("terms")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized)
    return top_k.top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def archive_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the pages to web archives, deduplicating payloads, and read them back to verify."""
    pages = read_table(spark, data_dir, "pages")
    packages = web_archives.write_packages(pages, get_job_folder(spark, output))
    return web_archives.describe_payloads(web_archives.read_packages(packages))


def plan_source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    volume: float = MIXTURE_VOLUME,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a weighted mixture of sources.

    ``weights`` are assigned cyclically to the sources, sorted by name. The mixture is ``volume``
    times the size of the corpus, and each source is repeated at most ``max_epochs`` times.
    """
    docs = read_table(spark, data_dir, "documents")
    plan_df = mixing.plan_mixture(
        docs, weights, volume=volume, max_epochs=max_epochs, seed=seed
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")
