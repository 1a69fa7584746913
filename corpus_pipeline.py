"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the table directory. Intermediate
results are written as Parquet to ``spark.checkpoint.dir``, so losing an executor only requires
retrying a task, never recomputing a stage.
"""

from pyspark.sql import DataFrame, SparkSession

from riskdesk.llm import corpus
from riskdesk.llm.decontamination import drop_contaminated
from riskdesk.llm.mixing import mix_sources
from riskdesk.llm.near_duplicates import drop_near_duplicates
from riskdesk.llm.sharding import assign_shards
from riskdesk.llm.toxicity import drop_toxic
from riskdesk.workspace import materialize


def remove_toxic(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs_df, corpus.train_toxicity_model(spark, data_dir), corpus.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs_df, corpus.read_table(spark, data_dir, "benchmark"))


def apply_source_weights(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(
        docs_df,
        corpus.SOURCE_WEIGHTS,
        volume=corpus.MIXTURE_VOLUME,
        max_epochs=corpus.MAX_EPOCHS,
    )


def add_shard_assignments(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Add each document's shard and slot."""
    size = corpus.stored_size("text")
    return assign_shards(
        docs_df, corpus.SHARDS, size=size, group="text", row_id="doc_id"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", apply_source_weights),
    ("sharding", add_shard_assignments),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs_df = corpus.read_table(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    return final_stage(spark, docs_df, data_dir)
