"""Corpus table access and settings shared by the jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.llm.toxicity import ToxicityModel
from riskdesk.llm.toxicity_training import fit_toxicity_model

SHARDS = 24
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIXTURE_VOLUME = 1.5
MAX_EPOCHS = 2.0
TOXICITY_THRESHOLD = 0.5

_ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def stored_size(text: Column | str) -> Column:
    """Return a document's size in a shard, in bytes: its id plus its UTF-8 text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _ID_BYTES


def is_toxicity_holdout() -> Column:
    """Check whether a document is in the one-fifth holdout for evaluating the toxicity model."""
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    """Check whether a document is in the one-third holdout for evaluating language detection."""
    return _in_fold(1, 3)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the ``doc_id`` string's CRC-32 mod ``num_folds`` is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
