"""Scoring pipeline stages, from raw record to prediction, each run on the full ``needs`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import FEATURES
from riskdesk.model.registry import LIVE, load_scalers
from riskdesk.operators.scoring import (
    PREDICTION_COLUMNS,
    UNSCORABLE_SCHEMA,
    build_features,
    scaled_features,
    scorable,
    select_unscorable,
)
from riskdesk.sinks.tables import VersionedTable
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import get_job_folder


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine features for every record, including records with non-finite features."""
    return build_features(TableReader(spark, data_dir).read("needs")).select(
        "id", *FEATURES
    )


def scale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised input feature vector for each scorable record and model."""
    tables = TableReader(spark, data_dir)
    vectors = [
        F.struct(F.lit(name), F.array(*scaled_features(scaler).values()))
        for name, scaler in load_scalers(tables.read("scaler_params")).items()
    ]
    model_vectors = F.array(*vectors).cast(
        "array<struct<model: string, scaled: array<double>>>"
    )
    return build_features(scorable(tables.read("needs"))).select(
        "id", F.inline(model_vectors)
    )


def score_needs(spark: SparkSession, data_dir: str, *, model: str = LIVE) -> DataFrame:
    """Return the predicted risk propensity, flags and financial status of each scorable record."""
    return TableReader(spark, data_dir).scored(model).select(*PREDICTION_COLUMNS)


def quarantine_unscorable_needs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and return the records that no model can score, each with the reason.

    Writes ``unscorable_records`` under ``output``.
    """
    quarantine = VersionedTable(
        get_job_folder(spark, output) / "unscorable_records", UNSCORABLE_SCHEMA
    )
    return quarantine.publish(
        select_unscorable(TableReader(spark, data_dir).read("needs"))
    )
