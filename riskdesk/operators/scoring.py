"""Feature preparation and inference, neither of which requires a shuffle.

Features are computed in the JVM. Only the network runs in Python, as matrix products
over Arrow batches, with its parameters broadcast once to each executor.
"""

import pickle
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskdesk.functions.features import (
    FEATURES,
    FLAG_COLUMNS,
    INPUT_COLUMNS,
    risk_label,
    feature_columns,
    is_scorable,
    unscorable_reason,
)
from riskdesk.model.network import Model, Scaler

PREDICTION_COLUMNS = ("id", "risk_propensity", *FLAG_COLUMNS, "financial_status")
UNSCORABLE_SCHEMA = "id long, client_id long, income float, wealth float, reason string"


def build_features(records: DataFrame) -> DataFrame:
    """Replace the raw input columns with computed features."""
    return records.withColumns(feature_columns())


def scorable(records: DataFrame) -> DataFrame:
    """Return the raw records whose features are all finite."""
    return records.filter(is_scorable())


def select_unscorable(records: DataFrame) -> DataFrame:
    """Return unscorable raw records with a ``reason`` column, for quarantine."""
    reason = unscorable_reason().alias("reason")
    return records.filter(~is_scorable()).select(
        "id", "client_id", "income", "wealth", reason
    )


def select_labelled(records: DataFrame) -> DataFrame:
    """Return scorable raw records that have a questionnaire assessment, added as ``label``."""
    return (
        scorable(records).withColumn("label", risk_label()).filter("label IS NOT NULL")
    )


def get_latest_scorable_records(records: DataFrame) -> DataFrame:
    """Return each non-null client's latest scorable raw record and total ``records`` count."""
    latest = F.max(F.when(is_scorable(), F.struct("inserted_at", "id", *INPUT_COLUMNS)))
    return (
        records.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(latest.alias("latest"), F.count("*").alias("records"))
        .filter(F.col("latest").isNotNull())
        .select("client_id", "latest.*", "records")
    )


def scaled_features(scaler: Scaler) -> dict[str, Column]:
    """Return expressions that standardise the computed feature columns, in double precision."""
    return {
        name: (F.col(name).cast("float").cast("double") - mean) / divisor
        for name, mean, divisor in zip(
            FEATURES, scaler.mean.tolist(), scaler.divisor.tolist()
        )
    }


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns as the rows of a float64 matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


class _PickleByValue:
    """Serializes an object with its code, so it unpickles where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _broadcast_model(model: Model) -> Broadcast:
    """Broadcast the model. It was already checked against the model size limit on load."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


def _apply_feature_udf(
    func, return_type: str, features: Mapping[str, Column] | None
) -> Column:
    features = feature_columns() if features is None else features
    udf = F.arrow_udf(func, return_type)
    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    return udf.asNondeterministic()(
        *(features[name].cast("float") for name in FEATURES)
    )


def prediction(model: Model, features: Mapping[str, Column] | None = None) -> Column:
    """Return the predicted risk propensity as a float, or null if any feature is not finite.

    ``features`` defaults to those computed from the raw record. Predictions in the
    same ``select`` share a single round trip to the Python worker.
    """
    broadcast_model = _broadcast_model(model)

    def predict(*columns: pa.Array) -> pa.Array:
        network = broadcast_model.value
        feature_matrix = to_matrix(columns)
        risks = network.output(network.scaler.transform(feature_matrix)).astype(
            np.float32
        )
        return pa.array(risks, mask=~np.isfinite(feature_matrix).all(axis=0))

    return _apply_feature_udf(predict, "float", features)


def explain_prediction(model: Model) -> Column:
    """Return a struct of the prediction and most influential feature for a scorable raw record.

    A feature's effect is the decrease in output when only that feature is replaced with the
    scaler's mean. ``feature_index`` is 0-based, and ties resolve to the lowest index.
    """
    broadcast_model = _broadcast_model(model)

    def explain(*columns: pa.Array) -> pa.Array:
        network = broadcast_model.value
        scaled = network.scaler.transform(to_matrix(columns))
        output = network.output(scaled)
        ablation_masks = 1.0 - np.eye(len(scaled))[..., None]
        effects = np.array(
            [output - network.output(scaled * mask) for mask in ablation_masks]
        )
        top_idx = np.abs(effects).argmax(axis=0)
        return pa.StructArray.from_arrays(
            [
                output.astype(np.float32),
                top_idx.astype(np.int32),
                effects[top_idx, np.arange(len(top_idx))],
            ],
            names=["risk_propensity", "feature_index", "effect"],
        )

    return_type = "risk_propensity float, feature_index int, effect double"
    return _apply_feature_udf(explain, return_type, None)


def prediction_columns(risk: Column) -> dict[str, Column]:
    """Return the column expressions that turn a raw record into a prediction row.

    ``risk_propensity`` is set to ``risk``; the flags and ``financial_status`` take feature values.
    """
    features = feature_columns()
    derived = {name: features[name] for name in (*FLAG_COLUMNS, "financial_status")}
    return {"risk_propensity": risk, **derived}


def score(records: DataFrame, model: Model) -> DataFrame:
    """Return a prediction row for each scorable raw record."""
    return scorable(records).withColumns(prediction_columns(prediction(model)))


def compute_score_columns(model: Model) -> dict[str, Column]:
    """Return the score expressions to write back to a scorable raw record, keyed by column name."""
    features = feature_columns()
    return {
        "risk_propensity": prediction(model, features),
        "financial_status": features["financial_status"],
    }


def rescore(records: DataFrame, model: Model, only: Column | None = None) -> DataFrame:
    """Return all raw records, recomputing scores for those that are scorable and match ``only``."""
    should_rescore = is_scorable() if only is None else only & is_scorable()
    scores = compute_score_columns(model)
    return records.withColumns(
        {
            name: F.when(should_rescore, value).otherwise(F.col(name))
            for name, value in scores.items()
        }
    )
