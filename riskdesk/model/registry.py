"""Convert models to and from rows of the ``scaler_params`` and ``model_layers`` tables."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskdesk import schemas
from riskdesk.functions.values import zero_if_null
from riskdesk.model.network import Layer, Model, ModelError, Scaler
from riskdesk.workspace import run_concurrently, create_small_dataframe

LIVE = "live"
CANDIDATE = "candidate"

# Models are collected to the driver and then broadcast, so their parameter size is checked first.
MODEL_BYTES_SETTING = "spark.riskdesk.model.maxBytes"
_MODEL_BYTES = 256 << 20
_BYTES_PER_ROW = 64


def check_model_size(spark: SparkSession, size: int) -> None:
    """Raise ``ModelError`` if the parameter size in bytes exceeds the session's limit."""
    limit = int(spark.conf.get(MODEL_BYTES_SETTING, str(_MODEL_BYTES)))
    if size > limit:
        raise ModelError(
            f"{size} bytes are more than {limit}, the limit in {MODEL_BYTES_SETTING}"
        )


def _collect_model_rows(
    df: DataFrame, names: Sequence[str], *array_cols: Column | str
) -> list[Row]:
    if names:
        df = df.filter(F.col("model").isin(*names))
    row_bytes = _BYTES_PER_ROW + 8 * sum(
        zero_if_null(F.array_size(col)) for col in array_cols
    )
    check_model_size(
        df.sparkSession, df.coalesce(1).agg(zero_if_null(F.sum(row_bytes))).first()[0]
    )
    rows = df.collect()
    missing = set(names) - {row.model for row in rows}
    if missing:
        raise ModelError(f"no parameters are stored for {sorted(missing)}")
    return rows


def _numbers(values: list | None) -> np.ndarray:
    try:
        return np.array(values, dtype=np.float64)
    except ValueError as error:
        raise ModelError("weights must form a matrix") from error


def load_scalers(scaler_params: DataFrame, *names: str) -> dict[str, Scaler]:
    """Load the scalers for the named models, or for all models if no names are given."""
    rows = _collect_model_rows(scaler_params, names, "mean", "scale")
    scalers = {
        row.model: Scaler(_numbers(row.mean), _numbers(row.scale)) for row in rows
    }
    if len(scalers) < len(rows):
        raise ModelError("a model has more than one scaler")
    return scalers


def load_models(
    scaler_params: DataFrame, model_layers: DataFrame, *names: str
) -> dict[str, Model]:
    """Load the named models, or every model that has a scaler if no names are given.

    Raises ``ModelError`` if a model is missing or invalid.
    """
    weights = F.flatten(F.array_compact("weights"))
    rows, scalers = run_concurrently(
        model_layers.sparkSession,
        lambda: _collect_model_rows(model_layers, names, weights, "bias"),
        lambda: load_scalers(scaler_params, *names),
    )
    if len({(row.model, row.layer) for row in rows if row.layer is not None}) < len(
        rows
    ):
        raise ModelError("each layer of a model needs a number of its own")

    def build_layers(name: str) -> tuple[Layer, ...]:
        layer_rows = sorted(
            (row for row in rows if row.model == name), key=lambda row: row.layer
        )
        return tuple(
            Layer(_numbers(row.weights), _numbers(row.bias), row.activation)
            for row in layer_rows
        )

    return {
        name: Model(name, scaler, build_layers(name))
        for name, scaler in scalers.items()
    }


def scalers_to_dataframe(
    spark: SparkSession, scalers: Mapping[str, Scaler]
) -> DataFrame:
    """Convert scalers keyed by model name to a DataFrame with the ``scaler_params`` schema."""
    rows = [
        (name, scaler.mean.tolist(), scaler.scale.tolist())
        for name, scaler in scalers.items()
    ]
    return create_small_dataframe(spark, rows, schemas.SCALER_PARAMS).coalesce(1)


def layers_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model's layers to a DataFrame with the ``model_layers`` schema."""
    rows = [
        (
            model.name,
            index,
            layer.weights.tolist(),
            layer.bias.tolist(),
            layer.activation,
        )
        for index, layer in enumerate(model.layers)
    ]
    return create_small_dataframe(spark, rows, schemas.MODEL_LAYERS).coalesce(1)
