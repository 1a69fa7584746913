"""Import externally trained models."""

import io
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from riskdesk.model.network import Layer, Model, ModelError, Scaler
from riskdesk.model.registry import LIVE, check_model_size
from riskdesk.sources.tables import TableReader
from riskdesk.workspace import Folder


def _read_archive(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    check_model_size(spark, Folder(spark, path).size())
    content = spark.read.format("binaryFile").load(path).first()["content"]
    with np.load(io.BytesIO(content), allow_pickle=False) as archive:
        return {name: archive[name].astype(np.float64) for name in archive.files}


def import_model(
    spark: SparkSession,
    *,
    scaler_file: str,
    weights_file: str,
    activations: Sequence[str],
    output: str,
    model: str = LIVE,
) -> None:
    """Convert NumPy archives to the ``scaler_params`` and ``model_layers`` tables in ``output``.

    ``scaler_file`` contains the ``mean`` and ``scale`` arrays. ``weights_file`` contains each dense
    layer's weights followed by its bias, as written by ``numpy.savez(path, *network.get_weights())``
    for a Keras network. Nothing is written unless the arrays form a valid model.
    """
    scaler_params = _read_archive(spark, scaler_file)
    layer_params = list(_read_archive(spark, weights_file).values())
    if not {"mean", "scale"} <= scaler_params.keys():
        raise ModelError(f"{scaler_file} should hold the arrays 'mean' and 'scale'")
    if len(layer_params) != 2 * len(activations):
        raise ModelError(
            f"{weights_file} should hold weights and a bias for each activation"
        )
    layers = tuple(map(Layer, layer_params[::2], layer_params[1::2], activations))
    imported_model = Model(
        model, Scaler(scaler_params["mean"], scaler_params["scale"]), layers
    )
    TableReader(spark, output).create_model(imported_model)
