"""Test neural network loading, validation, import and inference."""

import copy
import math

import numpy as np
import pytest

from riskdesk.functions.features import FEATURES
from riskdesk.model import registry
from riskdesk.model.network import ModelError
from riskdesk.operators.scoring import prediction, build_features
from riskdesk.plans.releases import import_model
from riskdesk.session import session_settings
from riskdesk.sources.tables import TableReader
from tests.comparison import collect_sorted_rows
from tests.datasets import MODEL_TABLES, make_dataframe, make_record

ACTIVATIONS = {
    "relu": lambda x: max(x, 0.0),
    "tanh": math.tanh,
    "sigmoid": lambda x: 1 / (1 + math.exp(-x)),
    "linear": lambda x: x,
}


def get_model_rows(model_name):
    scalers, layers = (
        [
            copy.deepcopy(row)
            for row in MODEL_TABLES[table]
            if row["model"] == model_name
        ]
        for table in ("scaler_params", "model_layers")
    )
    return scalers, sorted(layers, key=lambda layer: layer["layer"])


def load(spark, scalers, layers, name="live"):
    tables = make_dataframe(spark, "scaler_params", scalers), make_dataframe(
        spark, "model_layers", layers
    )
    return registry.load_models(*tables, name)[name]


def predict_reference(features, scaler, layers):
    feature_stats = zip(FEATURES, scaler["mean"], scaler["scale"])
    activations = [
        (features[name] - mean) / (scale or 1) for name, mean, scale in feature_stats
    ]
    for layer in layers:
        units = zip(zip(*layer["weights"]), layer["bias"])
        activation_fn = ACTIVATIONS[layer["activation"]]
        activations = [
            activation_fn(bias + math.sumprod(activations, weights))
            for weights, bias in units
        ]
    return activations[0]


@pytest.mark.parametrize("name", ["live", "candidate", "unbounded"])
def test_predictions_match_reference_forward_pass(spark, name):
    scalers, layers = get_model_rows(name)
    needs = [
        make_record(n, income=n * 7.5, wealth=1.0 + n**2, gender=None)
        for n in range(40)
    ]
    risk = prediction(load(spark, scalers, layers[::-1], name))
    for row in build_features(
        make_dataframe(spark, "needs", needs).withColumn("risk", risk)
    ).collect():
        assert row.risk == np.float32(predict_reference(row, scalers[0], layers))


def test_prediction_is_null_for_non_finite_features(spark):
    needs = make_dataframe(
        spark, "needs", [make_record(1, wealth=None), make_record(2, income=-1.0)]
    )
    risks = needs.select(prediction(load(spark, *get_model_rows("live"))))
    assert collect_sorted_rows(risks) == [(None,), (None,)]


def test_output_is_independent_of_batch_position(spark):
    model = load(spark, *get_model_rows("live"))
    inputs = np.random.default_rng(0).normal(size=(len(FEATURES), 1300))
    assert np.array_equal(
        model.output(inputs)[701:708], model.output(inputs[:, 701:708])
    )


CORRUPTION_CASES = {
    "finite means and scales": lambda scalers, layers: scalers[0]["mean"].pop(),
    "9 finite": lambda scalers, layers: scalers[0].update(scale=[math.nan] * 9),
    "more than one scaler": lambda scalers, layers: scalers.append(scalers[0]),
    "unknown activation": lambda scalers, layers: layers[0].update(
        activation="softmax"
    ),
    "takes 4 inputs but gets 6": lambda scalers, layers: layers.pop(1),
    "form a matrix": lambda scalers, layers: layers[0]["weights"][3].pop(),
    "one bias per output": lambda scalers, layers: layers[1]["bias"].append(0.0),
    "must be finite": lambda scalers, layers: layers[2].update(bias=[None]),
    "a number of its own": lambda scalers, layers: layers.append(layers[0]),
    "no parameters are stored": lambda scalers, layers: layers.clear(),
}


@pytest.mark.parametrize("complaint", CORRUPTION_CASES)
def test_rejects_corrupt_model(spark, complaint):
    scalers, layers = get_model_rows("live")
    CORRUPTION_CASES[complaint](scalers, layers)
    with pytest.raises(ModelError, match=complaint):
        load(spark, scalers, layers)


def test_rejects_model_over_session_size_limit(spark):
    with session_settings(spark, {registry.MODEL_BYTES_SETTING: "500"}):
        with pytest.raises(ModelError, match="more than 500"):
            load(spark, *get_model_rows("live"))


def test_scoring_supports_deep_and_wide_networks(spark):
    """Each layer averages its inputs, so the output is the mean of the scaled features."""
    widths = [len(FEATURES), 1025, 1025, *[1] * 300]
    layers = [
        {
            "model": "live",
            "layer": index,
            "activation": "linear",
            "bias": [0.0] * output_dim,
        }
        | {"weights": [[1 / input_dim] * output_dim] * input_dim}
        for index, (input_dim, output_dim) in enumerate(zip(widths, widths[1:]))
    ]
    model = load(
        spark, [{"model": "live", "mean": [0.0] * 9, "scale": [1.0] * 9}], layers
    )
    needs = make_dataframe(
        spark,
        "needs",
        [make_record(2, income=1.0, wealth=1.0, financial_education=1.0)],
    )
    assert needs.select(prediction(model)).first()[0] == pytest.approx(
        (32 + 2 + 1 + 1) / 9
    )


@pytest.fixture
def archives(tmp_path):
    (scaler,), layers = get_model_rows("live")
    files = {
        name: str(tmp_path / f"{name}.npz") for name in ("scaler_file", "weights_file")
    }
    np.savez(files["scaler_file"], mean=scaler["mean"], scale=scaler["scale"])
    arrays = [layer[key] for layer in layers for key in ("weights", "bias")]
    np.savez(files["weights_file"], *arrays)
    return files


def test_imported_model_predictions_match_original(spark, archives, output):
    import_model(
        spark, **archives, activations=["tanh", "relu", "sigmoid"], output=output
    )
    models = TableReader(spark, output).model(), load(spark, *get_model_rows("live"))
    imported, original = (
        make_dataframe(spark, "needs", [make_record(1)])
        .select(*map(prediction, models))
        .first()
    )
    assert imported == original


def test_import_rejects_invalid_model_without_writing_output(spark, archives, folder):
    with pytest.raises(ModelError, match="for each activation"):
        import_model(spark, **archives, activations=["tanh"], output=folder.path)
    assert not folder.exists()
