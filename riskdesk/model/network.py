"""A standard scaler followed by a feed-forward network, validated on construction.

Matrices hold one feature or unit per row and one record per column, which is how
columnar batches arrive from Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskdesk.functions.features import FEATURES

ACTIVATIONS = {
    "relu": lambda x: np.maximum(x, 0.0),
    "tanh": np.tanh,
    "sigmoid": lambda x: 1.0 / (1.0 + np.exp(-x)),
    "linear": lambda x: x,
}

# Run inference in padded, fixed-size blocks. This keeps activations in the CPU cache and
# makes floating-point rounding independent of a record's position in the batch.
_BLOCK_RECORDS = 512


class ModelError(ValueError):
    """Raised when the parameters do not define a model that can score the nine features."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ModelError(message)


@dataclass(frozen=True, eq=False)
class Scaler:
    """A standard scaler with a mean and scale per feature."""

    mean: np.ndarray
    scale: np.ndarray

    def __post_init__(self) -> None:
        for values in (self.mean, self.scale):
            _require(
                values.shape == (len(FEATURES),) and np.isfinite(values).all(),
                f"a scaler needs {len(FEATURES)} finite means and scales",
            )

    @property
    def divisor(self) -> np.ndarray:
        """The scale, with 0 (a constant feature) replaced by 1 to avoid division by zero."""
        return np.where(self.scale == 0, 1.0, self.scale)

    def transform(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean[:, None]) / self.divisor[:, None]


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer; ``weights`` is indexed [input][output]."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str

    def __post_init__(self) -> None:
        _require(
            self.activation in ACTIVATIONS, f"unknown activation {self.activation!r}"
        )
        _require(
            self.weights.ndim == 2 and self.weights.size > 0,
            "weights must form a matrix",
        )
        _require(
            self.bias.shape == self.weights.shape[1:],
            "a layer needs one bias per output",
        )
        _require(
            np.isfinite(self.weights).all() and np.isfinite(self.bias).all(),
            "weights and biases must be finite",
        )

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        return ACTIVATIONS[self.activation](
            self.weights.T @ inputs + self.bias[:, None]
        )


@dataclass(frozen=True, eq=False)
class Model:
    """A named model consisting of a scaler followed by dense layers."""

    name: str
    scaler: Scaler
    layers: tuple[Layer, ...]

    def __post_init__(self) -> None:
        _require(len(self.layers) > 0, f"model {self.name!r} has no layers")
        expected_dim = len(FEATURES)
        for index, layer in enumerate(self.layers):
            input_dim, output_dim = layer.weights.shape
            _require(
                input_dim == expected_dim,
                f"layer {index} of model {self.name!r} takes {input_dim} inputs but gets {expected_dim}",
            )
            expected_dim = output_dim

    def output(self, scaled_features: np.ndarray) -> np.ndarray:
        """Run a forward pass and return the last layer's first output for each record."""
        num_records = scaled_features.shape[1]
        padded = np.pad(scaled_features, ((0, 0), (0, -num_records % _BLOCK_RECORDS)))
        outputs = np.empty(padded.shape[1])
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, num_records, _BLOCK_RECORDS):
                block = padded[:, start : start + _BLOCK_RECORDS]
                for layer in self.layers:
                    block = layer.apply(block)
                outputs[start : start + _BLOCK_RECORDS] = block[0]
        return outputs[:num_records]
