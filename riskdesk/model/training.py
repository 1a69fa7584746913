"""Full-batch training of a small risk network using Levenberg-Marquardt.

Gradient descent would take thousands of passes over the data. With only a few hundred
parameters, the full Gauss-Newton matrix is cheap to compute. Like the gradient, it is a
sum over the examples, and it reduces training to about a dozen passes.
"""

import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskdesk.functions.features import FEATURES
from riskdesk.model.fitting import estimate_scaler, sum_over_batches
from riskdesk.model.network import Layer, Model, Scaler

log = logging.getLogger(__name__)

# L2 penalty. It is added to the sum of squared errors, so its effect shrinks as the data grows.
_WEIGHT_DECAY = 0.05
_INITIAL_DAMPING = 1e-3


def _unpack_layers(parameters: np.ndarray) -> tuple[Layer, Layer]:
    """Unpack a flat vector into tanh and sigmoid layers, each stored as weights then biases."""
    num_inputs = len(FEATURES)
    hidden_units = (parameters.size - 1) // (num_inputs + 2)
    hidden, output = np.split(parameters, [(num_inputs + 1) * hidden_units])
    hidden = hidden.reshape(-1, hidden_units)
    output = output.reshape(-1, 1)
    return Layer(hidden[:-1], hidden[-1], "tanh"), Layer(
        output[:-1], output[-1], "sigmoid"
    )


def _jacobian_gram_matrix(
    parameters: np.ndarray, scaler: Scaler, batch: np.ndarray
) -> np.ndarray:
    """Return the Gram matrix of the output's parameter Jacobian with the residuals appended."""
    hidden_layer, output_layer = _unpack_layers(parameters)
    inputs = scaler.transform(batch[:-1])
    labels = batch[-1]
    hidden = hidden_layer.apply(inputs)
    output = output_layer.apply(hidden)
    output_grad = output * (1 - output)
    hidden_grad = output_layer.weights * output_grad * (1 - hidden**2)
    input_weight_grad = (inputs[:, None] * hidden_grad).reshape(-1, len(labels))
    augmented = np.vstack(
        [
            input_weight_grad,
            hidden_grad,
            hidden * output_grad,
            output_grad,
            output - labels,
        ]
    )
    return augmented @ augmented.T


def train_network(
    examples: DataFrame, name: str, hidden_units: int, num_passes: int, seed: int = 0
) -> Model:
    """Fit a scaler and a single-hidden-layer network on feature rows with a ``label`` column.

    ``examples`` is read once per pass, so it should be materialized. Predictions lie
    between 0 and 1. If there are no examples, the model always predicts 0.5.
    """
    examples = examples.select(*FEATURES, "label")
    num_params = (len(FEATURES) + 2) * hidden_units + 1
    num_examples, scaler = estimate_scaler(examples)
    if scaler is None:
        log.warning(
            "model %r has no example to learn from and predicts a constant", name
        )
        identity_scaler = Scaler(np.zeros(len(FEATURES)), np.ones(len(FEATURES)))
        return Model(name, identity_scaler, _unpack_layers(np.zeros(num_params)))

    init_std = np.full(num_params, len(FEATURES) ** -0.5)
    init_std[-hidden_units - 1 :] = 0.1
    best_params = trial_params = np.random.default_rng(seed).normal(0.0, init_std)
    best_loss = np.inf
    damping = _INITIAL_DAMPING * num_examples
    for _ in range(num_passes):
        gram = sum_over_batches(
            examples, partial(_jacobian_gram_matrix, trial_params, scaler)
        )
        gram = gram.reshape(num_params + 1, num_params + 1)
        loss = gram[-1, -1] + _WEIGHT_DECAY * trial_params @ trial_params
        if loss < best_loss:
            best_params = trial_params
            best_loss = loss
            damping = damping / 3
            hessian = gram[:-1, :-1]
            gradient = gram[:-1, -1] + _WEIGHT_DECAY * best_params
        else:
            damping *= 5
        damped_hessian = hessian + (_WEIGHT_DECAY + damping) * np.eye(num_params)
        trial_params = best_params - np.linalg.solve(damped_hessian, gradient)
    log.info(
        "model %r: mean loss %.5f over %d examples",
        name,
        best_loss / num_examples,
        num_examples,
    )
    return Model(name, scaler, _unpack_layers(best_params))
