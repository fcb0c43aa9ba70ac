"""Tests for network initialisation, forward passes and feature attributions."""

from dataclasses import replace

import numpy as np
import pytest
from rainmorrow.network.dense import RELU, SIGMOID, Layer, Network
from rainmorrow.network.inference import deeplift_attributions
from tests.support import forward

FEATURES = np.random.default_rng(9).normal(size=(600, 3))
AMOUNTS = np.maximum(2 * FEATURES[:, 0] - FEATURES[:, 1], 0)
LABELS = (AMOUNTS > 1).astype(float)
TARGETS = {RELU: AMOUNTS, SIGMOID: LABELS}


def make_small_network(output_activation: str) -> Network:
    network = Network.initial([3, 8, 4, 1], output_activation, seed=1)
    return network.viewing(network.parameters() + 0.05)


def compute_loss(network: Network, parameters: np.ndarray) -> float:
    outputs = forward(network.viewing(parameters).records(), FEATURES)
    if network.is_classifier:
        return -np.mean(np.log(np.where(LABELS == 1, outputs, 1 - outputs)))
    return np.mean((outputs - AMOUNTS) ** 2)


def numeric_gradient(network: Network, parameters: np.ndarray) -> np.ndarray:
    perturbations = 1e-6 * np.eye(len(parameters))
    loss_deltas = [
        compute_loss(network, parameters + h) - compute_loss(network, parameters - h)
        for h in perturbations
    ]
    return np.array(loss_deltas) / 2e-6


@pytest.mark.parametrize(("output", "expected"), [(RELU, 0), (SIGMOID, 0.268941)])
def test_forward_pass_matches_hand_computed_output(output, expected):
    hidden = Layer(np.array([[1, -1], [0.5, -1]]), np.array([0.0, 1]), RELU)
    network = Network((hidden, Layer(np.array([[-1.0], [3]]), np.array([1.0]), output)))
    valid_prediction, nan_prediction = network.predict(np.array([[1, 2], [np.nan, 2]]))
    assert valid_prediction == pytest.approx(expected, abs=1e-6) and np.isnan(
        nan_prediction
    )


def test_predictions_are_independent_of_batch_position():
    network = Network.initial([25, 64, 32, 1], SIGMOID, seed=1)
    inputs = np.random.default_rng(1).normal(size=(7, 25))
    single_row_predictions = [network.predict(row[None])[0] for row in inputs]
    assert (
        network.predict(np.tile(inputs, (143, 1))).tolist()
        == single_row_predictions * 143
    )


def test_regressor_initialisation_avoids_dead_relu_output():
    inputs = np.random.default_rng(1).normal(size=(2_000, 25))
    for seed in range(100):
        assert (
            np.mean(Network.initial([25, 64, 32, 1], RELU, seed).predict(inputs) > 0)
            > 0.4
        )


@pytest.mark.parametrize("output", [RELU, SIGMOID])
def test_attributions_sum_to_difference_from_baseline(output):
    network = make_small_network(output)
    inputs = np.vstack([FEATURES, np.zeros(3)])
    deltas = network.predict(inputs) - network.predict(np.zeros((1, 3)))
    assert deeplift_attributions(network, inputs).sum(axis=1) == pytest.approx(
        deltas, abs=1e-9
    )
    assert np.isnan(deeplift_attributions(network, np.array([[1, np.nan, 1]]))).all()
