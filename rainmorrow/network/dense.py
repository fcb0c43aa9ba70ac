"""A single-output dense network and its forward pass."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

RELU, SIGMOID = "relu", "sigmoid"

# The forward pass runs on fixed-size, zero-padded tiles. A tile fits in the CPU cache, and BLAS
# sums in the same order for every row, so identical rows produce bitwise-identical outputs.
TILE_ROWS = 384


def activate(activation: str, pre_activations: np.ndarray) -> np.ndarray:
    if activation == RELU:
        return np.maximum(pre_activations, 0)
    if activation == SIGMOID:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-pre_activations))
    raise ValueError(f"unknown activation {activation!r}")


def activation_derivative(activation: str, outputs: np.ndarray) -> np.ndarray:
    """Compute the activation's derivative from its outputs. The ReLU derivative is 0 at 0."""
    if activation == RELU:
        return (outputs > 0).astype(outputs.dtype)
    return outputs * (1 - outputs)


class Layer(NamedTuple):
    """A dense layer. Output ``j`` is ``activation(bias[j] + sum(input[i] * weights[i][j]))``."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str


@dataclass(frozen=True, eq=False)
class Network:
    layers: tuple[Layer, ...]

    @classmethod
    def initial(
        cls, widths: Sequence[int], output_activation: str, seed: int
    ) -> "Network":
        """Initialize a network with Glorot-uniform weights, zero biases and ReLU hidden layers.

        An output ReLU that starts at 0 for all rows gets no gradient and never recovers. If it is
        inactive for most standardized inputs, its weights are negated (an equally likely draw).
        """
        rng = np.random.default_rng(seed)
        activations = [RELU] * (len(widths) - 2) + [output_activation]
        layers = []
        for (fan_in, fan_out), activation in zip(
            pairwise(widths), activations, strict=True
        ):
            limit = np.sqrt(6 / (fan_in + fan_out))
            weights = rng.uniform(-limit, limit, (fan_in, fan_out))
            layers.append(Layer(weights, np.zeros(fan_out), activation))
        sample_inputs = rng.standard_normal((TILE_ROWS, widths[0]))
        if np.median(cls(tuple(layers)).predict(sample_inputs)) == 0:
            layers[-1] = layers[-1]._replace(weights=-layers[-1].weights)
        return cls(tuple(layers))

    @classmethod
    def from_records(cls, records: Iterable[Mapping]) -> "Network":
        """Build a network from the rows of a layer table, in any order."""
        layers = [
            Layer(
                np.array(row["weights"], float),
                np.array(row["bias"], float),
                row["activation"],
            )
            for row in sorted(records, key=lambda row: row["layer_no"])
        ]
        return cls(tuple(layers))

    def records(self) -> list[dict]:
        """Serialize the network as one record per layer, numbered from 1."""
        return [
            {
                "layer_no": layer_no,
                "activation": activation,
                "weights": weights.tolist(),
                "bias": bias.tolist(),
            }
            for layer_no, (weights, bias, activation) in enumerate(self.layers, 1)
        ]

    @property
    def input_width(self) -> int:
        return len(self.layers[0].weights)

    @property
    def is_classifier(self) -> bool:
        return self.layers[-1].activation == SIGMOID

    def parameters(self) -> np.ndarray:
        """Flatten all weights and biases into one vector."""
        return np.concatenate(
            [part.ravel() for layer in self.layers for part in layer[:2]]
        )

    def weights_over_biases(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return one view into ``parameters`` per layer: its weights, with the bias as last row.

        A batch of parameter vectors yields a batch of matrices for each layer.
        """
        ends = np.cumsum(
            [layer.weights.size + layer.bias.size for layer in self.layers]
        )
        parts = zip(np.split(parameters, ends[:-1], axis=-1), self.layers, strict=True)
        return [
            part.reshape(*part.shape[:-1], -1, len(layer.bias)) for part, layer in parts
        ]

    def viewing(self, parameters: np.ndarray) -> "Network":
        """Return a network of this shape whose weights and biases are views into ``parameters``."""
        parts = zip(self.weights_over_biases(parameters), self.layers, strict=True)
        return Network(
            tuple(Layer(part[:-1], part[-1], layer.activation) for part, layer in parts)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Run the forward pass on each row, without dropout. Rows containing NaN return NaN."""
        dtype = self.layers[0].weights.dtype
        outputs = np.empty(len(features), dtype)
        tile = np.zeros((TILE_ROWS, self.input_width), dtype)
        for start in range(0, len(features), TILE_ROWS):
            batch = features[start : start + TILE_ROWS]
            tile[: len(batch)] = batch
            x = tile
            for weights, bias, activation in self.layers:
                z = x @ weights
                z += bias
                x = activate(activation, z)
            outputs[start : start + len(batch)] = x[: len(batch), 0]
        return outputs
