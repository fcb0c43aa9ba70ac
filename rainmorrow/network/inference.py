"""Network inference and feature attribution over a column of feature arrays."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rainmorrow.arrays import from_matrix, nullable, to_matrix
from rainmorrow.network.dense import Network, activate, activation_derivative

# If a unit's pre-activation changes by less than this, use its derivative, not the secant slope.
_MIN_DELTA = 1e-9


def predict_outputs(networks: Mapping[str, Network], features: Column | str) -> Column:
    """Return a struct of predictions by network name; they are null if any feature is null."""
    return _make_networks_udf(
        networks, lambda net, x: nullable(net.predict(x)), "double"
    )(features)


def feature_contributions(
    networks: Mapping[str, Network], features: Column | str
) -> Column:
    """Return a struct with an array of per-feature attributions for each network."""
    return _make_networks_udf(
        networks,
        lambda net, x: from_matrix(deeplift_attributions(net, x)),
        "array<double>",
    )(features)


def deeplift_attributions(network: Network, features: np.ndarray) -> np.ndarray:
    """Attribute each row's output to its features, relative to an all-zero baseline input.

    Uses DeepLIFT's rescale rule (Shrikumar et al., 2017): one backward pass that replaces each
    activation's derivative with its secant slope between the baseline and the row. Attributions
    sum exactly to the difference in output. Rows containing NaN return all NaN.
    """
    x = features
    baseline = np.zeros(network.input_width)
    secants = []
    for weights, bias, activation in network.layers:
        z = x @ weights + bias
        baseline_z = baseline @ weights + bias
        x = activate(activation, z)
        baseline = activate(activation, baseline_z)
        delta = z - baseline_z
        use_secant = ~(np.abs(delta) < _MIN_DELTA)
        secants.append(
            np.divide(
                x - baseline,
                delta,
                activation_derivative(activation, x),
                where=use_secant,
            )
        )
    multipliers = np.ones((len(features), 1))
    for layer, secant in zip(reversed(network.layers), reversed(secants), strict=True):
        multipliers = (multipliers * secant) @ layer.weights.T
    return multipliers * features


def _make_networks_udf(
    networks: Mapping[str, Network],
    compute: Callable[[Network, np.ndarray], pa.Array],
    dtype: str,
) -> Callable[[Column | str], Column]:
    """Build one Arrow UDF for all networks, so the features are serialized to Python only once."""

    @arrow_udf(", ".join(f"{name} {dtype}" for name in networks))
    def run_networks(features: pa.Array) -> pa.Array:
        matrix = to_matrix(features)
        results = [compute(network, matrix) for network in networks.values()]
        return pa.StructArray.from_arrays(results, list(networks))

    # The UDF is pure. The flag only stops Catalyst from duplicating it in a downstream filter.
    return run_networks.asNondeterministic()
