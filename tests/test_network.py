import math

import numpy as np
import pytest
from gustline.models.network import Network, parameter_count


def make_random_network(*sizes: int) -> Network:
    return Network(sizes, np.random.default_rng(0).normal(size=parameter_count(sizes)))


def test_elu_is_applied_to_all_but_last_two_layers():
    identity_layer = (np.ones((1, 1)), np.zeros(1))
    outputs = [
        Network.of([identity_layer] * num_layers).predict(np.array([[-1.0]]))[0]
        for num_layers in (1, 2, 3, 4)
    ]
    assert outputs == pytest.approx(
        [-1, -1, math.expm1(-1), math.expm1(math.expm1(-1))]
    )


@pytest.mark.parametrize("sizes", [(3, 1), (3, 2, 1), (3, 4, 5, 2, 1)])
def test_gradient_matches_finite_differences(sizes):
    network = make_random_network(*sizes)
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(7, 3))
    labels = rng.normal(size=7)

    def loss(parameters: np.ndarray) -> float:
        return np.mean((Network(sizes, parameters).predict(inputs) - labels) ** 2)

    deltas = 1e-6 * np.eye(len(network.parameters))
    numerical_grad = [
        (loss(network.parameters + delta) - loss(network.parameters - delta)) / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(
        network.gradient(inputs, labels), numerical_grad, rtol=1e-5, atol=1e-6
    )


def test_output_can_be_rescaled():
    network = make_random_network(2, 3, 3, 1)
    inputs = np.array([[0.5, -1.0]])
    np.testing.assert_allclose(
        network.with_output(3, -7).predict(inputs), 3 * network.predict(inputs) - 7
    )


def test_initial_weights_are_he_uniform():
    (weights, biases), _ = Network.he_uniform(
        [600, 50, 1], np.random.default_rng(0)
    ).layers()
    assert np.abs(weights).max() == pytest.approx(0.1, abs=1e-3) and not biases.any()
