"""NumPy implementation of the dense ELU network, run by each task on its local rows."""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Layer = tuple[np.ndarray, np.ndarray]


class InvalidNetworkError(ValueError):
    """Raised when the rows of a network's tables are inconsistent."""


class Network(NamedTuple):
    """A dense network with ELU activation on all but the last two layers.

    `sizes` holds the number of inputs followed by the units per layer. All weights and biases share one flat array,
    so that a network can be averaged, clipped and stored as a single vector.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def of(cls, layers: Iterable[Layer]) -> "Network":
        """Build a network from each layer's weights, of shape (inputs, units), and biases."""
        layers = list(layers)
        sizes = (len(layers[0][0]), *(len(biases) for _, biases in layers))
        return cls(
            sizes,
            np.concatenate([array.ravel() for layer in layers for array in layer]),
        )

    @classmethod
    def he_uniform(cls, sizes: Sequence[int], rng: np.random.Generator) -> "Network":
        """Create an untrained float32 network with He uniform initialization."""
        network = cls(tuple(sizes), np.zeros(parameter_count(sizes), np.float32))
        for weights, _ in network.layers():
            limit = np.sqrt(6 / max(len(weights), 1))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return network

    def layers(self) -> list[Layer]:
        """Return each layer's weights and biases as views of the parameter array."""
        shapes = [(inputs + 1, units) for inputs, units in pairwise(self.sizes)]
        blocks = np.split(
            self.parameters,
            np.cumsum([rows * units for rows, units in shapes[:-1]], dtype=int),
        )
        return [(block[:-1], block[-1]) for block in map(np.reshape, blocks, shapes)]

    def narrowed(self) -> "Network":
        """Downcast to float32 if that is lossless, as it is for any network trained by this package."""
        downcast = self.parameters.astype(np.float32)
        return (
            Network(self.sizes, downcast)
            if np.array_equal(downcast, self.parameters)
            else self
        )

    def digest(self) -> str:
        """Return a fingerprint of the layer sizes and parameters."""
        return f"{self.sizes} {hashlib.sha256(np.ascontiguousarray(self.parameters)).hexdigest()}"

    def with_output(self, scale: float, shift: float) -> "Network":
        """Return a copy that predicts `output * scale + shift`."""
        rescaled = Network(self.sizes, self.parameters.copy())
        weights, bias = rescaled.layers()[-1]
        weights *= scale
        bias[:] = bias * scale + shift
        return rescaled

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the prediction for each input row."""
        return deque(self._signals(inputs), maxlen=1).pop()[:, 0]

    def gradient(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean squared error, in the same layout as the parameters."""
        *activations, output = self._signals(inputs)
        gradient = Network(self.sizes, np.empty_like(self.parameters))
        delta = 2 / len(labels) * (output - labels[:, None])
        for index, ((weights, _), layer_grads) in reversed(
            list(enumerate(zip(self.layers(), gradient.layers())))
        ):
            np.matmul(activations[index].T, delta, out=layer_grads[0])
            delta.sum(axis=0, out=layer_grads[1])
            if index > 0:
                delta = delta @ weights.T
            if has_elu(index - 1, self.sizes):
                delta *= np.minimum(activations[index], 0) + 1
        return gradient.parameters

    def _signals(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Run the forward pass, yielding the inputs and then each layer's activations."""
        yield x
        for index, (weights, biases) in enumerate(self.layers()):
            x = x @ weights + biases
            if has_elu(index, self.sizes):
                x = elu(x)
            yield x


def has_elu(layer_index: int, sizes: Sequence[int]) -> bool:
    """Return whether the layer at this zero-based index uses ELU activation."""
    return 0 <= layer_index < len(sizes) - 3


def elu(x: np.ndarray) -> np.ndarray:
    """Apply ELU in place: x if positive, otherwise exp(x) - 1."""
    negative = np.minimum(x, 0)
    np.exp(negative, out=negative)
    negative -= 1
    np.maximum(x, 0, out=x)
    x += negative
    return x


def parameter_count(sizes: Sequence[int]) -> int:
    """Return the number of weights and biases in a network with these layer sizes."""
    return sum((inputs + 1) * units for inputs, units in pairwise(sizes))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to matrix rows, with NaN for null elements."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
