"""NumPy kernels that train and evaluate the small price-forecasting network on a block of rows.

Parameters are stored as a flat vector: each layer's weight matrix, one row per input, followed by
its biases. A layer is thus a matrix with an extra bias row, applied to inputs augmented with a 1.

Batches are so small that NumPy call overhead is comparable to the arithmetic. Buffers, views and
constants are therefore preallocated, so a training step allocates almost nothing.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

LAYER_SIZES = (5, 70, 35, 1)
WEIGHT_COUNT = sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(LAYER_SIZES))

# NumPy handles 0-d array arguments faster than Python scalars.
ZERO, ONE, LEAK, LEAK_DIVISOR = map(np.array, (0.0, 1.0, 0.2, 5.0))
# Name -> (in-place activation, derivative in terms of its output). Both functions may overwrite a
# scratch buffer of the same shape.
ACTIVATIONS = {
    "relu": (
        lambda x, scratch: np.maximum(x, ZERO, out=x),
        lambda y, scratch: np.greater(y, ZERO, scratch),
    ),
    "leaky_relu": (
        lambda x, scratch: np.maximum(x, np.divide(x, LEAK_DIVISOR, scratch), out=x),
        lambda y, scratch: np.maximum(np.greater(y, ZERO, scratch), LEAK, out=scratch),
    ),
    "tanh": (
        lambda x, scratch: np.tanh(x, x),
        lambda y, scratch: np.subtract(ONE, np.square(y, scratch), scratch),
    ),
}
# Name -> (loss, derivative), both as functions of the prediction errors.
LOSSES = {
    "mse": (np.square, lambda e: e + e),
    "mae": (np.abs, np.sign),
    "huber": (
        lambda e: np.where(abs(e) < 1, e * e / 2, abs(e) - 0.5),
        lambda e: e.clip(-1, 1),
    ),
}
# Name -> (first-moment decay, second-moment decay, whether to apply bias correction).
OPTIMISERS = {"adam": (0.9, 0.999, True), "rmsprop": (0.0, 0.9, False)}
LEARNING_RATE = 0.001
EPSILON = 1e-7
# Accumulated gradients or squared gradients below this value no longer affect a weight.
FLUSH_TO_ZERO_THRESHOLD = 1e-100
# Flush often enough that an accumulator cannot decay from the threshold into the subnormal range.
STEPS_PER_FLUSH = 1024

CHUNK_ROWS = 512
CACHE_LINE_BYTES = 64


def init_weights(rng: np.random.Generator) -> np.ndarray:
    """Return Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
    weights = np.zeros(WEIGHT_COUNT)
    for layer in _layers(weights):
        matrix = layer[:-1]
        matrix[:] = rng.uniform(-1, 1, matrix.shape) * math.sqrt(6 / sum(matrix.shape))
    return weights


def _layers(weights: np.ndarray) -> list[np.ndarray]:
    layers, start = [], 0
    for fan_in, fan_out in pairwise(LAYER_SIZES):
        end = start + (fan_in + 1) * fan_out
        layers.append(weights[start:end].reshape(fan_in + 1, fan_out))
        start = end
    return layers


def _aligned_ones(*shape: int) -> np.ndarray:
    """Allocate an array of ones aligned to a cache line, where SIMD instructions are fastest."""
    size = math.prod(shape)
    buffer = np.ones(size + CACHE_LINE_BYTES)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + size].reshape(shape)


class _Batch:
    """Forward and backward passes for a fixed batch size. Buffers have one column per input row."""

    def __init__(
        self, weights: np.ndarray, gradient: np.ndarray, activation: str, rows: int
    ):
        self._activate, self._slope = ACTIVATIONS[activation]
        layers = _layers(weights)
        gradients = _layers(gradient)
        layer_inputs = [_aligned_ones(size + 1, rows) for size in LAYER_SIZES[:-1]]
        deltas = [_aligned_ones(size, rows) for size in LAYER_SIZES[1:]]
        hidden = [values[:-1] for values in layer_inputs[1:]]
        scratch = [_aligned_ones(*values.shape) for values in hidden]
        matrices = [layer[:-1] for layer in layers[1:]]
        self._inputs = layer_inputs[0][:-1].T
        self._output_slopes = deltas[-1][0]
        self._output_layer = layers[-1].ravel()
        self._last_hidden = layer_inputs[-1]
        self._upwards = list(
            zip([layer.T for layer in layers], layer_inputs, hidden, scratch)
        )
        self._downwards = list(zip(matrices, deltas[1:], deltas, hidden, scratch))[::-1]
        self._products = list(
            zip(layer_inputs, [delta.T for delta in deltas], gradients)
        )

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        self._inputs[...] = inputs
        for layer, layer_input, layer_output, scratch in self._upwards:
            self._activate(layer.dot(layer_input, layer_output), scratch)
        return self._output_layer.dot(self._last_hidden)

    def backward(self, grad_output: np.ndarray) -> None:
        self._output_slopes[...] = grad_output
        for matrix, next_delta, delta, layer_output, scratch in self._downwards:
            np.multiply(
                matrix.dot(next_delta, delta), self._slope(layer_output, scratch), delta
            )
        for layer_input, delta, gradient in self._products:
            layer_input.dot(delta, gradient)


class Network:
    """A feed-forward network that reuses its buffers and reflects in-place updates to `weights`."""

    def __init__(self, weights: np.ndarray, activation: str = "relu"):
        self.weights = weights
        self._activation = activation
        self._gradient = _aligned_ones(WEIGHT_COUNT)
        self._batches: dict[int, _Batch] = {}

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return predictions for any number of rows, processing them in chunks."""
        outputs = np.empty(len(inputs))
        for start in range(0, len(inputs), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            outputs[chunk] = self.forward(inputs[chunk])
        return outputs

    def mean_squared_error(self, examples: np.ndarray) -> float:
        """Return the MSE on `examples`, whose last column is the label, or 0 if there are none."""
        errors = self.predict(examples[:, :-1]) - examples[:, -1]
        return np.square(errors).sum() / max(len(examples), 1)

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass on one batch, caching each layer's inputs for `backward`."""
        batch_size = len(inputs)
        if batch_size not in self._batches:
            self._batches[batch_size] = _Batch(
                self.weights, self._gradient, self._activation, batch_size
            )
        return self._batches[batch_size].forward(inputs)

    def backward(self, grad_output: np.ndarray) -> np.ndarray:
        """Return the weight gradient, given the loss gradient at the last `forward` outputs."""
        self._batches[len(grad_output)].backward(grad_output)
        return self._gradient


class Optimiser:
    """Adam (Kingma and Ba, 2015) or RMSprop.

    The *state* consists of the weights, the exponentially decaying sums of gradients and squared
    gradients, and the step count. It is packed into one vector so it can be stored in a table.
    """

    def __init__(
        self, state: np.ndarray, name: str = "adam", rate: float = LEARNING_RATE
    ):
        self.weights, self._sums, self._squares = (
            _aligned_ones(WEIGHT_COUNT) for _ in range(3)
        )
        self.weights[:], self._sums[:], self._squares[:] = state[:-1].reshape(
            3, WEIGHT_COUNT
        )
        self._steps = int(state[-1])
        self._rates = iter(())
        beta1, beta2, self._corrected = OPTIMISERS[name]
        self._decay = np.array(beta1)
        self._square_decay = np.array(beta2)
        # Rescaling the rate and epsilon turns both sums into moving averages without an extra pass.
        scale = math.sqrt(1 - beta2)
        self._rate = rate * (1 - beta1) / scale
        self._epsilon = np.array(EPSILON / scale)

    @staticmethod
    def first_state(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([weights, np.zeros(2 * WEIGHT_COUNT + 1)])

    def state(self) -> np.ndarray:
        return np.concatenate([self.weights, self._sums, self._squares, [self._steps]])

    def step(self, gradient: np.ndarray) -> None:
        """Apply one update to the weights in place. Overwrites `gradient`."""
        if self._steps % STEPS_PER_FLUSH == 0:
            self._flush_vanished()
        while (rate := next(self._rates, None)) is None:
            self._rates = self._coming_rates()
        self._steps += 1
        grad_sums = self._sums
        squared_grad_sums = self._squares
        grad_sums *= self._decay
        grad_sums += gradient
        squared_grad_sums *= self._square_decay
        squared_grad_sums += np.square(gradient, gradient)
        update = np.sqrt(squared_grad_sums, gradient)
        update += self._epsilon
        np.divide(grad_sums, update, update)
        update *= rate
        self.weights -= update

    def _coming_rates(self) -> Iterator[float]:
        rates = np.full(STEPS_PER_FLUSH, self._rate)
        if self._corrected:
            steps = self._steps + 1.0 + np.arange(len(rates))
            rates = (
                rates
                * np.sqrt(1 - self._square_decay**steps)
                / (1 - self._decay**steps)
            )
        return iter(rates.tolist())

    def _flush_vanished(self) -> None:
        """Zero the accumulators of dead units before they decay into slow subnormal numbers."""
        for accumulator in (self._sums, self._squares):
            accumulator[np.abs(accumulator) < FLUSH_TO_ZERO_THRESHOLD] = 0
