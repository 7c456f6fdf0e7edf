"""A factorisation machine (Rendle, 2010) for binary classification on sparse features.

Each feature has a linear weight and a latent factor vector, and the interaction weight of two
features is the dot product of their vectors. The sum over all pairs equals (square of the sum - sum
of the squares) / 2, so scoring a row is linear rather than quadratic in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from barloom.llm.texts import run_offsets, positions_in_runs
from barloom.settings import is_positive_int, require


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in flat arrays. Row i has `lengths[i]` >= 1 distinct `features` with `values`."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.lengths[indices]
        positions = np.repeat(
            run_offsets(self.lengths)[indices], lengths
        ) + positions_in_runs(lengths)
        return SparseRows(lengths, self.features[positions], self.values[positions])

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` per row along the last axis, which has one entry per stored value."""
        return np.add.reduceat(terms, run_offsets(self.lengths)[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters to fit `rank` factors per feature in `steps` Adam steps of `batch_size` rows."""

    rank: int = 8
    steps: int = 400
    batch_size: int = 64
    learning_rate: float = 0.02
    weight_decay: float = 0.002
    factor_decay: float = 0.02
    seed: int = 0

    def __post_init__(self):
        for name in ("rank", "steps", "batch_size"):
            require(is_positive_int(getattr(self, name)), f"{name} must be at least 1")


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with linear weights in the first row of `parameters` and latent factors in the rest."""

    bias: float
    parameters: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias and parameters."""
        log_odds, terms, sums = self._forward(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        grads = np.repeat(sums, rows.lengths, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat(errors, rows.lengths) * rows.values
        width = self.parameters.shape[1]
        return errors.sum(), np.array(
            [np.bincount(rows.features, grad, width) for grad in grads]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        square_of_sum = np.einsum("ij,ij->j", sums[1:], sums[1:])
        sum_of_squares = rows.sums(np.einsum("ij,ij->j", terms[1:], terms[1:]))
        return self.bias + sums[0] + (square_of_sum - sum_of_squares) / 2, terms, sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Minimise the L2-regularised logistic loss using Adam with linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    # The bias is the first element and the parameters are a view of the rest.
    theta = rng.normal(0, 0.01, 1 + (config.rank + 1) * width)
    theta[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    parameters = theta[1:].reshape(-1, width)
    decay = np.array([config.weight_decay] + [config.factor_decay] * config.rank)[
        :, None
    ]
    moment1 = np.zeros_like(theta)
    moment2 = np.zeros_like(theta)
    epochs = -(-config.steps * config.batch_size // len(labels))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(epochs)]
    )
    for step, batch in enumerate(np.array_split(shuffled_indices, config.steps), 1):
        model = FactorisationMachine(theta[0], parameters)
        bias_grad, param_grads = model.gradient(rows.take(batch), labels[batch])
        gradient = np.append(bias_grad, param_grads + decay * parameters)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient**2 - moment2)
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        theta -= (
            lr
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * moment1
            / (np.sqrt(moment2) + 1e-4)
        )
    return FactorisationMachine(float(theta[0]), parameters)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
