"""A factorisation machine for binary classification (Rendle, "Factorization Machines").

Each feature has a linear weight and a short latent factor vector. Pairwise interactions are weighted by the dot
product of the two features' factors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from candlemill.llm.words import lengths_to_offsets, offsets_to_parent_indices

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_PRIOR_PRECISION = 4

# Initial AdaGrad accumulator. Keeps updates small until a feature has been seen often, so rare words do not overfit.
_INITIAL_SQUARES = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i spans `offsets[i]` to `offsets[i + 1]` in `features` and `values`. Rows must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = lengths_to_offsets(lengths)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], lengths
        )
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry `terms` for each row along the last axis."""
        return np.add.reduceat(terms, self.offsets[:-1], axis=-1)


@dataclass
class FactorisationMachine:
    """Model parameters, with one element of `weights` and one column of `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds, computing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        interactions = (rows.sums(terms) ** 2 - rows.sums(terms**2)).sum(axis=0) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.margins(rows) / 2)) / 2

    def gradients(
        self, rows: SparseRows, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the loss gradients of their weights (first row) and factors (other rows)."""
        row_indices = offsets_to_parent_indices(rows.offsets)
        terms = self.factors.take(rows.features, axis=1) * rows.values
        weight_gradients = errors[row_indices] * rows.values
        entry_gradients = [
            weight_gradients,
            *(weight_gradients * (rows.sums(terms).take(row_indices, axis=1) - terms)),
        ]
        active_features, inverse_indices = np.unique(rows.features, return_inverse=True)
        return active_features, np.array(
            [np.bincount(inverse_indices, gradient) for gradient in entry_gradients]
        )


def _iter_minibatches(n_rows: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(rng.permutation(n_rows), -(-n_rows // _BATCH_ROWS))


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int = 8,
    steps: int = 600,
    penalty: float = 1e-3,
) -> FactorisationMachine:
    """Minimise the L2-regularised log loss with mini-batch AdaGrad.

    A Gaussian prior adds to `penalty`, which keeps the interaction terms from overfitting small samples.
    The model always predicts 0 if all labels are 0, and 1 if all labels are 1 or the training set is empty.
    """
    parameters = np.zeros((rank + 1, n_features))
    if labels.all() or not labels.any():
        return FactorisationMachine(
            np.inf if labels.all() else -np.inf, parameters[0], parameters[1:]
        )
    rng = np.random.default_rng(0)
    seen_features = np.unique(rows.features)
    parameters[1:, seen_features] = rng.normal(0, 0.01, (rank, len(seen_features)))
    model = FactorisationMachine(
        np.log(labels.mean() / (1 - labels.mean())), parameters[0], parameters[1:]
    )
    accumulator = np.full(parameters.shape, _INITIAL_SQUARES)
    for batch_indices in islice(_iter_minibatches(len(labels), rng), steps):
        batch = rows.take(batch_indices)
        errors = (model.probabilities(batch) - labels[batch_indices]) / len(
            batch_indices
        )
        active_features, gradients = model.gradients(batch, errors)
        gradients += (penalty + _PRIOR_PRECISION / len(labels)) * parameters[
            :, active_features
        ]
        accumulator[:, active_features] += gradients**2
        parameters[:, active_features] -= (
            _LEARNING_RATE * gradients / np.sqrt(accumulator[:, active_features])
        )
        model.bias -= errors.sum()
    return model
