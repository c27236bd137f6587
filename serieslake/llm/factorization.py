"""A factorization machine (Rendle, 2010) for binary classification: a linear model with pairwise interactions.

Each interaction weight is the dot product of two factor vectors, so all interactions are computed in linear time.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

BATCH_SIZE = 256
LEARNING_RATE = 0.1
# Factors are multiplied together, so they use a lower learning rate than the linear weights.
FACTOR_LEARNING_RATE = 0.02
# L1 penalty on the weights, relative to the total loss, and L2 penalty on factors times values, relative to each row's
# loss. Applying the L2 penalty to rows without the feature would outweigh the signal from pairs of rare features.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.1, 0.01
# Group lasso penalty on each factor vector's norm, relative to the total loss and smoothed below `SHORT_LENGTH`. It
# keeps the many features with no informative interaction near zero, so their noise does not mask the useful few.
LENGTH_PENALTY, SHORT_LENGTH = 0.5, 0.1
# Each step randomly scales down every value by up to this fraction, so the model generalizes to weaker signals.
# Zeroing values, as dropout does, would train the model to mistake a single feature for the pair it belongs to.
MAX_ATTENUATION = 0.5
# Adam's decay rates for the first and second moments, and its epsilon to avoid division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-4
# Features are updated in chunks that fit in the CPU cache.
FEATURES_PER_UPDATE = 2_048


class SparseRows(NamedTuple):
    """A sparse matrix: `columns` and `values` of nonzero entries in row-major order, with per-row counts in `sizes`."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        return cls(
            np.count_nonzero(matrix, axis=1), np.nonzero(matrix)[1], matrix[matrix != 0]
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each element of `row_values` once per nonzero entry in its row."""
        return np.repeat(row_values, self.sizes)

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column indices and values of each row."""
        for start, end in pairwise([0, *np.cumsum(self.sizes).tolist()]):
            yield self.columns[start:end], self.values[start:end]


class FactorizationMachine(NamedTuple):
    """Model parameters: a global `bias`, plus one entry in `weights` and one row in `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _forward(
            self,
            SparseRows.of(features) if isinstance(features, np.ndarray) else features,
        )[0]


def fit_factorization_machine(
    get_features: Callable[[np.ndarray], SparseRows],
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int = 600,
) -> FactorizationMachine:
    """Fit the model by minimizing logistic loss with Adam, using a fixed seed. Rank 0 gives a linear model.

    `get_features` returns the rows at the given indices. Each step updates only the features present in its minibatch.
    If either class is missing, training is skipped and the model predicts the smoothed positive rate for every row.
    """
    rng = np.random.default_rng(0)
    n_rows = len(labels)
    n_positives = int(labels.sum())
    bias = np.log([(n_positives + 0.5) / (n_rows - n_positives + 1)], dtype=np.float32)
    model = FactorizationMachine(
        bias, np.zeros(n_features, np.float32), np.zeros((n_features, rank), np.float32)
    )
    if n_positives in (0, n_rows):
        return model

    model.factors[:] = 0.01 * rng.standard_normal((n_features, rank), np.float32)
    states = [
        (params, np.zeros_like(params), np.zeros_like(params)) for params in model
    ]
    learning_rates = (LEARNING_RATE, LEARNING_RATE, FACTOR_LEARNING_RATE)
    batches = _sample_minibatches(get_features, labels, n_features, rng)
    last_seen = np.zeros(n_features, np.float32)
    for step in range(1, steps + 1):
        active, batch_features, batch_labels = next(batches)
        submodel = FactorizationMachine(
            bias, model.weights.take(active), model.factors.take(active, 0)
        )
        # Lazy regularization: include the penalties for steps in which a feature was inactive.
        gradients = _compute_gradients(
            submodel,
            batch_features,
            batch_labels,
            (step - last_seen.take(active)) / n_rows,
        )
        last_seen[active] = step
        for state, indices, gradient, lr in zip(
            states, ([0], active, active), gradients, learning_rates, strict=True
        ):
            for start in range(
                0, len(indices) if gradient.size else 0, FEATURES_PER_UPDATE
            ):
                chunk = slice(start, start + FEATURES_PER_UPDATE)
                _apply_adam_update(
                    state,
                    indices[chunk],
                    gradient[chunk],
                    lr * (1 - step / steps),
                    step,
                )
    return model


def _sample_minibatches(
    get_features: Callable[[np.ndarray], SparseRows],
    labels: np.ndarray,
    n_features: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, SparseRows, np.ndarray]]:
    """Yield random minibatches as (active feature indices, attenuated rows reindexed to those features, labels)."""
    local_indices = np.zeros(n_features, np.int32)
    while True:
        row_indices = rng.integers(len(labels), size=BATCH_SIZE)
        (sizes, columns, values), is_active = get_features(row_indices), np.zeros(
            n_features, bool
        )
        is_active[columns] = True
        active = np.flatnonzero(is_active)
        local_indices[active] = np.arange(len(active), dtype=np.int32)
        attenuated = values * (
            1 - MAX_ATTENUATION * rng.random(len(values), np.float32)
        )
        yield active, SparseRows(
            sizes, local_indices.take(columns).astype(np.intp), attenuated
        ), labels[row_indices]


def _apply_adam_update(
    state: tuple[np.ndarray, ...],
    indices: np.ndarray,
    gradient: np.ndarray,
    lr: float,
    step: int,
) -> None:
    """Apply an in-place Adam update at `indices`. `state` holds parameters and first and second gradient moments."""
    params, first_moment, second_moment = (array.take(indices, 0) for array in state)
    first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
    second_moment += (1 - SQUARE_DECAY) * (np.square(gradient) - second_moment)
    params -= (
        lr
        * first_moment
        / (np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + EPSILON)
    )
    # NumPy scatters a row much faster as a single void element than as separate numbers.
    row_dtype = f"V{params[0].nbytes}"
    for array, updated in zip(
        state, (params, first_moment, second_moment), strict=True
    ):
        array.view(row_dtype).put(indices, updated.view(row_dtype))


def _forward(
    model: FactorizationMachine, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's positive-class probability and the sum of its factor vectors weighted by feature value."""
    unary_terms = np.zeros(len(features.sizes))
    factor_sums = np.zeros((len(features.sizes), model.factors.shape[1]))
    for row, (columns, values) in enumerate(features.rows()):
        factors = model.factors.take(columns, 0)
        unary_terms[row] = (
            values @ model.weights.take(columns)
            - (np.square(values) @ np.square(factors)).sum() / 2
        )
        factor_sums[row] = values @ factors
    return (
        1 + np.tanh((model.bias + unary_terms + np.square(factor_sums).sum(1) / 2) / 2)
    ) / 2, factor_sums


def _compute_gradients(
    model: FactorizationMachine,
    features: SparseRows,
    labels: np.ndarray,
    penalty_scales: np.ndarray,
) -> FactorizationMachine:
    def sum_by_feature(entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(model.weights), np.float32)
        np.add.at(sums, features.columns, entries)
        return sums

    probabilities, factor_sums = (
        result.astype(np.float32) for result in _forward(model, features)
    )
    errors = (probabilities - labels) / len(labels)
    entry_grads = features.spread(errors) * features.values
    self_terms = sum_by_feature(
        features.spread(FACTOR_PENALTY / len(labels) - errors)
        * np.square(features.values)
    )
    norms = np.sqrt(np.einsum("ij,ij->i", model.factors, model.factors))
    factor_grads = (
        self_terms + LENGTH_PENALTY * penalty_scales / (norms + SHORT_LENGTH)
    )[:, None] * model.factors
    for column, factor_sum in zip(factor_grads.T, factor_sums.T, strict=True):
        column += sum_by_feature(entry_grads * features.spread(factor_sum))
    weight_grads = sum_by_feature(
        entry_grads
    ) + WEIGHT_PENALTY * penalty_scales * np.sign(model.weights)
    return FactorizationMachine(errors.sum(keepdims=True), weight_grads, factor_grads)
