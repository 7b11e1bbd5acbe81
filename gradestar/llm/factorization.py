"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature i has a weight and a latent vector v_i, and the pair (i, j) adds <v_i, v_j> x_i x_j to the log-odds.
The sum over all pairs equals (|sum v_i x_i|^2 - sum |v_i|^2 x_i^2) / 2, which takes one pass over a row's features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gradestar.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    sigmoid,
)

_BATCH_ROWS = 64
_LEARNING_RATE = 0.05
_MOMENTUM = 0.9
_MAX_GRADIENT = 1.0


class SparseRows(NamedTuple):
    """``count`` rows in unsorted COO format: row ``owners[k]`` has ``values[k]`` for feature ``features[k]``."""

    count: int
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """A model whose ``parameters`` hold the linear weights in row 0 and one latent factor in each remaining row.

    There is no separate bias term; use a constant feature of 1 instead.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        rank: int,
        n_steps: int,
    ) -> "FactorizationMachine":
        """Minimise the log loss with per-feature L2 regularisation, using seeded mini-batch gradient descent."""
        rng = np.random.default_rng(0)
        model = cls(
            np.vstack(
                [
                    np.zeros(len(l2_penalties)),
                    rng.normal(0, 0.02, (rank, len(l2_penalties))),
                ]
            )
        )
        velocity = np.zeros_like(model.parameters)
        row_order = np.argsort(rows.owners, kind="stable")
        lengths = np.bincount(rows.owners, minlength=rows.count)
        offsets = lengths_to_offsets(lengths)
        for step in range(n_steps):
            sampled_rows = rng.integers(rows.count, size=_BATCH_ROWS)
            entry_indices = row_order[
                concat_ranges(offsets[sampled_rows], lengths[sampled_rows])
            ]
            batch_row_ids = offsets_to_row_ids(
                lengths_to_offsets(lengths[sampled_rows])
            )
            batch = SparseRows(
                _BATCH_ROWS,
                batch_row_ids,
                rows.features[entry_indices],
                rows.values[entry_indices],
            )
            gradient = model.gradient(batch, labels[sampled_rows])
            gradient /= max(1, np.sqrt(np.square(gradient).sum()) / _MAX_GRADIENT)
            velocity = _MOMENTUM * velocity + gradient + l2_penalties * model.parameters
            model.parameters[:] -= _LEARNING_RATE * (1 - step / n_steps) * velocity
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to the parameters."""
        log_odds, factor_sums = self._forward(rows)
        entry_grads = ((sigmoid(log_odds) - labels) / rows.count)[
            rows.owners
        ] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, values, self.parameters.shape[1])

        gradient = np.array(
            [
                sum_by_feature(entry_grads),
                *(
                    sum_by_feature(entry_grads * sums[rows.owners])
                    for sums in factor_sums
                ),
            ]
        )
        gradient[1:] -= self.parameters[1:] * sum_by_feature(entry_grads * rows.values)
        return gradient

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        def dot_rows(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows.owners, coefficients[rows.features] * values, rows.count
            )

        weights = self.parameters[0]
        factors = self.parameters[1:]
        factor_sums = np.array([dot_rows(factor, rows.values) for factor in factors])
        sum_of_squares = dot_rows(
            np.square(factors).sum(axis=0), np.square(rows.values)
        )
        return (
            dot_rows(weights, rows.values)
            + (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2,
            factor_sums,
        )
