"""Utilities for fitting small linear models on a bounded sample of rows."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by ``doc_id`` hash. Expects narrow rows."""
    id_hash = xxhash64("doc_id")
    passes_prefilter = id_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(
        df.count(), 1
    )
    return df.filter(passes_prefilter).orderBy(id_hash, *df.columns).limit(max_rows)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(
        cls, examples: Sequence[Mapping[str, float]], features: Sequence[str]
    ) -> "SparseRows":
        """Build an example-by-feature matrix, ignoring features not listed in ``features``."""
        feature_indices = {feature: index for index, feature in enumerate(features)}
        entries = [
            (row, feature_indices[feature], value)
            for row, example in enumerate(examples)
            for feature, value in sorted(example.items())
            if feature in feature_indices
        ]
        rows, columns, values = np.array(entries, float).reshape(-1, 3).T
        return cls(
            rows.astype(int),
            columns.astype(int),
            values,
            (len(examples), len(features)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, giving one score per row."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ gradients``, mapping per-row gradients to per-feature gradients."""
        return np.bincount(
            self.columns, self.values * gradients[self.rows], self.shape[1]
        )

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each column."""
        return np.bincount(self.columns, self.values**2, self.shape[1])


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_parameters: np.ndarray,
    curvature: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    n_steps: int = 400,
) -> np.ndarray:
    """Run accelerated projected gradient descent with backtracking (Beck and Teboulle, 2009).

    ``loss_fn`` returns the loss and its gradient. ``curvature`` scales the step of each parameter,
    and no parameter goes below ``lower_bound``.
    """
    current = lookahead = initial_parameters
    prev_loss, step_size, momentum = np.inf, 1.0, 0
    for _ in range(n_steps):
        loss, gradient = loss_fn(lookahead)
        for step_size in 1.25 * step_size * 0.5 ** np.arange(40):
            trial = np.maximum(
                lookahead - step_size * gradient / curvature, lower_bound
            )
            delta, (trial_loss, _) = trial - lookahead, loss_fn(trial)
            if (
                trial_loss
                <= loss
                + (delta * (gradient + curvature * delta / (2 * step_size))).sum()
            ):
                break
        if abs(prev_loss - trial_loss) <= 1e-8 * abs(trial_loss):
            return trial
        momentum = momentum + 1 if trial_loss < prev_loss else 0
        lookahead = np.maximum(
            trial + momentum / (momentum + 3) * (trial - current), lower_bound
        )
        current, prev_loss = trial, trial_loss
    return current
