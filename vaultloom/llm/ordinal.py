"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one linear score: ``P(grade >= k) = logistic(score - thresholds[k - 1])``, with thresholds in
ascending order. See McCullagh, "Regression models for ordinal data" (1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vaultloom.llm.texts import segment_sums


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row ``n`` is the slice ``bounds[n]:bounds[n + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.columns] * self.values, self.bounds)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            n_columns,
        )

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return the submatrix selected by ``column_mask``, with columns reindexed from 0."""
        entry_idx = np.flatnonzero(column_mask[self.columns])
        columns = np.cumsum(column_mask)[self.columns[entry_idx]] - 1
        return SparseRows(
            np.searchsorted(entry_idx, self.bounds), columns, self.values[entry_idx]
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a matrix with one row per score and ``P(grade >= k)`` in column ``k``; the last column is 0."""
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.array([-np.inf, *thresholds, np.inf])) / 2
    )


def fit(
    features: SparseRows, grades: np.ndarray, allow_positive: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    ``grades`` must be numbered consecutively from 0. Only features in the ``allow_positive`` mask can have a
    positive weight. The solution is sparse, so the solver uses an active set, adding the features that most
    violate the optimality conditions until none are left to add.
    """
    n_features = len(allow_positive)
    cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    weights = np.zeros(n_features)
    thresholds = np.log(cdf / (1 - cdf))
    active = np.zeros(n_features, bool)
    while True:
        _, grad_scores, _ = _loss_and_gradients(
            features.times(weights), thresholds, grades
        )
        gains = features.column_sums(grad_scores, n_features)
        np.abs(gains, out=gains, where=allow_positive)
        candidates = np.flatnonzero((gains > 1.05 * penalty) & ~active)
        if not len(candidates):
            return weights, thresholds
        active[
            candidates[
                np.argsort(-gains[candidates], kind="stable")[
                    : max(np.count_nonzero(weights), 50)
                ]
            ]
        ] = True
        initial_params = np.append(weights[active], thresholds)
        weights[active], thresholds = _proximal_gradient_descent(
            features.only(active),
            grades,
            initial_params,
            allow_positive[active],
            penalty,
        )


def _loss_and_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and thresholds."""
    tail_probs = tail_probabilities(scores, thresholds)
    row_idx = np.arange(len(grades))
    p_at_least = tail_probs[row_idx, grades]
    p_above = tail_probs[row_idx, grades + 1]
    likelihood = np.maximum(p_at_least - p_above, 1e-15)
    lower = p_at_least * (1 - p_at_least) / likelihood
    upper = p_above * (1 - p_above) / likelihood
    grad_thresholds = np.bincount(grades, lower)[1:] - np.bincount(grades, upper)[:-1]
    return -np.log(likelihood).sum(), p_at_least + p_above - 1, grad_thresholds


def _proximal_gradient_descent(
    features: SparseRows,
    grades: np.ndarray,
    initial_params: np.ndarray,
    allow_positive: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the weights and thresholds with accelerated proximal gradient descent.

    ``initial_params`` holds the weights followed by the thresholds. Stops when the objective improves by at most
    0.1% over 20 iterations.
    """
    n = len(allow_positive)
    n_thresholds = len(initial_params) - len(allow_positive)
    curvature = np.append(
        np.bincount(features.columns, features.values**2, n),
        np.full(n_thresholds, len(grades)),
    )
    penalties = np.append(np.full(n, penalty), np.zeros(n_thresholds))
    upper_bounds = np.append(
        np.where(allow_positive, np.inf, 0), np.full(n_thresholds, np.inf)
    )

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        return _loss_and_gradients(features.times(params[:n]), params[n:], grades)

    params = lookahead = initial_params
    step_size = 1.0
    history = [evaluate(params)[0] + penalties @ np.abs(params)]
    momentum_steps = 0
    while len(history) <= 20 or history[-21] - history[-1] > 1e-3 * history[-1]:
        loss, grad_scores, grad_thresholds = evaluate(lookahead)
        gradient = np.append(features.column_sums(grad_scores, n), grad_thresholds)
        step_size = step_size * 1.2
        while True:
            trial = lookahead - step_size * gradient / curvature
            trial = np.minimum(
                np.sign(trial)
                * np.maximum(np.abs(trial) - step_size * penalties / curvature, 0),
                upper_bounds,
            )
            trial[n:].sort()
            step = trial - lookahead
            new_loss = evaluate(trial)[0]
            if (
                new_loss
                <= loss + gradient @ step + curvature @ step**2 / (2 * step_size) + 1e-9
            ):
                break
            step_size /= 2
        objective = new_loss + penalties @ np.abs(trial)
        if objective > history[-1]:
            trial = params
            objective = history[-1]
            momentum_steps = 0
        params, lookahead, momentum_steps = (
            trial,
            trial + (trial - params) * momentum_steps / (momentum_steps + 3),
            momentum_steps + 1,
        )
        history.append(objective)
    return params[:n], params[n:]
