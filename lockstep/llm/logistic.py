"""Solve the small convex subproblem of a sparse logistic regression over its working set of features."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, replace

import numpy as np

# Each weight has an L1 penalty of ``sparsity + CHANCE * sqrt(feature total in negative examples)``, because more
# common features explain more of the labels by chance. The ridge penalty spreads weight across equivalent features.
CHANCE = 0.5
RIDGE = 0.02

# One pseudo-example with a soft label of 0.1 keeps the bias finite when a class is missing.
PRIOR = 0.1

_TOLERANCE = 0.01
_MAX_STEPS = 2_000
_LBFGS_HISTORY_SIZE = 8


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def loss_gradients(
    scores: np.ndarray, bias: float, label: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the derivative of each row's loss with respect to its linear score, which excludes the bias."""
    return weight * np.where(np.isnan(label), scores, sigmoid(bias + scores) - label)


@dataclass(frozen=True)
class LogisticProblem:
    """A sparse feature matrix in COO format, with a ``label`` and a sample ``weight`` for each row.

    A labeled row contributes its log loss. A row with a NaN label is the difference between two texts that
    should score the same, and contributes half its squared score.
    """

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    label: np.ndarray
    weight: np.ndarray

    def only(self, row_mask: np.ndarray) -> LogisticProblem:
        entry_mask = row_mask[self.row]
        entries = {
            "row": self.row[entry_mask],
            "column": self.column[entry_mask],
            "value": self.value[entry_mask],
        }
        return replace(self, **entries, weight=self.weight * row_mask)

    def loss(self, params: np.ndarray) -> float:
        """Return the total loss at ``params``, which holds the feature weights followed by the bias."""
        return self._loss(self._times(params), params[-1])

    def solve(self, params: np.ndarray, sparsity: float) -> tuple[np.ndarray, bool]:
        """Fit non-negative weights and a bias by projected L-BFGS from ``params``. Return ``(params, converged)``."""
        negative_totals = self._sums((self.label == 0) * self.weight, len(params))
        l1 = sparsity + CHANCE * np.sqrt(negative_totals)
        l2 = np.full(len(params), RIDGE)
        lower_bounds = np.zeros(len(params))
        l1[-1], l2[-1], lower_bounds[-1] = 0, 0, -np.inf
        is_labeled = ~np.isnan(self.label)

        def objective(x: np.ndarray, scores: np.ndarray) -> float:
            prior = np.logaddexp(0, x[-1]) - PRIOR * x[-1]
            return self._loss(scores, x[-1]) + prior + _dot(x, l1 + l2 * x / 2)

        def gradient(x: np.ndarray, scores: np.ndarray) -> np.ndarray:
            row_grads = loss_gradients(scores, x[-1], self.label, self.weight)
            total_grad = self._sums(row_grads, len(x)) + l1 + l2 * x
            total_grad[-1] = row_grads[is_labeled].sum() + sigmoid(x[-1]) - PRIOR
            return total_grad

        scores, history = self._times(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
        value = objective(params, scores)
        grad = gradient(params, scores)
        for _ in range(_MAX_STEPS):
            free = np.flatnonzero((params > lower_bounds) | (grad < 0))
            if np.abs(grad[free]).max() <= _TOLERANCE:
                return params, True
            direction = np.zeros(len(params))
            free_history = [
                (step[free], grad_diff[free]) for step, grad_diff in history
            ]
            direction[free] = _apply_inverse_hessian(
                grad[free], self._curvature(params, scores, free), free_history
            )
            for step_size in 0.5 ** np.arange(12 if history else 40):
                trial_params = np.maximum(params - step_size * direction, lower_bounds)
                trial_scores = self._times(trial_params)
                if (trial_value := objective(trial_params, trial_scores)) < value:
                    trial_grad = gradient(trial_params, trial_scores)
                    history.append((trial_params - params, trial_grad - grad))
                    params, scores, value, grad = (
                        trial_params,
                        trial_scores,
                        trial_value,
                        trial_grad,
                    )
                    break
            else:
                if not history:
                    break
                history.clear()
        return params, False

    def _times(self, params: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * params[self.column], len(self.label))

    def _sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(self.column, self.value * row_weights[self.row], num_columns)

    def _loss(self, scores: np.ndarray, bias: float) -> float:
        log_loss = np.logaddexp(0, bias + scores) - self.label * (bias + scores)
        return _dot(
            self.weight, np.where(np.isnan(self.label), scores**2 / 2, log_loss)
        )

    def _curvature(
        self, params: np.ndarray, scores: np.ndarray, free: np.ndarray
    ) -> np.ndarray:
        """Return the Hessian row sums over the ``free`` coordinates, which account for features that always co-occur."""
        is_pair = np.isnan(self.label)
        probability = sigmoid(params[-1] + scores)
        row_curvature = self.weight * np.where(
            is_pair, 1, probability * (1 - probability)
        )
        abs_matrix = replace(self, value=np.abs(self.value))
        is_free = np.bincount(free, minlength=len(params))
        row_curvature *= abs_matrix._times(is_free) + ~is_pair
        return (
            np.append(
                abs_matrix._sums(row_curvature, len(params))[:-1],
                row_curvature[~is_pair].sum(),
            )[free]
            + RIDGE
        )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product in a fixed order on a single thread, so that fits are exactly reproducible."""
    return float((left * right).sum())


def _apply_inverse_hessian(
    grad: np.ndarray,
    curvature: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``grad``, using a ``history`` of steps and gradient differences."""
    corrections = [
        (step, grad_diff, step_curvature)
        for step, grad_diff in history
        if (step_curvature := _dot(step, grad_diff)) > 1e-12
    ]
    alphas = []
    for step, grad_diff, step_curvature in reversed(corrections):
        alphas.append(_dot(step, grad) / step_curvature)
        grad = grad - alphas[-1] * grad_diff
    direction = grad / curvature
    if corrections:
        _, grad_diff, step_curvature = corrections[-1]
        direction *= step_curvature / _dot(grad_diff, grad_diff / curvature)
    for (step, grad_diff, step_curvature), alpha in zip(corrections, reversed(alphas)):
        direction += step * (alpha - _dot(grad_diff, direction) / step_curvature)
    return direction
