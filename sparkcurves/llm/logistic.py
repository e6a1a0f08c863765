"""Sparse logistic regression with a penalty on logit differences between paired inputs."""

from typing import NamedTuple, Self

import numpy as np

from sparkcurves.errors import ConvergenceError

L1_PENALTY = 0.02
L2_PENALTY = 0.0005
# The fit has converged once no component of the projected gradient exceeds this in magnitude.
TOLERANCE = L1_PENALTY / 100

_MAX_ITERATIONS = 1000
# Each Newton step considers at least _MAX_NEW_FEATURES weights for the active set, and its
# subproblem is solved to _STEP_TOLERANCE relative to the initial residual.
_MAX_NEW_FEATURES = 64
_STEP_TOLERANCE = 0.1


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def absolute(self) -> Self:
        return self._replace(values=np.abs(self.values))

    def only(self, column_mask: np.ndarray, row_scales: np.ndarray) -> Self:
        """Select the masked columns, scale the rows, and drop rows left without entries."""
        entry_mask = column_mask[self.columns]
        nonempty_rows, rows = np.unique(self.rows[entry_mask], return_inverse=True)
        columns = (np.cumsum(column_mask) - 1)[self.columns[entry_mask]]
        values = self.values[entry_mask] * row_scales[self.rows[entry_mask]]
        return SparseMatrix(
            rows, columns, values, (len(nonempty_rows), int(column_mask.sum()))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    pair_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with an active-set Newton method.

    The objective is the logistic loss, plus ``pair_penalty`` times the squared logit of each row of
    ``pair_diffs``, plus an elastic net penalty. Two pseudo-examples with no features and a soft
    label of 0.25 keep the bias finite and make a model trained on no data predict negative.
    Convergence is checked over all weights, not just the active set.

    Raises:
        ConvergenceError: The gradient did not fall to ``TOLERANCE``.
    """
    labels, n_weights = np.append(labels, [0.25, 0.25]), features.shape[1]
    example_idx = np.arange(len(labels))
    is_weight = np.arange(n_weights + 1) < n_weights
    design = SparseMatrix(
        np.concatenate([features.rows, example_idx, pair_diffs.rows + len(labels)]),
        np.concatenate(
            [features.columns, np.full_like(example_idx, n_weights), pair_diffs.columns]
        ),
        np.concatenate([features.values, np.ones_like(labels), pair_diffs.values]),
        (len(labels) + pair_diffs.shape[0], n_weights + 1),
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits, logit_diffs = np.split(design.times(weights), [len(labels)])
        elastic_net = (L1_PENALTY + L2_PENALTY / 2 * weights[:-1]) @ weights[:-1]
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + pair_penalty * logit_diffs @ logit_diffs
            + elastic_net
        )

    weights = np.append(np.zeros(n_weights), np.log(labels.sum() / (1 - labels).sum()))
    for _ in range(_MAX_ITERATIONS):
        logits, logit_diffs = np.split(design.times(weights), [len(labels)])
        probs = sigmoid(logits)
        gradient = design.transposed_times(
            np.append(probs - labels, 2 * pair_penalty * logit_diffs)
        )
        gradient += (L1_PENALTY + L2_PENALTY * weights) * is_weight
        is_active = (weights > 0) | ~is_weight
        kkt_violation = np.where(is_active, np.abs(gradient), -gradient)
        if kkt_violation.max() <= TOLERANCE:
            return weights[:-1], float(weights[-1])

        candidates = np.argsort(-kkt_violation, kind="stable")[
            : max(is_active.sum(), _MAX_NEW_FEATURES)
        ]
        is_active[candidates[kkt_violation[candidates] > 0]] = True
        curvatures = np.append(
            probs * (1 - probs), np.full_like(logit_diffs, 2 * pair_penalty)
        )
        hessian_factor = design.only(is_active, np.sqrt(curvatures))
        lower_bounds = np.append(-weights[:-1], -np.inf)
        step = np.zeros_like(weights)
        current_loss = compute_loss(weights)
        step[is_active] = _newton_step(
            hessian_factor, gradient[is_active], lower_bounds[is_active]
        )
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    raise ConvergenceError(f"the classifier did not settle in {_MAX_ITERATIONS} steps")


def _newton_step(
    hessian_factor: SparseMatrix, gradient: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model by accelerated projected gradient descent.

    The Hessian is ``hessian_factor.T @ hessian_factor`` plus the L2 term. Momentum is reset when it
    points uphill (adaptive restart; O'Donoghue and Candès, 2015).
    """
    # The row sums of an upper bound on the Hessian give a safe step size for each weight.
    abs_factor = hessian_factor.absolute()
    curvature = (
        abs_factor.transposed_times(abs_factor.times(np.ones_like(gradient)))
        + L2_PENALTY
    )
    step = lookahead = np.zeros_like(gradient)
    momentum = 0
    tolerance = (
        _STEP_TOLERANCE * np.abs(np.maximum(-gradient, lower_bounds * curvature)).max()
    )
    for _ in range(_MAX_ITERATIONS):
        model_grad = (
            gradient
            + hessian_factor.transposed_times(hessian_factor.times(lookahead))
            + L2_PENALTY * lookahead
        )
        next_step = np.maximum(lookahead - model_grad / curvature, lower_bounds)
        projected_grad = (lookahead - next_step) * curvature
        if np.abs(projected_grad).max() <= tolerance:
            break
        momentum = 0 if projected_grad @ (next_step - step) > 0 else momentum + 1
        step, lookahead = next_step, next_step + (next_step - step) * momentum / (
            momentum + 3
        )
    return next_step
