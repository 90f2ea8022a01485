"""Lasso logistic regression for a bounded sample of labelled rows."""

import numpy as np

_NEWTON_STEPS = 40
_SWEEPS_PER_STEP = 6
_INITIAL_ACTIVE_COLUMNS = 30
_TOLERANCE = 1e-5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_lasso(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    row_weights: np.ndarray,
    lasso: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights that minimize regularized log loss, using Newton steps with coordinate descent.

    Args:
        rows, columns, values: Sparse feature matrix in COO format, without duplicate entries.
        targets: Target probability for each row.
        row_weights: Sample weight for each row.
        lasso: L1 penalty for each column's weight.
        ridge: L2 penalty on half the sum of squared weights, which keeps all weights finite.
    """
    column_order = np.argsort(columns, kind="stable")
    column_offsets = np.append(0, np.cumsum(np.bincount(columns, minlength=len(lasso))))
    weights, margins = np.zeros(len(lasso)), np.zeros(len(targets))

    def compute_objective(weights: np.ndarray, margins: np.ndarray) -> float:
        loss = row_weights @ (np.logaddexp(0, margins) - targets * margins)
        return loss + lasso @ np.abs(weights) + ridge / 2 * weights @ weights

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(margins)
        gradients = row_weights * (probabilities - targets)
        hessians = row_weights * np.maximum(probabilities * (1 - probabilities), 1e-6)

        # Limit the active set to columns with nonzero weights or the largest KKT violations.
        abs_gradients = np.abs(
            np.bincount(columns, values * gradients[rows], len(lasso))
        )
        nonzero_columns = np.flatnonzero(weights)
        candidates = np.flatnonzero((weights == 0) & (abs_gradients > lasso))
        candidates = candidates[
            np.argsort(lasso[candidates] / abs_gradients[candidates])[
                : _INITIAL_ACTIVE_COLUMNS + len(nonzero_columns)
            ]
        ]
        active_set = []
        for column in (*nonzero_columns, *candidates):
            entries = column_order[column_offsets[column] : column_offsets[column + 1]]
            weighted_values = values[entries] * hessians[rows[entries]]
            active_set.append(
                (
                    column,
                    rows[entries],
                    values[entries],
                    weighted_values,
                    weighted_values @ values[entries],
                )
            )

        weight_step = np.zeros(len(lasso))
        margin_step = np.zeros(len(targets))
        for column, row_indices, entries, weighted_values, curvature in (
            active_set * _SWEEPS_PER_STEP
        ):
            current_weight = weights[column] + weight_step[column]
            linear_term = curvature * current_weight - entries @ gradients[row_indices]
            delta = (
                np.sign(linear_term)
                * max(abs(linear_term) - lasso[column], 0)
                / (curvature + ridge)
                - current_weight
            )
            if delta:
                weight_step[column] += delta
                gradients[row_indices] += delta * weighted_values
                margin_step[row_indices] += delta * entries

        old_objective = compute_objective(weights, margins)
        while (
            new_objective := compute_objective(
                weights + weight_step, margins + margin_step
            )
        ) > old_objective:
            weight_step = weight_step / 2
            margin_step = margin_step / 2
        weights, margins = weights + weight_step, margins + margin_step
        if old_objective - new_objective <= _TOLERANCE * old_objective:
            break
    return weights
