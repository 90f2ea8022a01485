"""Tests that the lasso solver satisfies the KKT optimality conditions."""

import numpy as np

from rulefold.llm.logistic import fit_lasso, sigmoid


def test_weights_are_optimal_and_sparse():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, 80)) * (rng.random((600, 80)) < 0.2)
    targets = (rng.random(600) < sigmoid(features[:, :3] @ [4, -3, 2])).astype(float)
    row_indices, col_indices = np.nonzero(features)
    values = features[row_indices, col_indices]
    weights = fit_lasso(
        row_indices, col_indices, values, targets, np.ones(600), np.full(80, 9.0), 0.1
    )

    gradient = features.T @ (sigmoid(features @ weights) - targets) + 0.1 * weights
    is_nonzero = weights != 0
    assert is_nonzero[:3].all() and is_nonzero.sum() < 15
    assert np.allclose(
        gradient[is_nonzero], -9 * np.sign(weights[is_nonzero]), atol=0.02
    )
    assert np.abs(gradient[~is_nonzero]).max() <= 9
