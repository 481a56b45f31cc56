"""Chained linear imputation and the Bayesian ridge regression used to fit it.

Matrices have an intercept column followed by centred values, with NaN for missing values. A *step*
is a column index and the weights that predict that column from all the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from siftwood.kernels.arrays import positions_by_value

ImputationStep = tuple[int, Sequence[float]]

# Shape and rate of the Gamma priors on both precisions, and the stopping criteria for estimating them.
_PRIOR = 1e-6
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-3


def compress_by_missing_pattern(rows: np.ndarray) -> np.ndarray:
    """Compress ``rows`` while preserving the cross products within each missing-value pattern.

    Within a pattern, imputation applies the same linear map to every row, so a regression on the
    imputed data gives the same result on the compressed rows.
    """
    missing_mask = np.isnan(rows)
    packed = np.packbits(missing_mask, axis=1)
    _, pattern, sizes = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    is_compressible = sizes[pattern] > rows.shape[1]
    parts = [rows[~is_compressible]]
    compressible_rows = rows[is_compressible]
    for _, row_indices in positions_by_value(pattern[is_compressible]):
        is_observed = ~np.isnan(compressible_rows[row_indices[0]])
        compressed_rows = np.full(
            (np.count_nonzero(is_observed), rows.shape[1]), np.nan
        )
        compressed_rows[:, is_observed] = np.linalg.qr(
            compressible_rows[row_indices][:, is_observed], mode="r"
        )
        parts.append(compressed_rows)
    return np.concatenate(parts)


def apply_imputation_steps(
    imputed: np.ndarray, missing_mask: np.ndarray, steps: Iterable[ImputationStep]
) -> np.ndarray:
    """Apply the imputation steps in place to the entries flagged in ``missing_mask``."""
    for column, weights in steps:
        missing_rows = np.flatnonzero(missing_mask[:, column])
        imputed[missing_rows, column] = (imputed[missing_rows] * weights).sum(axis=1)
    return imputed


def cross_products(
    imputed: np.ndarray, missing_mask: np.ndarray, column: int
) -> np.ndarray:
    """Return the Gram matrix of all columns over the rows where ``column`` was observed."""
    observed = imputed[~missing_mask[:, column]]
    return observed.T @ observed


def fit_bayesian_ridge(gram: np.ndarray, column: int) -> np.ndarray:
    """Fit weights to predict ``column``, using the ridge penalty that maximises the evidence (MacKay 1992)."""
    n_samples = gram[0, 0]
    means = gram[0] / n_samples
    scatter = gram - n_samples * np.outer(means, means)
    predictors = [idx for idx in range(1, len(gram)) if idx != column]
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[np.ix_(predictors, predictors)])
    is_nonzero = (
        eigenvalues
        > eigenvalues.max(initial=0.0) * len(predictors) * np.finfo(float).eps
    )
    eigenvalues = eigenvalues[is_nonzero]
    eigenvectors = eigenvectors[:, is_nonzero]
    projected_xty = eigenvectors.T @ scatter[predictors, column]
    total_ss = max(scatter[column, column], 0.0)

    penalty = total_ss / n_samples + np.finfo(float).eps
    prev_coefs = None
    for _ in range(_MAX_ITERATIONS):
        coefs = projected_xty / (eigenvalues + penalty)
        residual_ss = max(
            total_ss - coefs @ (2 * projected_xty - eigenvalues * coefs), 0.0
        )
        effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
        coef_precision = (effective_dof + 2 * _PRIOR) / (coefs @ coefs + 2 * _PRIOR)
        noise_precision = (n_samples - effective_dof + 2 * _PRIOR) / (
            residual_ss + 2 * _PRIOR
        )
        penalty = coef_precision / noise_precision
        if (
            prev_coefs is not None
            and np.abs(eigenvectors @ (coefs - prev_coefs)).sum()
            < _CONVERGENCE_TOLERANCE
        ):
            break
        prev_coefs = coefs

    weights = np.zeros(len(gram))
    weights[predictors] = eigenvectors @ (projected_xty / (eigenvalues + penalty))
    weights[0] = means[column] - weights @ means
    return weights
