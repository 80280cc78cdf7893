"""Gamma-family special functions and Dirichlet utilities for NumPy arrays of positive values.

The three special functions shift their argument by six using the standard recurrence, then apply the asymptotic series,
which is accurate to about 1e-11 in that range.
"""

import numpy as np


def digamma(x: np.ndarray) -> np.ndarray:
    pair_product = x * (x + 5)
    shifted = x + 6
    f = 1 / (shifted * shifted)
    series = f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (2 * x + 5)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )


def trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    f = 1 / (shifted * shifted)
    series = f * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f * (1 / 30 - f * 5 / 66))))
    return (1 + series) / shifted + f / 2 + sum(1 / (x + i) ** 2 for i in range(6))


def log_gamma(x: np.ndarray) -> np.ndarray:
    pair_product = x * (x + 5)
    shifted = x + 6
    f = 1 / (shifted * shifted)
    series = (
        1 / 12 - f * (1 / 360 - f * (1 / 1260 - f * (1 / 1680 - f / 1188)))
    ) / shifted
    stirling = (
        (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series
    )
    return (
        stirling
        - np.log(pair_product)
        - np.log((pair_product + 4) * (pair_product + 6))
    )


def dirichlet_expectation(parameters: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute E[ln p] for Dirichlet distributions with parameters along ``axis``."""
    return digamma(parameters) - digamma(parameters.sum(axis=axis, keepdims=True))


def dirichlet_kl_divergence(parameters: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute KL(Dirichlet(row) || Dirichlet(prior)) for each row of ``parameters``."""
    log_norms = log_gamma(parameters.sum(axis=-1)) - log_gamma(parameters).sum(axis=-1)
    prior_log_norm = log_gamma(prior.sum()) - log_gamma(prior).sum()
    return (
        log_norms
        - prior_log_norm
        + ((parameters - prior) * dirichlet_expectation(parameters)).sum(axis=-1)
    )


def newton_step(alpha: np.ndarray, mean_log_shares: np.ndarray) -> np.ndarray:
    """Compute the Newton step from ``alpha`` towards the maximum-likelihood Dirichlet for ``mean_log_shares``.

    The Hessian is a diagonal matrix plus a constant, so it has a closed-form inverse (Minka, "Estimating a Dirichlet
    distribution", 2000).
    """
    gradient = mean_log_shares - dirichlet_expectation(alpha)
    curvature = trigamma(alpha)
    offset = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / trigamma(alpha.sum())
    )
    return (gradient - offset) / curvature


def fit_dirichlet_mle(
    mean_shares: np.ndarray, mean_log_shares: np.ndarray
) -> np.ndarray:
    """Fit a maximum-likelihood Dirichlet from the mean and mean log of share vectors, which must not all be equal."""
    dispersion = (mean_shares * (np.log(mean_shares) - mean_log_shares)).sum()
    alpha = mean_shares * (len(mean_shares) - 1) / (2 * max(dispersion, 1e-12))
    for _ in range(200):
        step = newton_step(alpha, mean_log_shares)
        while (alpha + step <= 0).any():
            step /= 2
        alpha = alpha + step
        if np.abs(step / alpha).max() < 1e-12:
            break
    return alpha
