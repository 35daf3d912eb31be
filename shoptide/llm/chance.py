"""Probability functions for calibrating the recall of the randomized joins."""

import math

import numpy as np

# Evenly spaced grid of absolute standard normal values, truncated where the tail is negligible.
_HALF_NORMAL_GRID = np.arange(0.0025, 6, 0.005)


def binomial_pmf(num_trials: int, success_prob: float) -> np.ndarray:
    """Return the binomial probabilities of 0 through `num_trials` successes."""
    successes = np.arange(num_trials + 1)
    coefficients = np.array([float(math.comb(num_trials, k)) for k in successes])
    return (
        coefficients
        * success_prob**successes
        * (1 - success_prob) ** (num_trials - successes)
    )


def binomial_lower_bound(num_trials: int, success_prob: float, alpha: float) -> int:
    """Return the largest k such that P(successes < k) is at most `alpha`."""
    return int(
        np.searchsorted(
            np.cumsum(binomial_pmf(num_trials, success_prob)), alpha, side="right"
        )
    )


def cross_polytope_collision_probability(num_axes: int, cosine: float) -> float:
    """Return the cross-polytope LSH collision probability for a given `cosine` similarity.

    Two vectors collide if their largest absolute projections have the same axis and sign. Their
    projections onto each Gaussian axis are correlated normal variables, regardless of dimension.
    Ties on the integration grid do not count as collisions.
    """
    x = _HALF_NORMAL_GRID[:, None]
    y = _HALF_NORMAL_GRID
    same_sign, opposite_sign = (
        np.exp((sign * cosine * x * y - (x**2 + y**2) / 2) / (1 - cosine**2))
        for sign in (1, -1)
    )
    cumulative_mass = (same_sign + opposite_sign).cumsum(axis=0).cumsum(axis=1)
    prob_both_smaller = (
        np.pad(cumulative_mass, (1, 0))[:-1, :-1] / cumulative_mass[-1, -1]
    )
    return (
        num_axes
        * (same_sign * prob_both_smaller ** (num_axes - 1)).sum()
        / cumulative_mass[-1, -1]
    )
