"""Distribution functions for columns of numbers, for use inside pandas UDFs."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

#: Above this shape the gamma distribution is taken from its cube-root normal approximation,
#: whose error is then below 1e-6.
LARGE_SHAPE = 1e5


def gamma_cdf(x: np.ndarray, shape: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cumulative probability of a gamma distribution.

    The power series of the incomplete gamma function, whose terms are all positive; terms
    are added until none changes a result.
    """
    z = np.maximum(np.asarray(x, float) / scale, 0.0)
    shape = np.asarray(shape, float)
    result = np.zeros(len(z))
    large = shape > LARGE_SHAPE
    if large.any():
        a = shape[large]
        root = (np.cbrt(z[large] / a) - 1 + 1 / (9 * a)) * 3 * np.sqrt(a)
        result[large] = [NormalDist().cdf(v) for v in root]
    usual = np.flatnonzero(~large & (z > 0))
    a, b = shape[usual], z[usual]
    logs = a * np.log(b) - b - np.fromiter((math.lgamma(v + 1) for v in a), float, len(a))
    term, total, n = np.ones(len(a)), np.ones(len(a)), 0
    # Far above the mean the sum would overflow before it ends; the probability is 1 there.
    far = b > a + 40 * np.sqrt(a) + 60
    active = ~far
    while active.any():
        n += 1
        term[active] *= b[active] / (a[active] + n)
        total[active] += term[active]
        active &= term > total * 1e-17
    result[usual] = np.where(far, 1.0, np.minimum(np.exp(logs) * total, 1.0))
    return result


def normal_quantile(p: np.ndarray, limit: float) -> np.ndarray:
    """Standard normal quantile, limited to ``-limit`` to ``limit``."""
    normal = NormalDist()
    low, high = normal.cdf(-limit), normal.cdf(limit)
    return np.array([-limit if v <= low else limit if v >= high else normal.inv_cdf(v) for v in p])
