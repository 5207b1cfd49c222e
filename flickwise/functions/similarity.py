"""Similarity measures over the user-overlap counts of a movie pair.

Each measure maps ``(k, na, nb, n)`` -- users of both movies, users of each
movie, and all users -- to a column. ``item_similarity`` accepts any function
of that shape, so another measure is a few lines of column arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Similarities are quantized to millionths; the integer weight is what ranks.
SCALE = 1_000_000


def x_ln_x(x: Column) -> Column:
    """x * ln(x) with the limit value 0 at x = 0."""
    return x * F.ln(F.greatest(x, F.lit(1.0)))


def log_likelihood_ratio(k: Column, na: Column, nb: Column, n: Column) -> Column:
    """Dunning's log-likelihood ratio (G statistic) of a 2x2 contingency table.

    Cells: both = k, first only = na - k, second only = nb - k,
    neither = n - na - nb + k. The counts are ordered so that the smaller
    margin comes first, which makes (a, b) and (b, a) bit-identical; the
    statistic is exactly 0 when the pair is independent (k * n == na * nb).
    """
    k, n = k.cast("double"), n.cast("double")
    lo = F.least(na, nb).cast("double")
    hi = F.greatest(na, nb).cast("double")
    total = (x_ln_x(k) + x_ln_x(lo - k) + x_ln_x(hi - k) + x_ln_x(n - lo - hi + k) + x_ln_x(n)
             - x_ln_x(lo) - x_ln_x(n - lo) - x_ln_x(hi) - x_ln_x(n - hi))
    llr = F.greatest(F.lit(0.0), F.lit(2.0) * total)
    return F.when(k * n == lo * hi, F.lit(0.0)).otherwise(llr)


def quantize(numerator: Column, denominator: Column) -> Column:
    """Integer weight of numerator / denominator in millionths, rounded half up.

    Computed as floor(1e6 * numerator / denominator + 0.5), in that order.
    """
    return F.floor(F.lit(float(SCALE)) * numerator / denominator + F.lit(0.5)).cast("bigint")


def llr_to_weight(llr: Column) -> Column:
    """Log-likelihood similarity llr / (1 + llr) as an integer weight."""
    return quantize(llr, F.lit(1.0) + llr)


def llr_weight(k: Column, na: Column, nb: Column, n: Column) -> Column:
    """Log-likelihood similarity of the overlap counts as an integer weight."""
    return llr_to_weight(log_likelihood_ratio(k, na, nb, n))


def jaccard_weight(k: Column, na: Column, nb: Column, n: Column) -> Column:
    """Jaccard overlap k / (na + nb - k) as an integer weight."""
    return quantize(k.cast("double"), (na + nb - k).cast("double"))


def cooccurrence_weight(k: Column, na: Column, nb: Column, n: Column) -> Column:
    """Plain co-occurrence: the number of shared users."""
    return k.cast("bigint")


MEASURES = {
    "loglikelihood": llr_weight,
    "jaccard": jaccard_weight,
    "cooccurrence": cooccurrence_weight,
}


# Up to this many users, x ln x is looked up: a table of them takes 32 MB at most.
LOOKED_UP = 4_000_000


def estimated_llr_weight(n: int) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """``llr_weight`` of ``n`` users in NumPy before it is cut to a whole number, and how far its logarithms may put it off."""
    exact = lambda x: x * np.log(np.maximum(x, 1.0))
    table = exact(np.arange(n + 2.0)) if n <= LOOKED_UP else None
    f = exact if table is None else lambda x: table.take(x, mode="clip")  # no count is more than one above n

    def weight(k: np.ndarray, na: np.ndarray, nb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        llr = 2 * (f(k) + f(na - k) + f(nb - k) + f(n - na - nb + k) + exact(n) - f(na) - f(n - na) - f(nb) - f(n - nb))
        llr = np.where(k * float(n) == na * nb.astype(np.float64), 0.0, np.maximum(llr, 0.0))
        return SCALE * llr / (1 + llr) + 0.5, SCALE * 64 * np.spacing(exact(n) + 1) / (1 + llr) ** 2

    return weight


# The measures for choosing pairs inside tasks: the weight before it is cut to a whole number, and its possible error.
ESTIMATES = {
    "loglikelihood": estimated_llr_weight,
    "jaccard": lambda n: lambda k, na, nb: (SCALE * k.astype(np.float64) / (na + nb - k) + 0.5, 0.0),
    "cooccurrence": lambda n: lambda k, na, nb: (k, 0.0),
}
