"""Means, standard deviations and z-scores of integers, computed from exact sums.

Floating-point aggregates depend on partition merge order, so a count exactly at a threshold could fall on
either side of it. Exact sums make the result deterministic. ``n`` is the number of values, ``total`` is
their sum and ``scatter`` is ``n`` times the sum of their squared deviations.
"""

from __future__ import annotations


def square(value: str) -> str:
    """Return the exact square as a decimal with enough precision to be summed."""
    return f"(CAST({value} AS DECIMAL(18, 0)) * CAST({value} AS DECIMAL(18, 0)))"


def scaled_variance(n: str, total: str, sum_of_squares: str) -> str:
    """Compute ``scatter`` (population variance times ``n`` squared) from the sum and the sum of squares."""
    return f"CAST(({n}) * ({sum_of_squares}) - {square(total)} AS DOUBLE)"


def z_score(
    value: str, n: str = "n", total: str = "total", scatter: str = "scatter"
) -> str:
    """Compute the z-score using the sample standard deviation: null if ``n`` < 2, or 0 if all values are equal."""
    deviation = f"(CAST({n} AS DOUBLE) * {value} - {total})"
    return f"""CASE WHEN {n} < 2 THEN NULL WHEN {scatter} = 0 THEN 0D
        ELSE sign({deviation}) * sqrt({deviation} * {deviation} * ({n} - 1) / ({n} * {scatter})) END"""


def exceeds_threshold(score: str, threshold: float | str) -> str:
    """Check whether the absolute z-score strictly exceeds the threshold; false for a null score."""
    return f"coalesce(abs({score}) > {threshold}, false)"


def standard_scale(n: str, scatter: str) -> str:
    """Return the divisor for standardizing a feature: its population standard deviation, or 1 if it is constant."""
    return f"IF({scatter} = 0, 1D, sqrt({scatter}) / {n})"
