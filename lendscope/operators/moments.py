"""Mergeable moments for computing means, variances and correlations over Arrow batches.

A constant column has exactly zero variance regardless of partitioning, and finite inputs never overflow.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# (row count, power-of-two scale per column, column means, co-moment matrix). The means and the
# co-moments (sums of products of deviations from the means) are in scaled units.
Moments = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float64 matrix of shape (columns, rows)."""
    return np.array(
        [batch.column(name).to_numpy(zero_copy_only=False) for name in columns],
        np.float64,
    )


def compute_moments(values: np.ndarray) -> Moments:
    """Compute the moments of ``values``, which must be finite and have shape (columns, rows)."""
    scales = np.ldexp(0.5, np.frexp(np.abs(values).max(axis=1, initial=1))[1])
    scaled = values / scales[:, None]
    means = scaled[:, 0] + (scaled - scaled[:, :1]).mean(axis=1)
    deviations = scaled - means[:, None]
    return values.shape[1], scales, means, deviations @ deviations.T


def _rescale_moments(
    moments: Moments, target_scales: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    n, source_scales, means, comoments = moments
    factors = source_scales / target_scales
    return n, means * factors, comoments * np.outer(factors, factors)


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge two partial results into the moments of their combined rows."""
    scales = np.maximum(left[1], right[1])
    (left_n, left_means, left_comoments), (right_n, right_means, right_comoments) = (
        _rescale_moments(m, scales) for m in (left, right)
    )
    n = left_n + right_n
    delta = right_means - left_means
    correction = np.outer(delta, delta) * (left_n * right_n / n)
    return (
        n,
        scales,
        left_means + delta * (right_n / n),
        left_comoments + right_comoments + correction,
    )
