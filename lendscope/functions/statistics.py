"""Aggregates over finite doubles that avoid overflow and report no spurious variance for constant input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, as_column, clamp

# Squaring overflows not far above _HUGE, so groups with larger magnitudes are scaled down by _HUGE_UNIT.
_HUGE = 1e140
_HUGE_UNIT = 2.0**600
_NEGLIGIBLE_BESIDE_HUGE = 1e100


def _with_overflow_scaling(
    value: ColumnOrName, agg_func: Callable[[Column, float], Column]
) -> Column:
    value = as_column(value)
    scaled = F.when(
        F.abs(value) > _NEGLIGIBLE_BESIDE_HUGE, value * (1 / _HUGE_UNIT)
    ).otherwise(value * 0)
    needs_scaling = (F.max(value) > _HUGE) | (F.min(value) < -_HUGE)
    return F.when(needs_scaling, agg_func(scaled, _HUGE_UNIT)).otherwise(
        agg_func(value, 1.0)
    )


def is_constant(value: ColumnOrName) -> Column:
    """Check whether all values are equal. Variance is unreliable: merging partial aggregates adds rounding error."""
    return F.min(value) == F.max(value)


def mean(value: ColumnOrName) -> Column:
    """Return the mean, or null if there are no values."""
    return (
        _with_overflow_scaling(
            value, lambda scaled, scale_factor: F.avg(scaled) * scale_factor
        )
        + 0.0
    )


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation, or null if there are fewer than two values."""
    stddev = _with_overflow_scaling(
        value, lambda scaled, scale_factor: F.stddev_samp(scaled) * scale_factor
    )
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(stddev)


def correlation(value: ColumnOrName, label: Column) -> Column:
    """Return the Pearson correlation with a label of moderate magnitude, or null if either input is constant."""

    def pearson(scaled: Column, _: float) -> Column:
        return F.try_divide(
            F.covar_pop(scaled, label), F.stddev_pop(scaled) * F.stddev_pop(label)
        )

    return F.when(
        ~is_constant(value) & ~is_constant(label),
        clamp(_with_overflow_scaling(value, pearson), -1.0, 1.0),
    )
