"""Safe arithmetic that returns null instead of raising errors or propagating NaN and infinity."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinity with null and negative zero with zero."""
    number = as_column(value).cast("double")
    return F.when(is_finite(number), number + 0.0)


def safe_ratio(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or null if the divisor is 0 or if an input or the result isn't finite."""
    return finite_or_null(F.try_divide(numerator, finite_or_null(divisor)))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the count ``part`` as a percentage of the count ``total``, rounded half up to two decimals.

    Rounding uses integer arithmetic, because floating-point error can round an exact half the wrong way.
    """
    part, total = as_column(part), as_column(total)
    return F.when(total > 0, integer_divide(part * 20_000 + total, total * 2) / 100)


def clamp(value: ColumnOrName, low: float, high: float = math.inf) -> Column:
    """Clamp the value to ``[low, high]``. Null and NaN return null, whereas ``least`` alone would return a bound."""
    value = as_column(value)
    return F.when(
        value <= math.inf, F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum one or more column expressions from left to right."""
    return reduce(add, columns)


def bucket(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the value's zero-based bucket index for ascending ``edges``, or null if it is in no bucket.

    Each bucket includes its lower edge; the last one also includes its upper edge.
    """
    value = as_column(value)
    bucket_index = F.when(value < edges[0], None)
    for index, upper in enumerate(edges[1:-1]):
        bucket_index = bucket_index.when(value < upper, index)
    return bucket_index.when(value <= edges[-1], len(edges) - 2)


def one_hot(index: ColumnOrName, size: int) -> Column:
    """One-hot encode ``index`` as an array of ``size`` doubles: all zeros if it equals ``size``, null if it is null."""
    zeros = F.array_repeat(F.lit(0.0), size)
    # Spark constant-folds the padded array, so the only per-row cost is copying the slice.
    return F.slice(
        F.concat(zeros, F.array(F.lit(1.0)), zeros), size + 1 - as_column(index), size
    )
