"""Exact quantiles and equal-frequency bands per group, without a full sort.

A group of m values is split into ``num_bands`` bands by its quantiles: the values at ascending ranks
ceil(k * m / num_bands) for k from 1 to num_bands - 1. No interpolation is applied.

The first scan bounds each quantile using a sketch with a guaranteed rank error. The second scan counts each
distinct value within those bounds, and treats each interval outside them as a single bucket. Only these counts
are shuffled (about 0.5% of the distinct values per quantile), and they determine the quantiles exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, as_column, integer_divide
from lendscope.functions.sql_text import constant, identifier
from lendscope.operators.joins import LookupTable, join_null_safe
from lendscope.operators.running import running_totals
from lendscope.operators.skew import grouped_for_sketches

_SKETCH_ACCURACY = 1000
# Twice the sketch's maximum rank error, so the bounds always contain the exact quantile.
_QUANTILE_BOUND_MARGIN = 2 / _SKETCH_ACCURACY


def _estimate_quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bands: int,
    *aggregates: Column,
) -> LookupTable:
    """Compute each group's ``aggregates`` and quantile bounds ``_low_<k>`` and ``_high_<k>`` (first scan)."""
    quantile_indices = range(num_bands - 1)
    percentiles = [
        min(max((k + 1) / num_bands + sign * _QUANTILE_BOUND_MARGIN, 0.0), 1.0)
        for k in quantile_indices
        for sign in (-1, 1)
    ]
    bound_names = [f"_{side}_{k}" for k in quantile_indices for side in ("low", "high")]
    sketch = F.percentile_approx(
        value_col, constant(percentiles), _SKETCH_ACCURACY
    ).alias("_edges")
    bound_exprs = (
        f"_edges[{index}] AS {name}" for index, name in enumerate(bound_names)
    )
    approx_quantiles = grouped_for_sketches(df, *keys).agg(sketch, *aggregates)
    return LookupTable(
        approx_quantiles.selectExpr("*", *bound_exprs).drop("_edges"), keys
    )


def _cells(
    df: DataFrame,
    bounds: LookupTable,
    value_col: str,
    num_bands: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate values into the buckets described in ``build_ranked_buckets`` (second scan)."""
    keys, with_bounds = bounds.keys, bounds.attach(df)
    quantile_indices = range(num_bands - 1)
    quoted_col = identifier(value_col)
    in_bounds = F.expr(
        " OR ".join(
            f"{quoted_col} BETWEEN _low_{k} AND _high_{k}" for k in quantile_indices
        )
    )
    interval_index = F.expr(
        " + ".join(f"int({quoted_col} > _high_{k})" for k in quantile_indices)
    )
    buckets = with_bounds.groupBy(
        *keys,
        interval_index.alias("_stretch"),
        F.when(in_bounds, F.col(value_col)).alias("_single"),
    ).agg(
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.count("*").alias("n"),
        *aggregates,
    )
    ranked = running_totals(
        buckets.drop("_stretch", "_single"), keys, [F.asc("min_value")], ["n"]
    )

    # If the sketch ever exceeds its error bound, fail the job rather than return an inexact quantile.
    band_after = F.least(
        band(F.col("n_before") + F.col("n"), "n_total", num_bands), F.lit(num_bands)
    )
    is_exact = (F.col("min_value") == F.col("max_value")) | (
        band_after == band("n_before", "n_total", num_bands)
    )
    return ranked.where(
        F.assert_true(is_exact, "A quantile lies outside its bracket.").isNull()
    )


def build_ranked_buckets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_bands: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each group's values into ordered buckets, with every quantile value in its own bucket.

    Each bucket has ``min_value``, ``max_value``, ``n``, ``n_before``, ``n_total`` and the ``aggregates``.
    ``value_col`` must not contain null or NaN.
    """
    return _cells(
        df,
        _estimate_quantile_bounds(df, keys, value_col, num_bands),
        value_col,
        num_bands,
        *aggregates,
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``n``, ``n_before`` and ``n_total``, in a single scan."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    return running_totals(counts, keys, [F.asc(value_col)], ["n"])


def quantile_agg(k: int, num_bands: int, value_col: str = "min_value") -> Column:
    """Return an aggregate for the ``k``-th quantile over ranked buckets or ``rank_distinct_values`` output."""
    reaches_rank = (F.col("n_before") + F.col("n")) * num_bands >= F.col("n_total") * k
    return F.min(F.when(reaches_rank, F.col(value_col)))


def band(n_before: ColumnOrName, n_total: ColumnOrName, num_bands: int) -> Column:
    """Return the 1-based equal-frequency band of a value that ranks strictly after ``n_before`` of ``n_total`` values."""
    return (integer_divide(as_column(n_before) * num_bands, n_total) + 1).cast("int")


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Compute evenly spaced quantiles per group as ``output_cols``, plus any ``aggregates`` without an extra scan."""
    num_bands = len(output_cols) + 1
    bounds = _estimate_quantile_bounds(df, keys, value_col, num_bands, *aggregates)
    buckets = _cells(df.select(*keys, value_col), bounds, value_col, num_bands)
    quantiles = buckets.groupBy(*keys).agg(
        *(
            quantile_agg(k, num_bands).alias(name)
            for k, name in enumerate(output_cols, start=1)
        )
    )
    if not aggregates:
        return quantiles
    key_and_agg_cols = bounds.table.columns[: len(keys) + len(aggregates)]
    return join_null_safe(bounds.table.select(*key_and_agg_cols), quantiles, keys)


def compute_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute the exact ``q1``, ``median`` and ``q3`` per group, plus any ``aggregates``."""
    return compute_exact_quantiles(
        df, keys, value_col, ["q1", "median", "q3"], *aggregates
    )
