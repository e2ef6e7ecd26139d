"""Outlier and sentinel value detection based on the interquartile range (IQR)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import percent
from lendscope.operators.columns import replace_positions_with_names, unpivot_numeric
from lendscope.operators.joins import LookupTable
from lendscope.operators.quantiles import (
    quantile_agg,
    compute_quartiles,
    rank_distinct_values,
)


def _is_iqr_outlier(value_col: str, iqr_multiplier: float) -> Column:
    q1, q3 = F.col("q1"), F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return (F.col(value_col) < q1 - margin) | (F.col(value_col) > q3 + margin)


def outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, iqr_multiplier: float = 3
) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` IQRs below their group's ``q1`` or above its ``q3``."""
    non_null_df = df.where(F.isnotnull(value_col))
    quartiles = compute_quartiles(non_null_df, keys, value_col).drop("median")
    return (
        LookupTable(quartiles, keys)
        .attach(non_null_df)
        .where(_is_iqr_outlier(value_col, iqr_multiplier))
    )


def find_sentinel_values(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = 10,
    frequency_denominator: int = 1000,
) -> DataFrame:
    """Find likely missing-value sentinels: IQR outliers with a frequency of at least ``1 / frequency_denominator``.

    Columns with an IQR of zero, such as rare flags, are skipped.
    """
    frequent_value = F.when(
        F.col("n") * frequency_denominator >= F.col("n_total"),
        F.struct(
            F.col("value").alias("sentinel"),
            "n",
            percent("n", "n_total").alias("percentage"),
        ),
    )
    column_stats = (
        rank_distinct_values(unpivot_numeric(df, columns), ["position"], "value")
        .groupBy("position")
        .agg(
            quantile_agg(1, 4, "value").alias("q1"),
            quantile_agg(3, 4, "value").alias("q3"),
            # The list is bounded: at most `frequency_denominator` values can meet the threshold.
            F.collect_list(frequent_value).alias("frequent"),
        )
    )
    candidates = column_stats.where(F.col("q1") < F.col("q3")).select(
        "position", F.inline("frequent"), "q1", "q3"
    )
    return replace_positions_with_names(
        candidates.where(_is_iqr_outlier("sentinel", iqr_multiplier)), columns
    )
