"""Measures of association between columns and the ``target`` label, and between pairs of columns."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import clamp
from lendscope.functions.statistics import correlation
from lendscope.operators.batches import reduce_batches
from lendscope.operators.columns import complete_column_summary, unpivot_numeric
from lendscope.operators.moments import as_matrix, merge_moments, compute_moments
from lendscope.operators.rates import count_defaults_by_category, overall_default_rate
from lendscope.sources.tables import create_local_dataframe


def chi_square(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``chi_square`` and ``cramers_v`` for each string column against a 0/1 target.

    With two classes, both cells of a category deviate from their expected counts by the same amount, so
    one term per category covers the whole contingency table, including empty cells.
    """
    counts_df = count_defaults_by_category(df, columns)
    expected = F.col("n") * F.col("rate")
    term = F.try_divide(
        (F.col("defaults") - expected) ** 2, expected * (1 - F.col("rate"))
    )
    statistic = F.when(F.count("*") > 1, F.sum(term))
    stats_df = (
        counts_df.withColumn("rate", overall_default_rate(counts_df))
        .groupBy("position")
        .agg(
            F.count("*").alias("n_categories"),
            statistic.alias("chi_square"),
            clamp(F.sqrt(statistic / F.sum("n")), 0.0, 1.0).alias("cramers_v"),
        )
    )
    return complete_column_summary(stats_df, columns, ["n_categories"])


def compute_target_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the target ``correlation`` and ``target_stddev`` over each numeric column's ``n`` finite values."""
    target = F.col("target").cast("double")
    stats_df = (
        unpivot_numeric(df, columns, ["target"])
        .groupBy("position")
        .agg(
            F.count("*").alias("n"),
            correlation("value", target).alias("correlation"),
            F.stddev_pop(target).alias("target_stddev"),
        )
    )
    return complete_column_summary(stats_df, columns, ["n"], "feature")


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise Pearson ``correlation`` in one scan; null where either column is constant.

    The columns must contain only finite numbers.
    """
    names = sorted(columns)
    numeric_df = df.select(*(F.col(name).cast("double") for name in names))
    empty_moments = (0, np.zeros((len(names), len(names))))
    n, *_, comoments = (
        reduce_batches(
            numeric_df,
            lambda batch: compute_moments(as_matrix(batch, names)),
            merge_moments,
        )
        or empty_moments
    )

    norms = np.sqrt(np.diag(comoments))
    with np.errstate(divide="ignore", invalid="ignore"):
        matrix = comoments / np.outer(norms, norms)
    pairs = (
        (
            names[a],
            names[b],
            n,
            float(np.clip(matrix[a, b], -1, 1)) if np.isfinite(matrix[a, b]) else None,
        )
        for a, b in combinations(range(len(names)), 2)
    )
    return create_local_dataframe(
        df.sparkSession,
        pairs,
        "feature_a STRING, feature_b STRING, n BIGINT, correlation DOUBLE",
    )
