"""Data drift between a model's training population and a new population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import clamp, is_finite
from lendscope.functions.sql_text import array_from_template
from lendscope.operators.columns import (
    to_double_array,
    complete,
    column_name_at,
    replace_positions_with_names,
    unpivot_columns,
    unpivot_numeric,
)
from lendscope.operators.joins import LookupTable
from lendscope.operators.quantiles import compute_exact_quantiles

# Pseudocount added to both populations in every bin, so PSI stays finite when a bin is empty in one of them.
_SMOOTHING = 0.5


def _count_old_and_new(
    values_df: DataFrame, columns: Sequence[str], bin_expr: Column
) -> DataFrame:
    counts_df = values_df.groupBy("position", bin_expr).agg(
        F.count_if(~F.col("is_new")).alias("n_old"), F.count_if("is_new").alias("n_new")
    )
    return counts_df.select(column_name_at(columns).alias("feature"), "n_old", "n_new")


def _count_discrete_bins(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _count_old_and_new(
        unpivot_columns(
            combined_df, array_from_template("string({0})", columns), ["is_new"]
        ),
        columns,
        F.col("value"),
    )


def _count_decile_bins(
    combined_df: DataFrame, old_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    cut_cols = [f"cut_{k}" for k in range(1, 10)]
    # Safe to broadcast: there is one row per column.
    cuts_df = F.broadcast(
        compute_exact_quantiles(
            unpivot_numeric(old_df, columns), ["position"], "value", cut_cols
        )
    )
    values_df = unpivot_columns(combined_df, to_double_array(columns), ["is_new"]).join(
        cuts_df, "position", "left"
    )
    bin_index = F.expr(" + ".join(f"if(value > {name}, 1, 0)" for name in cut_cols))
    return _count_old_and_new(
        values_df, columns, F.when(is_finite("value"), bin_index).otherwise(-1)
    )


def psi() -> Column:
    """Aggregate the per-bin counts ``n_old`` and ``n_new`` into the population stability index (PSI).

    The result is null if either population is empty. Bins that are empty in both are ignored.
    """
    is_nonempty = F.col("n_old") + F.col("n_new") > 0
    old_count, new_count = (
        F.when(is_nonempty, F.col(count_col) + _SMOOTHING)
        for count_col in ("n_old", "n_new")
    )
    # Each population's shares sum to 1, so the totals cancel out of the logarithm and one aggregation suffices.
    log_ratio = F.log(new_count / old_count)
    index = F.sum(new_count * log_ratio) / F.sum(new_count) - F.sum(
        old_count * log_ratio
    ) / F.sum(old_count)
    return F.when((F.sum("n_old") > 0) & (F.sum("n_new") > 0), clamp(index, 0.0))


def compute_psi(
    old_df: DataFrame,
    new_df: DataFrame,
    discrete_cols: Sequence[str],
    continuous_cols: Sequence[str],
) -> DataFrame:
    """Compute each column's population stability index ``psi`` over its ``n_bins`` bins.

    Discrete columns get one bin per value; continuous columns are binned at the exact deciles of
    ``old_df``. Nulls always get a separate bin.
    """
    columns = [*discrete_cols, *continuous_cols]
    combined_df = old_df.select(*columns, F.lit(False).alias("is_new")).union(
        new_df.select(*columns, F.lit(True))
    )
    counts_df = _count_discrete_bins(combined_df, discrete_cols).union(
        _count_decile_bins(combined_df, old_df, continuous_cols)
    )
    psi_df = counts_df.groupBy("feature").agg(
        F.count("*").alias("n_bins"), psi().alias("psi")
    )
    return complete(psi_df, "feature", columns, ["n_bins"])


def find_unseen_categories(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per new row and string ``field`` whose non-null ``category`` is unseen in ``old_df``."""
    join_keys = ["position", "value"]
    new_values_df = unpivot_columns(new_df, columns, keep_cols).where(
        F.isnotnull("value")
    )
    combined_df = unpivot_columns(
        old_df, columns, [F.lit(True).alias("known")]
    ).unionByName(new_values_df.select(F.lit(False).alias("known"), *join_keys))
    unseen_df = (
        combined_df.groupBy(*join_keys)
        .agg(F.bool_or("known").alias("known"))
        .where(~F.col("known"))
        .select(*join_keys)
    )
    return replace_positions_with_names(
        LookupTable(unseen_df, join_keys)
        .attach(new_values_df)
        .withColumnRenamed("value", "category"),
        columns,
    )
