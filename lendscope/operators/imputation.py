"""Median and mode imputation, for callers that prefer an approximate score to no score."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.defects import is_false_or_null
from lendscope.functions.numeric import is_finite
from lendscope.functions.sql_text import constant
from lendscope.operators.columns import unpivot_columns, unpivot_numeric
from lendscope.operators.quantiles import quantile_agg, rank_distinct_values


def compute_fill_values(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> dict[str, float | str]:
    """Return the lower median of each numeric column and the mode of each string column.

    Ties for the mode go to the value that sorts first. Columns with no values are omitted.
    """
    ranked = rank_distinct_values(
        unpivot_numeric(df, numeric_cols), ["position"], "value"
    )
    medians = ranked.groupBy("position").agg(quantile_agg(1, 2, "value"))
    counts = (
        unpivot_columns(df, string_cols)
        .where(F.isnotnull("value"))
        .groupBy("position", "value")
        .count()
    )
    modes = counts.groupBy("position").agg(
        F.min(F.struct(-F.col("count"), "value"))["value"]
    )
    return {
        names[position]: value
        for names, stats_df in ((numeric_cols, medians), (string_cols, modes))
        for position, value in stats_df.collect()
    }


def impute_incomplete_rows(
    df: DataFrame, fill_values: Mapping[str, float | str]
) -> DataFrame:
    """Replace null, NaN and infinite values with ``fill_values`` and return only the affected rows.

    The added ``filled`` column lists the columns imputed in each row.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name in fill_values}
    missing_flags = {
        name: is_false_or_null(is_finite(name)) if dtype == "double" else F.isnull(name)
        for name, dtype in dtypes.items()
    }
    imputed_cols = {
        name: F.when(
            is_missing, constant(fill_values[name]).cast(dtypes[name])
        ).otherwise(F.col(name))
        for name, is_missing in missing_flags.items()
    }
    imputed_names = F.concat_ws(
        ",", *(F.when(is_missing, name) for name, is_missing in missing_flags.items())
    )
    return df.where(reduce(or_, missing_flags.values(), F.lit(False))).withColumns(
        {"filled": imputed_names, **imputed_cols}
    )
