"""Multi-column aggregation helpers: unpivot, aggregate by position, then map positions back to names.

A single narrow aggregation over unpivoted values scans the table once and compiles to a small loop. A
wide one with several aggregates per column exceeds the limits of whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, is_finite
from lendscope.functions.sql_text import constant, array_from_template
from lendscope.operators.joins import join_null_safe
from lendscope.sources.tables import create_local_dataframe


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str] | Column,
    keep_cols: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``keep_cols`` and the column's ``position`` and ``value``.

    ``columns`` is either the names of columns of the same type or an array expression.
    """
    values = (
        columns if isinstance(columns, Column) else array_from_template("{0}", columns)
    )
    return df.select(*keep_cols, F.posexplode(values).alias("position", "value"))


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric and boolean columns into an array of doubles."""
    return array_from_template("double({0})", columns)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, dropping null, NaN and infinite values."""
    return (
        unpivot_columns(df, to_double_array(columns), keep_cols)
        .where(is_finite("value"))
        .withColumn("value", F.col("value") + 0.0)
    )


def column_name_at(
    columns: Sequence[str], position: ColumnOrName = "position"
) -> Column:
    """Return the name of the unpivoted column at ``position``."""
    return F.get(constant(columns), position)


def replace_positions_with_names(
    unpivoted_df: DataFrame, columns: Sequence[str], name_col: str = "field"
) -> DataFrame:
    """Replace ``position`` with a leading column ``name_col`` containing the original column name."""
    other_cols = [column for column in unpivoted_df.columns if column != "position"]
    return unpivoted_df.select(column_name_at(columns).alias(name_col), *other_cols)


def complete(
    summary_df: DataFrame, key: str, values: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one summary row per key in ``values``. Missing keys get 0 in ``count_cols`` and null elsewhere."""
    keys_df = create_local_dataframe(
        summary_df.sparkSession, [(value,) for value in values], f"{key} STRING"
    )
    # With a plain equi-join, Spark would infer a not-null filter on the key and evaluate it for every input row.
    return join_null_safe(keys_df, summary_df, [key], "left").fillna(
        0, list(count_cols)
    )


def complete_column_summary(
    summary_df: DataFrame,
    columns: Sequence[str],
    count_cols: Sequence[str],
    name_col: str = "field",
) -> DataFrame:
    """Replace positions with names in a per-column summary and add rows for columns that had no values."""
    return complete(
        replace_positions_with_names(summary_df, columns, name_col),
        name_col,
        columns,
        count_cols,
    )
