"""Data profiling for any table: frequencies, missing values, summary statistics and crosstabs."""

import string
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendscope.functions.numeric import (
    ColumnOrName,
    sum_columns,
    finite_or_null,
    percent,
    rounded_percent,
)
from lendscope.functions.sql_text import (
    constant,
    array_from_template,
    identifier,
    literal,
)
from lendscope.functions.statistics import mean, sample_stddev
from lendscope.operators.columns import (
    complete_column_summary,
    unpivot_columns,
    unpivot_numeric,
)
from lendscope.operators.joins import join_null_safe
from lendscope.sources.tables import create_local_dataframe

_MASK_BITS = 63


def grand_total(counts: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all rows as a scalar subquery.

    The subquery reuses the shuffle that produced ``counts`` and avoids moving all rows to a single partition.
    """
    return counts.agg(F.sum(column)).scalar()


def compute_share_of_total(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Compute the row count ``n`` and its ``percentage`` of all rows for each combination of ``keys``."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return counts.withColumn("percentage", percent("n", grand_total(counts, "n")))


def compute_class_shares(df: DataFrame, key: str, label_col: str) -> DataFrame:
    """Compute ``n``, ``pct_of_key``, ``pct_of_class`` and ``pct_of_all`` per ``key`` and class."""
    counts = df.groupBy(key, label_col).agg(F.count("*").alias("n"))
    class_totals = counts.groupBy(label_col).agg(F.sum("n").alias("class_rows"))
    with_key_totals = counts.withColumn(
        "key_rows", F.sum("n").over(Window.partitionBy(key))
    )
    return join_null_safe(with_key_totals, class_totals, [label_col]).select(
        key,
        label_col,
        "n",
        percent("n", "key_rows").alias("pct_of_key"),
        percent("n", "class_rows").alias("pct_of_class"),
        percent("n", grand_total(class_totals, "class_rows")).alias("pct_of_all"),
    )


def crosstab_counts(
    df: DataFrame, group_col: str, pivot_col: str, values: Sequence
) -> DataFrame:
    """Count rows per ``group_col``, pivoted on the given ``values`` of ``pivot_col``. Empty cells are null."""
    return df.groupBy(group_col).pivot(pivot_col, list(values)).count()


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count ``n_null`` along with the total row count ``n_rows``."""
    null_counts = F.map_from_arrays(
        constant(columns), array_from_template("count(*) - count({0})", columns)
    )
    totals = df.agg(F.count("*").alias("n_rows"), null_counts.alias("nulls"))
    return totals.select(F.explode("nulls").alias("field", "n_null"), "n_rows")


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_null`` and ``pct_null`` (rounded to two decimals) for each column."""
    pct_null = rounded_percent("n_null", "n_rows").alias("pct_null")
    return count_nulls(df, columns).select("field", "n_null", pct_null)


def count_null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per null ``pattern``, the exact set of columns that are null in a row."""
    # Group by bitmask, so only the few distinct masks have to be decoded into column names.
    cols_by_mask = {
        f"_mask_{index}": batch
        for index, batch in enumerate(batched(columns, _MASK_BITS))
    }
    masks, name_exprs = [], []
    for mask_col, batch in cols_by_mask.items():
        bit_exprs = (
            f"shiftleft(bigint({identifier(name)} IS NULL), {bit})"
            for bit, name in enumerate(batch)
        )
        masks.append(F.expr(" | ".join(bit_exprs)).alias(mask_col))
        name_exprs += [
            f"if(getbit({mask_col}, {bit}) = 1, {literal(name)}, NULL)"
            for bit, name in enumerate(batch)
        ]
    pattern = F.expr(f"concat_ws(',', {', '.join(name_exprs)})").alias("pattern")
    n_fields = sum_columns(map(F.bit_count, cols_by_mask)).alias("n_fields")
    return compute_share_of_total(df, masks).select(
        pattern, n_fields, "n", "percentage"
    )


def summary_stat_aggs(value_col: ColumnOrName) -> list[Column]:
    """Return aggregates for ``n``, ``mean``, sample ``stddev``, ``min_value`` and ``max_value``, ignoring nulls."""
    return [
        F.count(value_col).alias("n"),
        mean(value_col).alias("mean"),
        sample_stddev(value_col).alias("stddev"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
    ]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``summary_stat_aggs`` over each numeric column's finite values, keeping the results numeric."""
    statistics = (
        unpivot_numeric(df, columns)
        .groupBy("position")
        .agg(*summary_stat_aggs("value"))
    )
    return complete_column_summary(statistics, columns, ["n"])


def profile_table(df: DataFrame) -> DataFrame:
    """Combine ``profile_nulls`` for all columns and ``describe`` for numeric columns in a single scan."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    value_structs = F.concat(
        array_from_template(
            "struct({0} IS NULL AS missing, double({0}) AS number)", numeric_cols
        ),
        array_from_template(
            "struct({0} IS NULL AS missing, double(NULL) AS number)", non_numeric_cols
        ),
    )
    n_null = F.count_if("value.missing")
    statistics = (
        unpivot_columns(df, value_structs)
        .withColumn("number", finite_or_null("value.number"))
        .groupBy("position")
        .agg(
            n_null.alias("n_null"),
            rounded_percent(n_null, F.count("*")).alias("pct_null"),
            *summary_stat_aggs("number"),
        )
    )
    return complete_column_summary(
        statistics, numeric_cols + non_numeric_cols, ["n_null", "n"]
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Report the type and the null and non-null counts of each numeric or string column in a single scan.

    Numeric columns also get their min, max and mean; string columns get their total character count.
    """
    spark, (names, dtypes) = df.sparkSession, zip(*df.dtypes)
    numeric_exprs = (
        F.length(name) if dtype == "string" else F.col(name)
        for name, dtype in df.dtypes
    )
    value = F.col("value")
    is_string = F.col("column_type") == "string"
    numeric_aggs = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "mean": mean(value),
    }
    summary = (
        unpivot_columns(
            df, F.array(*(column.cast("double") + 0.0 for column in numeric_exprs))
        )
        .groupBy("position")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count(value).alias("n_values"),
            *(agg.alias(name) for name, agg in numeric_aggs.items()),
            F.sum(value).alias("total"),
        )
    )
    schema_df = create_local_dataframe(
        spark,
        zip(range(len(names)), names, dtypes),
        "position INT, field STRING, column_type STRING",
    )
    full_summary = join_null_safe(schema_df, summary, ["position"], "left").fillna(
        0, ["n_null", "n_values", "total"]
    )
    numeric_stats = {name: F.when(~is_string, F.col(name)) for name in numeric_aggs}
    profile_df = full_summary.withColumns(
        numeric_stats | {"n_chars": F.when(is_string, F.col("total")).cast("bigint")}
    )
    return profile_df.drop("total").withColumnRenamed("position", "field_no")


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: non-null and blank counts, raw and normalized distinct counts, and the mode."""
    value, n = F.col("value"), F.col("count")
    counts = (
        unpivot_columns(df, columns)
        .where(value.isNotNull())
        .groupBy("position", "value")
        .count()
    )
    normalized = F.translate(
        F.trim(value), string.ascii_uppercase, string.ascii_lowercase
    )
    statistics = counts.groupBy("position").agg(
        F.sum(n).alias("n"),
        F.sum(F.when(F.trim(value) == "", n)).alias("n_blank"),
        F.count("*").alias("n_distinct"),
        F.count_distinct(normalized).alias("n_folded"),
        F.min(F.struct(-n, value))["value"].alias("top_value"),
        F.max(n).alias("top_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    return complete_column_summary(
        statistics, columns, ["n", "n_blank", "n_distinct", "n_folded"]
    )
