"""Default rates by segment, using the ``target`` column as the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, as_column, percent
from lendscope.functions.sql_text import array_from_template
from lendscope.operators.columns import (
    replace_positions_with_names,
    complete_column_summary,
    unpivot_columns,
    unpivot_numeric,
)
from lendscope.operators.joins import join_null_safe
from lendscope.operators.quantiles import band, build_ranked_buckets
from lendscope.operators.selection import get_latest_records
from lendscope.schema import REPORT_ORDER


def _default_count_agg() -> Column:
    return F.count_if(F.col("target") == 1).alias("defaults")


def _rollup_count_aggs() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("defaults").alias("defaults")]


def _with_default_pct(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("default_pct", percent("defaults", "n"))


def count_defaults_by_group(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Count the rows (``n``) and ``defaults`` in each group."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"), _default_count_agg())


def overall_default_rate(counts_df: DataFrame) -> Column:
    """Return the overall default rate of a ``count_defaults_by_group`` result as a scalar subquery."""
    return counts_df.agg(F.sum("defaults") / F.sum("n")).scalar()


def compute_event_rate(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Compute each group's row count ``n``, non-null target count ``n_labelled`` and mean target as ``default_pct``."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.count("target").alias("n_labelled"),
        (100 * F.avg("target")).alias("default_pct"),
    )


def count_defaults_by_category(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and defaults per string column ``position`` and ``value``, including nulls."""
    return count_defaults_by_group(
        unpivot_columns(df, columns, ["target"]), ["position", "value"]
    )


def compute_rate_by_category(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the default rate and its ``lift`` over the overall rate per string column and category."""
    counts_df = count_defaults_by_category(df, columns)
    lift = F.try_divide("default_pct", 100 * overall_default_rate(counts_df))
    rates_df = _with_default_pct(counts_df).withColumn("lift", lift)
    return replace_positions_with_names(
        rates_df.withColumnRenamed("value", "category"), columns
    )


def compute_rate_by_missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row counts and default rates for the null and non-null values of each column."""
    class_counts_df = df.groupBy("target").agg(
        F.count("*").alias("n"),
        array_from_template("count({0})", columns).alias("present"),
    )
    n_present = F.col("value")
    n_missing = F.col("n") - F.col("value")
    target = F.col("target")
    rates_df = (
        unpivot_columns(class_counts_df, F.col("present"), ["target", "n"])
        .groupBy("position")
        .agg(
            F.sum(n_missing).alias("n_missing"),
            F.sum(n_present).alias("n_present"),
            percent(F.sum(n_missing * target), F.sum(n_missing)).alias(
                "default_pct_missing"
            ),
            percent(F.sum(n_present * target), F.sum(n_present)).alias(
                "default_pct_present"
            ),
        )
    )
    return complete_column_summary(rates_df, columns, ["n_missing", "n_present"])


def compute_rate_cube(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute default rates for every subset of ``dimensions``; ``grouped_by`` has a 1 for each one in use.

    Rows are pre-aggregated at the finest grain, so the cube only expands those counts into subtotals.
    """
    grouped_by = F.concat(
        *((1 - F.grouping(name)).cast("string") for name in dimensions)
    )
    cube_df = (
        count_defaults_by_group(df, dimensions)
        .cube(*dimensions)
        .agg(grouped_by.alias("grouped_by"), *_rollup_count_aggs())
    )
    return _with_default_pct(cube_df.select("grouped_by", *dimensions, "n", "defaults"))


def compute_rate_by_decile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the value range and default rate per numeric column and exact decile. Ties share a decile."""
    values_df = unpivot_numeric(df, columns, ["target"])
    deciles_df = (
        build_ranked_buckets(values_df, ["position"], "value", 10, _default_count_agg())
        .groupBy("position", band("n_before", "n_total", 10).alias("decile"))
        .agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *_rollup_count_aggs()
        )
    )
    return replace_positions_with_names(
        _with_default_pct(deciles_df), columns, "feature"
    )


def compute_monthly_trend(
    df: DataFrame, key: str, time_col: str, trailing_months: int = 3
) -> DataFrame:
    """Compute monthly and trailing default rates per ``key``, alongside the monthly rate across all keys."""
    month_start = _truncate_to_month(time_col).alias("month_start")
    counts_df = count_defaults_by_group(
        df.where(F.isnotnull(time_col)), [key, month_start]
    )
    overall_df = counts_df.groupBy("month_start").agg(
        percent(F.sum("defaults"), F.sum("n")).alias("overall_pct")
    )

    month_number = F.year("month_start") * 12 + F.month("month_start")
    trailing_window = (
        Window.partitionBy(key)
        .orderBy(month_number)
        .rangeBetween(1 - trailing_months, 0)
    )
    trailing_pct = percent(
        F.sum("defaults").over(trailing_window), F.sum("n").over(trailing_window)
    )
    trend_df = _with_default_pct(counts_df).withColumn("trailing_pct", trailing_pct)
    return join_null_safe(trend_df, overall_df, ["month_start"])


def _truncate_to_month(time_col: ColumnOrName) -> Column:
    return F.trunc(as_column(time_col).cast("date"), "month")


def compute_vintage_curves(messages_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute outcomes as of month end per ``vintage`` (month of first submission) and ``months_on_book``.

    ``reports_df`` must have valid targets. Every curve runs without gaps up to the month of the latest
    report, and later reports or amendments never change an earlier point. The denominator of
    ``default_pct`` is the whole vintage, so that vintages can be compared at the same age.
    """
    loans_df = (
        messages_df.groupBy("loan_id")
        .agg(_truncate_to_month(F.min("submitted_at")).alias("vintage"))
        .dropna()
    )

    def compute_months_on_book(time_col: Column) -> Column:
        return F.greatest(
            F.months_between(_truncate_to_month(time_col), "vintage"), F.lit(0)
        ).cast("int")

    monthly_df = get_latest_records(
        reports_df.withColumn("month", _truncate_to_month("reported_at")),
        ["loan_id", "month"],
        REPORT_ORDER,
    )
    lagged_df = monthly_df.withColumn(
        "before", F.lag("target").over(Window.partitionBy("loan_id").orderBy("month"))
    )
    loan_months_df = lagged_df.join(loans_df, "loan_id").withColumn(
        "months_on_book", compute_months_on_book(F.col("month"))
    )
    changes_df = loan_months_df.groupBy("vintage", "months_on_book").agg(
        F.count_if(F.isnull("before")).alias("n_reported"),
        F.sum(F.col("target") - F.coalesce("before", F.lit(0))).alias("defaults"),
    )
    max_months_on_book = compute_months_on_book(
        reports_df.agg(F.max("reported_at")).scalar()
    )
    vintages_df = (
        loans_df.groupBy("vintage")
        .agg(F.count("*").alias("n"))
        .withColumn("oldest", max_months_on_book)
    )
    month_spine_df = vintages_df.select(
        "vintage",
        F.explode(F.sequence(F.lit(0), "oldest")).alias("months_on_book"),
        "n",
    )
    cumulative_window = Window.partitionBy("vintage").orderBy("months_on_book")
    totals = {
        name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
        for name in ("n_reported", "defaults")
    }
    return _with_default_pct(
        month_spine_df.join(
            changes_df, ["vintage", "months_on_book"], "left"
        ).withColumns(totals)
    )
