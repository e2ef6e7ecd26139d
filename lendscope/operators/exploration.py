"""Exploratory analysis of loans: class balance, missing values, the employment sentinel and defaults by age."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.loans import age, age_bucket, is_employment_anomaly
from lendscope.functions.numeric import percent
from lendscope.functions.sql_text import array_from_template
from lendscope.operators.columns import (
    complete,
    complete_column_summary,
    unpivot_columns,
)
from lendscope.operators.profile import crosstab_counts, grand_total
from lendscope.operators.rates import compute_event_rate
from lendscope.schema import LOAN_FIELDS
from lendscope.sources.scratch import checkpoint

LOAN_VIEW = "data_view"
_SUMMARY_COLUMNS = ("days_employed", "days_birth", "age")

# The unpartitioned window is cheap: it runs on the aggregated result, which has one row per class.
CLASS_SHARE_VIEW_SQL = f"""
    SELECT target, count(*) AS n, count(*) * 100 / sum(count(*)) OVER () AS percentage
    FROM {LOAN_VIEW}
    GROUP BY target
"""


def register_loan_view(loans: DataFrame) -> DataFrame:
    """Register ``loans`` as the temporary view ``data_view`` and return it unchanged."""
    loans.createOrReplaceTempView(LOAN_VIEW)
    return loans


def _employment_status(is_anomalous: Column) -> Column:
    return (
        F.when(is_anomalous, "anomalous")
        .when(~is_anomalous, "normal")
        .otherwise("unknown")
        .alias("employment")
    )


def default_rate_by_employment(loans: DataFrame) -> DataFrame:
    """Return the loan count and default rate for 'anomalous', 'normal' and 'unknown' ``days_employed`` values."""
    rates = compute_event_rate(loans, [_employment_status(is_employment_anomaly())])
    return complete(
        rates, "employment", ["anomalous", "normal", "unknown"], ["n", "n_labelled"]
    )


def count_classes_by_age_bucket(loans: DataFrame) -> DataFrame:
    """Count loans per age bucket, split into target 0, target 1 and any other value."""
    target = F.col("target")
    target_class = (
        F.when(target == 0, "target_0")
        .when(target == 1, "target_1")
        .otherwise("target_other")
    )
    bucketed = loans.select(
        age_bucket().alias("age_bucket"), target_class.alias("column")
    )
    return crosstab_counts(
        bucketed, "age_bucket", "column", ["target_0", "target_1", "target_other"]
    )


def _build_report_section(
    name: str, df: DataFrame, item: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    values = F.array(*(metric.cast("double") for metric in metrics.values()))
    entries = F.explode(F.map_from_arrays(F.lit(list(metrics)), values)).alias(
        "statistic", "figure"
    )
    return df.select(F.lit(name).alias("section"), item.alias("item"), entries)


def compute_exploration_aggregates(loans: DataFrame) -> DataFrame:
    """Compute the report's counts and moments in one scan, by target, age bucket and employment anomaly flag."""
    moments_template = "struct(count({0}) AS n, avg({0}) AS mean, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high)"
    summary_cols = {
        f"_{name}": (age() if name == "age" else F.col(name)).cast("double")
        for name in _SUMMARY_COLUMNS
    }
    return (
        loans.withColumns(summary_cols)
        .groupBy(
            "target",
            age_bucket().alias("age_bucket"),
            is_employment_anomaly().alias("anomalous"),
        )
        .agg(
            F.count("*").alias("n"),
            array_from_template("count({0})", LOAN_FIELDS).alias("present"),
            array_from_template(moments_template, summary_cols).alias("moments"),
        )
    )


def _describe_aggregates(aggregates: DataFrame) -> DataFrame:
    n = F.col("n")
    mean = F.col("mean")
    field_window = Window.partitionBy("position")
    partial_moments = (
        unpivot_columns(aggregates, F.col("moments"))
        .select("position", "value.*")
        .where(n > 0)
    )
    sum_of_squares = F.sum(n * (F.col("variance") + (mean - F.col("overall")) ** 2))
    has_variance = (F.min("low") < F.max("high")).cast("int")
    statistics = (
        partial_moments.withColumn(
            "overall", F.sum(n * mean).over(field_window) / F.sum(n).over(field_window)
        )
        .groupBy("position")
        .agg(
            F.sum(n).alias("n"),
            F.min("overall").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares * has_variance, F.sum(n) - 1)).alias(
                "stddev"
            ),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )
    return complete_column_summary(statistics, _SUMMARY_COLUMNS, ["n"])


def build_exploration_report(loans: DataFrame) -> DataFrame:
    """Build the exploration report in long format: ``section``, ``item``, ``statistic`` and ``figure``.

    The loans are scanned once, and every section is rolled up from ``compute_exploration_aggregates``.
    """
    aggregates = checkpoint(compute_exploration_aggregates(loans))
    # The aggregates almost always fit in one partition. Making that explicit lets Spark skip further shuffles.
    aggregates = aggregates.coalesce(max(aggregates.rdd.getNumPartitions(), 1))
    n = F.col("n")
    field = F.col("field")
    target = F.col("target")
    count_agg = F.sum("n").alias("n")
    target_str = F.coalesce(target.cast("string"), F.lit("null"))

    class_shares = (
        aggregates.groupBy("target")
        .agg(count_agg)
        .withColumn("percentage", percent(n, grand_total(aggregates, "n")))
    )
    by_field = unpivot_columns(aggregates, F.col("present"), ["n"]).groupBy("position")
    null_counts = by_field.agg(count_agg, F.sum(n - F.col("value")).alias("n_null"))
    null_summary = complete_column_summary(null_counts, LOAN_FIELDS, ["n_null"])
    summary_stats = _describe_aggregates(aggregates)
    default_pct = percent(
        F.sum(n.cast("double") * target), F.sum(F.when(target.isNotNull(), n))
    ).alias("default_pct")
    rates = aggregates.groupBy(_employment_status(F.col("anomalous"))).agg(
        count_agg, default_pct
    )
    employment_rates = complete(rates, "employment", ["anomalous", "normal"], ["n"])
    age_counts = (
        aggregates.where(F.isnotnull("age_bucket"))
        .groupBy("age_bucket", "target")
        .agg(count_agg)
    )

    stat_cols = {
        "count": "n",
        "mean": "mean",
        "stddev": "stddev",
        "min": "min_value",
        "max": "max_value",
    }
    sections = [
        _build_report_section(
            "class",
            class_shares,
            target_str,
            {"count": n, "percent": F.col("percentage")},
        ),
        _build_report_section(
            "missing",
            null_summary,
            field,
            {"count": F.col("n_null"), "percent": percent("n_null", n)},
        ),
        _build_report_section(
            "describe",
            summary_stats,
            field,
            {name: F.col(column) for name, column in stat_cols.items()},
        ),
        _build_report_section(
            "anomaly",
            employment_rates,
            F.col("employment"),
            {"count": n, "default_percent": F.col("default_pct")},
        ),
        age_counts.select(
            F.lit("age_bucket").alias("section"),
            F.col("age_bucket").cast("string").alias("item"),
            F.concat(F.lit("target_"), target_str).alias("statistic"),
            n.cast("double").alias("figure"),
        ),
    ]
    return reduce(DataFrame.unionByName, sections)
