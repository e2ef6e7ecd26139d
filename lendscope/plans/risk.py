"""Credit risk reports: default rates by segment and each field's association with default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.settings import FitSettings
from lendscope.operators import association, binning, exploration, rates
from lendscope.operators.loans import engineer, filter_labelled
from lendscope.schema import (
    APPLICATION_FIELDS,
    DISCRETE_FEATURES,
    NUMERIC_FEATURES,
    RATIOS,
    TEXT_FIELDS,
)
from lendscope.sources.tables import read_table, read_tables


def _read_labelled_loans(
    spark: SparkSession, tables: str, spread: bool = False
) -> DataFrame:
    return filter_labelled(read_table(spark, tables, "loan_history", spread))


def anomaly_default_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the default rates of loans with and without the ``days_employed`` sentinel value."""
    return exploration.default_rate_by_employment(
        read_table(spark, tables, "loan_history")
    )


def age_bucket_by_target(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans per age bucket, pivoted by target class, to show how repayment varies with age."""
    return exploration.count_classes_by_age_bucket(
        read_table(spark, tables, "loan_history")
    )


def default_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the loan count, default rate and lift over the overall rate for each category of each text field."""
    return rates.compute_rate_by_category(
        _read_labelled_loans(spark, tables), TEXT_FIELDS
    )


def missingness_default_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the default rates of loans with null and non-null values in each field."""
    return rates.compute_rate_by_missingness(
        _read_labelled_loans(spark, tables), APPLICATION_FIELDS
    )


def segment_default_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a cube of default rates by contract type, income type, age bucket and employment anomaly flag."""
    dimensions = [
        "name_contract_type",
        "name_income_type",
        "age_bucket",
        "days_employed_anom",
    ]
    return rates.compute_rate_cube(
        engineer(_read_labelled_loans(spark, tables)), dimensions
    )


def ratio_decile_default_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the default rate by exact decile of age and of each domain ratio."""
    return rates.compute_rate_by_decile(
        engineer(_read_labelled_loans(spark, tables, spread=True)), ["age", *RATIOS]
    )


def branch_monthly_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each branch's monthly and rolling three-month default rates, alongside the rate across all branches."""
    return rates.compute_monthly_trend(
        _read_labelled_loans(spark, tables), "branch_id", "applied_at"
    )


def vintage_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cumulative default rates by months on book for each monthly application cohort."""
    feed, outcomes = read_tables(spark, tables, "application_feed", "loan_outcomes")
    return rates.compute_vintage_curves(feed, filter_labelled(outcomes))


def information_value(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's information value (IV): its univariate predictive power, including non-linear effects.

    Ratios are binned by decile, and values that occur in fewer than 1% of loans are pooled into one bin.
    """
    bins = binning.compute_woe_bins(
        engineer(_read_labelled_loans(spark, tables)), DISCRETE_FEATURES, list(RATIOS)
    )
    return binning.information_value(bins, [*DISCRETE_FEATURES, *RATIOS])


def learn_bucket_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Learn up to three bin edges that best separate the target classes, for age and each domain ratio."""
    return binning.learn_bin_edges(
        engineer(_read_labelled_loans(spark, tables)), ["age", *RATIOS]
    )


def category_association(spark: SparkSession, tables: str) -> DataFrame:
    """Compute chi-square and Cramer's V against the target for each text field, including the two the model omits."""
    return association.chi_square(_read_labelled_loans(spark, tables), TEXT_FIELDS)


def target_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each numeric feature's correlation with the target and the penalty below which it enters the model."""
    loans = engineer(_read_labelled_loans(spark, tables, spread=True))
    entry_penalty = (
        F.abs("correlation") * F.col("target_stddev") / FitSettings().l1_share
    )
    correlations = association.compute_target_correlation(loans, NUMERIC_FEATURES)
    return correlations.select(
        "feature", "n", "correlation", entry_penalty.alias("entry_penalty")
    )
