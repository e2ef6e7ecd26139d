"""Approximate profiling reports on the loan history, each computed in a single pass with a known error bound."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import sketches
from lendscope.operators.loans import engineer
from lendscope.schema import LOAN_FIELDS, RATIOS
from lendscope.sources.outputs import publish_table
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import read_table

_AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity")


def approx_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of amounts, age, job tenure and ratios (rank error < 0.1%) for choosing bucket edges."""
    loans = engineer(read_table(spark, tables, "loan_history", spread=True))
    features = [*_AMOUNTS, "age", "days_employed", *RATIOS]
    return sketches.estimate_percentiles(loans, features, [1, 5, 25, 50, 75, 95, 99])


def approx_distinct_values(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the cardinality of each field, as a check before indexing or pivoting on it."""
    loans = read_table(spark, tables, "loan_history", spread=True)
    return sketches.estimate_distinct(loans, ["branch_id", *LOAN_FIELDS])


def approx_frequent_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find amounts and day counts with an estimated frequency of at least 0.5%, such as sentinels and round numbers."""
    loans = read_table(spark, tables, "loan_history")
    return sketches.estimate_frequent(loans, [*_AMOUNTS, "days_birth", "days_employed"])


def approx_monthly_summaries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and roll up loan count, active branches and median credit by month, year and overall."""
    loans = read_table(spark, tables, "loan_history")
    monthly_sketches = sketches.build_monthly_sketches(
        loans, "applied_at", "branch_id", "amt_credit"
    )
    rollup = sketches.roll_up_monthly_sketches(
        publish_table(
            monthly_sketches, output or create_scratch_folder(spark, "months")
        )
    )
    return rollup.withColumnsRenamed(
        {"distinct_estimate": "branches_estimate", "median": "median_credit"}
    )
