"""Profiling reports on the loan history: class balance, missing values, distributions and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.loans import age, ratio
from lendscope.operators import exploration, outliers, profile
from lendscope.operators.columns import replace_positions_with_names, unpivot_numeric
from lendscope.operators.loans import engineer, filter_labelled
from lendscope.operators.quantiles import compute_quartiles
from lendscope.operators.selection import sample_rows
from lendscope.schema import LOAN_FIELDS, NUMERIC_FIELDS, RATIOS, TEXT_FIELDS
from lendscope.sources.tables import read_table


def class_share(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and percentage of loans in each target class, including invalid and null targets."""
    return profile.compute_share_of_total(
        exploration.register_loan_view(read_table(spark, tables, "loan_history")),
        ["target"],
    )


def class_share_by_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the same result as ``class_share`` using Spark SQL on the view ``data_view``."""
    exploration.register_loan_view(read_table(spark, tables, "loan_history"))
    return spark.sql(exploration.CLASS_SHARE_VIEW_SQL)


def branch_share(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans by branch and class, with percentages of the branch, class and overall totals."""
    shares = profile.compute_class_shares(
        read_table(spark, tables, "loan_history"), "branch_id", "target"
    )
    return shares.withColumnsRenamed(
        {"pct_of_key": "pct_of_branch", "pct_of_class": "pct_of_target"}
    )


def missing_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and percentage of nulls in each loan field."""
    return profile.profile_nulls(read_table(spark, tables, "loan_history"), LOAN_FIELDS)


def missing_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Count loans for each combination of null fields."""
    return profile.count_null_patterns(
        read_table(spark, tables, "loan_history"), LOAN_FIELDS
    )


def describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of age and each numeric field, before cleaning."""
    loans = read_table(spark, tables, "loan_history", spread=True)
    return profile.describe(loans.withColumn("age", age()), [*NUMERIC_FIELDS, "age"])


def profile_loan_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Compute null counts for all loan fields and summary statistics for the numeric ones in a single scan."""
    return profile.profile_table(
        read_table(spark, tables, "loan_history", spread=True).select(*LOAN_FIELDS)
    )


def profile_text_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each text field's cardinality, case and whitespace variants, blanks and most frequent value."""
    return profile.profile_text(read_table(spark, tables, "loan_history"), TEXT_FIELDS)


def describe_by_target(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of age, job tenure and the ratios by target class."""
    features = ["age", "days_employed", *RATIOS]
    loans = engineer(
        filter_labelled(read_table(spark, tables, "loan_history", spread=True))
    )
    unpivoted = unpivot_numeric(loans, features, ["target"])
    summary_stats = compute_quartiles(
        unpivoted, ["position", "target"], "value", *profile.summary_stat_aggs("value")
    )
    return replace_positions_with_names(
        summary_stats.drop("min_value", "max_value"), features, "feature"
    )


def sentinel_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Detect sentinels in numeric fields: values that are both frequent and extreme outliers."""
    return outliers.find_sentinel_values(
        read_table(spark, tables, "loan_history"), NUMERIC_FIELDS
    )


def credit_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find loans whose credit-to-income ratio is an outlier for their employer type."""
    ratio_name = "credit_income_percent"
    ratios = read_table(spark, tables, "loan_history").select(
        "loan_id", "organization_type", ratio(ratio_name).alias(ratio_name)
    )
    return outliers.outliers(ratios, ["organization_type"], ratio_name)


def working_sample(
    spark: SparkSession, tables: str, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return a reproducible, unbiased sample of the loan history for quick exploration and model prototyping."""
    columns = ["loan_id", "branch_id", "target", "name_contract_type", "days_birth"]
    return sample_rows(
        read_table(spark, tables, "loan_history").select(*columns),
        "loan_id",
        size,
        seed,
    )
