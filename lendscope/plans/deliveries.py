"""Validation, ingestion, analysis and model training for delivered loan files.

The ``loan_lines`` table archives the files line by line. For jobs that read a folder of files, the
archive is first restored to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs import analysis, intake
from lendscope.operators import parsing, profile
from lendscope.sources.loan_files import restore_lines
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import read_table


def _read_loan_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "loan_lines", spread=True)


def _restore_to_scratch_folder(spark: SparkSession, tables: str) -> str:
    return restore_lines(
        _read_loan_lines(spark, tables), create_scratch_folder(spark, "deliveries")
    )


def audit_raw_files(spark: SparkSession, tables: str) -> DataFrame:
    """Report each raw file's size and its blank, duplicate, ragged and header lines."""
    return parsing.audit_files(read_table(spark, tables, "loan_lines"))


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """List the location and rejection reason of every invalid line, so the sender can fix it."""
    return parsing.find_invalid_lines(read_table(spark, tables, "loan_lines")).drop(
        "raw_line"
    )


def infer_file_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each field's type per file and overall, to show where inference would cause schema drift."""
    return parsing.infer_types(_read_loan_lines(spark, tables))


def load_loan_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load valid lines as typed loans and return the loaded table; invalid lines are quarantined."""
    return intake.load_files(
        spark,
        _restore_to_scratch_folder(spark, tables),
        output or create_scratch_folder(spark, "load"),
    ).accepted


def load_with_inferred_types(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the files with schema inference and return each column's inferred type and summary statistics."""
    output = output or create_scratch_folder(spark, "load")
    return profile.describe_columns(
        intake.load_inferring_types(
            spark, _restore_to_scratch_folder(spark, tables), output
        ).accepted
    )


def parse_ten_fields(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse each line's first ten fields and add the credit-to-income ratio; invalid lines are quarantined."""
    output = output or create_scratch_folder(spark, "parse")
    return intake.load_first_ten_fields(
        spark, _restore_to_scratch_folder(spark, tables), output
    ).accepted


def export_loan_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export historical loans as headerless CSV and read them back to show that the round trip is lossless."""
    loans_df = read_table(spark, tables, "loan_history", spread=True)
    return intake.export_files(
        loans_df, output or create_scratch_folder(spark, "export")
    )


def explore_loan_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Profile the loaded files: class balance, missing values, statistics, the ``days_employed`` sentinel and age."""
    return analysis.explore_files(
        spark,
        _restore_to_scratch_folder(spark, tables),
        output or create_scratch_folder(spark, "explore"),
    )


def train_default_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train with default settings and return the saved model's score for each valid line."""
    scored_df = analysis.train_from_files(
        spark,
        _restore_to_scratch_folder(spark, tables),
        output or create_scratch_folder(spark, "model"),
    )
    return scored_df.select(
        "label",
        "age",
        "age_bucket",
        "credit_income_percent",
        "probability",
        "prediction",
    )


def explore_train_evaluate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis with default settings and return the confusion matrix and accuracy."""
    return analysis.analyse_files(
        spark,
        _restore_to_scratch_folder(spark, tables),
        output or create_scratch_folder(spark, "analysis"),
    )
