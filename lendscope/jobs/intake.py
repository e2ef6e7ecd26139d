"""Jobs that ingest loan CSV files into typed tables and export tables back to CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.parsing import (
    LINE_ERROR_COLUMNS,
    parse_valid_records,
    parse_leading_fields,
    parse_lines,
    parse_with_inferred_types,
)
from lendscope.schema import LOAN_SCHEMA
from lendscope.sources.loan_files import read_lines, write_loan_files
from lendscope.sources.outputs import ValidationResult, publish_with_quarantine

_QUARANTINE_COLUMNS = ("file_path", *LINE_ERROR_COLUMNS)


def load_files(
    spark: SparkSession, data_folder: str, output_folder: str
) -> ValidationResult:
    """Publish valid lines as a table of the 37 loan fields, and quarantine the rest with file path and raw text."""
    return publish_with_quarantine(
        parse_lines(read_lines(spark, data_folder)), output_folder, _QUARANTINE_COLUMNS
    )


def load_inferring_types(
    spark: SparkSession, data_folder: str, output_folder: str
) -> ValidationResult:
    """Like ``load_files``, but infer the column types from the data. Useful for exploring unfamiliar files."""
    return publish_with_quarantine(
        parse_with_inferred_types(read_lines(spark, data_folder)),
        output_folder,
        _QUARANTINE_COLUMNS,
    )


def load_first_ten_fields(
    spark: SparkSession, data_folder: str, output_folder: str
) -> ValidationResult:
    """Like ``load_files``, but load only the first ten fields and add the credit-to-income ratio.

    The remaining fields are not validated, so extracts that omit them can also be loaded.
    """
    parsed_df = parse_leading_fields(read_lines(spark, data_folder), LOAN_SCHEMA[:10])
    enriched_df = parsed_df.withColumn(
        "credit_income_percent", F.try_divide("amt_credit", "amt_income_total")
    )
    return publish_with_quarantine(enriched_df, output_folder, _QUARANTINE_COLUMNS)


def export_files(loans: DataFrame, data_folder: str) -> DataFrame:
    """Export loans to a CSV folder that the other jobs can read, and return the records read back from it."""
    return parse_valid_records(
        read_lines(loans.sparkSession, write_loan_files(loans, data_folder))
    )
