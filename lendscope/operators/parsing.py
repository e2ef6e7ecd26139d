"""Parse text lines in a ``raw_line`` column into typed loan records, and audit the input files."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendscope.functions import delimited
from lendscope.functions.defects import ValidationRule, first_validation_error
from lendscope.operators.columns import column_name_at
from lendscope.operators.loans import with_validation_error
from lendscope.schema import LOAN_FIELDS, LOAN_SCHEMA, TEXT

# Columns retained for rejected lines.
LINE_ERROR_COLUMNS = ("raw_line", "reason", "bad_field")


def _raw_line() -> Column:
    return F.col("raw_line")


@cache
def _defect(schema: StructType) -> Column:
    return delimited.line_validation_error(_raw_line(), schema)


@cache
def _record(schema: StructType) -> Column:
    return delimited.parse_record(_raw_line(), schema)


def _is_header(field_names: Sequence[str]) -> Column:
    return _raw_line().rlike(rf"\A(?i)\Q{field_names[0]}\E,")


def _with_parsed_fields(validated_lines: DataFrame, schema: StructType) -> DataFrame:
    record = F.when(F.isnull("reason"), _record(schema))
    return (
        validated_lines.withColumn("_record", record)
        .select("*", "_record.*")
        .drop("_record")
    )


def _infer_type_ranks(
    lines: DataFrame, num_fields: int, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode lines that have ``num_fields`` fields into one row per ``field_no`` and infer each value's type.

    ``rung`` is the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that fits the value.
    """
    well_formed_lines = lines.where(delimited.has_field_count(_raw_line(), num_fields))
    fields = well_formed_lines.select(
        *passthrough_cols,
        F.posexplode(delimited.split_fields(_raw_line())).alias("field_no", "text"),
    )
    unquoted_fields = fields.withColumn("text", delimited.unquote(F.col("text")))
    return unquoted_fields.withColumn("rung", delimited.narrowest_type(F.col("text")))


def parse_lines(lines: DataFrame, schema: StructType = LOAN_SCHEMA) -> DataFrame:
    """Add typed fields to valid lines, and ``reason`` and ``bad_field`` to invalid ones."""
    return _with_parsed_fields(with_validation_error(lines, _defect(schema)), schema)


def parse_with_inferred_types(
    lines: DataFrame, field_names: Sequence[str] = LOAN_FIELDS
) -> DataFrame:
    """Like ``parse_lines``, but infer the narrowest type for each field, defaulting to string if it has no values.

    Inference takes an extra pass. Only headers and lines that don't have one field per name are rejected,
    so a single non-numeric value widens a numeric column to string.
    """
    structure_rules = [
        ValidationRule(delimited.is_well_quoted(_raw_line()), "bad_quoting"),
        ValidationRule(
            delimited.has_field_count(_raw_line(), len(field_names)), "field_count"
        ),
    ]
    error = first_validation_error(
        [
            ValidationRule(~delimited.is_blank(_raw_line()), "blank"),
            ValidationRule(~_is_header(field_names), "header"),
            *structure_rules,
        ]
    )
    max_ranks = (
        _infer_type_ranks(lines.where(~_is_header(field_names)), len(field_names), [])
        .groupBy("field_no")
        .max("rung")
        .dropna()
    )
    rank_by_field = dict(max_ranks.collect())
    types = (
        delimited.TYPE_WIDENING_ORDER[rank_by_field.get(field_no, -1)]
        for field_no in range(len(field_names))
    )
    return _with_parsed_fields(
        with_validation_error(lines, error),
        StructType(list(map(StructField, field_names, types))),
    )


def parse_valid_records(
    lines: DataFrame, schema: StructType = LOAN_SCHEMA
) -> DataFrame:
    """Parse the lines that conform to ``schema`` and return only their typed fields."""
    valid_lines = lines.where(_defect(schema).isNull())
    return valid_lines.select(_record(schema).alias("_record")).select("_record.*")


def find_invalid_lines(lines: DataFrame, schema: StructType = LOAN_SCHEMA) -> DataFrame:
    """Return the lines that don't conform to ``schema``, with their ``reason`` and ``bad_field``."""
    return with_validation_error(
        lines.where(_defect(schema).isNotNull()), _defect(schema)
    )


def parse_leading_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Like ``parse_lines``, but split on every comma and parse only the leading fields.

    Quotes are treated as literal characters, empty strings are preserved, and numeric fields are required.
    Trailing empty fields are not counted, and fields beyond those in ``schema`` are ignored.
    """
    num_fields = len(schema)
    split_df = lines.withColumn(
        "_parts", F.split(F.rtrim(_raw_line(), F.lit(",")), ",", num_fields + 1)
    )
    typed_df = split_df.withColumns(
        {
            field.name: delimited.parse_as(F.get("_parts", i), field.dataType)
            for i, field in enumerate(schema)
        }
    )
    rules = [
        ValidationRule(~delimited.is_blank(_raw_line()), "blank"),
        ValidationRule(F.size("_parts") >= num_fields, "field_count"),
        *(
            ValidationRule(F.isnotnull(field.name), "bad_number", field.name)
            for field in schema
            if field.dataType != TEXT
        ),
    ]
    return with_validation_error(typed_df, first_validation_error(rules)).drop("_parts")


def audit_files(lines: DataFrame, schema: StructType = LOAN_SCHEMA) -> DataFrame:
    """Report blank, duplicate and header line counts, comma count range and max line length per ``file_name``."""
    line, occurrences = _raw_line(), F.col("count")
    is_blank = delimited.is_blank(line)
    is_header = _is_header(schema.names)
    comma_count = F.when(
        ~is_blank, F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    )
    return (
        lines.groupBy("file_name", line)
        .count()
        .groupBy("file_name")
        .agg(
            F.sum(occurrences).alias("n_lines"),
            F.sum(F.when(is_blank, occurrences).otherwise(0)).alias("n_blank"),
            F.sum(F.when(is_blank, 0).otherwise(occurrences - 1)).alias("n_repeats"),
            F.sum(F.when(is_header, occurrences).otherwise(0)).alias("n_headers"),
            F.min(comma_count).alias("min_commas"),
            F.max(comma_count).alias("max_commas"),
            F.max(F.length(line)).alias("max_length"),
        )
    )


def infer_types(lines: DataFrame, schema: StructType = LOAN_SCHEMA) -> DataFrame:
    """Infer the narrowest type of each field, both per ``file_name`` and across all files.

    Only lines with the expected number of fields are used, regardless of their values.
    """
    per_file = (
        _infer_type_ranks(lines, len(schema), ["file_name"])
        .groupBy("file_name", "field_no")
        .agg(F.count("rung").alias("n_values"), F.max("rung").alias("file_rung"))
    )
    per_folder = (
        per_file.where(F.col("n_values") > 0)
        .groupBy("field_no")
        .agg(F.max("file_rung").alias("folder_rung"))
    )

    def get_type_name(rank_col: str) -> Column:
        type_names = [
            data_type.simpleString() for data_type in delimited.TYPE_WIDENING_ORDER
        ]
        return F.coalesce(
            column_name_at(type_names, rank_col), F.lit(TEXT.simpleString())
        )

    # Safe to broadcast: `per_folder` has at most one row per schema field.
    return per_file.join(F.broadcast(per_folder), "field_no", "left").select(
        "file_name",
        "field_no",
        column_name_at(schema.names, "field_no").alias("field"),
        "n_values",
        get_type_name("file_rung").alias("file_type"),
        get_type_name("folder_rung").alias("folder_type"),
    )
