"""Strict validation and parsing of CSV lines.

Spark's CSV reader is permissive: it closes unterminated quotes, pads short lines and accepts ``1d`` or
``NaN`` as numbers. Loan records must not be silently repaired, so each line is validated here first,
and only valid lines are passed to that reader.

CSV dialect: a field that starts with a double quote ends with its closing quote; inside it, commas are
literal and a doubled quote is an escaped quote. Other quotes and all backslashes are literal characters.
Empty fields are null, numbers may be quoted, and whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lendscope.functions.defects import ValidationRule, first_validation_error
from lendscope.functions.numeric import finite_or_null
from lendscope.functions.sql_text import constant
from lendscope.schema import BIGINT, DOUBLE, INT, TEXT

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The types a string can be parsed as, from narrowest to widest.
TYPE_WIDENING_ORDER = (INT, BIGINT, DOUBLE, TEXT)

# All quantifiers are possessive, so a long malformed line is checked in linear time without growing the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Numbers with too few digits to overflow their type.
_SHORT_NUMBER_PATTERNS = {
    INT: r"-?+[0-9]{1,9}+",
    BIGINT: r"-?+[0-9]{1,18}+",
    DOUBLE: r"-?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+",
}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse the text as a type from ``TYPE_WIDENING_ORDER``, returning null if it is invalid."""
    if data_type == TEXT:
        return text
    if data_type == DOUBLE:
        return F.when(
            _matches(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast(DOUBLE))
        )
    return F.when(_matches(text, _INTEGER_PATTERN), text.try_cast(data_type))


def narrowest_type(text: Column) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type that fits the text, or null for empty text."""
    # Fast path: classify flags and words, which make up most fields, without a regex.
    type_index = (
        F.when(text == "", None)
        .when(text.isin("0", "1"), 0)
        .when(text >= "A", TYPE_WIDENING_ORDER.index(TEXT))
    )
    for index, data_type in enumerate(TYPE_WIDENING_ORDER):
        type_index = type_index.when(parse_as(text, data_type).isNotNull(), index)
    return type_index


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a correctly quoted field and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_well_quoted(line: Column) -> Column:
    """Check whether every field that starts with a quote ends with its closing quote."""
    return _matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")


def has_field_count(line: Column, count: int) -> Column:
    """Check whether the line is correctly quoted and has exactly ``count`` fields, including trailing empty ones."""
    return _matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}+")


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into raw fields, preserving quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _first_invalid_field(line: Column, schema: StructType) -> Column:
    type_indices = constant(
        TYPE_WIDENING_ORDER.index(field.dataType) for field in schema
    )
    mismatches = F.zip_with(
        split_fields(line),
        type_indices,
        lambda field, max_index: narrowest_type(unquote(field)) > max_index,
    )
    return F.get(
        constant(schema.names), (F.array_position(mismatches, True) - 1).cast("int")
    )


def _fast_path_pattern(schema: StructType) -> str:
    def build_field_pattern(data_type: DataType) -> str:
        if data_type == TEXT:
            return _FIELD_PATTERN
        number_pattern = _SHORT_NUMBER_PATTERNS[data_type]
        return f'(?:{number_pattern}|"(?:{number_pattern})?+")?+'

    return ",".join(build_field_pattern(field.dataType) for field in schema)


def line_validation_error(line: Column, schema: StructType) -> Column:
    """Validate the line against ``schema``, returning a ``(reason, bad_field)`` struct, or null if it is valid.

    Nearly all lines match a single fast-path regex. Only the rest are split and validated field by field.
    """
    invalid_field = _first_invalid_field(line, schema)
    error = first_validation_error(
        [
            ValidationRule(~is_blank(line), "blank"),
            ValidationRule(is_well_quoted(line), "bad_quoting"),
            ValidationRule(has_field_count(line, len(schema)), "field_count"),
            ValidationRule(invalid_field.isNull(), "bad_number", invalid_field),
        ]
    )
    return F.when(~_matches(line, _fast_path_pattern(schema)), error)


def parse_fields(line: Column) -> Column:
    """Parse a correctly quoted line into an array of unquoted strings, with null for empty fields."""
    return F.transform(
        split_fields(line), lambda field: F.when(~field.isin("", '""'), unquote(field))
    )


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse a valid line into a struct matching ``schema``."""

    def to_struct(values: Column) -> Column:
        return F.struct(*(values[index] for index in range(len(schema)))).cast(schema)

    # Spark's CSV reader drops a NUL that follows a quote, so the rare lines containing NUL are parsed manually.
    fallback_record = F.transform(F.array(parse_fields(line)), to_struct)[0]
    return F.when(line.contains("\0"), fallback_record).otherwise(
        F.from_csv(line, schema.toDDL(), CSV_OPTIONS)
    )


def sanitize_for_csv(value: Column, data_type: DataType) -> Column:
    """Replace line breaks with spaces, and empty strings, NaN and infinity with null."""
    if data_type == TEXT:
        return F.when(
            value != "",
            F.replace(
                F.replace(value, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
            ),
        )
    if data_type == DOUBLE:
        return F.when(finite_or_null(value).isNotNull(), value)
    return value
