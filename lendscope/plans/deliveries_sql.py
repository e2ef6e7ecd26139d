"""DuckDB SQL reference queries used to test the ``deliveries`` reports."""

from lendscope.plans.common_sql import format_each, engineer_features_sql, usable
from lendscope.schema import DOUBLE, FIELD_TYPES, INT, LOAN_FIELDS, NUMERIC_FIELDS, TEXT

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",][^,]*|)'


def _parse_integer_sql(text: str, sql_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {sql_type}) END"


def _parse_double_sql(text: str) -> str:
    is_decimal = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def _raw_field_sql(name: str) -> str:
    return f"parts[{LOAN_FIELDS.index(name) + 1}]"


def _cast_field_sql(name: str) -> str:
    return {INT: _parse_integer_sql, DOUBLE: _parse_double_sql, TEXT: str}[
        FIELD_TYPES[name]
    ](_raw_field_sql(name))


def _type_mismatch_clause(name: str) -> str:
    return f"WHEN {_raw_field_sql(name)} IS NOT NULL AND {_cast_field_sql(name)} IS NULL THEN '{name}'"


_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
        nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '')
        FOR part IN regexp_extract_all(',' || raw_line, ',({_QUOTED_FIELD_PATTERN}|[^,]*)', 1)
    ] END AS parts
    FROM loan_lines
)"""

VALIDATED_LINES = f"""(
    SELECT line_id, file_name, line_no, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in LOAN_FIELDS)},
        CASE WHEN len(parts) = 37 THEN CASE {" ".join(map(_type_mismatch_clause, NUMERIC_FIELDS))} END END AS bad_field,
        CASE WHEN regexp_full_match(raw_line, '[ \\t]*') THEN 'blank'
             WHEN parts IS NULL THEN 'bad_quoting'
             WHEN len(parts) <> 37 THEN 'field_count'
             WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason
    FROM {_SPLIT_LINES}
)"""

LOAD_LOAN_FILES = f"SELECT {format_each('{0}', LOAN_FIELDS)} FROM {VALIDATED_LINES} WHERE reason IS NULL"

REJECTED_LINES = f"""
    SELECT line_id, file_name, line_no, reason, bad_field FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

AUDIT_RAW_FILES = r"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
        count(*) FILTER (NOT blank) - count(DISTINCT raw_line) FILTER (NOT blank) AS n_repeats,
        count(*) FILTER (translate(raw_line, 'TARGE', 'targe') LIKE 'target,%') AS n_headers,
        min(commas) FILTER (NOT blank) AS min_commas, max(commas) FILTER (NOT blank) AS max_commas,
        max(length(raw_line))::INT AS max_length
    FROM (
        SELECT *, regexp_full_match(raw_line, '[ \t]*') AS blank, (len(split(raw_line, ',')) - 1)::INT AS commas
        FROM loan_lines
    )
    GROUP BY file_name
"""

_INFERRED_TYPE = f"""
    CASE WHEN count(part) = 0 THEN 'string'
         WHEN count({_parse_integer_sql("part")}) = count(part) THEN 'int'
         WHEN count({_parse_integer_sql("part", "BIGINT")}) = count(part) THEN 'bigint'
         WHEN count({_parse_double_sql("part")}) = count(part) THEN 'double'
         ELSE 'string' END
"""

INFER_FILE_TYPES = f"""
    WITH cells AS (
        SELECT file_name, unnest(range(37))::INT AS field_no, unnest({list(LOAN_FIELDS)}) AS field,
            unnest(parts) AS part
        FROM {_SPLIT_LINES} WHERE len(parts) = 37
    )
    SELECT *
    FROM (
        SELECT file_name, field_no, field, count(part) AS n_values, {_INFERRED_TYPE} AS file_type
        FROM cells GROUP BY ALL
    ) JOIN (SELECT field_no, {_INFERRED_TYPE} AS folder_type FROM cells GROUP BY ALL) USING (field_no)
"""

PARSE_TEN_FIELDS = f"""
    SELECT {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in LOAN_FIELDS[:10])},
        amt_credit / nullif(amt_income_total, 0) AS credit_income_percent
    FROM (SELECT split(rtrim(raw_line, ','), ',') AS parts FROM loan_lines)
    WHERE len(parts) >= 10 AND {format_each("{0} IS NOT NULL", NUMERIC_FIELDS[:5], " AND ")}
"""

_EXPORT_TEMPLATES = {
    INT: "{0}",
    DOUBLE: "CASE WHEN isfinite({0}) THEN {0} END AS {0}",
    TEXT: "nullif(replace(replace({0}, chr(13), ' '), chr(10), ' '), '') AS {0}",
}

EXPORT_LOAN_FILES = f"""
    SELECT {", ".join(_EXPORT_TEMPLATES[field_type].format(name) for name, field_type in FIELD_TYPES.items())} FROM loan_history
"""

_SUMMARY_COLUMNS = ("days_employed", "days_birth", "age")

EXPLORE_LOAN_FILES = f"""
    WITH loans AS MATERIALIZED (
        SELECT *, days_birth::DOUBLE / -365 + 0.0 AS age, coalesce(target::VARCHAR, 'null') AS class
        FROM ({LOAD_LOAN_FILES})
    ),
    figures (section, item, statistics, figures) AS (
        SELECT 'class', class, ['count', 'percent'], [count(*), count(*) * 100 / sum(count(*)) OVER ()]
        FROM loans GROUP BY class
        UNION ALL
        {format_each('''
            SELECT 'missing', '{0}', ['count', 'percent'],
                [count(*) - count({0}), 100 * avg(({0} IS NULL)::INT)]
            FROM loans
        ''', LOAN_FIELDS, "UNION ALL")}
        UNION ALL
        {format_each('''
            SELECT 'describe', '{0}', ['count', 'mean', 'stddev', 'min', 'max'],
                [count({0}), avg({0}), stddev_samp({0}), min({0}), max({0})]
            FROM loans
        ''', _SUMMARY_COLUMNS, "UNION ALL")}
        UNION ALL
        SELECT 'anomaly', 'anomalous', ['count', 'default_percent'], [count(*), 100 * avg(target)]
        FROM loans WHERE days_employed = 365243
        UNION ALL
        SELECT 'anomaly', 'normal', ['count', 'default_percent'], [count(*), 100 * avg(target)]
        FROM loans WHERE days_employed <> 365243
        UNION ALL
        SELECT 'age_bucket', age_bucket::VARCHAR, ['target_' || class], [count(*)]
        FROM ({engineer_features_sql("(SELECT * EXCLUDE (age) FROM loans)")})
        WHERE age_bucket IS NOT NULL GROUP BY age_bucket, class
    )
    SELECT section, item, unnest(statistics) AS statistic, unnest(figures)::DOUBLE AS figure FROM figures
"""

# The next two queries assume the default regularisation zeroes all feature coefficients, so the model predicts the mean label.
TRAIN_DEFAULT_MODEL = f"""
    SELECT target AS label, age, age_bucket, credit_income_percent,
        avg(target) OVER () AS probability, (probability > 0.5)::INT AS prediction
    FROM ({usable(f"({LOAD_LOAN_FILES})")})
"""

EXPLORE_TRAIN_EVALUATE = f"""
    SELECT label, prediction, coalesce(cell, 0) AS n, (sum(n) OVER (PARTITION BY label))::BIGINT AS label_rows,
        sum(n) FILTER (label = prediction) OVER () / sum(n) OVER () AS accuracy
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (label, prediction)
    LEFT JOIN (SELECT label, prediction, count(*) AS cell FROM ({TRAIN_DEFAULT_MODEL}) GROUP BY ALL)
        USING (label, prediction)
"""

LOAD_WITH_INFERRED_TYPES = f"""
    WITH cells AS (
        SELECT field_no, field, part, line_id
        FROM (SELECT unnest(range(37))::INT AS field_no, unnest({list(LOAN_FIELDS)}) AS field)
        LEFT JOIN (
            SELECT line_id, unnest(range(37)) AS field_no, unnest(parts) AS part FROM {_SPLIT_LINES}
            WHERE len(parts) = 37 AND translate(raw_line, 'TARGE', 'targe') NOT LIKE 'target,%'
        ) USING (field_no)
    ),
    typed AS (
        SELECT *, if(column_type = 'string', NULL, try_cast(part AS DOUBLE)) AS number
        FROM cells JOIN (SELECT field_no, {_INFERRED_TYPE} AS column_type FROM cells GROUP BY ALL) USING (field_no)
    )
    SELECT field_no, field, column_type, count(line_id) - count(part) AS n_null, count(part) AS n_values,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean,
        if(column_type = 'string', coalesce(sum(length(part)), 0), NULL)::BIGINT AS n_chars
    FROM typed GROUP BY field_no, field, column_type
"""
