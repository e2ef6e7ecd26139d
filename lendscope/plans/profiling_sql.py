"""DuckDB reference queries used to test the ``profiling`` reports."""

from lendscope.plans.common_sql import (
    LABELLED_LOANS,
    format_each,
    engineer_features_sql,
    finite_or_null,
    unpivot_numeric_sql,
    quantile_sql,
)
from lendscope.schema import LOAN_FIELDS, NUMERIC_FIELDS, RATIOS, TEXT_FIELDS

CLASS_SHARE = """
    SELECT target, count(*) AS n, n * 100 / (SELECT count(*) FROM loan_history) AS percentage
    FROM loan_history GROUP BY target
"""

CLASS_SHARE_BY_SQL = CLASS_SHARE

BRANCH_SHARE = """
    SELECT *, n * 100 / sum(n) OVER (PARTITION BY branch_id) AS pct_of_branch,
        n * 100 / sum(n) OVER (PARTITION BY target) AS pct_of_target,
        n * 100 / sum(n) OVER () AS pct_of_all
    FROM (SELECT branch_id, target, count(*) AS n FROM loan_history GROUP BY ALL)
"""

MISSING_VALUES = format_each(
    """
    SELECT '{0}' AS field, count(*) - count({0}) AS n_null,
        ((n_null * 100000 // nullif(count(*), 0) + 5) // 10) / 100 AS pct_null
    FROM loan_history
    """,
    LOAN_FIELDS,
    "UNION ALL",
)

MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {format_each("if({0} IS NULL, '{0}', NULL)", LOAN_FIELDS)}) AS pattern,
        {format_each("({0} IS NULL)::INT", LOAN_FIELDS, " + ")} AS n_fields,
        count(*) AS n, n * 100 / (SELECT count(*) FROM loan_history) AS percentage
    FROM loan_history GROUP BY pattern, n_fields
"""

DESCRIBE_NUMERIC = format_each(
    f"""
    SELECT '{{0}}' AS field, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
        min(x) AS min_value, max(x) AS max_value
    FROM (SELECT days_birth::DOUBLE / -365 AS age, {finite_or_null("{0}")} AS x FROM loan_history)
    """,
    [*NUMERIC_FIELDS, "age"],
    "UNION ALL",
)

PROFILE_LOAN_FIELDS = f"""
    SELECT * REPLACE (coalesce(n, 0) AS n) FROM ({MISSING_VALUES}) LEFT JOIN ({DESCRIBE_NUMERIC}) USING (field)
"""

PROFILE_TEXT_FIELDS = format_each(
    """
    SELECT '{0}' AS field, coalesce(sum(times), 0)::BIGINT AS n,
        coalesce(sum(times) FILTER (trim({0}, ' ') = ''), 0)::BIGINT AS n_blank, count(*) AS n_distinct,
        count(DISTINCT translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            AS n_folded,
        first({0} ORDER BY times DESC, {0}) AS top_value, max(times) AS top_count,
        max(length({0}))::INT AS max_length
    FROM (SELECT {0}, count(*) AS times FROM loan_history WHERE {0} IS NOT NULL GROUP BY {0})
    """,
    TEXT_FIELDS,
    "UNION ALL",
)

DESCRIBE_BY_TARGET = f"""
    WITH loans AS ({engineer_features_sql(LABELLED_LOANS)})
    SELECT field AS feature, target, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
        {quantile_sql(1, 4)} AS q1, {quantile_sql(2, 4)} AS median, {quantile_sql(3, 4)} AS q3
    FROM ({unpivot_numeric_sql("loans", ["age", "days_employed", *RATIOS], "target")})
    GROUP BY field, target
"""

SENTINEL_SCAN = f"""
    WITH numbers AS ({unpivot_numeric_sql("loan_history", NUMERIC_FIELDS)}),
    fields AS (
        SELECT field, count(*) AS m, {quantile_sql(1, 4)} AS q1, {quantile_sql(3, 4)} AS q3 FROM numbers GROUP BY field
    )
    SELECT field, value AS sentinel, count(*) AS n, n * 100 / m AS percentage, q1, q3
    FROM numbers JOIN fields USING (field)
    WHERE q1 < q3 AND (value < q1 - 10 * (q3 - q1) OR value > q3 + 10 * (q3 - q1))
    GROUP BY field, value, m, q1, q3 HAVING n * 1000 >= m
"""

CREDIT_OUTLIERS = f"""
    WITH ratios AS (
        SELECT loan_id, organization_type, credit_income_percent AS value
        FROM ({engineer_features_sql("loan_history")}) WHERE value IS NOT NULL
    ),
    employers AS (
        SELECT organization_type AS employer, {quantile_sql(1, 4)} AS q1, {quantile_sql(3, 4)} AS q3
        FROM ratios GROUP BY employer
    )
    SELECT loan_id, organization_type, value AS credit_income_percent, q1, q3
    FROM ratios JOIN employers ON organization_type IS NOT DISTINCT FROM employer
    WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
"""
