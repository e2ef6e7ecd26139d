"""DuckDB reference queries used to test the ``risk`` reports."""

from lendscope.plans.common_sql import (
    DEFAULT_COUNTS,
    LABELLED_LOANS,
    format_each,
    engineer_features_sql,
    finite_or_null,
    unpivot_numeric_sql,
    unpivot_text_sql,
    quantile_sql,
)
from lendscope.schema import (
    APPLICATION_FIELDS,
    DISCRETE_FEATURES,
    NUMERIC_FEATURES,
    RATIOS,
    TEXT_FIELDS,
)

ANOMALY_DEFAULT_RATE = """
    SELECT employment, count(loan_id) AS n, count(target) AS n_labelled, 100 * avg(target) AS default_pct
    FROM (VALUES ('anomalous', true), ('normal', false), ('unknown', NULL)) AS kinds (employment, anomaly)
    LEFT JOIN loan_history ON (days_employed = 365243) IS NOT DISTINCT FROM anomaly
    GROUP BY employment
"""

AGE_BUCKET_BY_TARGET = f"""
    SELECT age_bucket, nullif(count(*) FILTER (target = 0), 0) AS target_0,
        nullif(count(*) FILTER (target = 1), 0) AS target_1,
        nullif(count(*) FILTER (target IS NULL OR target NOT IN (0, 1)), 0) AS target_other
    FROM ({engineer_features_sql("loan_history")}) GROUP BY age_bucket
"""

DEFAULT_RATE_BY_CATEGORY = f"""
    WITH loans AS {LABELLED_LOANS}
    SELECT *, defaults * 100 / n AS default_pct,
        default_pct / (SELECT nullif(100 * avg(target), 0) FROM loans) AS lift
    FROM (SELECT field, value AS category, {DEFAULT_COUNTS} FROM ({unpivot_text_sql("loans", TEXT_FIELDS, "target")}) GROUP BY ALL)
"""

MISSINGNESS_DEFAULT_RATE = format_each(
    """
    SELECT '{0}' AS field, count(*) - count({0}) AS n_missing, count({0}) AS n_present,
        100 * avg(target) FILTER ({0} IS NULL) AS default_pct_missing,
        100 * avg(target) FILTER ({0} IS NOT NULL) AS default_pct_present
    FROM loan_history WHERE target IN (0, 1)
    """,
    APPLICATION_FIELDS,
    "UNION ALL",
)

_DIMENSIONS = (
    "name_contract_type",
    "name_income_type",
    "age_bucket",
    "days_employed_anom",
)

SEGMENT_DEFAULT_CUBE = f"""
    SELECT concat({format_each("1 - grouping({0})", _DIMENSIONS)}) AS grouped_by, {format_each("{0}", _DIMENSIONS)},
        {DEFAULT_COUNTS}, defaults * 100 / n AS default_pct
    FROM ({engineer_features_sql(LABELLED_LOANS)})
    GROUP BY CUBE ({format_each("{0}", _DIMENSIONS)}) HAVING n > 0
"""

RATIO_DECILE_DEFAULT_RATE = f"""
    WITH loans AS ({engineer_features_sql(LABELLED_LOANS)})
    SELECT field AS feature, decile, min(value) AS min_value, max(value) AS max_value,
        {DEFAULT_COUNTS}, defaults * 100 / n AS default_pct
    FROM (
        SELECT *, rank() OVER (PARTITION BY field ORDER BY value) - 1 AS smaller,
            (1 + 10 * smaller // count(*) OVER (PARTITION BY field))::INT AS decile
        FROM ({unpivot_numeric_sql("loans", ["age", *RATIOS], "target")})
    )
    GROUP BY field, decile
"""

BRANCH_MONTHLY_TREND = f"""
    SELECT *, defaults * 100 / n AS default_pct,
        sum(defaults) OVER recent * 100 / sum(n) OVER recent AS trailing_pct,
        sum(defaults) OVER everywhere * 100 / sum(n) OVER everywhere AS overall_pct
    FROM (
        SELECT branch_id, date_trunc('month', applied_at)::DATE AS month_start, {DEFAULT_COUNTS}
        FROM {LABELLED_LOANS} WHERE applied_at IS NOT NULL GROUP BY ALL
    )
    WINDOW everywhere AS (PARTITION BY month_start),
        recent AS (PARTITION BY branch_id ORDER BY month_start RANGE INTERVAL 2 MONTH PRECEDING)
"""

VINTAGE_CURVES = """
    WITH reports AS (FROM loan_outcomes WHERE target IN (0, 1)),
    loans AS (
        SELECT loan_id, date_trunc('month', min(submitted_at))::DATE AS vintage,
            greatest(date_diff('month', vintage, any_value(newest)), 0) AS oldest
        FROM application_feed, (SELECT max(reported_at) AS newest FROM reports)
        WHERE submitted_at IS NOT NULL GROUP BY loan_id
    ),
    known AS (
        SELECT vintage, months_on_book, target
        FROM (SELECT *, unnest(range(oldest + 1))::INT AS months_on_book FROM loans) AS points
        LEFT JOIN reports
            ON points.loan_id = reports.loan_id AND date_diff('month', vintage, reported_at) <= months_on_book
        QUALIFY row_number() OVER (
            PARTITION BY points.loan_id, months_on_book ORDER BY reported_at DESC, report_id DESC
        ) = 1
    )
    SELECT vintage, months_on_book, count(*) AS n, count(target) AS n_reported,
        count(*) FILTER (target = 1) AS defaults, defaults * 100 / n AS default_pct
    FROM known GROUP BY vintage, months_on_book
"""

_BINNED_FEATURES = [*DISCRETE_FEATURES, *RATIOS]
_DECILE_TEMPLATE = (
    "if({0} IS NULL, NULL, len([cut FOR cut IN {0}_cuts IF cut < {0}])) AS {0}"
)

INFORMATION_VALUE = f"""
    WITH loans AS MATERIALIZED ({engineer_features_sql(LABELLED_LOANS)}),
    deciles AS (
        SELECT field, [{", ".join(quantile_sql(k, 10) for k in range(1, 10))}] AS cuts
        FROM ({unpivot_numeric_sql("loans", RATIOS)}) GROUP BY field
    ),
    binned AS MATERIALIZED (
        SELECT * REPLACE ({format_each(_DECILE_TEMPLATE, RATIOS)})
        FROM (SELECT *, {format_each("(SELECT cuts FROM deciles WHERE field = '{0}') AS {0}_cuts", RATIOS)} FROM loans)
    ),
    cells AS (
        SELECT *, (SELECT avg(target) FROM loans) AS rate,
            count(value) OVER (PARTITION BY field, value) * 100 BETWEEN 1 AND (SELECT count(*) - 1 FROM loans) AS pooled
        FROM ({unpivot_text_sql("binned", _BINNED_FEATURES, "target")})
    ),
    shares AS (
        SELECT feature, bad / nullif(sum(bad) OVER own, 0) AS of_bad, good / nullif(sum(good) OVER own, 0) AS of_good
        FROM (
            SELECT field AS feature, sum(target) + rate AS bad, sum(1 - target) + 1 - rate AS good
            FROM cells GROUP BY field, rate, pooled, if(pooled, NULL, value)
        )
        WINDOW own AS (PARTITION BY feature)
    )
    SELECT feature, count(shares.feature) AS n_bins, sum((of_bad - of_good) * ln(of_bad / of_good)) AS information_value
    FROM (SELECT unnest({_BINNED_FEATURES}) AS feature) LEFT JOIN shares USING (feature)
    GROUP BY feature
"""


def _best_splits_sql(source: str) -> str:
    """Build SQL for the best split per ``feature`` and ``node`` in ``source``.

    ``source`` must also have the columns ``value``, ``target`` and ``m`` (the feature's total row count).
    """
    return f"""
        SELECT feature, node, edge,
            defaults * (n - defaults) / n - defaults_lower * (n_lower - defaults_lower) / n_lower
                - defaults_upper * (n_upper - defaults_upper) / n_upper AS gain,
            n_lower, n_upper, defaults_lower, defaults_upper
        FROM (
            SELECT feature, node, m, value AS edge,
                (sum(count(*)) OVER whole)::BIGINT AS n, (sum(sum(target)) OVER whole)::BIGINT AS defaults,
                (sum(count(*)) OVER above)::BIGINT AS n_upper, (sum(sum(target)) OVER above)::BIGINT AS defaults_upper,
                n - n_upper AS n_lower, defaults - defaults_upper AS defaults_lower
            FROM {source} GROUP BY feature, node, m, value
            WINDOW whole AS (PARTITION BY feature, node), above AS (PARTITION BY feature, node ORDER BY value DESC)
        )
        WHERE least(n_lower, n_upper) >= m / 20 AND gain > 0.000001
        QUALIFY row_number() OVER (PARTITION BY feature, node ORDER BY round(gain, 10) DESC, edge) = 1
    """


LEARN_BUCKET_EDGES = f"""
    WITH loans AS MATERIALIZED ({engineer_features_sql(LABELLED_LOANS)}),
    everything AS (
        SELECT field AS feature, 'all' AS node, value, target, count(*) OVER (PARTITION BY field) AS m
        FROM ({unpivot_numeric_sql("loans", ["age", *RATIOS], "target")})
    ),
    roots AS ({_best_splits_sql("everything")}),
    sides AS (
        SELECT feature, if(value < edge, 'lower', 'upper') AS node, value, target, m
        FROM everything JOIN roots USING (feature)
    )
    FROM roots UNION ALL ({_best_splits_sql("sides")})
"""

CATEGORY_ASSOCIATION = f"""
    WITH loans AS (SELECT *, avg(target) OVER () AS rate FROM {LABELLED_LOANS}),
    cells AS (
        SELECT field, {DEFAULT_COUNTS},
            pow(defaults - n * rate, 2) / nullif(n * rate, 0)
                + pow(n - defaults - n * (1 - rate), 2) / nullif(n * (1 - rate), 0) AS term
        FROM ({unpivot_text_sql("loans", TEXT_FIELDS, "target, rate")}) GROUP BY field, value, rate
    )
    SELECT field, count(n) AS n_categories, if(count(n) > 1, sum(term), NULL) AS chi_square,
        sqrt(chi_square / sum(n)) AS cramers_v
    FROM (SELECT unnest({list(TEXT_FIELDS)}) AS field) LEFT JOIN cells USING (field)
    GROUP BY field
"""

_TARGET_CORRELATION_TEMPLATE = f"""
    SELECT '{{0}}' AS feature, count(*) AS n,
        if(min(x) < max(x) AND min(target) < max(target), corr(x, target), NULL) AS correlation,
        abs(correlation) * stddev_pop(target) / 0.8 AS entry_penalty
    FROM (SELECT {finite_or_null("{0}")} AS x, target FROM loans) WHERE x IS NOT NULL
"""

TARGET_CORRELATION = f"""
    WITH loans AS ({engineer_features_sql(LABELLED_LOANS)})
    {format_each(_TARGET_CORRELATION_TEMPLATE, NUMERIC_FEATURES, "UNION ALL")}
"""
