"""DuckDB reference queries that the tests use to verify the ``scoring`` reports."""

from lendscope.plans.common_sql import (
    CONFUSION_COUNTS,
    LATEST_APPLICATIONS,
    LATEST_OUTCOMES,
    LABELLED_LOANS,
    format_each,
    finite_or_null,
    stored_score_ctes,
    quantile_sql,
)
from lendscope.schema import APPLICATION_FIELDS, CATEGORY_FIELDS, NUMERIC_FIELDS

SCORE_STORED_MODELS = f"""
    WITH {stored_score_ctes(LATEST_APPLICATIONS)}
    SELECT model_name, loan_id, message_id, probability, prediction FROM scores
"""

_NUMERIC_APPLICATION_FIELDS = NUMERIC_FIELDS[1:]
_IMPUTE_MEDIAN_TEMPLATE = f"""if(isfinite({{0}}::DOUBLE), {{0}}, (
    SELECT {quantile_sql(1, 2, "{0}")} FROM loan_history WHERE isfinite({{0}}::DOUBLE)
)) AS {{0}}"""
_IMPUTE_MODE_TEMPLATE = """coalesce({0}, (
    SELECT {0} FROM loan_history WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1
)) AS {0}"""
_MISSING_FIELD_NAMES = ", ".join(
    f"if({finite_or_null(name) if name in _NUMERIC_APPLICATION_FIELDS else name} IS NULL, '{name}', NULL)"
    for name in APPLICATION_FIELDS
    if name in (*_NUMERIC_APPLICATION_FIELDS, *CATEGORY_FIELDS)
)
_IMPUTED_APPLICATIONS = f"""(
    SELECT *, array_to_string([gap FOR gap IN gaps IF NOT list_contains([{_MISSING_FIELD_NAMES}], gap)], ',') AS filled
    FROM (
        SELECT * REPLACE ({format_each(_IMPUTE_MEDIAN_TEMPLATE, _NUMERIC_APPLICATION_FIELDS)}, {format_each(_IMPUTE_MODE_TEMPLATE, CATEGORY_FIELDS)})
        FROM (SELECT *, [{_MISSING_FIELD_NAMES}] AS gaps FROM {LATEST_APPLICATIONS})
    )
    WHERE filled <> ''
)"""

SCORE_INCOMPLETE_APPLICATIONS = f"""
    WITH {stored_score_ctes(_IMPUTED_APPLICATIONS)}
    SELECT loan_id, message_id, filled, model_name, probability, prediction FROM scores
"""

# Alias message_id as loan_id so that each application version is scored separately.
_APPLICATION_VERSIONS = """(
    SELECT * RENAME (loan_id AS application, message_id AS loan_id)
    FROM (SELECT DISTINCT ON (message_id) * FROM application_feed)
)"""

AMENDMENT_EFFECTS = f"""
    WITH {stored_score_ctes(_APPLICATION_VERSIONS)}
    SELECT model_name, count(*) AS n_amended,
        count(*) FILTER (stated[1] > 0.5 AND stated[-1] <= 0.5) AS n_cleared,
        count(*) FILTER (stated[1] <= 0.5 AND stated[-1] > 0.5) AS n_newly_flagged,
        avg(stated[-1] - stated[1]) AS mean_change
    FROM (
        SELECT model_name, list(probability ORDER BY submitted_at NULLS FIRST, loan_id) AS stated
        FROM scores GROUP BY model_name, application
    )
    WHERE len(stated) > 1 AND stated[1] IS NOT NULL AND stated[-1] IS NOT NULL GROUP BY model_name
"""

CREDIT_AT_RISK = f"""
    WITH {stored_score_ctes(LATEST_APPLICATIONS)}
    SELECT model_name, branch_id, count(*) AS n, sum(probability) AS expected_defaults,
        sum(amt_credit) AS credit, sum(amt_credit * probability) AS credit_at_risk
    FROM scores WHERE probability IS NOT NULL AND isfinite(amt_credit) AND amt_credit > 0 GROUP BY ALL
"""

SCORE_REASONS = f"""
    WITH {stored_score_ctes(LATEST_APPLICATIONS)}
    SELECT model_name, loan_id,
        (row_number() OVER (PARTITION BY model_name, loan_id ORDER BY excess DESC, feature))::INT AS reason_no,
        feature, excess
    FROM (
        SELECT *, amount - avg(amount) OVER (PARTITION BY model_name, feature) AS excess
        FROM amounts JOIN scores USING (model_name, loan_id) WHERE probability IS NOT NULL
    )
    WHERE prediction = 1 AND excess > 0.000001 QUALIFY reason_no <= 3
"""

RISKIEST_PER_BRANCH = f"""
    WITH {stored_score_ctes(LATEST_APPLICATIONS)}
    SELECT model_name, branch_id,
        (row_number() OVER (PARTITION BY model_name, branch_id ORDER BY margin DESC, loan_id))::INT AS risk_rank,
        loan_id, probability
    FROM scores WHERE probability IS NOT NULL QUALIFY risk_rank <= 10
"""

EVALUATE_STORED_MODELS = f"""
    WITH {stored_score_ctes(LABELLED_LOANS)}
    SELECT model_name, count(loan_id) - count(probability) AS n_unscored, {CONFUSION_COUNTS},
        avg((prediction = target)::INT) AS accuracy, avg(probability) AS mean_probability
    FROM (SELECT DISTINCT model_name FROM model_terms) LEFT JOIN scores USING (model_name)
    GROUP BY model_name
"""

MERGED_LOANS = f"""
    WITH outcomes AS (SELECT loan_id, target AS reported FROM {LATEST_OUTCOMES})
    SELECT * EXCLUDE (reported) REPLACE (coalesce(reported, target) AS target),
        if(reported IS NULL OR reported = loan_history.target, 'kept', 'updated') AS merge_action
    FROM loan_history LEFT JOIN outcomes USING (loan_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, received_at) RENAME (reported AS target, submitted_at AS applied_at),
        'inserted' AS merge_action
    FROM {LATEST_APPLICATIONS} JOIN outcomes USING (loan_id)
    WHERE loan_id NOT IN (SELECT loan_id FROM loan_history)
"""

MERGE_OUTCOMES = f"""
    SELECT loan_id, branch_id, target, days_birth, organization_type, merge_action FROM ({MERGED_LOANS})
"""

_PROBABILITY_BAND = "len([k FOR k IN range(1, 10) IF probability >= k / 10])"

MONITOR_LIVE_MODELS = f"""
    WITH past AS MATERIALIZED (
        WITH {stored_score_ctes("loan_history")}
        SELECT model_name, {_PROBABILITY_BAND} AS band, count(*) AS n_old FROM scores WHERE margin IS NOT NULL GROUP BY ALL
    ),
    live AS MATERIALIZED (
        WITH {stored_score_ctes(LATEST_APPLICATIONS)}
        SELECT model_name, date_trunc('week', coalesce(submitted_at, received_at))::DATE AS week_start,
            margin, probability, {_PROBABILITY_BAND} AS band, if(margin IS NULL, NULL, target) AS label
        FROM scores LEFT JOIN {LATEST_OUTCOMES} USING (loan_id)
    ),
    bands AS (
        SELECT model_name, week_start, band, sum(n_old) AS n_old, sum(n_new) AS n_new
        FROM (
            SELECT model_name, week_start, band, 0 AS n_old, 1 AS n_new FROM live WHERE margin IS NOT NULL
            UNION ALL SELECT DISTINCT model_name, week_start, past.band, n_old, 0 FROM live JOIN past USING (model_name)
        )
        GROUP BY ALL
    ),
    shifts AS (
        SELECT model_name, week_start, sum((of_new - of_old) * ln(of_new / of_old)) AS score_psi
        FROM (
            SELECT *, (n_old + 0.5) / sum(n_old + 0.5) OVER own AS of_old,
                (n_new + 0.5) / sum(n_new + 0.5) OVER own AS of_new
            FROM bands WINDOW own AS (PARTITION BY model_name, week_start)
        )
        GROUP BY ALL HAVING sum(n_old) > 0 AND sum(n_new) > 0
    ),
    rankings AS (
        SELECT model_name, week_start, avg((1 + sign(bad.margin - good.margin)) / 2) AS auc
        FROM live AS bad JOIN live AS good USING (model_name, week_start)
        WHERE bad.label = 1 AND good.label = 0 GROUP BY ALL
    )
    SELECT model_name, week_start, count(*) AS n, count(margin) AS n_scored, score_psi, count(label) AS n_labelled,
        avg(label) AS default_rate, avg(probability) FILTER (label IS NOT NULL) AS mean_probability, auc
    FROM live LEFT JOIN shifts USING (model_name, week_start) LEFT JOIN rankings USING (model_name, week_start)
    GROUP BY ALL
"""
