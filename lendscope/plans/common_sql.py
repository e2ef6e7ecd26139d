"""DuckDB SQL fragments shared by the reports' reference queries.

These queries are used to verify the Spark results, so they favour simplicity over performance and
import only field name lists from the library.
"""

from collections.abc import Iterable

from lendscope.schema import (
    APPLICATION_FIELDS,
    DISCRETE_FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_FIELDS,
    RATIOS,
    TEXT_FIELDS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, or null if it is NaN or infinite."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE + 0.0 END"


def unpivot_numeric_sql(source: str, columns: Iterable[str], id_cols: str = "") -> str:
    """Return SQL that unpivots numeric columns into ``field`` and ``value``, keeping only finite values."""
    template = f"SELECT '{{0}}' AS field, {finite_or_null('{0}')} AS value, {id_cols} FROM {source}"
    return f"SELECT * FROM ({format_each(template, columns, ' UNION ALL ')}) WHERE value IS NOT NULL"


def unpivot_text_sql(source: str, columns: Iterable[str], id_cols: str = "") -> str:
    """Return SQL that unpivots columns into ``field`` and ``value``, casting values to strings."""
    return format_each(
        f"SELECT '{{0}}' AS field, {{0}}::VARCHAR AS value, {id_cols} FROM {source}",
        columns,
        " UNION ALL ",
    )


def quantile_sql(k: int, num_buckets: int, value: str = "value") -> str:
    """Return a SQL aggregate for the value at ascending rank ``ceil(k * count / num_buckets)``."""
    return f"list_sort(list({value}))[({k} * count(*) + {num_buckets - 1}) // {num_buckets}]"


def _safe_divide_sql(numerator: str, divisor: str) -> str:
    return finite_or_null(
        f"{finite_or_null(numerator)} / nullif({finite_or_null(divisor)}, 0)"
    )


def engineer_features_sql(source: str) -> str:
    """Return SQL that cleans ``days_employed`` and adds the derived features to ``source``."""
    return f"""
        SELECT * EXCLUDE (cleaned) REPLACE (cleaned AS days_employed),
            days_birth::DOUBLE / -365 + 0.0 AS age,
            CASE WHEN age < 0 THEN NULL WHEN age < 25 THEN 0 WHEN age < 35 THEN 1
                 WHEN age < 55 THEN 2 WHEN age <= 100 THEN 3 END AS age_bucket,
            given.days_employed = 365243 AS days_employed_anom,
            {_safe_divide_sql("amt_credit", "amt_income_total")} AS credit_income_percent,
            {_safe_divide_sql("amt_annuity", "amt_income_total")} AS annuity_income_percent,
            {_safe_divide_sql("amt_annuity", "amt_credit")} AS credit_term,
            {_safe_divide_sql("cleaned", "days_birth")} AS days_employed_percent
        FROM (SELECT *, if(days_employed = 365243, 0, days_employed) AS cleaned FROM {source}) AS given
    """


def _missing_field_clause(name: str) -> str:
    return f"WHEN {finite_or_null(name) if name in NUMERIC_FIELDS else name} IS NULL THEN ['missing_field', '{name}']"


def validate_rows_sql(source: str) -> str:
    """Return SQL that adds the features and a ``verdict``: [reason, field] for invalid model input, else null."""
    required_fields = (
        name
        for name in APPLICATION_FIELDS
        if name not in ("name_family_status", "name_housing_type")
    )
    return f"""
        SELECT *, CASE
            WHEN target IS NULL OR target NOT IN (0, 1) THEN ['bad_label', 'target']
            {" ".join(map(_missing_field_clause, required_fields))}
            WHEN credit_income_percent IS NULL OR annuity_income_percent IS NULL
                THEN ['zero_divisor', 'amt_income_total']
            WHEN credit_term IS NULL THEN ['zero_divisor', 'amt_credit']
            WHEN days_birth = 0 THEN ['zero_divisor', 'days_birth']
            WHEN days_birth NOT BETWEEN -36500 AND 0 THEN ['age_range', 'days_birth']
        END AS verdict
        FROM ({engineer_features_sql(source)})
    """


def usable(source: str) -> str:
    """Return SQL that selects the rows valid for training, with their engineered features."""
    return f"SELECT * FROM ({validate_rows_sql(source)}) WHERE verdict IS NULL"


def stored_score_ctes(source: str) -> str:
    """Return CTEs defining ``amounts`` (per model, loan and feature) and ``scores`` (per model and loan)."""
    return f"""
        loans AS ({engineer_features_sql(source)}),
        products AS (
            SELECT model_name, loan_id, feature, weight * CASE feature
                WHEN 'intercept' THEN 1
                {format_each("WHEN '{0}' THEN if({0} = category, 1, 0)", TEXT_FIELDS, " ")}
                {format_each("WHEN '{0}' THEN {0}::DOUBLE", [*NUMERIC_FEATURES, "days_birth"], " ")}
            END AS product
            FROM loans, model_terms
        ),
        amounts AS (
            SELECT model_name, loan_id, feature, sum(coalesce(product, 'NaN')) AS amount
            FROM products GROUP BY ALL
        ),
        scores AS (
            SELECT *, 1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::INT AS prediction
            FROM (
                SELECT model_name, loan_id, {finite_or_null("sum(amount ORDER BY feature)")} AS margin
                FROM amounts GROUP BY ALL
            ) JOIN loans USING (loan_id)
        )
    """


def psi_sql(baseline: str, current: str) -> str:
    """Return SQL for ``n_bins`` and the population stability index ``psi`` per ``feature`` between two loan sets."""
    features = [*DISCRETE_FEATURES, *RATIOS]
    cuts_template = (
        "coalesce((SELECT cuts FROM deciles WHERE field = '{0}'), []) AS {0}_cuts"
    )
    bin_template = (
        "if({0} IS NULL, NULL, len([cut FOR cut IN {0}_cuts IF cut < {0}])) AS {0}"
    )
    return f"""
        WITH past AS MATERIALIZED ({engineer_features_sql(baseline)}),
        deciles AS (
            SELECT field, [{", ".join(quantile_sql(k, 10) for k in range(1, 10))}] AS cuts
            FROM ({unpivot_numeric_sql("past", RATIOS)}) GROUP BY field
        ),
        sides AS (
            SELECT *, false AS is_new FROM past
            UNION ALL BY NAME SELECT *, true AS is_new FROM ({engineer_features_sql(current)})
        ),
        binned AS MATERIALIZED (
            SELECT * REPLACE ({format_each(bin_template, RATIOS)}) FROM (SELECT *, {format_each(cuts_template, RATIOS)} FROM sides)
        ),
        shares AS (
            SELECT *, (n_old + 0.5) / sum(n_old + 0.5) OVER (PARTITION BY feature) AS old_share,
                (n_new + 0.5) / sum(n_new + 0.5) OVER (PARTITION BY feature) AS new_share,
                (new_share - old_share) * ln(new_share / old_share) AS term
            FROM (
                SELECT field AS feature, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
                FROM ({unpivot_text_sql("binned", features, "is_new")}) GROUP BY field, value
            )
        )
        SELECT feature, count(term) AS n_bins, if(sum(n_old) > 0 AND sum(n_new) > 0, sum(term), NULL) AS psi
        FROM (SELECT unnest({features}) AS feature) LEFT JOIN shares USING (feature)
        GROUP BY feature
    """


LABELLED_LOANS = "(SELECT * FROM loan_history WHERE target IN (0, 1))"

LATEST_APPLICATIONS = """(
    SELECT * FROM application_feed
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY submitted_at DESC NULLS LAST, message_id DESC) = 1
)"""

LATEST_OUTCOMES = """(
    SELECT * FROM loan_outcomes WHERE target IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC, report_id DESC) = 1
)"""

LABELLED_SCORES = f"""(
    SELECT * REPLACE (probability + 0.0 AS probability), (probability > 0.5)::INT AS prediction
    FROM score_log JOIN {LABELLED_LOANS} USING (loan_id)
    WHERE probability BETWEEN 0 AND 1
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (target = 1 AND prediction = 1) AS tp,
    count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn,
    count(*) FILTER (target = 0 AND prediction = 0) AS tn
"""

DEFAULT_COUNTS = "count(*) AS n, count(*) FILTER (target = 1) AS defaults"
