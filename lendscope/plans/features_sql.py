"""DuckDB reference queries used to test the ``features`` reports."""

from lendscope.plans.common_sql import (
    LATEST_APPLICATIONS,
    format_each,
    engineer_features_sql,
    validate_rows_sql,
    unpivot_numeric_sql,
    psi_sql,
    unpivot_text_sql,
    usable,
)
from lendscope.schema import (
    CATEGORY_FIELDS,
    DERIVED_FEATURES,
    INDEXED_FIELDS,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    ONE_HOT_FIELDS,
    RAW_NUMERIC_FEATURES,
    RATIOS,
)

DERIVED_COLUMNS = (
    f"age, age_bucket, days_employed_anom, days_employed, {format_each('{0}', RATIOS)}"
)

ENGINEER_FEATURES = f"SELECT loan_id, target AS label, {DERIVED_COLUMNS} FROM ({engineer_features_sql('loan_history')})"

VALIDATE_TRAINING_ROWS = f"""
    SELECT loan_id, verdict IS NULL AS usable, verdict[1] AS reason, verdict[2] AS bad_field
    FROM ({validate_rows_sql("loan_history")})
"""


def _category_index_sql(source: str) -> str:
    return f"""
        SELECT field, value AS category, count(*) AS n,
            (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value) - 1)::INT AS category_no
        FROM ({unpivot_text_sql(source, CATEGORY_FIELDS)}) WHERE value IS NOT NULL GROUP BY field, value
    """


_INDEX_TEMPLATE = "(SELECT category_no FROM categories WHERE field = '{0}' AND category = {0}) AS {0}_index"
_WIDTH_TEMPLATE = (
    "(SELECT max(category_no) FROM categories WHERE field = '{0}') AS {0}_width"
)
_ONE_HOT_TEMPLATE = "if({0} IS NULL, NULL, [(slot = {0}_index)::DOUBLE FOR slot IN range({0}_width)]) AS {0}_vec"

_ENCODED_CTES = f"""
    categories AS MATERIALIZED ({_category_index_sql("loans")}),
    encoded AS (
        SELECT *, {format_each(_ONE_HOT_TEMPLATE, ONE_HOT_FIELDS)}
        FROM (SELECT *, {format_each(_INDEX_TEMPLATE, CATEGORY_FIELDS)}, {format_each(_WIDTH_TEMPLATE, ONE_HOT_FIELDS)} FROM loans)
    )
"""

_ASSEMBLED_CTES = f"""
    loans AS MATERIALIZED ({usable("loan_history")}),
    {_ENCODED_CTES},
    assembled AS (
        SELECT loan_id, target AS label,
            [{format_each("{0}::DOUBLE", RAW_NUMERIC_FEATURES)}, {format_each("{0}_index", INDEXED_FIELDS)}]
            || {format_each("{0}_vec", ONE_HOT_FIELDS, " || ")}
            || [{format_each("{0}::DOUBLE", DERIVED_FEATURES)}] AS features
        FROM encoded
    )
"""

CATEGORY_INDEX = _category_index_sql("loan_history")

ENCODE_CATEGORIES = f"""
    WITH loans AS (SELECT * FROM loan_history), {_ENCODED_CTES}
    SELECT loan_id, {format_each("{0}_index", CATEGORY_FIELDS)}, {format_each("{0}_vec", ONE_HOT_FIELDS)} FROM encoded
"""

ASSEMBLE_FEATURES = f"WITH {_ASSEMBLED_CTES} SELECT * FROM assembled"

FEATURE_SLOTS = f"""
    WITH {_ASSEMBLED_CTES},
    names AS (
        SELECT (row_number() OVER (ORDER BY place, category_no) - 1)::INT AS slot, feature, category
        FROM (
            SELECT *
            FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature, unnest(range(40)) AS place)
            LEFT JOIN categories ON field = feature AND field IN {ONE_HOT_FIELDS}
            QUALIFY category IS NULL OR category_no < max(category_no) OVER (PARTITION BY feature)
        )
    )
    SELECT slot, feature, category, count(*) FILTER (x <> 0) AS n_nonzero, avg(x) AS mean,
        stddev_samp(x) AS stddev
    FROM names
    JOIN (SELECT generate_subscripts(features, 1) - 1 AS place, unnest(features) AS x FROM assembled)
        ON slot = place
    GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
    WITH loans AS MATERIALIZED ({usable("loan_history")}),
    numbers AS MATERIALIZED ({unpivot_numeric_sql("loans", NUMERIC_FEATURES, "loan_id")}),
    names AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS name)
    SELECT feature_a, feature_b, (SELECT count(*) FROM loans) AS n, correlation
    FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name)
    LEFT JOIN (
        SELECT a.field AS feature_a, b.field AS feature_b, corr(a.value, b.value) AS correlation
        FROM numbers a JOIN numbers b ON a.loan_id = b.loan_id AND a.field < b.field
        GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    ) USING (feature_a, feature_b)
"""

UNSEEN_CATEGORIES = f"""
    SELECT field, value AS category, count(DISTINCT message_id) AS n_messages,
        count(DISTINCT loan_id) AS n_loans, min(received_at)::DATE AS first_received
    FROM ({unpivot_text_sql("application_feed", CATEGORY_FIELDS, "message_id, loan_id, received_at")})
    ANTI JOIN ({unpivot_text_sql("loan_history", CATEGORY_FIELDS)}) USING (field, value)
    WHERE value IS NOT NULL GROUP BY field, value
"""

POPULATION_DRIFT = psi_sql("loan_history", LATEST_APPLICATIONS)
