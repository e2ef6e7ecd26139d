"""DuckDB reference queries that the tests use to verify the final results of ``streams``."""

from lendscope.plans.common_sql import (
    CONFUSION_COUNTS,
    LATEST_OUTCOMES,
    LABELLED_SCORES,
    format_each,
    engineer_features_sql,
    finite_or_null,
)
from lendscope.plans.deliveries_sql import VALIDATED_LINES
from lendscope.plans.features_sql import DERIVED_COLUMNS
from lendscope.plans.scoring_sql import SCORE_STORED_MODELS
from lendscope.schema import NUMERIC_FIELDS

_MESSAGES = "(SELECT DISTINCT ON (message_id) * FROM application_feed)"

STREAM_LOAD_LINES = f"""
    SELECT file_name, count(*) - count(reason) AS n_good, count(reason) AS n_bad,
        count(*) FILTER (reason IS NULL AND target = 1) AS defaults,
        count(*) FILTER (reason IS NULL AND days_employed = 365243) AS n_anomalous
    FROM {VALIDATED_LINES} GROUP BY file_name
"""

STREAM_ENGINEER_FEATURES = f"SELECT message_id, loan_id, {DERIVED_COLUMNS} FROM ({engineer_features_sql(_MESSAGES)})"

STREAM_CLASS_SHARE = f"""
    SELECT target, count(*) AS n, count(*) * 100 / sum(count(*)) OVER () AS percentage
    FROM {LATEST_OUTCOMES} GROUP BY target
"""

_FIELD_PROFILE = f"""
    SELECT '{{0}}' AS field, count(*) - count(x) AS n_missing, count(x) AS n, avg(x) AS mean,
        stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {finite_or_null("{0}")} AS x FROM messages)
"""

STREAM_FIELD_PROFILE = f"""
    WITH messages AS MATERIALIZED {_MESSAGES}
    {format_each(_FIELD_PROFILE, NUMERIC_FIELDS[1:], "UNION ALL")}
"""

STREAM_DAILY_ANOMALIES = f"""
    SELECT branch_id, coalesce(submitted_at, received_at)::DATE AS intake_date, count(*) AS n,
        count(*) FILTER (days_employed = 365243) AS n_anomalous,
        count(*) FILTER (days_birth IS NULL OR days_birth NOT BETWEEN -36500 AND -1) AS n_bad_age,
        count(*) FILTER (received_at > submitted_at + INTERVAL 24 HOUR) AS n_late
    FROM {_MESSAGES} GROUP BY ALL
"""

STREAM_ROLLING_ACCURACY = f"""
    SELECT scorer, window_start, {CONFUSION_COUNTS}, avg((prediction = target)::INT) AS accuracy
    FROM (SELECT *, scored_at::DATE - unnest(range(7))::INT AS window_start FROM {LABELLED_SCORES})
    GROUP BY ALL
"""

STREAM_SCORE_UPSERT = f"""
    SELECT model_name, loan_id, message_id, n_versions, probability, prediction
    FROM ({SCORE_STORED_MODELS})
    JOIN (SELECT loan_id, count(DISTINCT message_id) AS n_versions FROM application_feed GROUP BY loan_id)
        USING (loan_id)
"""

STREAM_LABEL_APPLICATIONS = """
    SELECT DISTINCT message_id, report_id, loan_id, target AS label,
        ((epoch_us(reported_at) - epoch_us(submitted_at)) // 86400000000)::INT AS days_to_report
    FROM application_feed JOIN loan_outcomes USING (loan_id)
    WHERE target IN (0, 1) AND reported_at BETWEEN submitted_at AND submitted_at + INTERVAL 180 DAY
"""
